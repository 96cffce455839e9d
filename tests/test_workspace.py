from contextlib import ExitStack

import pytest

from featureworks.sources.workspace import Scratch

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(session):
    first_context = ExitStack()
    first_context.enter_context(Scratch(session, release_shuffles=True))
    with Scratch(session, release_shuffles=True):
        first_context.close()
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


@pytest.mark.parametrize("choice", ["true", "false"])
def test_scratch_preserves_explicit_shuffle_cleanup_config(session, choice):
    session.conf.set(SHUFFLE_CLEANUP_KEY, choice)
    with Scratch(session, release_shuffles=True):
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == choice
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == choice


def test_scratch_restores_session_config_on_exception(session):
    with pytest.raises(ValueError), Scratch(session, release_shuffles=True):
        raise ValueError
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
