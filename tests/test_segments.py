import numpy as np
import pytest

from featureworks.models.segments import SegmentLines
from tests.frames import collect_by_key, make_df, get_executed_plan


@pytest.mark.parametrize("l2", [0.0, 3.0])
def test_coefficients_match_numpy_lstsq_for_many_segments(l2, no_broadcasts):
    rng, n_segments = np.random.default_rng(0), 1200
    segments = np.append(np.arange(n_segments).repeat(8), np.zeros(5000, int))
    x = rng.normal([0, 1e4, -3], [1, 50, 0.01], (len(segments), 3))
    y = (x * rng.normal(size=(n_segments, 3))[segments]).sum(axis=1) + rng.normal(
        size=len(segments)
    )
    df = make_df(
        "s bigint, a double, b double, c double, y double", zip(segments, *x.T, y)
    )
    model = SegmentLines.fit(df, ["s"], ["a", "b", "c"], "y", l2)
    assert "partial_covar_pop" in get_executed_plan(model.coefficients.table)
    actual = collect_by_key(
        model.coefficients.table, "s", "slope_a", "slope_b", "slope_c", "intercept", "n"
    )
    for segment in range(n_segments):
        mask = segments == segment
        design_matrix = np.vstack(
            [np.column_stack([x[mask], np.ones(mask.sum())]), l2**0.5 * np.eye(3, 4)]
        )
        expected = np.linalg.lstsq(design_matrix, np.append(y[mask], np.zeros(3)))[0]
        np.testing.assert_allclose(
            actual[segment], [*expected, mask.sum()], rtol=1e-5, atol=1e-6
        )


def test_loaded_model_handles_small_collinear_and_unseen_segments(spark, tmp_path):
    train_data = [
        ("one", 1.0, 2.0, 7.0),
        (None, 0.0, 5.0, 1.0),
        (None, 2.0, 5.0, 5.0),
        ("none", None, 1.0, 1.0),
    ]
    train_data += [("twin", x, 2 * x, 4 * x) for x in (1.0, 2.0, 4.0)] + [
        ("twin", float("inf"), 1.0, 1.0)
    ]
    train_data += [("huge", x, 1.0, 1.0) for x in (-1e200, 1e200)]
    df = make_df("s string, `a.1` double, b double, y double", train_data)
    SegmentLines.fit(df, ["s"], ["a.1", "b"], "y").save(str(tmp_path))
    test_data = [
        (name, 3.0, 6.0, "own") for name in ["one", None, "none", "twin", "huge", "new"]
    ]
    test_data = make_df("s string, `a.1` double, b double, intercept string", test_data)
    predictions_df = SegmentLines.load(spark, str(tmp_path)).predict(test_data)
    assert predictions_df.columns == [*test_data.columns, "n", "prediction"]
    assert collect_by_key(predictions_df, "s", "n") == {
        "one": 1,
        None: 2,
        "none": 0,
        "twin": 3,
        "huge": 2,
        "new": 0,
    }
    non_null_predictions = collect_by_key(
        predictions_df.dropna(subset="prediction"), "s", "prediction"
    )
    assert non_null_predictions == pytest.approx({"one": 7, None: 7, "twin": 12})
    assert SegmentLines.fit(df.limit(0), ["s"], ["b"], "y").coefficients.table.isEmpty()
