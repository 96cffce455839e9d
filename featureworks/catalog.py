"""Job discovery and introspection."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from featureworks import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs listed in ``JOBS`` by each ``plans`` or ``streaming`` module, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", [])
    }


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def get_option_names(job: Job) -> set[str]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def takes_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
