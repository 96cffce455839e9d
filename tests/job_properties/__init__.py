"""Property checks for jobs whose expected results cannot be expressed in SQL.

Each check is named after its job. It compares deterministic columns against SQL or a brute-force computation,
and evaluates model outputs on a holdout set, which must be large enough to give meaningful metrics.
"""

from pathlib import Path

import pyarrow as pa

from tests.job_properties import (
    ads,
    cases,
    chats,
    deliveries,
    images,
    loans,
    policies,
    resorts,
    sales,
    texts,
)
from tests.job_properties.outcome import Outcome

_MODULES = [
    ads,
    cases,
    chats,
    deliveries,
    images,
    loans,
    policies,
    resorts,
    sales,
    texts,
]


def check_properties(
    job_name: str, result: pa.Table, input_dir: str, run_dir: Path | None = None
) -> dict[str, float]:
    """Run the job's property check and return the quality metrics it recorded."""
    (check,) = [
        getattr(module, job_name) for module in _MODULES if hasattr(module, job_name)
    ]
    outcome = Outcome(result, input_dir, run_dir)
    check(outcome)
    return outcome.figures
