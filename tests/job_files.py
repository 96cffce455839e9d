"""Test helpers for reading the outputs that a job must write to its run directory."""

import json
from pathlib import Path

import pandas as pd


def read_export(run_dir: Path, name: str) -> pd.DataFrame:
    part_files = sorted((run_dir / name).glob("*.csv"))
    assert part_files, f"{name} was not exported"
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False, lineterminator="\n")
        for path in part_files
    )


def read_report(run_dir: Path, name: str) -> list | dict:
    """Read a JSON report. A report written from a DataFrame is returned as a list of rows."""
    if (report_file := run_dir / "reports" / f"{name}.json").exists():
        return json.loads(report_file.read_text())
    part_files = sorted((run_dir / "reports" / name).glob("*.json"))
    assert part_files, f"{name} was not reported"
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
