"""Job results and the metadata stored with them: reports and settings."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from prosemill.sources.storage import (
    METADATA_FOLDER,
    join_path,
    exists,
    read_text,
    write_text,
)

logger = logging.getLogger("prosemill")


@dataclass(frozen=True)
class JobResult:
    """A completed job's result. ``rows`` reads stored output, so using it does not rerun the job."""

    rows: DataFrame
    report: dict[str, Any]


def _save_metadata(spark: SparkSession, folder: str, name: str, values: Any) -> None:
    write_text(
        spark,
        join_path(folder, METADATA_FOLDER, f"{name}.json"),
        json.dumps(values, indent=1),
    )


def _load_metadata(spark: SparkSession, folder: str, name: str) -> Any:
    path = join_path(folder, METADATA_FOLDER, f"{name}.json")
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        logger.warning("ignoring %s, which a stopped run left unfinished", path)
        return None


def finalize_job(
    job_name: str, folder: str, rows: DataFrame, **report: Any
) -> JobResult:
    """Log a job's report, save it alongside the output and return the job result."""
    logger.info("%s finished: %s", job_name, report)
    _save_metadata(rows.sparkSession, folder, job_name, report)
    return JobResult(rows, report)


def run_unfinished(
    spark: SparkSession, folder: str, **stages: Callable[[], JobResult]
) -> dict[str, dict[str, Any]]:
    """Run stages in order, skipping those already completed, and return every stage's report."""
    reports = {}
    for name, stage in stages.items():
        reports[name] = _load_metadata(spark, folder, f"stage_{name}")
        if reports[name] is None:
            reports[name] = stage().report
            _save_metadata(spark, folder, f"stage_{name}", reports[name])
        else:
            logger.info("skipping %s, which finished earlier: %s", name, reports[name])
    return reports


def get_or_store_metadata(
    spark: SparkSession, folder: str, name: str, value: Any, anew: bool = False
) -> Any:
    """Return the stored value for ``name``, storing ``value`` if none exists or ``anew`` is set."""
    stored_value = None if anew else _load_metadata(spark, folder, name)
    if stored_value is None:
        _save_metadata(spark, folder, name, value)
    return value if stored_value is None else stored_value


def pin_settings(spark: SparkSession, folder: str, **settings: Any) -> None:
    """Store the settings on the first run, and raise ``ValueError`` if a later run changes them."""
    settings = json.loads(json.dumps(settings))
    stored_settings = get_or_store_metadata(spark, folder, "settings", settings)
    if changed := [
        name
        for name in stored_settings | settings
        if stored_settings.get(name) != settings.get(name)
    ]:
        names = ", ".join(changed)
        raise ValueError(f"{folder} was started with another {names}; use a new folder")
