"""Replay the two paid services (relevance model and OCR) from the logs in a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from prosemill.operators.screening import Screening
from prosemill.operators.verdicts import get_latest_verdicts
from prosemill.services.judges import ReplayJudge
from prosemill.services.ocr import ReplayOcr
from prosemill.sources.scratch import materialize
from prosemill.sources.tables import read_table


def build_replay_screening(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> Screening:
    """Build the default screening config from logged verdicts, materialized once if ``reused``."""
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "model_replies"))
    return Screening(
        ReplayJudge(materialize(verdicts, "verdicts") if reused else verdicts)
    )


def build_replay_ocr(spark: SparkSession, data_dir: str) -> ReplayOcr:
    """Build an OCR converter that replays the logged submissions, polls and downloads."""
    return ReplayOcr(
        read_table(spark, data_dir, "ocr_submissions"),
        read_table(spark, data_dir, "ocr_polls"),
        read_table(spark, data_dir, "markdown_files"),
    )
