"""Filter metrics: stage funnel, sampled pass rates and stop-word rule agreement with the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from prosemill.functions.language import StopWordRule
from prosemill.functions.markup import clean_markdown
from prosemill.operators.documents import filter_pdf_files
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.operators.ordering import sample_exactly
from prosemill.operators.screening import Screening
from prosemill.reports.totals import aggregate_to_rows
from prosemill.services.ocr import Converter
from prosemill.sources.scratch import checkpoint

STAGES = (
    "listed",
    "readable",
    "page_gate",
    "relevant",
    "submitted",
    "converted",
    "has_text",
)


def compute_stage_funnel(
    files_df: DataFrame, screening: Screening, converter: Converter
) -> DataFrame:
    """Count the files passed and dropped by each of the :data:`STAGES`.

    Each file is decoded once and tagged with the number of stages it passes.
    """
    pre_ocr_stage = (
        when(~col("readable"), 1)
        .when(~col("within_bounds"), 2)
        .when(~col("is_relevant").eqNullSafe(True), 3)
    )
    screened_df = screening.apply(filter_pdf_files(files_df, any_case=False))
    pre_ocr_df = checkpoint(
        screened_df.select("pdf_path", pre_ocr_stage.alias("passed"))
    )

    stages_passed = col("passed")
    post_ocr_stage = (
        when(col("outcome") == "not_submitted", 4)
        .when(col("outcome") != "converted", 5)
        .when(clean_markdown(col("md_extraction_result")) == "", 6)
        .otherwise(7)
    )
    converted_df = converter.convert(
        pre_ocr_df.filter(stages_passed.isNull()).select("pdf_path")
    )
    progress_df = converted_df.select(post_ocr_stage.alias("passed")).union(
        pre_ocr_df.select("passed")
    )

    total_files = files_df.agg(count("*")).scalar()
    row_specs = (
        {
            "stage_number": stage_number,
            "stage": stage,
            "documents": count_if(stages_passed >= stage_number),
            "dropped": (
                count_if(stages_passed == stage_number - 1)
                if stage_number > 1
                else total_files - count(stages_passed)
            ),
        }
        for stage_number, stage in enumerate(STAGES, start=1)
    )
    return aggregate_to_rows(progress_df, row_specs)


def estimate_pass_rates(
    files_df: DataFrame, screening: Screening, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate pass rates on a random sample: page bounds alone, and with the language check."""
    pdfs_df = filter_pdf_files(files_df, any_case=False)
    screened_df = screening.apply(sample_exactly(pdfs_df, sample_size, "path", seed))
    within_bounds = col("within_bounds")
    sample_count = count("*")
    return screened_df.agg(
        pdfs_df.agg(count("*")).scalar().alias("files"),
        sample_count.alias("sampled"),
        try_divide(count_if(within_bounds), sample_count).alias("gate_share"),
        try_divide(count_if(within_bounds & col("is_relevant")), sample_count).alias(
            "relevant_share"
        ),
    )


def compute_rule_agreement(
    manifest: DataFrame,
    excerpt_lengths: Sequence[int] = (10_000, 15_000),
    rule: StopWordRule = StopWordRule(),
) -> DataFrame:
    """Compute a confusion matrix of the stop-word rule vs. stored verdicts per excerpt length."""
    text = col("ocr_text")
    model_verdict = col("is_relevant")
    lengths = sorted(set(excerpt_lengths))
    labeled_df = manifest.filter(model_verdict.isNotNull())
    for prev_length, length in zip([None, *lengths], lengths):
        is_accepted = replace(rule, excerpt_chars=length).accepts(text)
        if prev_length is not None:
            # Reuse the previous result if the shorter excerpt already covered the full text.
            fits_prev_excerpt = F.length(text) <= prev_length
            is_accepted = when(
                fits_prev_excerpt, col(f"accepted_{prev_length}")
            ).otherwise(is_accepted)
        labeled_df = with_pushdown_barrier(
            labeled_df, f"accepted_{length}", is_accepted
        )

    def build_confusion_row(length: int) -> dict[str, object]:
        rule_verdict = col(f"accepted_{length}")
        return {
            "excerpt_chars": length,
            "both_accept": count_if(rule_verdict & model_verdict),
            "only_offline": count_if(rule_verdict & ~model_verdict),
            "only_model": count_if(~rule_verdict & model_verdict),
            "both_reject": count_if(~rule_verdict & ~model_verdict),
            "agreement": try_divide(
                count_if(rule_verdict == model_verdict), count("*")
            ),
        }

    return aggregate_to_rows(labeled_df, map(build_confusion_row, lengths))
