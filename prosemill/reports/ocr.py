"""Latency, usage and concurrency reports for the OCR service.

The data can be heavily skewed: one job may account for a large share of polls, and one day for a
large share of jobs. Order-dependent metrics are therefore pre-aggregated within short time buckets,
and only the one-row bucket summaries are sorted across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from prosemill.functions.numbers import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    periods_since_epoch,
    seconds_between,
    utc_date,
)
from prosemill.operators.joins import salted_left_join
from prosemill.operators.ocr_jobs import (
    get_terminal_states,
    get_job_start_times,
    aggregate_job_states,
    parse_submissions,
    with_terminal_state,
)
from prosemill.reports.totals import total


def _merge_poll_intervals(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's poll intervals, up to and including the first with a terminal state."""
    window = Window.partitionBy(*group_cols).orderBy("first_at", "first_id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap_before = seconds_between(lag("last_at").over(window), col("first_at"))
    return (
        intervals_df.withColumns(
            {
                "gap_before": gap_before,
                "decisions_before": count("decision").over(preceding_window),
            }
        )
        .filter(col("decisions_before") == 0)
        .groupBy(*group_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.min("first_id").alias("first_id"),
            F.max("last_at").alias("last_at"),
            F.sum("polls").alias("polls"),
            F.max(greatest("longest_gap", "gap_before")).alias("longest_gap"),
            F.min("decision").alias("decision"),
        )
    )


def compute_job_timings(submissions_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Compute each polled job's status, wait time, poll count and longest gap between polls."""
    poll_states_df = with_terminal_state(polls_df).withColumn(
        "decision", col("decision").dropFields("reply")
    )
    intervals_df = (
        poll_states_df.select("pdf_id", "polled_at", "poll_id", "decision")
        .distinct()
        .select(
            "pdf_id",
            periods_since_epoch(col("polled_at"), MICROS_PER_MINUTE).alias("minute"),
            col("polled_at").alias("first_at"),
            col("poll_id").alias("first_id"),
            col("polled_at").alias("last_at"),
            lit(1).alias("polls"),
            lit(None).cast("double").alias("longest_gap"),
            "decision",
        )
    )
    jobs_df = _merge_poll_intervals(
        _merge_poll_intervals(intervals_df, "pdf_id", "minute"), "pdf_id"
    )
    return jobs_df.join(get_job_start_times(submissions_df), "pdf_id", "left").select(
        "pdf_id",
        coalesce("decision.status", lit("pending")).alias("status"),
        "submitted_at",
        "decision.decided_at",
        seconds_between(col("submitted_at"), col("decision.decided_at")).alias(
            "wait_seconds"
        ),
        "polls",
        col("longest_gap").alias("longest_gap_seconds"),
    )


def compute_daily_usage(submissions_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Count submissions by outcome, converted pages and pages billed again, per UTC day."""
    jobs_df = parse_submissions(submissions_df).distinct()
    status = col("decision.status")
    is_completed = status == "completed"
    usage_date = utc_date(col("submitted_at")).alias("usage_date")
    pages = coalesce("decision.num_pages", lit(0)).alias("pages")
    conversion = when(is_completed, struct("submitted_at", "submission_id", pages))
    metrics = {
        "submissions": count("*"),
        "refused": count_if(col("pdf_id").isNull()),
        "completed": count_if(is_completed),
        "failed": count_if(status == "error"),
        "pending": count_if(col("pdf_id").isNotNull() & status.isNull()),
        "pages": total("decision.num_pages", where=is_completed),
    }
    daily_path_usage_df = (
        salted_left_join(
            jobs_df, get_terminal_states(polls_df), key="pdf_id", row_id="submission_id"
        )
        .groupBy("pdf_path", usage_date)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min(conversion).alias("first_of_day"),
        )
    )
    # Every conversion after a path's first is a repeat. Each window partition has one row per day.
    first_conversion = F.min("first_of_day").over(Window.partitionBy("pdf_path"))
    new_pages = when(col("first_of_day") == first_conversion, col("first_of_day.pages"))
    return (
        daily_path_usage_df.withColumn("new_pages", new_pages)
        .groupBy("usage_date")
        .agg(
            *(total(name).alias(name) for name in metrics),
            (total("pages") - total("new_pages")).alias("repeated_pages"),
        )
    )


def compute_peak_concurrency(
    submissions_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Compute the peak number of concurrent jobs per UTC day and when it was first reached."""
    start = col("start")
    end = col("end")
    day = col("day")
    job_intervals_df = (
        aggregate_job_states(polls_df)
        .join(get_job_start_times(submissions_df), "pdf_id")
        .select(
            unix_micros("submitted_at").alias("start"),
            unix_micros(coalesce("decided_at", "last_polled_at")).alias("end"),
        )
        .filter(end > start)
    )

    # Split job intervals at midnight so each day can be computed independently.
    days = sequence(
        floor_div(start, MICROS_PER_DAY), floor_div(end - 1, MICROS_PER_DAY)
    )
    start_end_events = array(
        struct(
            greatest(start, day * MICROS_PER_DAY).alias("at"), lit(1).alias("change")
        ),
        struct(
            least(end, (day + 1) * MICROS_PER_DAY).alias("at"), lit(-1).alias("change")
        ),
    )
    deltas_df = (
        job_intervals_df.withColumn("day", explode(days))
        .select("day", inline(start_end_events))
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"), F.sum("change").alias("peak"))
        .withColumn("second", floor_div(col("at"), MICROS_PER_SECOND))
    )
    return _merge_interval_peaks(
        _merge_interval_peaks(deltas_df, "day", "second"), "day"
    ).select(
        date_from_unix_date(day.cast("int")).alias("usage_date"),
        col("peak").alias("peak_jobs"),
        timestamp_micros("at").alias("peak_at"),
    )


def _merge_interval_peaks(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's interval summaries into one.

    Each summary has a net ``change``, a ``peak`` relative to the interval's starting level, and the
    time ``at`` which that peak is first reached.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_level = coalesce(F.sum("change").over(preceding_window), lit(0)) + col("peak")
    return (
        intervals_df.withColumn("level", peak_level)
        .groupBy(*group_cols)
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            max_by("at", struct("level", -col("at"))).alias("at"),
        )
    )


def fit_wait_time_regression(
    submissions_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Fit a least-squares linear regression of wait time on page count for completed jobs."""
    observations_df = (
        get_terminal_states(polls_df)
        .filter(
            (col("decision.status") == "completed")
            & col("decision.num_pages").isNotNull()
        )
        .join(get_job_start_times(submissions_df), "pdf_id")
        .select(
            seconds_between(col("submitted_at"), col("decision.decided_at")).alias(
                "wait"
            ),
            col("decision.num_pages").cast("double").alias("pages"),
        )
    )
    coefficients = struct(
        regr_intercept("wait", "pages").alias("base"),
        regr_slope("wait", "pages").alias("slope"),
    )
    # Use a second pass for residuals: deriving them from variances loses precision on a close fit.
    residual = col("wait") - col("line.base") - col("line.slope") * col("pages")
    return observations_df.withColumn(
        "line", observations_df.agg(coefficients).scalar()
    ).agg(
        count("*").alias("jobs"),
        F.max("line.base").alias("base_seconds"),
        F.max("line.slope").alias("seconds_per_page"),
        sqrt(avg(residual * residual)).alias("rmse_seconds"),
    )
