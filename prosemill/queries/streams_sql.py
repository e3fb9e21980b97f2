"""DuckDB SQL for the final results of :mod:`prosemill.queries.streams`."""

from prosemill.queries.cleaning_sql import MARKDOWN_DOWNLOADS, clean_markdown_sql
from prosemill.queries.conversion_sql import TERMINAL_POLLS, SUBMITTED_JOBS
from prosemill.queries.language_sql import JUDGED_REPLIES

CLEANED_DOWNLOADS = f"""
SELECT pdf_id, fetched_at, {clean_markdown_sql("body")} AS clean_text {MARKDOWN_DOWNLOADS}
"""

CONVERTED_TEXT = f"""
SELECT submission_id, pdf_path, pdf_id, fetched_at,
       {clean_markdown_sql("body")} AS extracted_meaningful_text
FROM ({SUBMITTED_JOBS}) JOIN ({MARKDOWN_DOWNLOADS}) USING (pdf_id)
WHERE fetched_at BETWEEN submitted_at AND submitted_at + INTERVAL 24 HOURS
"""

JOB_STATUS = f"""
SELECT pdf_id, coalesce(status, 'pending') AS status, decided_at, first_polled_at, last_polled_at,
       decided_at IS NULL
       AND max(last_polled_at) OVER () > first_polled_at + INTERVAL 1 HOUR AS overdue
FROM (
    SELECT pdf_id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
    FROM ocr_polls GROUP BY pdf_id)
LEFT JOIN ({TERMINAL_POLLS}) USING (pdf_id)
"""

HOURLY_VERDICTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, replied_at) AS hour_start, count(*) AS replies,
       count(*) FILTER (is_relevant) AS relevant, count(*) FILTER (NOT is_relevant) AS rejected,
       count(*) FILTER (is_relevant IS NULL) AS undecided,
       count(*) FILTER (basis = 'failed') AS failed_calls,
       count(*) FILTER (basis = 'fallback') AS fallbacks
FROM ({JUDGED_REPLIES}) GROUP BY hour_start
"""
