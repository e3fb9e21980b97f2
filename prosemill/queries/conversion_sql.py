"""DuckDB SQL equivalents of the queries in :mod:`prosemill.queries.conversion`."""

from prosemill.queries.cleaning_sql import MARKDOWN_DOWNLOADS, clean_markdown_sql
from prosemill.queries.common_sql import (
    HAS_MARKDOWN,
    IS_LATEST_PER_PATH,
    IS_PDF_LOWER_CASE,
    json_field_sql,
    json_string_field_sql,
)
from prosemill.queries.files_sql import (
    PDF_TEXT,
    VALID_PATHS,
    text_layers_sql,
    unique_names_sql,
)
from prosemill.queries.language_sql import FILTER_MANIFEST, stop_word_scores_sql

SUBMITTED_JOBS = f"""
SELECT DISTINCT submission_id, pdf_path, submitted_at, {json_string_field_sql("reply", "pdf_id")} AS pdf_id
FROM ocr_submissions
"""

TERMINAL_POLLS = f"""
SELECT pdf_id, polled_at AS decided_at, poll_id AS deciding_id, status, reply AS deciding_reply,
       CASE WHEN json_type(pages) IN ('BIGINT', 'UBIGINT') THEN pages::BIGINT END AS num_pages
FROM (
    SELECT *, {json_string_field_sql("reply", "status")} AS status, {json_field_sql("reply", "num_pages")} AS pages
    FROM ocr_polls)
WHERE status IN ('completed', 'error')
QUALIFY row_number() OVER (PARTITION BY pdf_id ORDER BY polled_at, poll_id) = 1
"""

RESOLVED_JOBS = f"""
SELECT pdf_path, pdf_id, CASE
    WHEN pdf_id IS NULL THEN 'no_job'
    WHEN status IS NULL THEN 'unfinished'
    WHEN status = 'error' THEN 'failed'
    WHEN body IS NULL THEN 'fetch_failed'
    ELSE 'converted' END AS outcome, CASE outcome
    WHEN 'no_job' THEN 'Error: No pdf_id in the response for ' || pdf_path
    WHEN 'failed' THEN 'Error in processing PDF: ' || deciding_reply
    WHEN 'converted' THEN body END AS md_extraction_result
FROM (
    FROM ({SUBMITTED_JOBS}) QUALIFY
    row_number() OVER (PARTITION BY pdf_path ORDER BY submitted_at DESC, submission_id DESC) = 1)
LEFT JOIN ({TERMINAL_POLLS}) USING (pdf_id)
LEFT JOIN ({MARKDOWN_DOWNLOADS}) USING (pdf_id)
"""

_CLEAN_TEXT = clean_markdown_sql("md_extraction_result")

TEXT_MANIFEST = f"""
SELECT row_id, pdf_path, page_count, coalesce(outcome, 'not_submitted') AS outcome,
       md_extraction_result, {_CLEAN_TEXT} AS extracted_meaningful_text
FROM filter_manifest LEFT JOIN ({RESOLVED_JOBS}) USING (pdf_path) WHERE is_relevant
"""

RESUMED_TEXT_MANIFEST = f"""
SELECT * EXCLUDE (preference) FROM (
    (SELECT pdf_path, 'kept' AS action, page_count, md_extraction_result,
            extracted_meaningful_text, 1 AS preference
     FROM text_manifest WHERE {HAS_MARKDOWN} QUALIFY {IS_LATEST_PER_PATH})
    UNION ALL
    (SELECT pdf_path, if(pdf_path IN (SELECT pdf_path FROM text_manifest), 'retried', 'added'),
            page_count, md_extraction_result, extracted_meaningful_text, 2
     FROM ({TEXT_MANIFEST})
     WHERE row_id IN (SELECT row_id FROM filter_manifest QUALIFY {IS_LATEST_PER_PATH}))
    UNION ALL
    (SELECT pdf_path, 'left', page_count, md_extraction_result, extracted_meaningful_text, 3
     FROM text_manifest QUALIFY {IS_LATEST_PER_PATH}))
WHERE pdf_path IS NOT NULL
QUALIFY preference = min(preference) OVER (PARTITION BY pdf_path)
"""

TRAINING_TEXT = f"""
SELECT pdf_path, page_count, {_CLEAN_TEXT} AS extracted_meaningful_text
FROM ({FILTER_MANIFEST}) JOIN ({RESOLVED_JOBS}) USING (pdf_path)
WHERE is_relevant AND outcome = 'converted'
"""

_INITIAL_UNIQUE_NAMES = unique_names_sql(
    VALID_PATHS, existing="(FROM scraped_files LIMIT 0)"
)

OFFLINE_TRAINING_TEXT = f"""
SELECT source_path, dest_name, subset_id, page_count,
       {clean_markdown_sql("ocr_text")} AS extracted_meaningful_text
FROM (
    SELECT *, (row_number() OVER (ORDER BY dest_name) - 1) // 10000 + 1 AS subset_id
    FROM ({_INITIAL_UNIQUE_NAMES}) WHERE ends_with(lower(dest_name), '.pdf'))
JOIN ({stop_word_scores_sql(text_layers_sql("scraped_files"))}) ON path = source_path
WHERE ends_with(dest_name, '.pdf') AND page_count BETWEEN 3 AND 499 AND error IS NULL AND accepted
"""

STAGE_COUNTS = f"""
WITH checks AS (
    SELECT [{IS_PDF_LOWER_CASE}, error IS DISTINCT FROM 'unreadable file',
            manifest.pdf_path IS NOT NULL, is_relevant IS TRUE, outcome IS NOT NULL,
            outcome IS NOT DISTINCT FROM 'converted', coalesce({_CLEAN_TEXT}, '') <> '',
            false] AS passes
    FROM ({PDF_TEXT})
    LEFT JOIN ({FILTER_MANIFEST}) manifest ON manifest.pdf_path = path
    LEFT JOIN ({RESOLVED_JOBS}) jobs ON jobs.pdf_path = path)
SELECT stage_number, stage,
       (SELECT count(*) FROM checks WHERE list_position(passes, false) > stage_number) AS documents,
       (SELECT count(*) FROM checks WHERE list_position(passes, false) = stage_number) AS dropped
FROM (VALUES (1, 'listed'), (2, 'readable'), (3, 'page_gate'), (4, 'relevant'), (5, 'submitted'),
             (6, 'converted'), (7, 'has_text')) AS stages(stage_number, stage)
"""

_JOBS = f"""
SELECT *, (epoch_us(decided_at) - epoch_us(submitted_at)) / 1e6 AS wait_seconds
FROM (
    SELECT pdf_id, coalesce(status, 'pending') AS status, decided_at, num_pages, count(*) AS polls,
           max(gap) / 1e6 AS longest_gap_seconds, max(polled_at) AS ended_at
    FROM (
        SELECT *, epoch_us(polled_at)
            - lag(epoch_us(polled_at)) OVER (PARTITION BY pdf_id ORDER BY polled_at) AS gap
        FROM (SELECT DISTINCT poll_id, pdf_id, polled_at FROM ocr_polls)
        LEFT JOIN ({TERMINAL_POLLS}) USING (pdf_id)
        WHERE status IS NULL OR (polled_at, poll_id) <= (decided_at, deciding_id))
    GROUP BY ALL)
LEFT JOIN (SELECT pdf_id, min(submitted_at) AS submitted_at FROM ({SUBMITTED_JOBS}) GROUP BY ALL)
USING (pdf_id)
"""

JOB_TIMINGS = f"""
SELECT pdf_id, status, submitted_at, decided_at, wait_seconds, polls, longest_gap_seconds
FROM ({_JOBS})
"""

DAILY_USAGE = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS usage_date, count(*) AS submissions,
       count(*) FILTER (pdf_id IS NULL) AS refused,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'error') AS failed,
       count(*) FILTER (pdf_id IS NOT NULL AND status IS NULL) AS pending,
       coalesce(sum(num_pages) FILTER (status = 'completed'), 0)::BIGINT AS pages,
       coalesce(sum(num_pages) FILTER (status = 'completed' AND turn > 1), 0)::BIGINT
           AS repeated_pages
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY pdf_path, status ORDER BY submitted_at, submission_id) AS turn
    FROM ({SUBMITTED_JOBS}) LEFT JOIN ({TERMINAL_POLLS}) USING (pdf_id))
GROUP BY usage_date
"""

PEAK_CONCURRENCY = f"""
WITH flights AS MATERIALIZED (
    SELECT make_timestamp(epoch_us(submitted_at)) AS since,
           make_timestamp(epoch_us(ended_at)) AS till
    FROM ({_JOBS}) WHERE ended_at > submitted_at),
instants AS (
    SELECT since AS instant FROM flights
    UNION
    SELECT unnest(generate_series(date_trunc('day', since), till, INTERVAL 1 DAY)) FROM flights)
SELECT instant::DATE AS usage_date, count(*) AS peak_jobs,
       make_timestamptz(epoch_us(instant)) AS peak_at
FROM instants JOIN flights ON since <= instant AND instant < till GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY usage_date ORDER BY peak_jobs DESC, instant) = 1
"""

WAIT_TIME_REGRESSION = f"""
SELECT count(*) AS jobs, any_value(base) AS base_seconds, any_value(slope) AS seconds_per_page,
       sqrt(avg(pow(wait_seconds - base - slope * num_pages, 2))) AS rmse_seconds
FROM (
    SELECT *, min(num_pages) OVER () < max(num_pages) OVER () AS varies,
           if(varies, regr_intercept(wait_seconds, num_pages) OVER (), NULL) AS base,
           if(varies, regr_slope(wait_seconds, num_pages) OVER (), NULL) AS slope
    FROM ({_JOBS})
    WHERE status = 'completed' AND wait_seconds IS NOT NULL AND num_pages IS NOT NULL)
"""
