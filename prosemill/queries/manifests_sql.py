"""DuckDB SQL equivalents of the queries in :mod:`prosemill.queries.manifests`."""

from prosemill.queries.cleaning_sql import clean_markdown_sql
from prosemill.queries.common_sql import HAS_MARKDOWN, IS_LATEST_PER_PATH, basename_sql
from prosemill.schemas import TABLE_SCHEMAS

CURRENT_FILTER_MANIFEST = f"""
SELECT pdf_path, row_id, subset_id, written_at, page_count, is_relevant, ocr_text
FROM filter_manifest WHERE pdf_path IS NOT NULL QUALIFY {IS_LATEST_PER_PATH}
"""

RECLEANED_TEXT_MANIFEST = f"""
SELECT row_id, pdf_path, fresh AS extracted_meaningful_text, fresh IS DISTINCT FROM stale AS changed
FROM (
    SELECT row_id, pdf_path, extracted_meaningful_text AS stale,
           if({HAS_MARKDOWN}, {clean_markdown_sql("md_extraction_result")}, stale) AS fresh
    FROM text_manifest)
"""

TRAINING_EXPORT = """
SELECT nullif(pdf_path, '') AS pdf_path,
       nullif(extracted_meaningful_text, '') AS extracted_meaningful_text
FROM text_manifest
"""

TRIAGED_ERRORS = """
SELECT row_id, pdf_path, extracted_meaningful_text, CASE
    WHEN contains(extracted_meaningful_text, 'Error: Failed to process PDF /srv/corpus')
    THEN 'known'
    WHEN pdf_path IS NULL OR NOT contains(pdf_path, '/srv/corpus') THEN 'unexpected_path'
    ELSE 'unknown' END AS category
FROM text_manifest WHERE contains(extracted_meaningful_text, 'Error')
"""

REBASED_PATHS = f"""
SELECT pdf_path, min(row_id) AS first_row_id,
       '/srv/corpus/subsets/subset_2/' || {basename_sql("pdf_path")} AS rebased_path
FROM filter_manifest WHERE pdf_path IS NOT NULL GROUP BY pdf_path
"""

VERDICT_COUNTS = """
SELECT is_relevant, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, is_relevant DESC)::INT AS place
FROM filter_manifest WHERE is_relevant IS NOT NULL GROUP BY is_relevant
"""

DISTINCT_PATH_COUNT = """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT pdf_path FROM filter_manifest)) AS distinct_paths
FROM filter_manifest
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS row_count, count({name}) AS non_null_count FROM {table}"""
    for table in ("filter_manifest", "text_manifest")
    for name, data_type in map(str.split, TABLE_SCHEMAS[table].split(","))
)

TEXT_BY_PATH = """
SELECT pdf_path, row_id IS NOT NULL AS found, row_id, ocr_text
FROM (SELECT DISTINCT pdf_path FROM text_manifest WHERE pdf_path IS NOT NULL)
LEFT JOIN filter_manifest USING (pdf_path)
QUALIFY row_number() OVER (PARTITION BY pdf_path ORDER BY row_id) = 1
"""

SUBSET_YIELD = f"""
SELECT subset_id, count(*) AS documents, count(*) FILTER (is_relevant) AS relevant,
       coalesce(sum(page_count) FILTER (is_relevant), 0)::BIGINT AS relevant_pages,
       count(chars) FILTER (is_relevant) AS converted,
       coalesce(sum(chars) FILTER (is_relevant), 0)::BIGINT AS text_chars
FROM ({CURRENT_FILTER_MANIFEST})
LEFT JOIN (
    SELECT pdf_path, coalesce(length(extracted_meaningful_text), 0) AS chars
    FROM text_manifest WHERE {HAS_MARKDOWN} QUALIFY {IS_LATEST_PER_PATH})
USING (pdf_path) GROUP BY subset_id
"""

VERDICT_CHANGES = """
SELECT row_id, pdf_path, is_relevant, lag(row_id) OVER runs AS previous_row_id,
       lag(is_relevant) OVER runs AS previous_verdict,
       ocr_text IS DISTINCT FROM lag(ocr_text) OVER runs AS text_changed
FROM filter_manifest WHERE pdf_path IS NOT NULL
WINDOW runs AS (PARTITION BY pdf_path ORDER BY written_at, row_id)
QUALIFY previous_row_id IS NOT NULL AND is_relevant IS DISTINCT FROM previous_verdict
"""

PREVIEW = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, pdf_path, page_count,
       is_relevant, left(ocr_text, 6000) AS text_preview
FROM filter_manifest QUALIFY position < 5
"""

# Match one percent-encoded UTF-8 character, or the longest valid prefix of one.
_UTF8_CONTINUATION_PATTERN = "(?:%[89AB][0-9A-F])"
_PERCENT_ENCODED_CHAR_PATTERN = (
    f"(?:%C[2-9A-F]|%D[0-9A-F]){_UTF8_CONTINUATION_PATTERN}"
    f"|(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9A-CEF]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}?"
    f"|(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{{0,2}}"
    "|%[0-9A-F]{2}"
)
CLEAN_PATH = f"""array_to_string(list_transform(
    regexp_extract_all(regexp_replace(pdf_path, '^file:', ''), '(?is){_PERCENT_ENCODED_CHAR_PATTERN}|.'),
    lambda piece: if(length(piece) = 1, piece, coalesce(try(url_decode(piece)), chr(65533)))
), '')"""

CLEAN_PATHS = f"""
SELECT *, if(starts_with(pdf_path, 'file:'), clean_path, pdf_path) AS upload_path
FROM (SELECT row_id, pdf_path, {CLEAN_PATH} AS clean_path FROM filter_manifest)
"""

RECONCILED_MANIFESTS = f"""
SELECT clean_path, coalesce(judged, 0) AS filter_rows, coalesce(tried, 0) AS text_rows, CASE
    WHEN judged IS NULL THEN 'orphan'
    WHEN wanted THEN CASE WHEN good THEN 'done' WHEN NOT good THEN 'failed' ELSE 'missing' END
    ELSE if(tried IS NULL, 'rejected', 'needless') END AS state
FROM (
    SELECT {CLEAN_PATH} AS clean_path, count(*) AS judged,
           last(is_relevant ORDER BY written_at, row_id) AS wanted
    FROM filter_manifest WHERE pdf_path IS NOT NULL GROUP BY ALL)
FULL JOIN (
    SELECT {CLEAN_PATH} AS clean_path, count(*) AS tried, bool_or({HAS_MARKDOWN}) AS good
    FROM text_manifest WHERE pdf_path IS NOT NULL GROUP BY ALL)
USING (clean_path)
"""

# Stray quotes are not supported: every quote is assumed to open or close a quoted section.
_CSV_RECORDS = r"""
SELECT *, CASE
    WHEN number = 1 THEN 'header'
    WHEN len(fields) <> 4 THEN 'wrong_width'
    WHEN (fields[2] IS NULL
          OR regexp_full_match(fields[2], '[+-]?[0-9]+') AND try_cast(fields[2] AS INT) IS NOT NULL)
     AND coalesce(lower(fields[3]), 'true') IN ('true', 'false') THEN 'good'
    ELSE 'wrong_type' END AS kind
FROM (
    SELECT path, generate_subscripts(records, 1) AS number, list_transform(
        regexp_extract_all(',' || unnest(records), ',((?:"[^"]*"?|[^",])*)', 1),
        lambda field: nullif(if(
            starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            field), '')) AS fields
    FROM (
        SELECT path, list_filter(
            regexp_extract_all(body, '((?:"[^"]*(?:"|$)|[^"\n])*?)(?:\r?\n|$)', 1),
            lambda record: record <> '') AS records
        FROM manifest_csv_files))
"""

LOADED_RECORDS = f"""
SELECT path AS source_file, fields[1] AS pdf_path, try_cast(fields[2] AS INT) AS page_count,
       lower(fields[3]) = 'true' AS is_relevant, fields[4] AS ocr_text
FROM ({_CSV_RECORDS}) WHERE kind = 'good'
"""

CSV_FILE_CHECKS = f"""
SELECT path,
       count(*) FILTER (
           number = 1 AND fields = ['pdf_path', 'page_count', 'is_relevant', 'ocr_text']
       ) = 1 AS header_ok,
       count(*) FILTER (kind = 'good') AS good_records,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width,
       count(*) FILTER (kind = 'wrong_type') AS wrong_type,
       coalesce(ends_with(body, chr(10)) AND len(string_split(body, '"')) % 2 = 1, false)
           AS complete
FROM manifest_csv_files LEFT JOIN ({_CSV_RECORDS}) USING (path) GROUP BY ALL
"""

CSV_FILE_COUNTS = f"""
SELECT path, count(good) AS row_count, count(*) FILTER (kind LIKE 'wrong%') AS bad_records,
       count(good[1]) AS with_path, count(good[2]) AS with_page_count, count(good[4]) AS with_text,
       count(*) FILTER (lower(good[3]) = 'true') AS relevant,
       count(*) FILTER (lower(good[3]) = 'false') AS rejected,
       count(good) - count(good[3]) AS undecided, count(DISTINCT good[1:1]) AS distinct_paths,
       count(*) FILTER (contains(good[4], 'Error')) AS error_rows
FROM manifest_csv_files
LEFT JOIN (SELECT *, if(kind = 'good', fields, NULL) AS good FROM ({_CSV_RECORDS})) USING (path)
GROUP BY path
"""
