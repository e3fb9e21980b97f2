"""DuckDB SQL equivalents of the queries in :mod:`prosemill.queries.files`."""

from prosemill.queries.common_sql import (
    IS_PDF_ANY_CASE,
    IS_PDF_LOWER_CASE,
    WHITESPACE_PATTERN,
    basename_sql,
)


def decoded_documents_sql(table: str) -> str:
    """Build SQL that adds a ``pages`` list; unreadable files and damaged pages are null."""
    return rf"""
    SELECT * EXCLUDE (source), CASE
        WHEN starts_with(source, '%PDF-')
         AND ends_with(rtrim(source, chr(13) || chr(10)), '%%EOF')
         AND NOT contains(string_split(source, 'trailer')[-1], '/Encrypt')
        THEN list_transform(
            regexp_extract_all(source, '(?s)<< /Length \d+ [^\n]*>>\nstream\n.*?\nendstream'),
            lambda page: CASE WHEN NOT regexp_matches(page, '^[^\n]*/Filter') THEN regexp_replace(
                coalesce(list_aggregate(
                    regexp_extract_all(page, '(?m)^\((.*)\) Tj( T\*)?$', 1), 'string_agg', chr(10)
                ), ''),
                '\\([()\\])', '\1', 'g') END)
        END AS pages
    FROM (
        SELECT *,
            ('"' || regexp_replace(hex(content), '(..)', '\\u00\1', 'g') || '"') ->> '$' AS source
        FROM {table})
    """


def _extension_sql(name: str) -> str:
    return rf"regexp_extract({name}, '(?s)[^.].*?(\.[^.]*)$', 1)"


def _stem_sql(name: str) -> str:
    return f"left({name}, length({name}) - length({_extension_sql(name)}))"


def unique_names_sql(source_sql: str, existing: str = "collated_files") -> str:
    """Build SQL that assigns a unique destination name to each ``path`` in ``source_sql``."""
    return f"""
    WITH existing AS (SELECT {basename_sql("path")} AS name FROM {existing}),
    files AS (SELECT path, {basename_sql("path")} AS name FROM ({source_sql})),
    taken AS (SELECT name FROM existing UNION SELECT name FROM files),
    queued AS (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY path)
                  - (name NOT IN (FROM existing))::INT AS turn
        FROM files),
    numbered AS (
        SELECT name, k, {_stem_sql("name")} || '_' || k || {_extension_sql("name")} AS dest_name
        FROM (
            SELECT name, unnest(generate_series(1, max(turn) + (
                SELECT count(*) FROM taken WHERE starts_with(taken.name, {_stem_sql("queued.name")})
            ))) AS k
            FROM queued WHERE turn > 0 GROUP BY name)),
    free_names AS (
        SELECT name, dest_name, row_number() OVER (PARTITION BY name ORDER BY k) AS turn
        FROM numbered WHERE dest_name NOT IN (FROM taken))
    SELECT path AS source_path, name AS file_name, coalesce(dest_name, name) AS dest_name
    FROM queued LEFT JOIN free_names USING (name, turn)
    """


def text_layers_sql(table: str) -> str:
    """Build SQL that returns each file's page count, text layer and any extraction error."""
    return f"""
    SELECT path, page_count, coalesce(
        'Error processing ' || regexp_replace(path, '^file:', '') || ': ' || error,
        list_aggregate(list_transform(pages, lambda page: page || chr(10)), 'string_agg', ''),
        '') AS ocr_text, error
    FROM (
        SELECT *, coalesce(len(pages), 0)::INT AS page_count, CASE
            WHEN pages IS NULL THEN 'unreadable file'
            WHEN list_count(pages) < len(pages) THEN 'damaged page' END AS error
        FROM ({decoded_documents_sql(table)}))
    """


PDF_PAGES = f"""
SELECT path, page_number::INT AS page_number, page_text IS NULL AS damaged, page_text
FROM (
    SELECT path, generate_subscripts(pages, 1) AS page_number, unnest(pages) AS page_text
    FROM ({decoded_documents_sql("scraped_files")}))
"""

PDF_TEXT = text_layers_sql("collated_files")

PDF_VALIDITY = f"""
SELECT path, status, status = 'valid' AS is_valid
FROM (
    SELECT path, CASE
        WHEN pages IS NULL THEN 'unreadable'
        WHEN len(pages) = 0 THEN 'no_pages'
        WHEN telling[1] IS NOT NULL THEN 'valid'
        WHEN len(telling) > 0 THEN 'damaged'
        ELSE 'no_text' END AS status
    FROM (
        SELECT *, list_filter(
            pages, lambda page: page IS NULL OR NOT regexp_full_match(page, '{WHITESPACE_PATTERN}*')) AS telling
        FROM ({decoded_documents_sql("scraped_files")}) WHERE {IS_PDF_ANY_CASE}))
"""

VALID_PATHS = f"SELECT path FROM ({PDF_VALIDITY}) WHERE is_valid"

UNIQUE_FILE_NAMES = unique_names_sql(
    f"SELECT path FROM scraped_files WHERE {IS_PDF_ANY_CASE}"
)

COLLATED_PDFS = f"""
SELECT source_path, dest_name, modified_at, sha256(content) AS content_sha256
FROM ({unique_names_sql(VALID_PATHS)}) JOIN scraped_files ON path = source_path
WHERE strlen(dest_name) < 256
"""

TRIAL_COLLATION = f"""
WITH trial AS (FROM ({PDF_VALIDITY}) ORDER BY path LIMIT 100)
SELECT path AS source_path, dest_name IS NOT NULL AS copied, dest_name
FROM trial LEFT JOIN ({unique_names_sql("SELECT path FROM trial WHERE is_valid")})
ON path = source_path AND strlen(dest_name) < 256
"""

DEDUPLICATED_CONTENT = f"""
SELECT sha256(content) AS content_sha256, min(path) AS pdf_path, count(*) AS files,
       coalesce(any_value(len(pages)), 0)::INT AS page_count,
       page_count * (files - 1) AS pages_saved
FROM ({decoded_documents_sql("collated_files")}) WHERE {IS_PDF_ANY_CASE} AND content IS NOT NULL GROUP BY content
"""

SUBSET_COPIES = f"""
SELECT *, position // 10000 + 1 AS subset_id, 'subset_' || (position // 10000 + 1) AS subset_name
FROM (
    SELECT path, {basename_sql("path")} AS file_name, sha256(content) AS content_sha256,
           row_number() OVER (ORDER BY path) - 1 AS position
    FROM collated_files WHERE {IS_PDF_ANY_CASE})
"""

SUBSET_SUMMARY = f"""
SELECT subset_id, subset_name, count(*) AS files, sum(length)::BIGINT AS bytes,
       min(path) AS first_path, max(path) AS last_path
FROM ({SUBSET_COPIES}) JOIN collated_files USING (path) GROUP BY ALL
"""

TRIAL_SUBSETS = f"""
SELECT *, position // 100 + 1 AS subset_id,
       count(*) OVER (PARTITION BY position // 100) AS subset_files
FROM (
    SELECT path, row_number() OVER (ORDER BY path) - 1 AS position
    FROM scraped_files WHERE {IS_PDF_ANY_CASE})
"""

FILE_NAME_PARTS = f"""
SELECT path, file_name, {_stem_sql("file_name")} AS stem, {_extension_sql("file_name")} AS extension,
       {IS_PDF_ANY_CASE} AS pdf_any_case, {IS_PDF_LOWER_CASE} AS pdf_lower_case
FROM (SELECT path, {basename_sql("path")} AS file_name FROM scraped_files)
"""

RENAME_ROOTS = f"""
WITH RECURSIVE parents AS (
    SELECT path, left(path, length(path) - length(name))
        || regexp_replace({_stem_sql("name")}, '_[1-9][0-9]*$', '') || {_extension_sql("name")} AS parent
    FROM (SELECT path, {basename_sql("path")} AS name FROM collated_files)),
chains AS (
    SELECT path, path AS root_path, 0 AS hops FROM collated_files
    UNION ALL
    SELECT chains.path, parent, hops + 1 FROM chains JOIN parents ON parents.path = root_path
    WHERE parent <> root_path AND parent IN (SELECT path FROM collated_files))
SELECT chains.path, root_path, hops, own.content = root.content AS same_bytes
FROM chains
JOIN collated_files own ON own.path = chains.path
JOIN collated_files root ON root.path = root_path
QUALIFY hops = max(hops) OVER (PARTITION BY chains.path)
"""

COLLATION_BY_SITE = f"""
SELECT site, count(*) AS files, count(status) AS found, count(*) FILTER (is_valid) AS copied,
       coalesce(sum(length) FILTER (is_valid), 0)::BIGINT AS copied_bytes
FROM scraped_files LEFT JOIN ({PDF_VALIDITY}) USING (path) GROUP BY site
"""

FOLDER_TOTALS = f"""
SELECT array_to_string(parts[:depth + 1], '/') AS folder, depth::INT AS depth,
       count(*) FILTER (depth = len(parts) - 2) AS direct_files, count(*) AS total_files,
       count(*) FILTER ({IS_PDF_ANY_CASE}) AS pdf_files,
       coalesce(sum(length) FILTER ({IS_PDF_ANY_CASE}), 0)::BIGINT AS pdf_bytes
FROM (
    SELECT *, unnest(range(len(parts) - 1)) AS depth
    FROM (
        SELECT path, length, string_split(regexp_replace(path, '^file:', ''), '/') AS parts
        FROM scraped_files))
WHERE folder <> '' GROUP BY ALL
"""

PAGE_COUNT_BUCKETS = f"""
SELECT band, kept, count(path) AS files, coalesce(sum(page_count), 0)::BIGINT AS pages,
       coalesce(sum(length(ocr_text)) FILTER (error IS NULL), 0)::BIGINT AS text_chars
FROM (VALUES ('0', false, 0, 0), ('1-2', false, 1, 2), ('3-5', true, 3, 5), ('6-499', true, 6, 499),
             ('500+', false, 500, 2147483647)) AS bands(band, kept, low, high)
LEFT JOIN (FROM ({PDF_TEXT}) WHERE {IS_PDF_LOWER_CASE}) ON page_count BETWEEN low AND high
GROUP BY ALL
"""
