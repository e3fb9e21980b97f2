"""Check that every query expressible in SQL returns the same rows as its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from prosemill.queries import (
    cleaning,
    cleaning_sql,
    conversion,
    conversion_sql,
    files,
    files_sql,
    language,
    language_sql,
    manifests,
    manifests_sql,
    prose_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    files.collate_pdfs: files_sql.COLLATED_PDFS,
    files.collate_pdfs_capped: files_sql.TRIAL_COLLATION,
    files.validate_pdfs: files_sql.PDF_VALIDITY,
    files.split_into_subsets: files_sql.SUBSET_COPIES,
    files.extract_pdf_pages: files_sql.PDF_PAGES,
    files.extract_pdf_text: files_sql.PDF_TEXT,
    files.unique_file_names: files_sql.UNIQUE_FILE_NAMES,
    files.trace_renamed_files: files_sql.RENAME_ROOTS,
    files.split_file_names: files_sql.FILE_NAME_PARTS,
    files.assign_subsets_in_order: files_sql.TRIAL_SUBSETS,
    files.subset_summary: files_sql.SUBSET_SUMMARY,
    files.collate_summary: files_sql.COLLATION_BY_SITE,
    files.folder_tree_totals: files_sql.FOLDER_TOTALS,
    files.page_gate_tradeoff: files_sql.PAGE_COUNT_BUCKETS,
    language.build_filter_manifest: language_sql.FILTER_MANIFEST,
    language.resume_verdict_requests: language_sql.UNRESOLVED_FILES,
    language.parse_verdicts: language_sql.VERDICTS,
    language.parse_tagged_verdicts: language_sql.UNWRAPPED_VERDICTS,
    language.classify_language_offline: language_sql.STOP_WORD_VERDICTS,
    language.offline_verdict_agreement: language_sql.STOP_WORD_AGREEMENT,
    streams.stream_filter_manifest: language_sql.FILTER_MANIFEST,
    conversion.resolve_ocr_jobs: conversion_sql.RESOLVED_JOBS,
    conversion.build_text_manifest: conversion_sql.TEXT_MANIFEST,
    conversion.resume_text_manifest: conversion_sql.RESUMED_TEXT_MANIFEST,
    conversion.folder_to_training_text: conversion_sql.TRAINING_TEXT,
    conversion.scrape_to_training_text_offline: conversion_sql.OFFLINE_TRAINING_TEXT,
    conversion.stage_counts: conversion_sql.STAGE_COUNTS,
    conversion.ocr_job_timings: conversion_sql.JOB_TIMINGS,
    conversion.ocr_daily_usage: conversion_sql.DAILY_USAGE,
    conversion.ocr_peak_concurrency: conversion_sql.PEAK_CONCURRENCY,
    conversion.fit_ocr_wait: conversion_sql.WAIT_TIME_REGRESSION,
    cleaning.clean_markdown: cleaning_sql.CLEAN_MARKDOWN,
    cleaning.clean_mmd: cleaning_sql.CLEAN_MMD,
    cleaning.save_markdown_files: cleaning_sql.SAVED_MARKDOWN,
    cleaning.clean_markdown_files: cleaning_sql.MARKDOWN_TEXT_FILES,
    cleaning.clean_mmd_files: cleaning_sql.MMD_TEXT_FILES,
    cleaning.remove_braces_in_place: cleaning_sql.TEXTS_WITHOUT_INNER_BRACES,
    cleaning.remove_nested_braces: cleaning_sql.TEXTS_WITHOUT_BRACES,
    cleaning.markdown_rule_impact: cleaning_sql.MARKDOWN_RULE_IMPACT,
    cleaning.mmd_rule_impact: cleaning_sql.MMD_RULE_IMPACT,
    cleaning.overcleaned_documents: cleaning_sql.OVERCLEANED_DOCUMENTS,
    cleaning.leftover_markup: cleaning_sql.LEFTOVER_MARKUP,
    cleaning.compare_cleaners: cleaning_sql.CLEANER_COMPARISON,
    manifests.merge_filter_manifests: manifests_sql.CURRENT_FILTER_MANIFEST,
    manifests.reclean_text_manifest: manifests_sql.RECLEANED_TEXT_MANIFEST,
    manifests.export_training_text: manifests_sql.TRAINING_EXPORT,
    manifests.triage_text_errors: manifests_sql.TRIAGED_ERRORS,
    manifests.rebase_distinct_paths: manifests_sql.REBASED_PATHS,
    manifests.relevance_counts: manifests_sql.VERDICT_COUNTS,
    manifests.count_distinct_paths: manifests_sql.DISTINCT_PATH_COUNT,
    manifests.column_profile: manifests_sql.COLUMN_PROFILE,
    manifests.lookup_by_path: manifests_sql.TEXT_BY_PATH,
    manifests.subset_yield: manifests_sql.SUBSET_YIELD,
    manifests.verdict_changes: manifests_sql.VERDICT_CHANGES,
    manifests.preview_rows: manifests_sql.PREVIEW,
    manifests.clean_file_paths: manifests_sql.CLEAN_PATHS,
    manifests.reconcile_manifests: manifests_sql.RECONCILED_MANIFESTS,
    manifests.load_manifest_csv: manifests_sql.LOADED_RECORDS,
    manifests.check_manifest_csv_files: manifests_sql.CSV_FILE_CHECKS,
    files.dedupe_before_ocr: files_sql.DEDUPLICATED_CONTENT,
    cleaning.drop_english_passages: prose_sql.MARKDOWN_WITHOUT_ENGLISH,
    cleaning.keep_continuous_text: prose_sql.CONTINUOUS_TEXT,
    cleaning.remove_page_furniture: prose_sql.TEXT_WITHOUT_HEADERS_FOOTERS,
    manifests.inspect_manifest_csv: manifests_sql.CSV_FILE_COUNTS,
    manifests.build_indonesian_corpus: prose_sql.FINAL_CORPUS,
    streams.stream_clean_markdown: streams_sql.CLEANED_DOWNLOADS,
    streams.stream_converted_text: streams_sql.CONVERTED_TEXT,
    streams.stream_ocr_job_status: streams_sql.JOB_STATUS,
    streams.stream_hourly_verdicts: streams_sql.HOURLY_VERDICTS,
}

FIXED_SHAPE_QUERIES = [
    cleaning.leftover_markup,
    cleaning.markdown_rule_impact,
    conversion.fit_ocr_wait,
    conversion.stage_counts,
    files.page_gate_tradeoff,
    language.offline_verdict_agreement,
    manifests.column_profile,
    manifests.count_distinct_paths,
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run each selected case in Spark and DuckDB. Cases run concurrently because small jobs leave cores idle."""

    def run_case(query, data_dir):
        return query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)

    selected_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["folder"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, folder): pool.submit(
                run_case, query, request.getfixturevalue(folder)
            )
            for query, folder in cases
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_query_matches_sql(results, query, folder):
    actual, expected = results[query, folder].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


@pytest.mark.parametrize("query", FIXED_SHAPE_QUERIES, ids=lambda query: query.__name__)
def test_fixed_shape_report_matches_sql_on_empty_input(spark, empty_dir, query):
    assert_same_table(
        query(spark, empty_dir).toArrow(), run_sql(REFERENCE_SQL[query], empty_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        conversion.folder_to_training_text,
        conversion.scrape_to_training_text_offline,
        files.copy_trial_sample,
        language.route_uncertain_verdicts,
        manifests.build_indonesian_corpus,
        manifests.inspect_manifest_csv,
        manifests.load_manifest_csv,
        manifests.preview_rows,
        manifests.relevance_counts,
        streams.stream_hourly_verdicts,
    ],
    ids=lambda query: query.__name__,
)
def test_job_returns_no_rows_on_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
