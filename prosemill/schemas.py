"""DDL schemas for the corpus tables and the CSV files exchanged between stages."""

FILE_LISTING_SCHEMA = "path string, modified_at timestamp, length bigint"
FILES_SCHEMA = f"{FILE_LISTING_SCHEMA}, content binary"

FILTER_MANIFEST_CSV_SCHEMA = (
    "pdf_path string, page_count int, is_relevant boolean, ocr_text string"
)
TEXT_MANIFEST_CSV_SCHEMA = "pdf_path string, page_count int, md_extraction_result string, extracted_meaningful_text string"
TRAINING_CSV_SCHEMA = "pdf_path string, extracted_meaningful_text string"

# Provenance columns for stored manifest rows.
_PROVENANCE_SCHEMA = "row_id bigint, subset_id bigint, written_at timestamp"

TABLE_SCHEMAS = {
    "scraped_files": (
        "path string, site string, modified_at timestamp, length bigint, content binary"
    ),
    "collated_files": FILES_SCHEMA,
    "model_replies": (
        "reply_id bigint, pdf_path string, replied_at timestamp, http_status int, reply string"
    ),
    "filter_manifest": f"{_PROVENANCE_SCHEMA}, {FILTER_MANIFEST_CSV_SCHEMA}",
    "manifest_csv_files": "path string, modified_at timestamp, body string",
    "ocr_submissions": (
        "submission_id bigint, pdf_path string, submitted_at timestamp, options_json string,"
        " reply string"
    ),
    "ocr_polls": (
        "poll_id bigint, pdf_id string, polled_at timestamp, logged_at timestamp, reply string"
    ),
    "markdown_files": "pdf_id string, fetched_at timestamp, http_status int, body string",
    "mmd_files": "pdf_id string, fetched_at timestamp, body string",
    "text_manifest": f"{_PROVENANCE_SCHEMA}, {TEXT_MANIFEST_CSV_SCHEMA}",
}


def column_names(schema: str) -> list[str]:
    """Return the column names from one of this module's DDL schema strings."""
    return [field.split()[0] for field in schema.split(",")]
