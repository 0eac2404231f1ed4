"""Explicit schemas for the input tables. The library never uses schema inference."""


def string_columns_ddl(*names: str) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} STRING" for name in names)


AUTHOR_FIELDS = (
    "prefix",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "affiliation",
    "country",
    "email_address",
    "sequence_no",
    "contact_author",
    "profile_id",
)

# Compliance checks for a paper's final version, in sheet column order.
CHECKS = (
    "doi_check",
    "template_check",
    "ccs_keyword_check",
    "email_affiliation_check",
    "ref_check",
    "author_header_check",
    "track_title_check",
)

# Column name -> header of that column in the publisher's rights export.
RIGHTS_HEADERS = {
    "contact_no": "Contact No.",
    "title": "Title",
    "author": "Author",
    "email": "Email",
    "rights_granted": "Rights Granted",
    "third_party": "Third Party",
    "aux_material": "Aux. Material",
    "video_recording": "Video Recording",
    "artistic_images": "Artistic Images",
    "govt_employees": "Govt. Employees",
    "open_access": "Open Access",
    "doi": "DOI",
    "authorizer": "Authorizer",
    "rights_statement": "Statement",
    "cc_license": "CC License",
    "other_copyright": "Other Copyright",
}

# Registration form fields, in column order.
FORM_FIELDS = ("submitted", "username", "p_id", "p_title", "p_type", "author_r")

PAPER_HEADING_SCHEMA = string_columns_ddl(
    "paper_type", "paper_title", "event_tracking_number"
)
PAPER_PAGES_SCHEMA = string_columns_ddl(
    "published_article_number", "start_page", "end_page"
)
PAPER_AUTHORS_SCHEMA = (
    f"authors ARRAY<STRUCT<author ARRAY<STRUCT<{string_columns_ddl(*AUTHOR_FIELDS)}>>>>"
)

PAPER_SCHEMA = f"{PAPER_HEADING_SCHEMA}, {PAPER_PAGES_SCHEMA}, {PAPER_AUTHORS_SCHEMA}"
RIGHTS_RECORD_SCHEMA = string_columns_ddl(*RIGHTS_HEADERS)
FORM_RECORD_SCHEMA = string_columns_ddl(*FORM_FIELDS)
MANIFEST_RECORD_SCHEMA = string_columns_ddl("tag", "listed_path")

TABLE_SCHEMAS = {
    "source_files": "file_id BIGINT, conf_id BIGINT, path STRING, preamble STRING, content STRING",
    "conferences": (
        "conf_id BIGINT, series STRING, acronym STRING, edition_year INT, deadline TIMESTAMP"
    ),
    "tracks": "track_id BIGINT, conf_id BIGINT, tag STRING, preamble STRING",
    "papers": f"paper_key BIGINT, conf_id BIGINT, track_id BIGINT, tag STRING, {PAPER_SCHEMA}",
    "toc_downloads": (
        "entry_id BIGINT, conf_id BIGINT, track_id BIGINT, downloaded_at TIMESTAMP, "
        f"{PAPER_HEADING_SCHEMA}, {PAPER_AUTHORS_SCHEMA}"
    ),
    "rights_records": f"rights_id BIGINT, conf_id BIGINT, {RIGHTS_RECORD_SCHEMA}",
    "registrations": f"reg_id BIGINT, conf_id BIGINT, {FORM_RECORD_SCHEMA}",
    "review_rows": f"row_id BIGINT, conf_id BIGINT, paper_key BIGINT, {string_columns_ddl(*CHECKS)}",
    "check_edits": (
        "edit_id BIGINT, conf_id BIGINT, row_id BIGINT, check_name STRING, check_value STRING, "
        "reviewer STRING, edited_at TIMESTAMP"
    ),
    "match_labels": "reg_id BIGINT, paper_key BIGINT, is_match BOOLEAN",
    "page_proofs": "proof_id BIGINT, paper_key BIGINT, start_page STRING, end_page STRING",
}
