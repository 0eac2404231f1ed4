"""Consistency checks across papers, rights records and registrations."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import audits
from colophon.sources.tables import read_table, read_tables


def pending_rights_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rights forms that are unsigned or were signed late, with contact details."""
    tables = read_tables(spark, data_dir, "rights_records", "conferences")
    return audits.pending_rights_forms(*tables)


def doi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rights records whose DOI is missing, malformed, duplicated or misprinted."""
    return audits.find_doi_problems(read_table(spark, data_dir, "rights_records"))


def duplicate_title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles within each conference and report the join fan-out they cause."""
    tables = read_tables(spark, data_dir, "papers", "rights_records", "registrations")
    return audits.find_duplicate_titles(*tables)


def rights_author_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers whose author list differs between the rights record and the table of contents."""
    return audits.find_author_list_mismatches(
        *read_tables(spark, data_dir, "rights_records", "papers")
    )


def export_delimiter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author values that would be parsed incorrectly from the publisher's CSV."""
    return audits.find_delimiter_conflicts(read_table(spark, data_dir, "papers"))


def lead_contact_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers whose first listed author is not the contact author or not first in sequence."""
    return audits.find_lead_author_mismatches(read_table(spark, data_dir, "papers"))


def page_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers whose page range is unparseable or reversed, overlaps another or leaves a gap."""
    return audits.find_page_range_problems(
        *read_tables(spark, data_dir, "papers", "page_proofs")
    )


def repeat_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers that share a title and an author with a previously accepted paper."""
    return audits.repeat_publications(
        *read_tables(spark, data_dir, "papers", "conferences")
    )


def paper_type_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map paper type spellings in the registration form to those in the tables of contents."""
    return audits.build_type_crosswalk(
        *read_tables(spark, data_dir, "papers", "registrations")
    )


def registrant_author_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registration's attendee is an author of the matched paper."""
    tables = read_tables(spark, data_dir, "papers", "registrations")
    return audits.match_registrants_to_authors(*tables)
