"""Queries that ingest and validate the files uploaded by chairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.authors import author_count
from colophon.functions.cells import form_time
from colophon.jobs.ingest import UploadTable, scan_listed_tracks
from colophon.jobs.records import LOADED_TABLES, load_records
from colophon.operators.files import audit_uploads
from colophon.operators.papers import explode_authors
from colophon.scaling.joins import count_rows_by_source, union_by_name
from colophon.schemas import FORM_FIELDS
from colophon.sources.intake import FORMS, MANIFESTS, RIGHTS_EXPORTS, TOCS, UploadKind
from colophon.sources.tables import read_table, get_table_path
from colophon.storage.scratch import new_scratch_path


def toc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables of contents and return one row per paper and author.

    A paper without authors yields a single row with ``author_pos`` 0.
    """
    papers = _load_upload_table(spark, data_dir, TOCS).records.read()
    author_cols = (
        "first_name",
        "middle_name",
        "last_name",
        "affiliation",
        "country",
        "email_address",
    )
    papers_without_authors = papers.where(author_count() == 0).withColumn(
        "author_pos", F.lit(0)
    )
    paper_cols = ("conf_id", "paper_type", "paper_title", "event_tracking_number")
    author_rows = union_by_name(
        [explode_authors(papers, *author_cols), papers_without_authors]
    )
    return author_rows.select(
        "file_id", "paper_pos", "author_pos", *paper_cols, *author_cols
    )


def rights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the publisher's rights exports, and return the main columns of each record."""
    records = _load_upload_table(spark, data_dir, RIGHTS_EXPORTS).records.read()
    rights_cols = ("title", "author", "email", "rights_granted", "aux_material", "doi")
    return records.select("file_id", "record_no", "conf_id", *rights_cols)


def form_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registration form exports, and return each record with its submission timestamp."""
    records = _load_upload_table(spark, data_dir, FORMS).records.read()
    submitted_at = form_time("submitted").alias("submitted_at")
    return records.select("file_id", "record_no", "conf_id", *FORM_FIELDS, submitted_at)


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifests and return one row per track.

    A quarantined manifest yields a single row with ``track_pos`` 0 and the reason in ``problem``.
    """
    table = _load_upload_table(spark, data_dir, MANIFESTS)
    path = F.col("listed_path").alias("path")
    problem = F.col("reason").alias("problem")
    tracks = table.records.read().select("conf_id", "track_pos", "tag", path)
    quarantined = table.quarantine.read().select(
        "conf_id", F.lit(0).alias("track_pos"), problem
    )
    return union_by_name([tracks, quarantined])


def tagged_track_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the papers from the files listed in the manifests, in manifest and document order."""
    uploads = read_table(spark, data_dir, "source_files")
    papers = scan_listed_tracks(uploads, new_scratch_path(spark, "tracks"))
    id_cols = ("conf_id", "track_pos", "paper_pos", "tag", "file_id")
    return papers.select(
        *id_cols, "paper_type", "paper_title", author_count().alias("n_authors")
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is valid input for the jobs."""
    return audit_uploads(read_table(spark, data_dir, "source_files"))


def record_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into record tables, and return each table's row count per conference."""
    uploads_path = get_table_path(data_dir, "source_files")
    loaded_dir = load_records(spark, uploads_path, new_scratch_path(spark, "records"))
    tables = {
        f"n_{name}": read_table(spark, loaded_dir, name) for name in LOADED_TABLES
    }
    return count_rows_by_source(tables, ["conf_id"])


def _load_upload_table(
    spark: SparkSession, data_dir: str, kind: UploadKind
) -> UploadTable:
    table = UploadTable(spark, new_scratch_path(spark, "ingest"), kind)
    table.load(read_table(spark, data_dir, "source_files"))
    return table
