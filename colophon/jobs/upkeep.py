"""Checklist tables that are updated incrementally from cell edits and paper list changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.checks import overall_check
from colophon.operators.checklist import get_latest_review_rows, refresh
from colophon.operators.verdicts import apply_edits, validate_edits
from colophon.scaling.joins import null_safe_join
from colophon.scaling.work import run_concurrently, split_into_batches
from colophon.schemas import CHECKS, TABLE_SCHEMAS, string_columns_ddl
from colophon.sinks.quarantine import QUARANTINE_DIR
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable, AppendOnlyTable, append_and_refresh

_ROW_KEY = ["row_id"]


class EditedChecklist:
    """A checklist that holds the latest value of every cell.

    Valid edits are appended to a log, and each edited row is recomputed from its full edit history.
    Late-arriving edits therefore never overwrite newer values, and merges are idempotent, so a
    batch can be retried after a failure.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        edit_schema = TABLE_SCHEMAS["check_edits"]
        row_schema = (
            f"{TABLE_SCHEMAS['review_rows']}, n_edits BIGINT, overall_check STRING"
        )
        self.quarantine = UpsertTable(
            spark,
            f"{location}/{QUARANTINE_DIR}",
            f"{edit_schema}, reason STRING",
            ["edit_id"],
        )
        self._handed_in = AppendOnlyTable(
            spark, f"{location}/handed_in", TABLE_SCHEMAS["review_rows"], _ROW_KEY
        )
        self._edits = AppendOnlyTable(spark, f"{location}/edits", edit_schema, _ROW_KEY)
        self._rows = UpsertTable(spark, f"{location}/rows", row_schema, _ROW_KEY)

    def create(self, review_rows: DataFrame) -> None:
        """Initialize the checklist from the submitted rows. Does nothing if it already exists."""
        rows = self._handed_in.append(review_rows, once="checklist")
        self._rows.create(
            _with_overall_check(rows.withColumn("n_edits", F.lit(0).cast("bigint")))
        )

    def merge(self, edits: DataFrame, n_batches: int = 1) -> None:
        """Apply valid edits and quarantine invalid ones, committing after each batch."""
        for batch in split_into_batches(edits, "edit_id", n_batches):
            self._merge_batch(batch)

    def read(self) -> DataFrame:
        """Return the checklist rows with their ``n_edits`` and ``overall_check``."""
        return self._rows.read()

    def _merge_batch(self, edits: DataFrame) -> None:
        original_rows = self._handed_in.rows_of(edits)
        validated = validate_edits(edits, original_rows)
        is_valid = F.isnull("reason")

        def recompute_rows(history: DataFrame) -> DataFrame:
            return _with_overall_check(
                apply_edits(original_rows, history).where(F.col("n_edits") > 0)
            )

        run_concurrently(
            self.spark,
            lambda: append_and_refresh(
                validated.where(is_valid), self._edits, self._rows, recompute_rows
            ),
            lambda: self.quarantine.upsert(validated.where(~is_valid)),
        )


class RefreshedChecklist:
    """A checklist with one row per paper that has a rights record. Dropped rows are archived."""

    def __init__(self, spark: SparkSession, location: str):
        row_schema = f"paper_key BIGINT, row_id BIGINT, {string_columns_ddl('doi', *CHECKS, 'overall_check')}"
        self.archive = UpsertTable(
            spark, f"{location}/archive", row_schema, ["paper_key", "row_id"]
        )
        self._rows = UpsertTable(spark, f"{location}/rows", row_schema, ["paper_key"])

    def create(self, review_rows: DataFrame) -> None:
        """Initialize from each paper's latest review row. Does nothing if the checklist exists."""
        rows = get_latest_review_rows(review_rows).withColumn(
            "doi", F.lit(None).cast("string")
        )
        self._rows.create(_with_overall_check(rows))

    def refresh(self, papers: DataFrame, rights: DataFrame) -> DataFrame:
        """Sync the checklist with the current records and return each row with its ``action``.

        Dropped rows are archived before they are deleted, so an interrupted run cannot lose them.
        """
        existing_rows = self._rows.read()
        refreshed = materialize(refresh(existing_rows, papers, rights))
        is_dropped = F.col("action") == "dropped"
        changed_rows = null_safe_join(
            refreshed.where(~is_dropped),
            existing_rows,
            ["paper_key", "doi"],
            "left_anti",
        )
        self.archive.upsert(refreshed.where(is_dropped))
        self._rows.upsert(changed_rows, clear=refreshed.where(is_dropped))
        return refreshed

    def read(self) -> DataFrame:
        """Return the current checklist."""
        return self._rows.read()


def _with_overall_check(rows: DataFrame) -> DataFrame:
    return rows.withColumn("overall_check", overall_check(CHECKS))
