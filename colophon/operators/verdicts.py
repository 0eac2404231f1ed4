"""Validate completed checklists, apply edits and compute verdicts.

An edit is valid if it references a known row and a known check. Edits are applied in order of
``edited_at``, then ``edit_id``, and overwrite the cell even when the new value is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import coauthor_values, joined, lead_author_value
from colophon.functions.checks import (
    any_cell,
    count_cells,
    is_blank,
    is_failed,
    is_invalid,
    is_ok,
    overall_check,
    verdict,
)
from colophon.functions.labels import all_matching_labels, first_matching_label, named
from colophon.functions.status import fill_not_available, status_flag
from colophon.scaling.joins import null_safe_join
from colophon.scaling.ordering import with_previous_values
from colophon.schemas import CHECKS

EDIT_ORDER = ("edited_at", "edit_id")
CELL_PREDICATES = {
    "n_ok": is_ok,
    "n_failed": is_failed,
    "n_blank": is_blank,
    "n_invalid": is_invalid,
}


def with_verdicts(rows: DataFrame, checks: Sequence[str] = CHECKS) -> DataFrame:
    """Add a cell count per ``CELL_PREDICATES`` entry, ``overall_check`` and ``overall_flag``."""
    check_cols = [named(check) for check in checks]
    counts = {
        name: count_cells(check_cols, predicate)
        for name, predicate in CELL_PREDICATES.items()
    }
    evaluated_rows = rows.withColumns(
        {**counts, "overall_check": overall_check(check_cols)}
    )
    return evaluated_rows.withColumn(
        "overall_flag", status_flag(F.col("overall_check"))
    )


def invalid_cells(rows: DataFrame, checks: Sequence[str] = CHECKS) -> DataFrame:
    """Unpivot the check columns and return the cells that are not blank, ``OK`` or ``FALSE``."""
    id_cols = [named(column) for column in rows.columns if column not in checks]
    check_cols = [named(check).cast("string").alias(check) for check in checks]
    return rows.unpivot(id_cols, check_cols, "check_name", "check_value").where(
        is_invalid("check_value")
    )


def validate_edits(edits: DataFrame, rows: DataFrame) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason``, which is null for valid edits."""
    known_rows = rows.select("row_id", F.lit(True).alias("known"))
    reason = first_matching_label(
        {
            "unknown_row": F.isnull("known"),
            "unknown_check": ~F.col("check_name").isin(*CHECKS),
        }
    )
    flagged_edits = null_safe_join(edits.distinct(), known_rows, ["row_id"], "left")
    return flagged_edits.withColumn("reason", reason).drop("known")


def apply_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Update each cell to its latest value and count the row's distinct valid edits as ``n_edits``.

    Edits are pre-aggregated by ``row_id``, so heavily edited rows do not skew the join.
    """
    return _merge_edits(rows, edits, applied=F.lit(True), counted=F.lit(True))


def get_failing_checks(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Return, per paper in the checklist, a ``failing`` array of the checks any of its rows fail."""
    failure_flags = {check: F.bool_or(is_failed(check)) for check in CHECKS}
    current_rows = apply_edits(rows.where(F.isnotnull("paper_key")), edits)
    return current_rows.groupBy("paper_key").agg(
        all_matching_labels(failure_flags).alias("failing")
    )


def build_failure_notices(
    papers: DataFrame, rows: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the failed checks and author emails for each paper that still fails after edits."""
    failures = get_failing_checks(rows, edits).where(F.size("failing") > 0)
    return papers.join(failures, "paper_key").select(
        "paper_key",
        "conf_id",
        F.col("paper_title").alias("p_title"),
        joined(F.col("failing")).alias("failed_checks"),
        lead_author_value("email_address").alias("lead_email"),
        joined(coauthor_values("email_address")).alias("other_emails"),
    )


def compute_failure_rates(
    papers: DataFrame, rows: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute initial passes, failures and failure rate, and later fixes, by paper type and check."""
    edited_rows = apply_edits(rows.withColumn("first", F.struct(*CHECKS)), edits)
    rows_with_type = null_safe_join(
        edited_rows, papers.select("paper_key", "paper_type"), ["paper_key"], "left"
    )
    check_structs = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.col(f"first.{check}").alias("handed_in"),
            F.col(check).alias("latest"),
        )
        for check in CHECKS
    ]
    return (
        rows_with_type.select(
            fill_not_available("paper_type").alias("type"),
            F.inline(F.array(*check_structs)),
        )
        .groupBy("type", "check_name")
        .agg(
            F.count_if(is_ok("handed_in")).alias("n_ok"),
            F.count_if(is_failed("handed_in")).alias("n_failed"),
            F.count_if(is_failed("handed_in") & is_ok("latest")).alias("n_fixed"),
        )
        .withColumn(
            "failure_rate", F.try_divide("n_failed", F.col("n_ok") + F.col("n_failed"))
        )
    )


def verdicts_at_deadline(
    rows: DataFrame, edits: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Return each row's verdict as of its conference deadline, with the number of later edits."""
    deadlines = conferences.select("conf_id", "deadline").dropna()
    rows_with_deadline = null_safe_join(rows, deadlines, ["conf_id"])
    edits_with_deadline = null_safe_join(
        edits, rows_with_deadline.select("row_id", "deadline"), ["row_id"]
    )
    is_on_time = F.col("edited_at") <= F.col("deadline")
    return _merge_edits(
        rows_with_deadline, edits_with_deadline, applied=is_on_time, counted=~is_on_time
    ).select(
        "row_id",
        "conf_id",
        count_cells(CHECKS, is_failed).alias("n_failed"),
        count_cells(CHECKS, lambda cell: ~is_ok(cell) & ~is_failed(cell)).alias(
            "n_open"
        ),
        overall_check(CHECKS).alias("overall_check"),
        F.col("n_edits").alias("n_later_edits"),
    )


def verdict_flips(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edited row's initial and latest verdict, change count and last change time."""
    initial_failures = F.struct(*(is_failed(check).alias(check) for check in CHECKS))
    is_failing_edit = is_failed("check_value")
    initial_states = rows.select("row_id", initial_failures.alias("first"))
    edit_events = null_safe_join(
        _filter_known_checks(edits).distinct(), initial_states, ["row_id"]
    ).select(
        "row_id",
        *EDIT_ORDER,
        "first",
        *(
            F.when(F.col("check_name") == check, is_failing_edit).alias(check)
            for check in CHECKS
        ),
    )
    failed_initially = any_cell(CHECKS, lambda c: F.col(f"first.{c}"))
    failed_before = any_cell(
        CHECKS, lambda c: F.coalesce(f"previous_{c}", f"first.{c}")
    )
    failed_after = any_cell(
        CHECKS, lambda c: F.coalesce(c, f"previous_{c}", f"first.{c}")
    )
    return (
        with_previous_values(edit_events, ["row_id"], EDIT_ORDER, CHECKS)
        .withColumns(
            {
                "fails": failed_after,
                "flipped_at": F.when(failed_before != failed_after, F.col("edited_at")),
            }
        )
        .groupBy("row_id")
        .agg(
            verdict(F.max(failed_initially)).alias("first_verdict"),
            verdict(F.max_by("fails", F.struct(*EDIT_ORDER))).alias("overall_check"),
            F.count("flipped_at").alias("n_flips"),
            F.max("flipped_at").alias("last_flip_at"),
        )
    )


def _merge_edits(
    rows: DataFrame, edits: DataFrame, applied: Column, counted: Column
) -> DataFrame:
    """Apply the edits matching ``applied`` and count those matching ``counted`` as ``n_edits``."""
    applied_edit = F.when(applied, F.struct(*EDIT_ORDER, "check_value"))
    latest_cols = [
        F.max(F.when(F.col("check_name") == check, applied_edit)).alias(check)
        for check in CHECKS
    ]
    edit_count = F.count_distinct(F.when(counted, F.col("edit_id"))).alias("edit_count")
    latest_edits = (
        _filter_known_checks(edits)
        .groupBy("row_id")
        .agg(F.struct(*latest_cols).alias("last"), edit_count)
    )
    updated_cols = {
        check: F.nvl2(f"last.{check}", f"last.{check}.check_value", check)
        for check in CHECKS
    }
    return (
        rows.join(latest_edits, "row_id", "left")
        .withColumns({**updated_cols, "n_edits": F.zeroifnull("edit_count")})
        .drop("last", "edit_count")
    )


def _filter_known_checks(edits: DataFrame) -> DataFrame:
    return edits.where(F.col("check_name").isin(*CHECKS))
