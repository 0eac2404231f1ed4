"""Test invariants shared by all queries and the physical plans of selected queries."""

import re

import pytest

from colophon.cli import main
from colophon.operators.papers import build_export_rows, build_listings
from colophon.operators.registration import (
    STATUS_COLUMNS,
    count_statuses,
    build_status_tables,
)
from colophon.plans.directory import get_all_queries
from colophon.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    run_concurrently,
    write_tables,
)

QUERIES = get_all_queries()
QUERIES_WITH_GRAND_TOTAL = ("conference_scorecard", "approx_distinct_authors")


@pytest.fixture(scope="module")
def on_empty_tables(request, tmp_path_factory, spark):
    def run_query(name):
        result_df = QUERIES[name](spark, empty_dir)
        return get_physical_plan(result_df), collect_rows(result_df)

    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_concurrently(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_uses_only_equi_joins(on_empty_tables, name):
    plan, rows = on_empty_tables[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert len(rows) == (name in QUERIES_WITH_GRAND_TOTAL)


def test_build_export_rows_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        build_export_rows(read_table(spark, sample_dir, "papers"))
    )


def test_unused_nested_author_fields_are_pruned(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(QUERIES["top_affiliations"](spark, sample_dir))
    assert "authors:array<struct<author:array<struct<affiliation:string>>>>" in plan


def test_top_affiliations_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_affiliations"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_track_entry_counts_does_not_collect_attendee_names(spark, sample_dir):
    assert "collect_set" not in get_physical_plan(
        QUERIES["track_entry_counts"](spark, sample_dir)
    )


def test_count_statuses_scans_each_input_once(spark, data_dir):
    papers_df, forms_df = read_tables(spark, data_dir, "papers", "registrations")
    counts_df = count_statuses(build_listings(papers_df), forms_df)
    assert get_physical_plan(counts_df).count("FileScan") == 2
    group_columns = ("conf_id", "tag", *STATUS_COLUMNS)
    assert_same_rows(
        counts_df.groupBy(*group_columns).sum("n_entries"),
        build_status_tables(build_listings(papers_df), forms_df)
        .groupBy(*group_columns)
        .count(),
    )


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["query", "rights_title_doi", sample_dir, str(tmp_path)], spark) == 0
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.count() == read_table(spark, sample_dir, "rights_records").count()
