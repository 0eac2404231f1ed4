"""Streaming tables produce correct results despite out-of-order rows and mid-batch failures."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from colophon.sources.tables import read_tables, stream_table
from colophon.streaming.dois import DoiAssignments
from colophon.streaming.edits import LiveEditSessions, LiveVerdicts
from colophon.streaming.forms import (
    DeduplicatedForms,
    DailyRegistrations,
    OrphanAlerts,
    TrackCoverage,
)
from colophon.streaming.uploads import LiveTocs
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    author,
    make_df,
    load,
    paper,
    make_registration,
    collect_rows,
    run_query_sql,
    stopped_before_commit,
    build_toc_xml,
    make_upload,
)


def write_input_batch(input_dir, table_name, records):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_stream_with_failures(job, input_dir, batches_by_source, last_table):
    """Run ``job`` over two input batches, failing the second twice before it succeeds.

    The first failure is injected before ``last_table`` commits. The second is injected after all
    table commits but before Spark records the batch as complete in its checkpoint.
    """

    def run_stream():
        return job.catch_up(
            *(
                stream_table(job.spark, str(input_dir), name)
                for name in batches_by_source
            )
        )

    def commit_and_fail(batch, label):
        type(job)._commit(job, batch, label)
        raise InterruptedError("stopped on purpose")

    for name, (first_batch, _) in batches_by_source.items():
        write_input_batch(input_dir, name, first_batch)
    run_stream()
    for name, (_, second_batch) in batches_by_source.items():
        write_input_batch(input_dir, name, second_batch)
    with stopped_before_commit(last_table):
        run_stream()
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(job, "_commit", commit_and_fail)
        run_stream()
    return run_stream()


def shuffle_and_split(data_dir, *table_names):
    tables = {name: load(data_dir, name) for name in table_names}
    shuffled = {
        name: Random(0).sample(records, len(records))
        for name, records in tables.items()
    }
    return {name: (records[::2], records[1::2]) for name, records in shuffled.items()}


@pytest.mark.parametrize(
    ("query", "kind", "at_rest", "sources", "last_table"),
    [
        (
            "stream_registration_status",
            TrackCoverage,
            ["papers"],
            ["registrations"],
            "counts",
        ),
        ("stream_orphan_alerts", OrphanAlerts, ["papers"], ["registrations"], "alerts"),
        (
            "stream_checklist_verdicts",
            LiveVerdicts,
            ["review_rows"],
            ["check_edits"],
            "verdicts",
        ),
        ("stream_review_sessions", LiveEditSessions, [], ["check_edits"], "sittings"),
        (
            "stream_doi_assignment",
            DoiAssignments,
            [],
            ["papers", "rights_records"],
            "pairs",
        ),
    ],
)
def test_stream_matches_reference_sql(
    spark, awkward_dir, tmp_path, query, kind, at_rest, sources, last_table
):
    job = kind(spark, f"{tmp_path}/live", *read_tables(spark, awkward_dir, *at_rest))
    result = run_stream_with_failures(
        job, tmp_path, shuffle_and_split(awkward_dir, *sources), last_table
    )
    assert_same_rows(result, run_query_sql(awkward_dir, query))


def test_track_coverage_prunes_unused_paper_columns(spark, tmp_path):
    write_input_batch(tmp_path, "papers", [paper(1, "A"), paper(2, "B")])
    [papers] = read_tables(spark, str(tmp_path), "papers")
    unused_columns = set(papers.columns) - {"conf_id", "paper_title", "tag"}
    error_exprs = {
        name: F.raise_error(F.lit(f"{name} was read")).cast("string")
        for name in unused_columns
    }
    job = TrackCoverage(spark, f"{tmp_path}/live", papers.withColumns(error_exprs))
    write_input_batch(tmp_path, "registrations", [make_registration(1, "A")])
    result = job.catch_up(stream_table(spark, str(tmp_path), "registrations"))
    assert collect_rows(result) == [(1, "main", 2, 1, 1)]


def test_track_coverage_handles_missing_titles_and_duplicates(spark, tmp_path):
    papers = [
        paper(1, "A"),
        paper(1, "A"),
        paper(2, "B"),
        paper(3, ""),
        paper(4, None, tag=None),
    ]
    job = TrackCoverage(spark, f"{tmp_path}/live", make_df(spark, "papers", papers))
    named_forms = [
        make_registration(1, "A"),
        make_registration(1, "A"),
        make_registration(2, "NA"),
    ]
    for forms in (
        named_forms,
        [*named_forms, make_registration(3, "A", None), make_registration(4, "B", "")],
    ):
        write_input_batch(tmp_path, "registrations", forms)
        result = job.catch_up(stream_table(spark, str(tmp_path), "registrations"))
        assert_same_rows(result, [(1, "main", 4, 2, 2), (1, None, 1, 1, 0)])


def test_form_stream_removes_duplicates(spark, awkward_dir, tmp_path):
    job = DeduplicatedForms(spark, f"{tmp_path}/live")
    result = run_stream_with_failures(
        job, tmp_path, shuffle_and_split(awkward_dir, "registrations"), "forms"
    )
    expected = run_query_sql(awkward_dir, "stream_form_dedup").drop_columns("reg_id")
    assert_same_rows(result.drop("reg_id"), expected)


def test_daily_counts_quarantine_invalid_timestamps_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = DailyRegistrations(spark, f"{tmp_path}/live")
    result = run_stream_with_failures(
        job, tmp_path, shuffle_and_split(awkward_dir, "registrations"), "counts"
    )
    assert_same_rows(result, run_query_sql(awkward_dir, "stream_daily_registrations"))
    forms = load(awkward_dir, "registrations")
    invalid_ids = [
        (form["reg_id"],)
        for form in forms
        if not plain.parse_form_time(form["submitted"])
    ]
    assert_same_rows(job.quarantine.read().select("reg_id"), invalid_ids)


def test_only_newer_valid_upload_replaces_current_toc(spark, tmp_path):
    def make_toc(*titles):
        return build_toc_xml(
            *(paper(1, title, author("Ann"), author("Kai")) for title in titles)
        )

    # The truncated uploads are intentionally malformed.
    first_batch = {
        5: ("a.xml", make_toc("A5")),
        2: ("b.xml", make_toc("B2", "B2")),
        3: ("c.xml", make_toc("C3")),
    }
    second_batch = {
        1: ("a.xml", make_toc("A1")),
        6: ("a.xml", "<cut"),
        7: ("b.xml", make_toc("B7")),
        8: ("c.xml", make_toc()),
        9: ("d.xml", "<cut"),
    }
    batches = [
        [make_upload(file_id, *file) for file_id, file in files.items()]
        for files in (first_batch, second_batch)
    ]
    job = LiveTocs(spark, f"{tmp_path}/live")
    assert sorted(
        collect_rows(
            run_stream_with_failures(job, tmp_path, {"source_files": batches}, "status")
        )
    ) == [
        (1, "a.xml", 3, 1, 5, 1, 2),
        (1, "b.xml", 2, 0, 7, 1, 2),
        (1, "c.xml", 2, 0, 8, 0, 0),
        (1, "d.xml", 1, 1, None, 0, 0),
    ]
    assert_same_rows(job.papers.read().select("paper_title"), [("A5",), ("B7",)])
    assert_same_rows(job.quarantine.read().select("file_id"), [(6,), (9,)])
