"""Stored tables reach the same state however their input is batched, ordered or interrupted."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from colophon.jobs.catalog import Catalog, TitleHistory
from colophon.jobs.ingest import UploadTable
from colophon.jobs.reexport import TrackExports
from colophon.jobs.track_status import TrackStatusTables
from colophon.jobs.upkeep import EditedChecklist, RefreshedChecklist
from colophon.schemas import CHECKS
from colophon.sources.intake import TOCS
from colophon.sources.tables import read_tables
from colophon.storage.tables import (
    UpsertTable,
    AppendOnlyTable,
    count_batches_in_newest_tier,
)
from tests.awkward import START_TIME
from tests.support import (
    assert_same_rows,
    author,
    make_df,
    paper,
    get_physical_plan,
    make_registration,
    collect_rows,
    run_query_sql,
    settings,
    read_sheet_rows,
    stopped_before_commit,
    build_toc_xml,
    make_upload,
)

KEY_VALUE_SCHEMA = "key INT, value STRING"


def test_upsert_table_replaces_deletes_and_compacts(spark, tmp_path):
    def make_kv_df(*records):
        return spark.createDataFrame(records, KEY_VALUE_SCHEMA)

    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.create(make_kv_df((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.create(make_kv_df((9, "ignored")))
    snapshot_df = table.read()
    table.upsert(make_kv_df((1, "e")), clear=make_kv_df((2, None)), once="second")
    assert_same_rows(table.read(), [(1, "e"), (3, "d")])
    table.upsert(make_kv_df((4, None)))
    table.upsert(make_kv_df((1, "replayed")), once="second")
    assert_same_rows(table.read(), [(1, "e"), (3, "d"), (4, None)])
    table.compact()
    assert_same_rows(table.read(), [(1, "e"), (3, "d"), (4, None)])
    assert all("merged" in file for file in table.read().inputFiles())
    # The batch written with an idempotency key is retained so that a replay can read it.
    assert len(table.superseded()) == 2
    assert snapshot_df.count() == 4


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    def make_kv_df(key_range, value):
        return (
            spark.range(*key_range)
            .select(F.col("id").cast("int"), value)
            .toDF("key", "value")
        )

    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_width=3)
    with settings(spark, {"parquet.block.row.count.limit": "500"}):
        table.create(make_kv_df([50_000], F.md5(F.col("id").cast("string"))))
    initial_files = set(table.read().inputFiles())
    for key in range(3):
        table.upsert(
            make_kv_df([key, key + 2], F.lit(f"v{key}")),
            clear=make_kv_df([9, 10], F.lit("")),
        )
    assert len(set(table.read().inputFiles()) - initial_files) == 1
    assert initial_files < set(table.read().inputFiles())
    matched_df = table.rows_of(spark.createDataFrame([(0,), (2,), (9,)], "key BIGINT"))
    assert_same_rows(matched_df, [(0, "v0"), (2, "v2")])

    pruned_df = table.near(spark.createDataFrame([(0,), (49_999,)], "key INT"))
    assert 2 <= pruned_df.count() < 60
    assert re.search(
        r"PushedFilters: \[[^]]*In\(_bucket, \[\d+,\d+]", get_physical_plan(pruned_df)
    )


@pytest.mark.parametrize("keys", [[], [None], [1, 1, None, 7]])
def test_lookup_by_staged_batch_buckets_returns_matching_rows(spark, tmp_path, keys):
    stored_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append(spark.createDataFrame(stored_rows, KEY_VALUE_SCHEMA))
    batch_df, buckets = table.stage(
        spark.createDataFrame([(key,) for key in keys], "key BIGINT")
    )
    assert len(buckets) == len(set(keys))
    assert_same_rows(
        table.rows_of(batch_df, buckets), [row for row in stored_rows if row[0] in keys]
    )


def test_tiered_compaction_bounds_write_amplification():
    batch_sizes, rewritten_size = [10_000], 0
    for _ in range(500):
        batch_sizes.append(1)
        if (n_in_tier := count_batches_in_newest_tier(batch_sizes)) >= 8:
            batch_sizes[-n_in_tier:] = [sum(batch_sizes[-n_in_tier:])]
            rewritten_size += batch_sizes[-1]
        assert batch_sizes[0] == 10_000 and len(batch_sizes) < 20
    assert rewritten_size < 500 * 6


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/log", KEY_VALUE_SCHEMA, ["key"])
    batch_df = spark.createDataFrame([(1, "a")], KEY_VALUE_SCHEMA)
    with stopped_before_commit("log"):
        table.append(batch_df, once="first")
    assert collect_rows(table.read()) == []
    for _ in range(2):
        assert collect_rows(table.append(batch_df, once="first")) == [(1, "a")]
        table.compact()
    assert collect_rows(table.read()) == [(1, "a")]


def test_upload_table_keeps_latest_upload_per_path(spark, tmp_path):
    def load_uploads(*uploads):
        records_df = table.load(make_df(spark, "source_files", uploads))
        return sorted(collect_rows(records_df, "path", "paper_title"))

    table = UploadTable(spark, str(tmp_path), TOCS)
    old_uploads = [
        make_upload(file_id, f"{name}.xml", build_toc_xml(paper(1, "Old")))
        for file_id, name in enumerate("ab")
    ]
    # The second upload is intentionally malformed.
    new_uploads = [
        make_upload(3, "a.xml", build_toc_xml(paper(1, "New"))),
        make_upload(4, "b.xml", "<cut"),
    ]
    assert load_uploads(*old_uploads) == [("a.xml", "Old"), ("b.xml", "Old")]
    with stopped_before_commit("loaded"):
        load_uploads(*new_uploads)
    assert (
        load_uploads(*new_uploads)
        == load_uploads(*old_uploads, new_uploads[0])
        == [("a.xml", "New")]
    )
    assert collect_rows(table.quarantine.read(), "file_id", "reason") == [
        (4, "not_well_formed")
    ]


@pytest.fixture
def versions(spark, awkward_dir):
    """Return the papers and their downloads, split into overlapping, out-of-order batches."""
    papers, downloads = read_tables(spark, awkward_dir, "papers", "toc_downloads")
    batch_times = [
        [START_TIME + timedelta(days=day) for day in days]
        for days in ((1, 3), (0, 1, 2))
    ]
    return papers, [
        downloads.where(F.col("downloaded_at").isin(times)) for times in batch_times
    ]


def test_catalog_keeps_latest_download_per_track(
    spark, awkward_dir, tmp_path, versions
):
    papers, batches = versions
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    catalog.create(papers)
    with stopped_before_commit("catalog"):
        catalog.merge(batches[0])
    assert_same_rows(catalog.read().select("record_id"), papers.select("paper_key"))
    for batch in batches:
        catalog.merge(batch)
        catalog.create(papers)
    expected = run_query_sql(awkward_dir, "catalog_upsert_downloads").drop_columns(
        "author"
    )
    assert_same_rows(catalog.read().select(expected.column_names), expected)


def test_title_history_handles_late_arriving_downloads(
    spark, awkward_dir, tmp_path, versions
):
    papers, batches = versions
    history = TitleHistory(spark, str(tmp_path))
    history.create(papers)
    for batch in batches:
        history.apply(batch)
    assert_same_rows(history.read(), run_query_sql(awkward_dir, "paper_title_history"))


def test_only_changed_tracks_are_reexported(spark, tmp_path):
    def make_papers_df(table_name, titles_by_track, **fields):
        entries = (
            (track, title)
            for track, titles in titles_by_track.items()
            for title in titles
        )
        papers = [
            paper(
                key, title, author("Ann", title), track_id=track, entry_id=key, **fields
            )
            for key, (track, title) in enumerate(entries)
        ]
        return make_df(spark, table_name, papers)

    exports = TrackExports(spark, str(tmp_path))
    exports.create(make_papers_df("papers", {1: "AB", 2: "AB", 3: "A", 4: "A"}))
    paths_before = dict(collect_rows(exports.sheets()))
    newer_df = make_papers_df(
        "toc_downloads", {1: "AB", 2: "BA", 3: [None]}, downloaded_at=START_TIME
    )
    assert_same_rows(
        exports.update(newer_df).select("track_id", "line_no"), [(2, 1), (2, 2), (3, 0)]
    )
    older_df = make_papers_df(
        "toc_downloads", {1: "Z"}, downloaded_at=START_TIME - timedelta(days=1)
    )
    assert collect_rows(exports.update(newer_df.union(older_df))) == []
    paths_after = dict(collect_rows(exports.sheets()))
    assert {
        track for track in paths_after if paths_after[track] != paths_before[track]
    } == {2, 3}
    titles = {
        track: "".join(row[1] for row in read_sheet_rows(path))
        for track, path in paths_after.items()
    }
    assert titles == {1: "AB", 2: "BA", 3: "", 4: "A"}


def test_edit_merge_handles_late_data_duplicates_and_failed_commit(
    spark, awkward_dir, tmp_path
):
    review_rows, edits = read_tables(spark, awkward_dir, "review_rows", "check_edits")
    checklist = EditedChecklist(spark, str(tmp_path))
    checklist.create(review_rows)
    checklist.merge(edits.where(F.col("edited_at") > START_TIME + timedelta(hours=20)))
    earlier_edits = edits.where(F.col("edited_at") < START_TIME + timedelta(hours=30))
    with stopped_before_commit("rows"):
        checklist.merge(earlier_edits)
    checklist.merge(earlier_edits, n_batches=2)
    expected = run_query_sql(awkward_dir, "checklist_apply_edits")
    assert_same_rows(checklist.read().select(expected.column_names), expected)
    invalid_edits = edits.where(
        (F.col("row_id") == 999) | ~F.col("check_name").isin(*CHECKS)
    )
    assert_same_rows(
        checklist.quarantine.read().drop("reason"), invalid_edits.distinct()
    )


def test_refresh_is_idempotent_for_checklist_and_archive(spark, awkward_dir, tmp_path):
    review_rows, *source_dfs = read_tables(
        spark, awkward_dir, "review_rows", "papers", "rights_records"
    )
    checklist = RefreshedChecklist(spark, str(tmp_path))
    checklist.create(review_rows)
    result = checklist.refresh(*source_dfs)
    assert set(collect_rows(checklist.refresh(*source_dfs), "action")) == {("kept",)}
    columns = checklist.archive.columns
    assert_same_rows(
        checklist.read(), result.where("action != 'dropped'").select(columns)
    )
    assert_same_rows(
        checklist.archive.read(), result.where("action = 'dropped'").select(columns)
    )


def test_track_status_handles_replays_and_failed_commit(spark, awkward_dir, tmp_path):
    papers, registrations = read_tables(spark, awkward_dir, "papers", "registrations")
    tables = TrackStatusTables(spark, str(tmp_path))
    tables.create(papers)
    assert set(collect_rows(tables.read(), "r_status")) == {("not-registered",)}
    tables.merge(registrations.where("reg_id >= 100"))
    with stopped_before_commit("rows"):
        tables.merge(registrations.where("reg_id < 150"))
    tables.merge(registrations.where("reg_id < 150"))
    expected = collect_rows(run_query_sql(awkward_dir, "track_status_incremental"))
    assert_same_rows(tables.read(), expected)
    assert_same_rows(
        tables.read_track(1, "01"), [row for row in expected if row[:2] == (1, "01")]
    )


def test_track_status_merge_avoids_redundant_input_scans(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    tables = TrackStatusTables(spark, str(tmp_path))
    tables.create(make_df(spark, "papers", [paper(1, "A", author("Ann"))]))
    for reg_id, name in enumerate(["Kai", "Ann"]):
        registrations = make_df(
            spark, "registrations", [make_registration(reg_id, "A", name)]
        )
        tables.merge(registrations.mapInArrow(count_rows, registrations.schema))
    assert collect_rows(tables.read(), "author_r") == [("Ann, Kai",)]
    # Each registration is read once to compute the batch boundaries and once to merge it.
    assert rows_read.value == 4


def test_track_status_handles_null_keys_duplicates_and_noop_batches(spark, tmp_path):
    ann = author("Ann")
    papers = [paper(1, "A", ann), paper(2, None, ann), paper(3, "N/A", ann)]
    papers += [paper(4, "A", ann, conf_id=None), paper(4, "", ann)]
    batches = [
        [
            make_registration(1, "A", "Kai"),
            make_registration(1, "A", "Lou", conf_id=None),
        ],
        [],
        [make_registration(2, "No such paper")],
        [
            make_registration(3, "A", "Ann"),
            make_registration(3, "A", "NA"),
            make_registration(4, "", "Max"),
        ],
    ]
    tables = TrackStatusTables(spark, str(tmp_path))
    tables.create(make_df(spark, "papers", papers * 2))
    for batch in batches:
        tables.merge(make_df(spark, "registrations", batch * 2))
    assert_same_rows(
        tables.read().select("conf_id", "p_title", "r_status", "author_r"),
        [
            (1, "A", "registered", "Ann, Kai"),
            (1, "A", "not-registered", "N/A"),
            (1, "N/A", "registered", "Max"),
            (1, "N/A", "not-registered", "N/A"),
            (1, "", "not-registered", "N/A"),
            (None, "A", "registered", "Lou"),
        ],
    )
