"""Test that tasks write sheets directly to mounted paths, byte-identical to Spark's writers."""

import pytest

from colophon.plans.directory import get_all_queries
from colophon.sinks import sheets
from tests.support import read_sheet_bytes

CELLS = [
    "plain",
    "",
    None,
    " padded ",
    'a "b", c',
    "two\r\nlines\n",
    "back\\slash",
    "#caf\xe9",
]
LABELS = ["main", "a/b=c: 100%", None]


def read_sheets_by_folder(root):
    folders = {file.parent for file in root.rglob("part-*")}
    return {folder.relative_to(root): read_sheet_bytes(folder) for folder in folders}


def test_mounted_and_remote_writes_produce_identical_sheets(
    spark, tmp_path, monkeypatch
):
    def write_and_read_back(root):
        write_args = (["label"], "n", ["line", "n", "line"], expected_partitions_df, 3)
        sheets.write_sheets(df, f"{root}/headed", *write_args)
        sheets.write_sheets(df, f"{root}/narrow", ["label"], "n", ["line"])
        sheets.write_publisher_sheets(df.fillna(""), f"{root}/quoted", *write_args)
        sheets.write_lines(df, f"{root}/lines", ["label"], "n")
        return read_sheets_by_folder(root)

    records = [(label, n, cell) for label in LABELS for n, cell in enumerate(CELLS, 1)]
    df = spark.createDataFrame(records[::-1], "label STRING, n INT, line STRING")
    expected_partitions_df = spark.createDataFrame(
        [("main",), ("empty",), ("empty",)], "label STRING"
    )
    mounted_sheets = write_and_read_back(tmp_path / "mounted here")
    monkeypatch.setattr(sheets, "mounted_path", lambda spark, path: None)
    assert (
        mounted_sheets == write_and_read_back(tmp_path / "remote")
        and len(mounted_sheets) == 14
    )


@pytest.mark.parametrize(
    "query",
    [
        "publication_batch_run",
        "proceedings_reexport_changed",
        "registration_report",
        "compliance_checklist",
    ],
)
def test_sheet_writes_bypass_driver_commit(spark, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(
        sheets, "_writer", lambda *_: pytest.fail("A sheet was staged.")
    )
    assert get_all_queries()[query](spark, awkward_dir).count()
