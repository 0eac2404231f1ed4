"""End-to-end job tests, from input files to output sheets. All personal data is fictional."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from colophon.cli import main
from colophon.jobs import batch
from colophon.jobs.checklist import build_checklist_from_files
from colophon.jobs.export import export_proceedings
from colophon.jobs.report import build_report_from_files
from colophon.plans import checklist, overview, registration
from colophon.schemas import CHECKS, TABLE_SCHEMAS
from colophon.sinks.cross_tables import build_crosstab
from colophon.sinks.quarantine import RejectedInputError
from colophon.sources.tables import read_table, read_tables, get_table_path
from colophon.storage.releases import get_current_release_path, list_published_releases
from tests.support import (
    assert_same_rows,
    author,
    paper,
    collect_rows,
    read_sheet_rows,
    build_toc_xml,
)

ALPHA = 'Alpha: A "Quoted" Study'
ANN = author("Ann", middle_name="B.", country="Peru")
JORG = author("Jörg", "Dahl", affiliation="Lab Y, Inc.", country="Chile")
MAIN_PAPERS = [
    paper(10, "Beta & Gamma", author("Gil", "Ho", country="None")),
    paper(2, ALPHA, ANN, JORG, paper_type="Short Paper"),
    paper(99, "Delta", author("Kai", "Lee")),
]
FILES = {
    "main.xml": build_toc_xml(*MAIN_PAPERS),
    "main.xml.preamble": "conf-p\n",
    "poster.xml": build_toc_xml(
        paper(2, "Epsilon", author("Max", "Ng"), paper_type="Poster")
    ),
    "none.xml": build_toc_xml(),
    "tracks.txt": "01 poster.xml\nmain main.xml\nws/Edge none.xml\n",
    "rights.csv": (
        '"DOI","Title"\n'
        '"doi/10","Beta & Gamma \\setcopyright{x} full strip notes"\n'
        '"doi/2","Alpha: A ""Quoted"" Study full strip notes"\n'
        '"doi/99","delta full strip notes"\n'
    ),
    "form.csv": (
        "\ufeffTime,Email,Id,Title,Type,Name\r\n"
        ',a,2,"Alpha: A ""Quoted"" Study",,Ann Cole\r\n'
        ',a,2,"Alpha: A ""Quoted"" Study",,Ann Cole\r\n'
        ',a,2,"Alpha: A ""Quoted"" Study",,"Eve Fox, Ann Cole"\r\n'
        ",k,99,Delta,,NA\r\n,k,99,Delta,,Kai Lee\r\n,m,2,Epsilon,,Max Ng\r\n"
        ",o,07,Zeta,,Oli Park\r\n,o,07,Zeta,,Oli Park"
    ),
}


def write_files(directory, files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return directory


@pytest.fixture
def uploads(tmp_path):
    return write_files(tmp_path / "up [loads] 100%" / "1", FILES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def read_reject_reasons(spark, output, *columns):
    rejects_df = spark.read.parquet(
        f"{get_current_release_path(spark, output)}/quarantine"
    )
    return collect_rows(rejects_df, *columns, "reason")


def test_export_writes_publisher_csv_dialect_in_document_order(spark, uploads, output):
    assert main(["export", f"{uploads}/main.xml", output], spark) == 0
    [csv_path] = Path(get_current_release_path(spark, output)).glob(
        "sheets/conf_id=1/sheet=main.xml/*"
    )
    assert csv_path.name == "main.csv"
    assert (
        csv_path.read_bytes()
        == (
            '"Full Paper","Beta & Gamma","Gil Ho:Univ X","gil@example.org",""\r\n'
            '"Short Paper","Alpha: A ""Quoted"" Study","Ann B. Cole:Univ X;Jörg Dahl:Lab Y, Inc.",'
            '"ann@example.org","jörg@example.org"\r\n'
            '"Full Paper","Delta","Kai Lee:Univ X","kai@example.org",""\r\n'
        ).encode()
    )


def test_exported_sheets_match_returned_dataframe(spark, awkward_dir, output):
    export_df = export_proceedings(spark, f"{awkward_dir}/source_files.parquet", output)
    written_rows = [
        (
            int(sheet_dir.parent.name.partition("=")[2]),
            sheet_dir.name.partition("=")[2],
            *row,
        )
        for sheet_dir in Path(get_current_release_path(spark, output)).glob(
            "sheets/conf_id=*/sheet=*"
        )
        for row in read_sheet_rows(sheet_dir)
    ]
    sorted_df = export_df.orderBy("conf_id", "sheet", "paper_pos").drop(
        "file_id", "path", "paper_pos"
    )
    assert sorted(written_rows, key=lambda row: row[:2]) == collect_rows(sorted_df)


def test_rerun_replaces_export_unless_strict_validation_fails(spark, uploads, output):
    export_proceedings(spark, str(uploads.parent), output)
    first_release = Path(get_current_release_path(spark, output))
    assert [
        p.read_bytes() for p in first_release.glob("sheets/*/sheet=none.xml/*")
    ] == [b""]

    # main.xml is intentionally truncated to make it malformed.
    invalid_files = {
        "main.xml": FILES["main.xml"][:-30],
        "poster.xml": build_toc_xml(paper(1, "Nobody's")),
    }
    write_files(uploads, invalid_files)
    with pytest.raises(RejectedInputError):
        export_proceedings(spark, str(uploads.parent), output, strict=True)
    assert Path(get_current_release_path(spark, output)) == first_release

    assert collect_rows(export_proceedings(spark, str(uploads.parent), output)) == []
    assert not list(
        Path(get_current_release_path(spark, output)).glob("sheets/*/sheet=main.xml")
    )
    expected = [("main.xml", "not_well_formed"), ("poster.xml", "no_authors")]
    assert_same_rows(read_reject_reasons(spark, output, "path"), expected)


def test_checklist_can_be_edited_in_place_and_reviewed(
    spark, uploads, output, tmp_path
):
    args = [f"{uploads}/rights.csv", f"{uploads}/main.xml", "conf-p", output]
    assert main(["checklist", *args], spark) == 0
    sheets_dir = Path(get_current_release_path(spark, output), "sheets")
    [csv_path] = sheets_dir.glob("conf_id=1/sheet=main.xml/main.csv")
    header, alpha_row, beta_row = read_sheet_rows(csv_path.parent)
    assert header == [
        "id",
        "p_title",
        "type",
        "author",
        "email",
        "doi",
        *CHECKS,
        "overall_check",
    ]
    assert alpha_row[:4] == ["2", ALPHA, "Short Paper", "Ann B. Cole;Jörg Dahl"]
    assert beta_row[4:] == ["gil@example.org", "doi/10", *[""] * 7, "OK"]

    alpha_row[7], beta_row[6], beta_row[8] = "false", "OK", "see\r\nnote"
    with csv_path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, alpha_row, beta_row])
    assert main(["review", str(sheets_dir), f"{tmp_path}/judged"], spark) == 0
    reviewed_df, invalid_df = (
        spark.read.parquet(
            f"{get_current_release_path(spark, f'{tmp_path}/judged')}/{table}"
        )
        for table in ("checklist", "invalid_cells")
    )
    verdicts_df = reviewed_df.select(
        "id", "template_check", "overall_check", "overall_flag"
    )
    assert_same_rows(
        verdicts_df, [("2", "false", "FAIL", "bad"), ("10", None, "OK", "good")]
    )
    assert collect_rows(invalid_df, "id", "check_name") == [("10", "ccs_keyword_check")]
    verdicts_dir = f"{get_current_release_path(spark, f'{tmp_path}/judged')}/verdicts/conf_id=1/sheet=main.xml"
    assert [[row[0], *row[-2:]] for row in read_sheet_rows(verdicts_dir)] == [
        ["id", "overall_check", "overall_flag"],
        ["2", "FAIL", "bad"],
        ["10", "OK", "good"],
    ]


@pytest.mark.parametrize(
    ("mode", "unmatched"),
    [
        ("left", [["", "delta", "doi/99"]]),
        ("right", [["99", "Delta", ""]]),
        ("outer", [["99", "Delta", ""], ["", "delta", "doi/99"]]),
    ],
)
def test_checklist_join_modes_keep_unmatched_rows(
    spark, uploads, output, mode, unmatched
):
    inputs = (f"{uploads}/rights.csv", f"{uploads}/main.xml", "conf-p")
    build_checklist_from_files(
        spark, *inputs, output, checks=["Fig. 1 legible"], how=mode
    )
    header, *rows = read_sheet_rows(
        f"{get_current_release_path(spark, output)}/sheets/conf_id=1/sheet=main.xml"
    )
    assert header[6:] == ["Fig. 1 legible", "overall_check"]
    assert [[*row[:2], row[5]] for row in rows[2:]] == unmatched


def test_outer_join_rejects_unequal_row_counts(spark, uploads, output):
    inputs = (f"{uploads}/rights.csv", f"{uploads}/poster.xml", "conf-p")
    assert (
        collect_rows(build_checklist_from_files(spark, *inputs, output, how="outer"))
        == []
    )
    assert read_reject_reasons(spark, output, "rights_rows", "paper_rows") == [
        (3, 1, "unequal_row_counts")
    ]


def test_report_writes_all_tables(spark, uploads, output, capsys):
    inputs = [f"{uploads}/tracks.txt", f"{uploads}/form.csv"]
    assert (
        main(
            ["report", *inputs, output, "--flags", "--base-folder", str(uploads)], spark
        )
        == 0
    )
    *entry_counts, release_path = capsys.readouterr().out.splitlines()
    assert entry_counts == ["01: 1", "main: 4", "other: 2", "ws/Edge: 0"]

    def read_report(name, *columns, sheet=""):
        [sheet_dir] = Path(release_path).glob(f"{name}/conf_id=1/{sheet}")
        header, *rows = read_sheet_rows(sheet_dir)
        if not columns:
            return [header, *rows]
        return [[row[header.index(column)] for column in columns] for row in rows]

    assert read_report("FullList", "tag", "p_title", "country") == [
        ["01", "Epsilon", ""],
        ["main", "Beta & Gamma", ""],
        ["main", ALPHA, "Chile;Peru"],
        ["main", "Delta", ""],
    ]
    assert read_report("Summary_by_Types") == [
        ["tag", "Full Paper", "Poster", "Short Paper"],
        ["01", "0", "1", "0"],
        ["main", "2", "0", "1"],
    ]
    assert read_report("RegSummary_by_Tracks") == [
        ["r_status", "01", "N/A", "main"],
        ["not-registered", "0", "0", "2"],
        ["registered", "1", "2", "2"],
    ]
    assert read_report(
        "track_status", "p_title", "r_status", "author_r", sheet="sheet=main"
    ) == [
        ["Beta & Gamma", "not-registered", "N/A"],
        ["Delta", "not-registered", "N/A"],
        ["Delta", "registered", "Kai Lee"],
        [ALPHA, "registered", "Ann Cole, Eve Fox, Ann Cole"],
    ]
    assert read_report("track_status", "p_title", sheet="sheet=ws_Edge-*") == []
    assert read_report("Unregistered_Papers", "p_title", "p_id") == [
        ["Beta & Gamma", "N/A"],
        ["Delta", "99"],
    ]
    assert (
        read_report("other_status", "p_title", "username", "p_id")
        == [["Zeta", "o", "07"]] * 2
    )
    assert read_report("other_status", "r_flag", "p_flag") == [["good", "bad"]] * 2
    assert (
        read_report("Unregistered_Papers", "r_flag", "p_flag") == [["bad", "good"]] * 2
    )
    assert Path(release_path, "FullList/conf_id=1/FullList.csv").exists()


def test_report_skips_conference_with_missing_track_files(spark, uploads, output):
    inputs = (f"{uploads}/tracks.txt", f"{uploads}/form.csv")
    assert (
        collect_rows(
            build_report_from_files(spark, *inputs, output, base_folder=output)
        )
        == []
    )
    assert read_reject_reasons(spark, output) == [("absent",)] * 3


def test_load_produces_queryable_tables(spark, uploads, output):
    assert main(["load", str(uploads.parent), output], spark) == 0
    data_dir = get_current_release_path(spark, output)
    titles = collect_rows(
        registration.full_list(spark, data_dir).orderBy("list_pos"), "p_title"
    )
    assert titles == [("Epsilon",), ("Beta & Gamma",), (ALPHA,), ("Delta",)]
    dois_df = checklist.doi_join_inner(spark, data_dir).select("id", "doi")
    assert_same_rows(dois_df, [(2, "doi/2"), (10, "doi/10")])
    type_counts_df = registration.summary_by_types(spark, data_dir)
    crosstab_df = build_crosstab(type_counts_df, 1, "tag", "type", "n_papers")
    assert crosstab_df.columns == ["tag", "Full Paper", "Poster", "Short Paper"]
    assert collect_rows(crosstab_df) == [("01", 0, 1, 0), ("main", 2, 0, 1)]
    for name, schema in TABLE_SCHEMAS.items():
        assert spark.read.parquet(
            get_table_path(data_dir, name)
        ).schema == StructType.fromDDL(schema)
    assert overview.publication_readiness(spark, data_dir).count() == 4
    assert collect_rows(read_table(spark, data_dir, "conferences")) == [
        (1, None, None, None, None)
    ]


def test_load_resolves_field_aliases(spark, uploads, output):
    aliased_files = {
        "main.xml": build_toc_xml(paper(1, "Alpha", author("Ann", account_no="77"))),
        "rights.csv": "Link,Title,Outside Copyright\ndoi/1,Alpha,yes\n",
    }
    write_files(uploads, aliased_files)
    aliases = {
        "account_no": "profile_id",
        "Link": "DOI",
        "Outside Copyright": "Other Copyright",
    }
    options = [arg for pair in aliases.items() for arg in ("--alias", *pair)]
    assert main(["load", str(uploads.parent), output, *options], spark) == 0
    papers_df, rights_df = read_tables(
        spark, get_current_release_path(spark, output), "papers", "rights_records"
    )
    assert (
        papers_df.where("tag = 'main'").first().authors[0].author[0].profile_id == "77"
    )
    assert collect_rows(rights_df, "doi", "other_copyright") == [("doi/1", "yes")]


def test_cli_reports_missing_file_without_traceback(spark, uploads, output, capsys):
    assert main(["export", f"{uploads}/nowhere.xml", output], spark) == 1
    assert "nowhere.xml" in capsys.readouterr().err


def test_interrupted_batch_resumes_only_incomplete_jobs(
    spark, uploads, output, monkeypatch
):
    # The second conference's only file is intentionally malformed.
    second_conf_dir = write_files(uploads.parent / "2", {"main.xml": "<cut"})
    source = str(uploads.parent)
    batch_run = batch.BatchRun(spark, output)
    export_job = batch.JOBS["export"]

    def interrupt_second_wave(intake, output_dir):
        export_job.write(intake, output_dir)
        if batch_run.ledger.exists():
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            batch.JOBS, "export", export_job._replace(write=interrupt_second_wave)
        )
        batch_run.run(source, ["export"], wave_size=1)
    completed_dir = batch_run.folder(1, "export")
    with pytest.raises(FileNotFoundError):
        batch_run.folder(2, "export")

    ledger_df = batch_run.run(source, ["export", "checklist"])
    assert_same_rows(
        ledger_df.select("conf_id", "job", "state", "n_absent", "n_broken"),
        [
            (1, "export", "complete", 0, 0),
            (1, "checklist", "complete", 0, 0),
            (2, "export", "incomplete", 0, 1),
            (2, "checklist", "incomplete", 1, 1),
        ],
    )
    assert (
        len(
            read_sheet_rows(
                f"{batch_run.folder(1, 'checklist')}/sheets/conf_id=1/sheet=main.xml"
            )
        )
        == 3
    )

    write_files(second_conf_dir, {"main.xml": FILES["poster.xml"]})
    for _ in range(2):
        assert main(["batch", source, output, "--jobs", "export"], spark) == 0
    assert batch_run.folder(1, "export") == completed_dir
    assert (
        len(
            read_sheet_rows(
                f"{batch_run.folder(2, 'export')}/sheets/conf_id=2/sheet=main.xml"
            )
        )
        == 1
    )
    assert len(list_published_releases(spark, f"{output}/export")) == 3
