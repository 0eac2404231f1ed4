"""Test error-prone business rules on small synthetic datasets."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from colophon.functions.cells import form_time
from colophon.functions.rights import clean_title, signed_on
from colophon.functions.text import TOKEN_PATTERN, folded, trimmed
from colophon.functions.tracking import extract_paper_number
from colophon.jobs import listings as jobs
from colophon.jobs.presenters import assign_presenters
from colophon.operators.papers import build_export_rows, build_listings
from colophon.operators.registration import build_status_tables
from colophon.storage.releases import get_current_release_path
from tests.support import (
    assert_same_rows,
    author,
    make_df,
    paper,
    make_registration,
    collect_rows,
    read_sheet_rows,
)

CASES = {
    clean_title: {
        "Beta \\macro{x} full strip notes": "Beta",
        "On \\alpha Decay full strip notes": "On",
        " Padded\xa0\tfull strip notes": " Padded",
        "NA \\macro": "NA",
        "NA": None,
    },
    form_time: {
        "3/4/21 9:05": datetime(2021, 4, 3, 9, 5),
        "29/02/96 00:00": datetime(2096, 2, 29),
        "29/2/21 9:05": None,
        "3/4/21 24:00": None,
        "3/4/2021 9:05": None,
    },
    signed_on: {
        "Full Paper pdf 07-May-2020 License": date(2020, 5, 7),
        "Full Paper pdf 07-MAY-2020": None,
        "Full Paper pdf 29-Feb-1500": None,
        "pdf and pdf 07-May-2020": None,
    },
    folded: {"  Caf\xe9—ﬁne İ! ": "cafe fine i", "?": "", None: ""},
    (lambda text: extract_paper_number(text, F.lit("c.p"))): {
        "x-c.p 007 ": 7,
        "c.p-3c.p4": -3,
        "cxp7": None,
        "c.p2147483648": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_value_from_text(spark, function):
    texts_df = spark.createDataFrame(
        [(text,) for text in CASES[function]], "text STRING"
    )
    assert (
        dict(collect_rows(texts_df.select("text", function("text")))) == CASES[function]
    )


def test_whitespace_matches_python_isspace(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    df = spark.createDataFrame(
        [(character,) for character in characters], "text STRING"
    )
    result_df = df.select(
        "text", trimmed("text") == "", ~F.col("text").rlike(TOKEN_PATTERN)
    )
    assert_same_rows(
        result_df, [(char, char.isspace(), char.isspace()) for char in characters]
    )


def test_lead_author_is_first_author_of_last_block(spark):
    authors = [
        author("Ann", email_address=None),
        author("Kai", contact_author="Y", sequence_no="1"),
    ]
    blocks = [{"author": [author("Old")]}, {"author": authors}]
    export_df = build_export_rows(
        make_df(spark, "papers", [paper(1, "T", authors=blocks)])
    )
    assert collect_rows(export_df, "lead_email", "other_emails") == [
        ("", "kai@example.org")
    ]


def test_null_and_na_titles_share_status_rows(spark):
    titles_by_conf = {1: [None, None], 2: [None, "N/A"], 3: ["N/A"], 4: [None, "N/A"]}
    papers = [
        paper(0, title, conf_id=key)
        for key, titles in titles_by_conf.items()
        for title in titles
    ]
    forms = [make_registration(key, "N/A", conf_id=key) for key in (1, 2, 3)]
    listings_df = build_listings(make_df(spark, "papers", papers))
    status_df = build_status_tables(listings_df, make_df(spark, "registrations", forms))
    assert sorted(collect_rows(status_df, "conf_id", "r_status", "p_status")) == [
        (1, "registered", "included"),
        (2, "not-registered", "included"),
        (2, "registered", "included"),
        (3, "not-registered", "included"),
        (3, "registered", "excluded"),
        (4, "not-registered", "included"),
    ]


@pytest.fixture
def papers(spark):
    records = [
        paper(1, "Late Track", author("Ann"), author("Kai"), track_id=2),
        paper(2, "Sound", author("Ann")),
        paper(3, "Nowhere", author("Eve", affiliation=None)),
        paper(4, "Nameless", author("Max", None), event_tracking_number="conf-pX"),
    ]
    return make_df(spark, "papers", records)


def read_published_table(spark, output_dir, table_name=""):
    return spark.read.parquet(
        f"{get_current_release_path(spark, str(output_dir))}/{table_name}"
    )


def test_full_list_is_sorted_by_track_and_excludes_rejected_papers(
    spark, papers, tmp_path
):
    jobs.publish_full_list(papers, str(tmp_path))
    rows = read_sheet_rows(
        f"{get_current_release_path(spark, str(tmp_path))}/FullList/conf_id=1"
    )
    assert [row[1] for row in rows] == ["p_title", "Sound", "Late Track"]
    rejected_df = read_published_table(spark, tmp_path, "quarantine").select(
        "paper_key", "reason"
    )
    assert_same_rows(rejected_df, [(3, "no_affiliation"), (4, "no_last_name")])


def test_rejected_submissions_are_quarantined_with_all_reasons(spark, papers, tmp_path):
    tracks_df = make_df(spark, "tracks", [{"track_id": 1, "preamble": "conf-p"}])
    jobs.validate_submissions(papers, tracks_df, str(tmp_path))
    rejected_df = read_published_table(spark, tmp_path, "quarantine").select(
        "paper_key", "reason"
    )
    assert_same_rows(rejected_df, [(1, "no_preamble"), (4, "no_last_name;bad_number")])


def test_reminders_are_written_with_header(spark, papers, tmp_path):
    forms = [
        make_registration(1, "Nowhere"),
        make_registration(2, "Sound", attendee=""),
    ]
    jobs.publish_reminders(
        papers, make_df(spark, "registrations", forms), str(tmp_path)
    )
    assert read_sheet_rows(get_current_release_path(spark, str(tmp_path))) == [
        ["conf_id", "address", "n_papers", "n_as_lead", "titles"],
        ["1", "ann@example.org", "2", "2", "Late Track | Sound"],
        ["1", "kai@example.org", "1", "0", "Late Track"],
        ["1", "max@example.org", "1", "1", "Nameless"],
    ]


def test_author_is_assigned_to_paper_with_no_other_presenter(spark, papers, tmp_path):
    usernames = [" ANN@example.org", "kai@example.org"]
    forms = [
        make_registration(key, "Any", username=username)
        for key, username in enumerate(usernames)
    ]
    assign_presenters(papers, make_df(spark, "registrations", forms), str(tmp_path))
    assignments_df = read_published_table(spark, tmp_path).select(
        "paper_key", "address"
    )
    assert_same_rows(assignments_df, [(1, "kai@example.org"), (2, "ann@example.org")])
