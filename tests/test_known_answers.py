"""Test the queries against hand-computed results for two small synthetic conferences."""

from datetime import date, datetime

import pytest

from colophon.operators.audits import find_page_range_problems
from colophon.operators.recovery import suggest_dois
from colophon.plans.directory import get_all_queries
from colophon.schemas import CHECKS
from tests.support import (
    assert_same_rows,
    author,
    make_df,
    paper,
    collect_rows,
    run_concurrently,
    write_tables,
)

ANN = author("Ann", country="Peru", contact_author="Y", sequence_no="1")
KAI = author("Kai", "Lee", affiliation="Lab; Y", country="Chile")
PI_TITLE = "On \\pi"
NOON, HALF_PAST, LATER = (
    datetime(2021, 4, 3, *time) for time in ((12, 0), (12, 30), (13, 1))
)
YES, NO = "registered", "not-registered"


def make_records(columns, *rows):
    return [{"conf_id": 1, **dict(zip(columns.split(), row))} for row in rows]


# Conference 2 has the higher keys but the earlier edition year. Paper 3 has a null affiliation.
RECORDS = {
    "conferences": make_records(
        "conf_id series edition_year deadline", (1, "s", 2022, NOON), (2, "s", 2021)
    ),
    "tracks": make_records(
        "track_id conf_id tag preamble",
        (1, 1, "main", "conf-p"),
        (2, 2, "main", "conf-p"),
        (3, 1, "demo"),
    ),
    "papers": [
        paper(1, "Alpha", ANN, KAI),
        paper(2, "Beta", KAI, ANN, paper_type="Poster"),
        paper(3, PI_TITLE, author("Eve", affiliation=None)),
        paper(4, "alpha", ANN, conf_id=2, track_id=2),
    ],
    "toc_downloads": [
        paper(1, "Alpha", ANN, KAI, entry_id=11, downloaded_at=NOON),
        paper(
            2, "Gamma", KAI, ANN, paper_type="Poster", entry_id=12, downloaded_at=NOON
        ),
    ],
    "rights_records": make_records(
        "rights_id title doi rights_granted email",
        (
            1,
            "Alpha \\pubDOI{10.5555/1}",
            "10.5555/1",
            "Full pdf 05-Apr-2021",
            "A@x.example see",
        ),
        (2, "Alpha full strip notes", "NA", "Full"),
        (3, f"{PI_TITLE} \\pubDOI{{10.5555/9}}", "10.5555/3", "Short pdf 03-Apr-2021"),
    ),
    "registrations": make_records(
        "reg_id p_title author_r username submitted p_type",
        (1, "Alpha", "Ann Cole", "ann@example.org", "1/4/21 9:00", "Full"),
        (2, "Alpha", "NA", " ANN@example.org", "2/4/21 9:00", "Full"),
        (3, "Gamma", "Oli Park", "oli@example.org", "2/4/21 10:00"),
    ),
    "review_rows": make_records(
        "row_id paper_key doi_check ref_check", (1, 1, "false", "OK"), (2, 2, "OK ")
    ),
    "check_edits": make_records(
        "edit_id row_id check_name check_value edited_at reviewer",
        *[(1, 1, "doi_check", "OK", NOON, "ana")] * 2,
        (2, 2, "ref_check", "FALSE", HALF_PAST, "ana"),
        (3, 9, "doi_check", "OK", LATER, "ana"),
    ),
}

EXPECTED_MATCHES = [(1, 1, "10.5555/1"), (2, 1, None)]
EXPECTED_STATUSES = [
    ("Alpha", YES, "Ann Cole"),
    *((title, NO, "N/A") for title in ("Alpha", "Beta", "alpha")),
]
EXPECTED_RATES = {
    ("Full Paper", "doi_check"): (0, 1, 1, 1.0),
    ("Full Paper", "ref_check"): (1, 0, 0, 0.0),
}

# Query name -> (columns to compare, expected rows).
EXPECTED_RESULTS = {
    "paper_authors": (
        "paper_key author_pos name_affiliation",
        [(1, 1, "Ann Cole:Univ X"), (1, 2, "Kai Lee:Lab; Y"), (2, 1, "Kai Lee:Lab; Y")]
        + [(2, 2, "Ann Cole:Univ X"), (3, 1, None), (4, 1, "Ann Cole:Univ X")],
    ),
    "invalid_papers": ("paper_key reason first_author_pos", [(3, "no_affiliation", 1)]),
    "catalog_upsert_downloads": (
        "track_id paper_pos origin record_id",
        [(1, 1, "download", 11), (1, 2, "download", 12), (2, 1, "catalog", 4)],
    ),
    "toc_download_diff": (
        "tracking change old_title new_title",
        [
            ("conf-p2", "changed", "Beta", "Gamma"),
            ("conf-p3", "withdrawn", PI_TITLE, None),
        ],
    ),
    "paper_title_history": (
        "paper_title run_no valid_from valid_to",
        [("Alpha", 1, None, None), ("Beta", 1, None, NOON), ("Gamma", 2, NOON, None)]
        + [(PI_TITLE, 1, None, NOON), ("alpha", 1, None, None)],
    ),
    "proceedings_reexport_changed": (
        "track_id line_no paper_title",
        [(1, 1, "Alpha"), (1, 2, "Gamma")],
    ),
    "registrations_affected_by_downloads": (
        "reg_id status_before status_after",
        [(3, "excluded", "included")],
    ),
    "full_list": (
        "paper_key list_pos country",
        [(1, 1, "Chile;Peru"), (2, 2, "Chile;Peru"), (4, 1, "Peru")],
    ),
    "summary_by_types": (
        "conf_id type n_papers",
        [(1, "Full Paper", 1), (1, "Poster", 1), (2, "Full Paper", 1)],
    ),
    "registration_join": (
        "paper_key reg_id r_status p_flag",
        [
            (1, 1, YES, "good"),
            (1, 2, NO, "good"),
            (2, None, NO, "good"),
            (4, None, NO, "good"),
        ]
        + [(None, 3, YES, "bad")],
    ),
    "unregistered_papers": (
        "p_title username",
        [("Alpha", " ANN@example.org"), ("Beta", "N/A"), ("alpha", "N/A")],
    ),
    "orphan_registrations": ("reg_id p_id r_status", [(3, "N/A", YES)]),
    "union_status_tables": (
        "p_title r_status author_r",
        [*EXPECTED_STATUSES, ("Gamma", YES, "Oli Park")],
    ),
    "track_status_incremental": ("p_title r_status author_r", EXPECTED_STATUSES),
    "reg_summary_by_tracks": (
        "conf_id r_status tag n_entries",
        [(1, YES, "main", 1), (1, NO, "main", 2), (1, YES, "N/A", 1), (1, NO, "N/A", 0)]
        + [(2, NO, "main", 1)],
    ),
    "track_entry_counts": (
        "conf_id tag entries",
        [
            (1, "main", 3),
            (1, "demo", 0),
            (1, "other", 1),
            (2, "main", 1),
            (2, "other", 0),
        ],
    ),
    "submission_rows": (
        "id track_id row_no",
        [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 1)],
    ),
    "rights_title_doi": (
        "p_title rights_type doi",
        [
            ("Alpha", "Full", "10.5555/1"),
            ("Alpha", "Full", None),
            ("On", "Short", "10.5555/3"),
        ],
    ),
    "doi_join_inner": ("rights_id paper_key doi", EXPECTED_MATCHES),
    "doi_join_left": (
        "rights_id paper_key doi",
        [*EXPECTED_MATCHES, (3, None, "10.5555/3")],
    ),
    "doi_join_right": (
        "rights_id paper_key",
        [(1, 1), (2, 1), (None, 2), (None, 3), (None, 4)],
    ),
    "doi_join_outer_guarded": (
        "rights_id paper_key",
        [(1, 1), (2, 1), (3, None), (None, 2), (None, 3)],
    ),
    "row_count_reconciliation": (
        "rights_rows paper_rows counts_equal",
        [(3, 3, True), (0, 1, False)],
    ),
    "check_value_violations": (
        "row_id check_name check_value",
        [(2, "doi_check", "OK ")],
    ),
    "checklist_review": (
        "row_id n_ok n_failed n_blank n_invalid overall_check",
        [(1, 1, 1, 5, 0, "FAIL"), (2, 0, 0, 6, 1, "OK")],
    ),
    "checklist_apply_edits": (
        "row_id doi_check ref_check n_edits overall_check",
        [(1, "OK", "OK", 1, "OK"), (2, "OK ", "FALSE", 1, "FAIL")],
    ),
    "checklist_refresh": (
        "paper_key action doi overall_check",
        [(1, "kept", "10.5555/1", "FAIL"), (2, "dropped", None, "OK")],
    ),
    "failed_check_notices": (
        "paper_key failed_checks lead_email other_emails",
        [(2, "ref_check", "kai@example.org", "ann@example.org")],
    ),
    "check_failure_rates": (
        "type check_name n_ok n_failed n_fixed failure_rate",
        [
            (
                paper_type,
                check,
                *EXPECTED_RATES.get((paper_type, check), (0, 0, 0, None)),
            )
            for paper_type in ("Full Paper", "Poster")
            for check in CHECKS
        ],
    ),
    "verdicts_at_deadline": (
        "row_id n_failed n_open n_later_edits",
        [(1, 0, 5, 0), (2, 0, 7, 1)],
    ),
    "registration_timeline": (
        "day n_new n_covered n_remaining",
        [(date(2021, 4, 1), 1, 1, 2)],
    ),
    "latest_registrations": (
        "reg_id author_r n_submissions",
        [(2, None, 2), (3, "Oli Park", 1)],
    ),
    "frequent_form_titles": ("title approx_count", [("alpha", 2), ("gamma", 1)]),
    "publication_readiness": (
        "paper_key verdict ready",
        [(1, "OK", True), (2, "FAIL", False), (3, "none", False), (4, "none", False)],
    ),
    "conference_scorecard": (
        "level n_papers n_with_doi n_registered n_addresses",
        [("track", 3, 1, 1, 3), ("conference", 3, 1, 1, 3), ("all", 4, 1, 1, 3)]
        + [("track", 1, 0, 0, 1), ("conference", 1, 0, 0, 1)],
    ),
    "country_participation": (
        "edition_year country n_papers n_international credit",
        [
            (2022, "Peru", 2, 2, 1.0),
            (2022, "Chile", 2, 2, 1.0),
            (2021, "Peru", 1, 0, 1.0),
        ],
    ),
    "top_affiliations": (
        "conf_id place affiliation n_papers n_lead",
        [(1, 1, "lab; y", 2, 1), (1, 2, "univ x", 2, 1), (2, 1, "univ x", 1, 1)],
    ),
    "returning_authors": (
        "edition_year n_authors n_new previous_year n_retained",
        [(2021, 1, 1, None, 0), (2022, 3, 2, 2021, 1)],
    ),
    "author_directory": (
        "name affiliation n_papers n_conferences",
        [
            ("Ann Cole", "Univ X", 3, 2),
            ("Kai Lee", "Lab; Y", 2, 1),
            ("Eve Cole", None, 1, 1),
        ],
    ),
    "pending_rights_forms": (
        "rights_id contact state days_late",
        [(1, "a@x.example", "late", 2), (2, None, "unsigned", None)],
    ),
    "doi_audit": ("rights_id problem", [(2, "missing"), (3, "misprinted")]),
    "duplicate_title_fanout": (
        "p_title checklist_pairs registration_pairs",
        [("Alpha", 2, 2)],
    ),
    "export_delimiter_audit": (
        "paper_key author_pos field n_delimiters",
        [(1, 2, "affiliation", 1), (2, 1, "affiliation", 1)],
    ),
    "lead_contact_mismatch": (
        "paper_key contact_pos sequence_pos",
        [(2, 2, 2), (3, None, None)],
    ),
    "repeat_publications": ("paper_key first_paper_key kind", [(1, 4, "republished")]),
    "paper_type_crosswalk": (
        "form_type paper_type n_pairs share",
        [("Full", "Full Paper", 2, 1.0)],
    ),
    "cut_rights_title_recovery": ("paper_key rights_id doi", [(3, 3, "10.5555/3")]),
    "stream_registration_status": (
        "conf_id n_registered n_open",
        [(1, 1, 2), (2, 0, 1)],
    ),
    "stream_orphan_alerts": ("address p_title", [("oli@example.org", "Gamma")]),
    "stream_form_dedup": (
        "reg_id author_r",
        [(1, "Ann Cole"), (2, None), (3, "Oli Park")],
    ),
    "stream_daily_registrations": (
        "day n_submissions n_named",
        [(date(2021, 4, 1), 1, 1), (date(2021, 4, 2), 2, 1)],
    ),
    "stream_checklist_verdicts": (
        "row_id first_verdict overall_check n_flips last_flip_at",
        [(1, "FAIL", "OK", 1, NOON), (2, "OK", "FAIL", 1, HALF_PAST)],
    ),
    "stream_review_sessions": (
        "started_at ended_at n_edits n_rows",
        [(NOON, HALF_PAST, 2, 2), (LATER, LATER, 1, 1)],
    ),
    "stream_doi_assignment": ("paper_key rights_id doi", [(1, 1, "10.5555/1")]),
}


@pytest.fixture(scope="module")
def results(request, tmp_path_factory, spark):
    data_dir = write_tables(tmp_path_factory.mktemp("known"), **RECORDS)
    return run_concurrently(
        request, lambda name: get_all_queries()[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(collect_rows(results[name].result(), *columns.split()), expected)


def test_nested_page_ranges_are_flagged_as_overlaps_not_gaps(spark):
    page_ranges = [(1, 2), (3, 5), (6, 8), (12, 14), (21, 30), (33, 34)]
    papers = [
        paper(start, "T", start_page=str(start), end_page=str(end))
        for start, end in page_ranges
    ]
    proofs = make_records(
        "proof_id paper_key start_page end_page", (1, 1, "x", "y"), (2, 1, "1", "20")
    )
    result_df = find_page_range_problems(
        make_df(spark, "papers", papers), make_df(spark, "page_proofs", proofs)
    )
    expected = {3: "overlap", 6: "overlap", 12: "overlap", 33: "gap"}
    assert dict(collect_rows(result_df, "paper_key", "problem")) == expected


def test_rights_record_is_not_assigned_to_multiple_papers(spark):
    author_by_title = {
        "Alpha": ANN,
        "Beta": ANN,
        "Gamma": KAI,
        "Delta": KAI,
        "Zeta": author("Eve"),
    }
    papers = [paper(key, *entry) for key, entry in enumerate(author_by_title.items())]
    rights = make_records(
        "rights_id title email",
        (7, "ALPHA", "ann@example.org"),
        (8, "Renamed", "kai@example.org"),
        (9, "Renamed Too", "eve@example.org"),
    )
    result_df = suggest_dois(
        make_df(spark, "papers", papers), make_df(spark, "rights_records", rights)
    )
    assert sorted(collect_rows(result_df, "paper_key", "rule", "rights_id")) == [
        (0, "title", 7),
        (1, "none", None),
        (2, "ambiguous", None),
        (3, "ambiguous", None),
        (4, "contact", 9),
    ]
