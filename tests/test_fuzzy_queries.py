"""Test the fuzzy-matching queries against brute-force pairwise reference implementations."""

import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from colophon.plans import audits, recovery
from tests import plain
from tests.plain import normalize_email, get_author_emails, get_authors
from tests.support import assert_same_rows, load, make_registration, write_tables

words = cache(plain.words)


def group_papers_by(data_dir, *columns):
    groups = defaultdict(list)
    for paper in load(data_dir, "papers"):
        groups[tuple(paper[column] for column in columns)].append(paper)
    return groups


def test_orphan_recovery(spark, data_dir):
    preambles = {
        track["track_id"]: track["preamble"] for track in load(data_dir, "tracks")
    }
    papers_by_conf = group_papers_by(data_dir, "conf_id")

    def matches_title(form, paper):
        return words(form["p_title"]) == words(paper["paper_title"]) != []

    def matches_number(form, paper):
        id_match = re.fullmatch("[0-9]+", (form["p_id"] or "").strip())
        number = plain.parse_paper_number(paper, preambles.get(paper["track_id"]))
        return (
            id_match
            and int(id_match[0]) == number
            and normalize_email(form["username"]) in get_author_emails(paper)
        )

    def suggest_paper(form):
        for rule, predicate in (("title", matches_title), ("number", matches_number)):
            if keys := [
                p["paper_key"]
                for p in papers_by_conf[(form["conf_id"],)]
                if predicate(form, p)
            ]:
                return rule, len(keys), min(keys)
        return "none", 0, None

    expected = [
        (f["reg_id"], f["conf_id"], *suggest_paper(f))
        for f in plain.find_orphan_forms(data_dir)
    ]
    assert_same_rows(recovery.orphan_recovery(spark, data_dir), expected)


def test_missing_doi_recovery(spark, data_dir):
    papers_by_title = group_papers_by(data_dir, "conf_id", "paper_title")
    unmatched_rights = defaultdict(list)
    matched_keys = set()
    for record in load(data_dir, "rights_records"):
        key = (record["conf_id"], plain.clean_title(record))
        if key in papers_by_title and key[1] is not None:
            matched_keys.add(key)
        else:
            unmatched_rights[record["conf_id"]].append(record)

    def matches_title(paper, record):
        return words(plain.clean_title(record)) == words(paper["paper_title"]) != []

    def get_contact_email(record):
        return next(iter((plain.cell(record["email"]) or "").lower().split()), None)

    def get_dedup_key(paper):
        return tuple(words(paper["paper_title"])) or paper["paper_key"]

    def build_suggestion(rule, candidates, eligible):
        ids = [(record["rights_id"], plain.cell(record["doi"])) for record in eligible]
        return rule, len(candidates), *min(ids, default=(None, None))

    def suggest_doi(paper):
        records = unmatched_rights[paper["conf_id"]]
        competing_papers = [
            other for other in unmatched_papers if other["conf_id"] == paper["conf_id"]
        ]
        if candidates := [record for record in records if matches_title(paper, record)]:
            return build_suggestion("title", candidates, candidates)
        candidates = [
            record
            for record in records
            if get_contact_email(record) in get_author_emails(paper)
        ]
        candidates = [
            record
            for record in candidates
            if not any(matches_title(p, record) for p in competing_papers)
        ]
        competing_papers = [
            p
            for p in competing_papers
            if not any(matches_title(p, record) for record in records)
        ]
        competing_emails = {
            email
            for p in competing_papers
            if get_dedup_key(p) != get_dedup_key(paper)
            for email in get_author_emails(p)
        }
        unambiguous = [
            record
            for record in candidates
            if get_contact_email(record) not in competing_emails
        ]
        return build_suggestion(
            "contact" if unambiguous else "ambiguous" if candidates else "none",
            candidates,
            unambiguous,
        )

    unmatched_papers = [
        paper
        for key in papers_by_title.keys() - matched_keys
        for paper in papers_by_title[key]
    ]
    expected = [
        (paper["paper_key"], paper["conf_id"], *suggest_doi(paper))
        for paper in unmatched_papers
    ]
    assert_same_rows(recovery.missing_doi_recovery(spark, data_dir), expected)


def test_repeat_publications(spark, data_dir):
    conferences = {conf["conf_id"]: conf for conf in load(data_dir, "conferences")}

    def chronological_key(paper):
        dates = map(
            conferences.get(paper["conf_id"], {}).get, ("edition_year", "deadline")
        )
        return [(date is None, date) for date in dates], paper["paper_key"]

    seen_by_title, expected = defaultdict(list), []
    for paper in sorted(load(data_dir, "papers"), key=chronological_key):
        title = tuple(words(paper["paper_title"]))
        prior_matches = [
            other
            for other in seen_by_title[title]
            if get_author_emails(other) & get_author_emails(paper)
        ]
        if title and prior_matches:
            ids = [
                record[key]
                for record in (paper, prior_matches[0])
                for key in ("paper_key", "conf_id")
            ]
            expected.append([*ids, "duplicate" if ids[1] == ids[3] else "republished"])
        seen_by_title[title].append(paper)
    assert expected
    assert_same_rows(audits.repeat_publications(spark, data_dir), expected)


def test_orphan_near_titles(spark, data_dir):
    papers_by_conf = group_papers_by(data_dir, "conf_id")
    title_counts = Counter(
        (f["conf_id"], f["p_title"])
        for f in plain.find_orphan_forms(data_dir)
        if f["p_title"]
    )
    expected = []
    for (conf_id, title), count in title_counts.items():
        distances = [
            (
                plain.bounded_edit_distance(
                    title.lower(), paper_title.lower(), limit=3
                ),
                paper["paper_key"],
                paper_title,
            )
            for paper in papers_by_conf[(conf_id,)]
            if (paper_title := paper["paper_title"]) is not None
        ]
        if distances and (nearest := min(distances))[0] <= 3:
            expected.append((conf_id, title, *nearest[1:], nearest[0], count))
    assert expected
    assert_same_rows(recovery.orphan_near_titles(spark, data_dir), expected)


@pytest.mark.parametrize("n_others", [0, 300])
def test_near_titles_handle_null_keys_and_duplicates_in_small_and_large_conferences(
    spark, tmp_path, n_others
):
    paper_rows = [
        (1, 1, "Graphs"),
        (2, 1, "Grapes"),
        (3, None, "Graphs"),
        (4, 1, None),
        (5, 1, ""),
    ]
    paper_rows += [(6, 2, "Streams"), (6, 2, "Streams")]
    form_rows = [
        (1, 1, "Grapxs"),
        (1, 1, "Grapxs"),
        (2, None, "GRAPHS"),
        (3, None, "Graphs"),
    ]
    form_rows += [
        (4, 1, None),
        (5, 1, "NA"),
        (6, 1, "ab"),
        (7, 2, "Stream"),
        (8, 3, "Graphs"),
    ]
    for key in range(100, 100 + n_others):
        paper_rows += [(key, 1, f"Accepted {key}"), (-key, None, f"Accepted {key}")]
        form_rows += [
            (key, 1, f"{key} is like no paper"),
            (-key, None, f"{key} is like no paper"),
        ]
    tables_dir = write_tables(
        tmp_path,
        papers=[
            dict(zip(("paper_key", "conf_id", "paper_title"), row))
            for row in paper_rows
        ],
        registrations=[
            make_registration(key, title, conf_id=conf_id)
            for key, conf_id, title in form_rows
        ],
    )
    expected = [(1, "Grapxs", 1, "Graphs", 1, 2), (None, "GRAPHS", 3, "Graphs", 0, 1)]
    expected += [(1, "ab", 5, "", 2, 1), *[(2, "Stream", 6, "Streams", 1, 1)] * 2]
    assert_same_rows(recovery.orphan_near_titles(spark, tables_dir), expected)


def test_misfiled_registration_search(spark, data_dir):
    tokenized_papers = [
        (p, set(words(p["paper_title"]))) for p in load(data_dir, "papers")
    ]
    tokenized_forms = [
        (form, set(words(form["p_title"])))
        for form in plain.find_orphan_forms(data_dir)
    ]
    expected = [
        (form["reg_id"], paper["paper_key"], paper["conf_id"], len(a & b) / len(a | b))
        for form, a in tokenized_forms
        if len(a) >= 5
        for paper, b in tokenized_papers
        if len(b) >= 5
        and form["conf_id"] != paper["conf_id"]
        and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert expected
    assert_same_rows(recovery.misfiled_registration_search(spark, data_dir), expected)


def test_rights_author_mismatch(spark, data_dir):
    def normalize_names(names):
        return [tuple(words(name)) for name in names if words(name)]

    papers_by_title = group_papers_by(data_dir, "conf_id", "paper_title")
    expected = []
    for record in load(data_dir, "rights_records"):
        title = plain.clean_title(record)
        entries = (record["author"] or "").split(";")
        rights_names = normalize_names(
            entry.partition(":")[0] for entry in entries if ":" in entry
        )
        for paper in (
            papers_by_title[record["conf_id"], title] if title is not None else []
        ):
            if (
                paper_names := normalize_names(map(plain.full_name, get_authors(paper)))
            ) != rights_names:
                counts = len(set(rights_names) - set(paper_names)), len(
                    set(paper_names) - set(rights_names)
                )
                mismatch_type = "names" if any(counts) else "order"
                expected.append(
                    (record["rights_id"], paper["paper_key"], mismatch_type, *counts)
                )
    assert expected
    assert_same_rows(audits.rights_author_mismatch(spark, data_dir), expected)


def test_registrant_author_check(spark, data_dir):
    def is_named(author, form):
        first = words(author["first_name"])
        last = words(author["last_name"])
        return first and last and set(first + last) <= set(words(form["author_r"]))

    papers_by_title = group_papers_by(data_dir, "conf_id", "paper_title")
    expected = []
    for form in plain.load_forms(data_dir):
        for paper in (
            papers_by_title[form["conf_id"], form["p_title"]]
            if form["author_r"]
            else []
        ):
            named_positions = [
                pos
                for pos, author in enumerate(get_authors(paper), 1)
                if is_named(author, form)
            ]
            from_author = normalize_email(form["username"]) in get_author_emails(paper)
            pair = (form["reg_id"], paper["paper_key"])
            expected.append(
                (
                    *pair,
                    len(named_positions),
                    min(named_positions, default=None),
                    from_author,
                )
            )
    assert_same_rows(audits.registrant_author_check(spark, data_dir), expected)
