"""Tests for affiliation canonicalization, attendee parsing and session grouping on synthetic data."""

from collections import Counter, defaultdict
from itertools import combinations
from math import hypot, log
from random import Random
from statistics import mean

from colophon.operators.attendees import build_attendee_list
from colophon.operators.institutions import canonicalize_affiliations
from colophon.operators.programme import draft_sessions
from colophon.plans import attendance, overview
from tests import plain
from tests.support import (
    assert_same_rows,
    author,
    make_df,
    load,
    paper,
    make_registration,
    collect_rows,
)

# (canonical name, email domain) -> spelling variants used at that institution.
INSTITUTIONS = {
    ("University of Erewhon", "erewhon.example"): [
        "Univ. of Erewhon",
        "UNIVERSITY OF EREWHON ",
        "Dept. of Physics, The University of Erewhon",
        "University of Erewhon, Ruritania, Republic of",
        "University of Erewhon: Optics Group",
        "Univeristy of Erewhon",
    ],
    ("Erewhon University", "eu.example"): ["Erewhon University, Port Town"],
    ("Université de Lilliput", "lilliput.example"): ["Universite de Lilliput"],
    ("Laputa Institute of Technology", "lit.example"): ["Laputa Tech", "LIT"],
    ("University of Oz, North", "north.example"): [],
    ("University of Oz, Emerald City", "emerald.example"): [],
    ("Acme Labs, Inc.", "acme.example"): ["Acme Laboratories"],
    ("Acne Labs", "acne.example"): [],
    ("School of Mines", "mines.example"): [],
}


def test_canonicalization_merges_variants_but_not_similar_institutions(spark):
    def make_author(affiliation, domain):
        fields = {"email_address": f"ann@{domain}", "country": "Ruritania, Republic of"}
        return author("Ann", affiliation=affiliation, **fields)

    known_authors = [
        make_author(spelling, domain)
        for (name, domain), variants in INSTITUTIONS.items()
        for spelling in [name, name, name, *variants]
    ]
    other_authors = [
        make_author("Guest College", "erewhon.example"),
        make_author(" ", "x"),
        make_author(None, "x"),
    ]
    multi_affiliation = "Acme Laboratories;; Univ. of Erewhon ;Acme Labs, Inc."
    authors = [
        *known_authors,
        *other_authors,
        make_author(multi_affiliation, "acme.example"),
        None,
    ]
    papers_df = make_df(spark, "papers", [paper(1, "T", *authors)])
    expected = [
        (spelling, name)
        for (name, _), variants in INSTITUTIONS.items()
        for spelling in [name, *variants]
    ]
    expected.append((multi_affiliation, "Acme Labs, Inc.; University of Erewhon"))
    result_df = canonicalize_affiliations(papers_df).select(
        "affiliation", "canonical_name"
    )
    assert_same_rows(result_df, [*expected, ("Guest College", "Guest College")])


def test_every_affiliation_maps_to_an_observed_spelling(spark, data_dir):
    spellings = [
        person["affiliation"]
        for p in load(data_dir, "papers")
        for person in plain.get_authors(p)
    ]
    spellings = [spelling for spelling in spellings if spelling and spelling.strip()]
    rows = collect_rows(overview.affiliation_canonical_names(spark, data_dir))
    assert sorted(row[0] for row in rows for _ in range(row[2])) == sorted(spellings)
    canonical_names = {name for row in rows for name in row[1].split("; ")}
    assert canonical_names <= {
        part.strip() for spelling in spellings for part in spelling.split(";")
    }


def test_attendees_are_split_normalized_and_deduplicated(spark):
    raw_names = [
        "Ann Cole and JORG DAHL",
        "Cole, Ann",
        "Dr. A. Cole\n(student)",
        "Eve Fox, Sandy  Anderson; PhD",
        "EVE FOX & K. Lee",
        "TBD",
        " ",
        "NA",
    ]
    forms = [make_registration(key, "T", text) for key, text in enumerate(raw_names)]
    forms.append(make_registration(9, "T", "A. Cole", conf_id=2))
    authors = [
        author("Ann", middle_name="B."),
        author("Jörg", "Dahl"),
        author("Kai", "Lee"),
    ]
    papers = [paper(1, "T", *authors, author("Kim", "Lee"), None)]
    result_df = build_attendee_list(
        make_df(spark, "registrations", forms), make_df(spark, "papers", papers)
    )
    assert sorted(collect_rows(result_df)) == [
        (1, "Ann B. Cole", True, "ann@example.org", 3, 0),
        (1, "Eve Fox", False, None, 2, 3),
        (1, "Jörg Dahl", True, "jörg@example.org", 1, 0),
        (1, "K. Lee", False, None, 1, 4),
        (1, "Sandy Anderson", False, None, 1, 3),
        (2, "A. Cole", False, None, 1, 9),
    ]


def test_attendee_parsing_handles_commas_and_middle_names(spark):
    names_by_input = {
        "Wei Ming Li; Wei Hua Li; Wei Li; Wei H. Li": [
            "Wei Ming Li",
            "Wei Hua Li",
            "Wei Li",
        ],
        "Cole, Ann, Dahl, Jorg": ["Ann Cole", "Jorg Dahl"],
        "van der Berg, Jan Willem": ["Jan Willem van der Berg"],
        "Ann Cole, Bob": ["Ann Cole", "Bob"],
        "Ruiz Sol, Ana": ["Ana Ruiz Sol"],
    }
    forms = [
        make_registration(key, "T", text, conf_id=key)
        for key, text in enumerate(names_by_input)
    ]
    papers = [paper(1, "T", author("Ana", "Ruiz Sol"), conf_id=4)]
    result_df = build_attendee_list(
        make_df(spark, "registrations", forms), make_df(spark, "papers", papers)
    )
    expected = [
        (key, name)
        for key, names in enumerate(names_by_input.values())
        for name in names
    ]
    assert_same_rows(result_df.select("conf_id", "attendee"), expected)


def test_attendees_are_unique_per_conference(spark, data_dir):
    rows = collect_rows(
        attendance.attendee_name_extraction(spark, data_dir), "conf_id", "attendee"
    )
    assert (
        len({(conf_id, *plain.words(name)) for conf_id, name in rows}) == len(rows) > 0
    )


def test_sessions_group_by_topic_and_ignore_common_words(spark):
    topics = (
        ["glaciers"] * 7 + ["compilers"] * 5 + ["bees"] * 5 + ["tides"] * 3 + [None]
    )
    titles = [
        topic and f"Towards a Study of {topic.title()}, no. 2" for topic in topics
    ]
    papers_df = make_df(
        spark, "papers", [paper(key, title) for key, title in enumerate(titles)]
    )
    sessions = dict(collect_rows(draft_sessions(papers_df), "paper_key", "session"))
    expected = [*["glaciers 1"] * 4, *["glaciers 2"] * 3, *topics[7:-1], "open session"]
    assert sessions == dict(enumerate(expected))


def test_most_frequent_word_of_long_title_can_be_its_topic(spark):
    rare_words = [f"rare{letter}" for letter in "abcdefghi"]
    titles = [f"Glaciers {' '.join(rare_words)}", *["Glaciers"] * 7]
    for letter, word in zip("abcdefghi", rare_words):
        titles += [f"theme{letter} {word}", *[f"theme{letter}"] * 4]
    papers_df = make_df(
        spark, "papers", [paper(key, title) for key, title in enumerate(titles)]
    )
    assert (
        dict(collect_rows(draft_sessions(papers_df), "paper_key", "topic"))[0]
        == "glaciers"
    )


def test_every_paper_gets_one_slot_and_a_topic_from_its_title(spark, data_dir):
    programme = collect_rows(overview.session_topic_groups(spark, data_dir))
    slots_by_session = defaultdict(list)
    for conf_id, session, slot, topic, _, title in programme:
        assert topic is None or topic in plain.words(title)
        slots_by_session[conf_id, session].append(slot)
    assert all(
        sorted(slots) == [1, 2, 3, 4, 5][: len(slots)]
        for slots in slots_by_session.values()
    )
    paper_keys = [record["paper_key"] for record in load(data_dir, "papers")]
    assert sorted(row[4] for row in programme) == sorted(paper_keys)


def test_session_coherence_exceeds_random_baseline(spark, sample_dir):
    programme = sorted(collect_rows(overview.session_topic_groups(spark, sample_dir)))
    titles = [set(plain.words(row[-1])) for row in programme]
    doc_freq = Counter(word for title in titles for word in title)
    idf = {word: log(len(titles) / count) for word, count in doc_freq.items()}

    def norm(title):
        return hypot(*map(idf.get, title))

    def mean_cosine_similarity(assigned_titles):
        sessions = defaultdict(list)
        for row, title in zip(programme, assigned_titles):
            sessions[row[:2]].append(title)
        return mean(
            norm(a & b) ** 2 / norm(a) / norm(b)
            for session in sessions.values()
            for a, b in combinations(filter(None, session), 2)
        )

    rng = Random(0)
    shuffled = sorted(
        zip(programme, titles), key=lambda pair: (pair[0][0], rng.random())
    )
    assert mean_cosine_similarity(titles) > 3 * mean_cosine_similarity(
        title for _, title in shuffled
    )
    assert "aware" not in {row[3] for row in programme}
