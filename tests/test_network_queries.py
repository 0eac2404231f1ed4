"""Compare the graph queries with single-machine reference implementations."""

from collections import Counter, defaultdict

from colophon.plans import network
from tests import plain
from tests.plain import normalize_email, get_author_emails, get_authors, words
from tests.support import assert_same_rows, load


def get_conference_authors(paper):
    return {(paper["conf_id"], email) for email in get_author_emails(paper)}


def test_author_identity_clusters(spark, data_dir):
    authors_by_email = defaultdict(list)
    for person in (
        person for paper in load(data_dir, "papers") for person in get_authors(paper)
    ):
        authors_by_email[normalize_email(person["email_address"])].append(person)

    def get_identity_keys(person):
        fields = ("first_name", "last_name", "affiliation")
        name_key = tuple(" ".join(words(person[field])) for field in fields)
        return [key for key in ((person["profile_id"],), name_key) if all(key)]

    keys_by_email = {
        email: {key for person in authors for key in get_identity_keys(person)}
        for email, authors in authors_by_email.items()
        if email and len({person["last_name"] for person in authors} - {None}) <= 3
    }
    expected = [
        (email, min(group), len(group))
        for group in plain.groups(keys_by_email)
        for email in group
    ]
    assert_same_rows(network.author_identity_clusters(spark, data_dir), expected)


def test_coauthor_groups(spark, data_dir):
    papers = {paper["paper_key"]: paper for paper in load(data_dir, "papers")}
    expected = [
        (key, papers[key]["conf_id"], min(group), len(group))
        + (len({papers[member]["tag"] for member in group}),)
        for group in plain.groups(
            {key: get_conference_authors(p) for key, p in papers.items()}
        )
        for key in group
    ]
    assert_same_rows(network.coauthor_groups(spark, data_dir), expected)


def test_author_influence_rank(spark, data_dir):
    emails_per_paper = [get_author_emails(paper) for paper in load(data_dir, "papers")]
    n_papers = Counter(email for emails in emails_per_paper for email in emails)
    scores = dict.fromkeys(n_papers, 1 / len(n_papers))
    for _ in range(10):
        previous_scores, scores = scores, dict.fromkeys(n_papers, 0.15 / len(n_papers))
        for emails in emails_per_paper:
            paper_score = sum(
                previous_scores[email] / n_papers[email] for email in emails
            )
            for email in emails:
                scores[email] += 0.85 * paper_score / len(emails)
    expected = [(email, n_papers[email], score) for email, score in scores.items()]
    assert_same_rows(network.author_influence_rank(spark, data_dir), expected)


def test_stand_in_presenters(spark, data_dir):
    papers = {paper["paper_key"]: paper for paper in load(data_dir, "papers")}
    registered_titles = {
        (f["conf_id"], f["p_title"])
        for f in plain.load_forms(data_dir)
        if f["author_r"]
    }
    registered_keys = {
        key
        for key, p in papers.items()
        if (p["conf_id"], p["paper_title"]) in registered_titles
    }
    nearest = plain.nearest(
        {key: get_conference_authors(p) for key, p in papers.items()}, registered_keys
    )
    expected = [
        (key, papers[key]["conf_id"], *nearest.get(key, (None, None)))
        for key in papers.keys() - registered_keys
    ]
    assert_same_rows(network.stand_in_presenters(spark, data_dir), expected)


def test_presenter_coverage(spark, data_dir):
    forms_with_attendee = [
        form for form in plain.load_forms(data_dir) if form["author_r"]
    ]
    attendees = {
        (form["conf_id"], normalize_email(form["username"]))
        for form in forms_with_attendee
    }
    candidates = defaultdict(dict)
    for paper in load(data_dir, "papers"):
        candidates[paper["conf_id"]][paper["paper_key"]] = (
            get_conference_authors(paper) & attendees
        )
    expected = [
        (
            conf_id,
            len(papers),
            sum(map(bool, papers.values())),
            plain.max_matching_size(papers),
        )
        for conf_id, papers in candidates.items()
    ]
    assert_same_rows(network.presenter_coverage(spark, data_dir), expected)
