"""Tests that sketch-based approximate queries stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta, timezone
from math import ceil, floor

from colophon.plans import attendance, overview
from tests import plain
from tests.support import load, collect_rows


def test_approx_distinct_authors_within_five_percent(spark, data_dir):
    years = {c["conf_id"]: c["edition_year"] for c in load(data_dir, "conferences")}
    emails_by_group = defaultdict(list)
    for paper in load(data_dir, "papers"):
        year = str(years.get(paper["conf_id"]) or "N/A")
        for person in plain.get_authors(paper):
            country = (
                "N/A" if person["country"] in (None, "None") else person["country"]
            )
            group_keys = {
                "cell": (year, country),
                "year": (year, "*"),
                "country": ("*", country),
            }
            if email := plain.normalize_email(person["email_address"]):
                for level, group_key in {**group_keys, "all": ("*", "*")}.items():
                    emails_by_group[(level, *group_key)].append(email)
    estimates = collect_rows(overview.approx_distinct_authors(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(emails_by_group)
    for *group_key, n_mentions, estimate in estimates:
        mentions = emails_by_group[tuple(group_key)]
        assert n_mentions == len(mentions)
        assert abs(estimate - len(set(mentions))) <= max(2, 0.05 * len(set(mentions)))


def test_approx_lead_time_quantiles_within_one_percent_rank_error(spark, data_dir):
    deadlines = {c["conf_id"]: c["deadline"] for c in load(data_dir, "conferences")}
    lead_hours_by_conf = defaultdict(list)
    for form in plain.load_forms(data_dir):
        submitted_at = plain.parse_form_time(form["submitted"])
        deadline = deadlines.get(form["conf_id"])
        if submitted_at and deadline:
            lead_time = deadline - submitted_at.replace(tzinfo=timezone.utc)
            lead_hours_by_conf[form["conf_id"]].append(lead_time / timedelta(hours=1))
    estimates = collect_rows(attendance.approx_lead_time_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(lead_hours_by_conf)
    for conf_id, n, n_late, *quantiles in estimates:
        sorted_hours = sorted(lead_hours_by_conf[conf_id])
        assert (n, n_late) == (
            len(sorted_hours),
            sum(hours < 0 for hours in sorted_hours),
        )
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = max(floor((probability - 0.01) * n), 1)
            max_rank = min(ceil((probability + 0.01) * n) + 1, n)
            assert sorted_hours[min_rank - 1] <= value <= sorted_hours[max_rank - 1]
