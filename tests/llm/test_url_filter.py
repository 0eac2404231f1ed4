"""Tests for the rule trie (vs. a linear scan) and the URL query (vs. its SQL statement)."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import queries, url_filter
from colophon.llm.statements import URL_VERDICTS
from colophon.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, classify_urls
from tests.llm.support import make_documents_df, run_sql
from tests.support import assert_same_rows, get_physical_plan, collect_rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/{}".format)
RULES = st.lists(
    st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=30
)

CASES = {
    "https://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://a.net/ES/?u=http://b.net/es/": ("a.net", "/ES/", None, ALLOW),
    "://\xc9.net/fr/a\nb": ("\xc9.net", "/fr/a\nb", "net/fr/", BLOCK),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    "http://me@a.net.:80/es/": ("me@a.net.:80", "/es/", None, BLOCK),
    f"x://net/es/{'a/' * 50_000}": ("net", f"/es/{'a/' * 50_000}", "net/es/", BLOCK),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@settings(deadline=None, database=None, max_examples=300)
@given(RULES, HOSTS, PATHS)
def test_selects_longest_match_and_prefers_block_on_ties(rules, host, path):
    matches = [
        (len(rule.host), len(rule.path), rule.host + rule.path, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie.compile(rules).match(host, path) == (
        max(matches)[2:] if matches else None
    )


def test_classifies_edge_case_urls(spark):
    records = [*enumerate(CASES), (None, None), (None, None)]
    pages_df = make_documents_df(spark, records, ("page_id", "url")).withColumnRenamed(
        "row", "host"
    )
    expected = [(page_id, *CASES[url]) for page_id, url in records]
    assert_same_rows(classify_urls(pages_df, queries.SITE_RULES), expected)
    assert_same_rows(
        run_sql(URL_VERDICTS, pages=pages_df.select("page_id", "url")), expected
    )
    assert collect_rows(classify_urls(pages_df.limit(0), [])) == []


def test_rejects_rule_set_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="more than 5"):
        RuleTrie.compile(queries.SITE_RULES)


def test_query_matches_sql_and_prunes_unused_columns(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    plan = get_physical_plan(verdicts_df)
    assert "Exchange" not in plan and "html" not in plan and plan.count("judge(") == 1
    assert_same_rows(
        verdicts_df,
        run_sql(URL_VERDICTS, pages=queries.read(spark, sample_dir, "pages")),
    )
