"""Allow or block pages using the most specific rule for their host and path.

Rules are compiled into a trie keyed by host labels (right to left), then by path segments. Each
page costs one trie traversal regardless of the number of rules, and no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# The trie is broadcast, and takes about 200 bytes per node in each Python worker.
MAX_NODES = 2_000_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERCASE_TABLE = str.maketrans(_ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
_ROOT = 0


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class RuleTrie(NamedTuple):
    """A trie of URL rules.

    ``edges`` maps a node and a host label, or a path segment with its trailing slash, to the child
    node. ``endings`` maps a node to the rules that terminate there, keyed by the partial last
    segment of their path (empty if the path ends in a slash).
    """

    edges: dict[tuple[int, str], int]
    endings: dict[int, dict[str, tuple[str, str]]]
    longest_ending: int

    @classmethod
    def compile(cls, rules: Iterable[Rule]) -> "RuleTrie":
        """Build the trie. A block rule overrides an allow rule for the same host and path."""
        edges, endings, longest_ending = {}, {}, 0
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
                raise ValueError(f"Not a rule: {verdict!r} for {host!r} and {path!r}.")
            host = host.translate(_LOWERCASE_TABLE)
            node = _ROOT
            *segments, last_segment = path.split("/")
            for edge_key in (
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = edges.setdefault((node, edge_key), len(edges) + 1)
            node_rules = endings.setdefault(node, {})
            if verdict == BLOCK or last_segment not in node_rules:
                node_rules[last_segment] = host + path, verdict
            longest_ending = max(longest_ending, len(last_segment))
        if len(edges) + sum(map(len, endings.values())) > MAX_NODES:
            raise ValueError(f"The rules need more than {MAX_NODES} nodes.")
        return cls(edges, endings, longest_ending)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the best matching rule's name and verdict: longest host, then longest path."""
        segments = path.split("/")
        directories = [f"{segment}/" for segment in segments[:-1]]
        for host_node in reversed(self._walk(_ROOT, reversed(host.split(".")))):
            for node, segment in reversed(
                list(zip(self._walk(host_node, directories), segments))
            ):
                if node_rules := self.endings.get(node):
                    for length in range(min(len(segment), self.longest_ending), -1, -1):
                        if matched_rule := node_rules.get(segment[:length]):
                            return matched_rule
        return None

    def _walk(self, node: int, edge_keys: Iterable[str]) -> list[int]:
        nodes = [node]
        for edge_key in edge_keys:
            if (nodes[-1], edge_key) not in self.edges:
                break
            nodes.append(self.edges[nodes[-1], edge_key])
        return nodes


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``carry`` columns plus ``host, path, rule, verdict`` for each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and
    the lookup is retried without the host's userinfo, port and trailing dot, so that these cannot
    bypass a block rule. If that also finds no match, the verdict is ``default``.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        tuple(RuleTrie.compile(rules))
    )

    @F.arrow_udf("rule string, verdict string")
    def match_urls(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = RuleTrie(*broadcast_trie.value)
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        for hosts, paths in batches:
            pairs = zip(hosts.to_pylist(), paths.to_pylist())
            yield pa.array(
                [_match_rule(trie, host, path, default) for host, path in pairs],
                result_type,
            )

    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    result = match_urls(host, path)
    new_columns = {
        "host": host,
        "path": path,
        "rule": result["rule"],
        "verdict": result["verdict"],
    }
    passthrough_columns = (name for name in carry if name.lower() not in new_columns)
    return pages.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def _match_rule(
    trie: RuleTrie, host: str, path: str, default: str
) -> tuple[str | None, str]:
    if matched_rule := trie.match(host, path):
        return matched_rule
    normalized_host = re.sub(r"\.?(:[0-9]*)?\Z", "", host.rpartition("@")[2])
    matched_rule = normalized_host != host and trie.match(normalized_host, path)
    return None, matched_rule[1] if matched_rule else default
