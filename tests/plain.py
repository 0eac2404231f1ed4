"""Plain Python equivalents of the library's helpers, used by the brute-force reference queries."""

import csv
import io
import re
import unicodedata
from datetime import datetime
from os.path import commonprefix
from xml.etree import ElementTree

from colophon.functions.cells import MISSING_TOKENS
from colophon.schemas import AUTHOR_FIELDS, FORM_FIELDS, RIGHTS_HEADERS
from tests.support import load


def cell(text):
    return None if text in MISSING_TOKENS else text


def normalize_email(email):
    return (email or "").strip().lower() or None


def words(text):
    decomposed = unicodedata.normalize("NFKD", text or "")
    unaccented = "".join(
        c for c in decomposed if unicodedata.category(c)[0] != "M"
    ).lower()
    return "".join(
        c if unicodedata.category(c)[0] in "LN" else " " for c in unaccented
    ).split()


def parse_form_time(text):
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?):(\d\d)", text or "", re.ASCII)
    if not match:
        return None
    day, month, year, hour, minute = map(int, match.groups())
    try:
        return datetime(2000 + year, month, day, hour, minute)
    except ValueError:
        return None


def get_authors(paper):
    block = (paper["authors"] or [None])[-1] or {}
    return [
        entry or dict.fromkeys(AUTHOR_FIELDS) for entry in block.get("author") or []
    ]


def full_name(person):
    parts = (person[f"{part}_name"] for part in ("first", "middle", "last"))
    return " ".join(part for part in parts if part is not None)


def get_author_emails(paper):
    return {
        normalize_email(person["email_address"]) for person in get_authors(paper)
    } - {None}


def all_have_fields(persons, *fields):
    return all(person[field] is not None for person in persons for field in fields)


def parse_paper_number(paper, preamble):
    parts = (paper["event_tracking_number"] or "").split(preamble) if preamble else []
    match = re.fullmatch(r"[+-]?[0-9]+", parts[1].strip()) if len(parts) > 1 else None
    return int(match[0]) if match and -(2**31) <= int(match[0]) < 2**31 else None


def clean_title(record):
    title = cell(record["title"])
    return title and re.split(r"\\|full strip notes", title)[0].rstrip()


def load_forms(data_dir):
    return [
        {**form, **{name: cell(form[name]) for name in FORM_FIELDS}}
        for form in load(data_dir, "registrations")
    ]


def find_orphan_forms(data_dir):
    titles = {
        (paper["conf_id"], paper["paper_title"]) for paper in load(data_dir, "papers")
    }
    return [
        form
        for form in load_forms(data_dir)
        if (form["conf_id"], form["p_title"]) not in titles
    ]


def read_toc(content):
    """Parse the papers from a table-of-contents XML file, or return None if it is malformed."""

    def extract_fields(element, names):
        return {name: element.findtext(name) or None for name in names}

    try:
        root = ElementTree.fromstring(content.encode())
    except ElementTree.ParseError:
        return None
    return [
        {
            **extract_fields(
                paper, ("paper_type", "paper_title", "event_tracking_number")
            ),
            "authors": [
                {
                    "author": [
                        extract_fields(entry, AUTHOR_FIELDS)
                        for entry in block.findall("author")
                    ]
                }
                for block in paper.findall("authors")
            ],
        }
        for paper in root.findall("paper")
    ]


def get_manifest_error(content):
    lines = [line.split() for line in content.removesuffix("\n").split("\n")]
    if not content:
        return "empty"
    if any(len(tokens) != 2 for tokens in lines):
        return "token_count"
    return "reserved_tag" if any(tag in ("other", "N/A") for tag, _ in lines) else None


def read_manifest(content):
    """Return a tag-to-path mapping, or None if the manifest is invalid."""
    tokens = content.split()
    return None if get_manifest_error(content) else dict(zip(tokens[::2], tokens[1::2]))


def read_csv(content):
    """Return the header and null-padded rows; both are empty for an unclosed quote or extra fields."""
    text = content.removeprefix("\ufeff") + "\nthe end"
    *rows, sentinel = (row for row in csv.reader(io.StringIO(text, newline="")) if row)
    if sentinel != ["the end"] or not rows or max(map(len, rows)) > len(rows[0]):
        return [], []
    header, *data_rows = rows
    return header, [
        [*map(cell, row), *[None] * (len(header) - len(row))] for row in data_rows
    ]


def read_rights(content):
    header, rows = read_csv(content)
    if not {"Title", "DOI"} <= set(header):
        return None
    column_indices = {
        column: header.index(name)
        for column, name in RIGHTS_HEADERS.items()
        if name in header
    }
    null_record = dict.fromkeys(RIGHTS_HEADERS)
    return [
        {**null_record, **{column: row[i] for column, i in column_indices.items()}}
        for row in rows
    ]


def read_form(content):
    header, rows = read_csv(content)
    return [dict(zip(FORM_FIELDS, row)) for row in rows] if len(header) == 6 else None


def bounded_edit_distance(a, b, limit):
    """Return the edit distance between two strings, or ``limit + 1`` if it exceeds ``limit``."""
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or limit == 0:
        return min(len(a) + len(b), limit + 1)
    return 1 + min(
        bounded_edit_distance(a[i:], b[j:], limit - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def nearest(keys_by_node, sources):
    """Map each reachable non-source node to (hops, nearest source) using multi-source BFS.

    Nodes that share a key are adjacent. Ties resolve to the lowest source.
    """
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        hops += 1
        source_by_key = {
            key: frontier[n]
            for n in sorted(frontier, key=frontier.get)[::-1]
            for key in keys_by_node[n]
        }
        frontier = {
            node: min(source_by_key[key] for key in keys if key in source_by_key)
            for node, keys in keys_by_node.items()
            if node not in visited
            and node not in sources
            and not keys.isdisjoint(source_by_key)
        }
        visited.update({node: (hops, source) for node, source in frontier.items()})
    return visited


def groups(keys_by_node):
    """Yield the connected components, treating nodes that share a key as adjacent."""
    remaining = dict(keys_by_node)
    while remaining:
        start = next(iter(remaining))
        component = {start, *nearest(remaining, {start})}
        remaining = {
            node: keys for node, keys in remaining.items() if node not in component
        }
        yield component


def max_matching_size(candidates_by_node):
    """Return the size of a maximum bipartite matching between nodes and their candidates."""
    node_by_candidate = {}

    def try_augment(node, visited):
        for candidate in candidates_by_node[node]:
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in node_by_candidate or try_augment(
                    node_by_candidate[candidate], visited
                ):
                    node_by_candidate[candidate] = node
                    return True
        return False

    return sum(try_augment(node, set()) for node in candidates_by_node)
