"""Helpers for building small test tables and comparing results as plain Python rows."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colophon.plans.sql import build_statement
from colophon.schemas import TABLE_SCHEMAS
from colophon.storage import filesystem, releases


def author(first, last="Cole", **fields):
    """Build a complete synthetic author record; ``fields`` override the defaults."""
    defaults = {
        "affiliation": "Univ X",
        "email_address": f"{first}@example.org".lower(),
    }
    return {"first_name": first, "last_name": last, **defaults, **fields}


def paper(key, title, *authors, **fields):
    defaults = {"conf_id": 1, "track_id": 1, "tag": "main", "paper_type": "Full Paper"}
    identifiers = {
        "paper_key": key,
        "paper_title": title,
        "event_tracking_number": f"conf-p{key}",
    }
    return {**defaults, **identifiers, "authors": [{"author": list(authors)}], **fields}


def make_registration(key, title, attendee="Ann Cole", **fields):
    return {
        "reg_id": key,
        "conf_id": 1,
        "p_title": title,
        "author_r": attendee,
        **fields,
    }


def make_upload(key, path, content, **fields):
    defaults = {"conf_id": 1, "preamble": "conf-p"}
    return {**defaults, "file_id": key, "path": path, "content": content, **fields}


def build_toc_xml(*papers):
    """Serialize the given paper records as table-of-contents XML."""

    def render_fields(record, names):
        texts = {
            name: escape(record.get(name) or "", {"\r": "&#13;"}) for name in names
        }
        return "".join(f"<{name}>{text}</{name}>" for name, text in texts.items())

    def render_authors(authors):
        entries = "\n".join(
            f"<author>{render_fields(person or {}, person or ())}</author>"
            for person in authors
        )
        return f"<authors>{entries}</authors>"

    paper_fields = ("paper_type", "paper_title", "event_tracking_number")
    elements = (
        render_fields(record, paper_fields)
        + "".join(
            render_authors((entry or {}).get("author") or [])
            for entry in record["authors"] or []
        )
        for record in papers
    )
    body = "".join(f"<paper>{element}</paper>\n" for element in elements)
    return f'<?xml version="1.0"?>\n<erights_record><parent_data/>\n{body}</erights_record>\n'


def make_arrow_table(name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark, name, records):
    """Create a DataFrame with the schema of table ``name``. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_tables(output_dir, **records):
    """Write all tables as Parquet and return the directory. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


@cache
def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_query_sql(data_dir, name):
    """Run a query's SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(build_statement(name)))


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table into a list of tuples, with timestamps as naive UTC."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, record.values())) for record in table.to_pylist()
    ]


def assert_same_rows(actual, expected):
    """Assert the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_to_comparable_row, _to_row_list(rows)))
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def read_sheet_bytes(sheet_dir):
    """Return the concatenated bytes of a sheet's part files, in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(sheet_dir).glob("[!_.]*"))
    )


def read_sheet_rows(sheet_dir):
    return list(
        csv.reader(read_sheet_bytes(sheet_dir).decode().splitlines(keepends=True))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df, metric):
    """Sum a shuffle metric over the executed plan. The DataFrame must already have been collected."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def run_concurrently(request, run):
    """Return ``run(name)`` futures for the module's selected tests that have a ``name`` parameter.

    Queries on small tables are dominated by Spark scheduling latency, so several can run at once.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    names = {
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in sorted(names)}


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(table):
    """Inject a failure between writing and publishing ``table``, and assert that the block raises."""

    def failing_create_marker(spark, path):
        if f"/{table}/_published/" in path:
            raise InterruptedError("stopped on purpose")
        filesystem.create_marker(spark, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(releases, "create_marker", failing_create_marker)
        yield


def _to_row_list(rows):
    return collect_rows(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_comparable_row(row):
    return tuple(f"{value:.8e}" if isinstance(value, float) else value for value in row)
