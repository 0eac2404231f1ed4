"""Reconcile conference papers, publishing rights and registrations on Apache Spark."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from colophon.jobs.batch import JOBS, BatchRun
from colophon.jobs.checklist import build_checklist_from_files
from colophon.jobs.export import export_proceedings
from colophon.jobs.records import load_records
from colophon.jobs.report import ENTRIES, build_report_from_files
from colophon.jobs.review import review_checklist
from colophon.plans.directory import get_all_queries
from colophon.scaling.joins import JOIN_TYPES
from colophon.schemas import CHECKS
from colophon.session import build_session
from colophon.storage.releases import get_current_release_path, publish


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        print(options.run(spark or build_session(), options))
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"colophon: {error}", file=sys.stderr)
        return 1
    return 0


def _export(spark: SparkSession, options: Namespace) -> str:
    """Turn tables of contents into the publisher's CSV."""
    export_proceedings(
        spark, options.source, options.output, options.strict, csv_names=True
    )
    return get_current_release_path(spark, options.output)


def _checklist(spark: SparkSession, options: Namespace) -> str:
    """Build a track's blank checklist, with every paper's DOI."""
    inputs = (options.rights, options.toc, options.preamble)
    choices = (options.checks, options.mode, options.strict)
    build_checklist_from_files(spark, *inputs, options.output, *choices)
    return get_current_release_path(spark, options.output)


def _review(spark: SparkSession, options: Namespace) -> str:
    """Validate a filled-in checklist and give each row its verdict."""
    review_checklist(spark, options.checklist, options.output, options.checks)
    return get_current_release_path(spark, options.output)


def _report(spark: SparkSession, options: Namespace) -> str:
    """Report which of a conference's papers have somebody registered."""
    inputs = (options.manifest, options.form)
    choices = (options.base_folder, options.strict, options.flags)
    build_report_from_files(spark, *inputs, options.output, *choices)
    folder = get_current_release_path(spark, options.output)
    entries = spark.read.parquet(f"{folder}/{ENTRIES}").orderBy("tag").toLocalIterator()
    return "\n".join([*(f"{table.tag}: {table.entries}" for table in entries), folder])


def _batch(spark: SparkSession, options: Namespace) -> str:
    """Run or resume the jobs for all uploaded conferences."""
    ledger = BatchRun(spark, options.output).run(options.source, options.jobs)
    tally = ledger.groupBy("job", "state").count().orderBy("job", "state")
    return "\n".join(
        f"{job}: {count} {state}" for job, state, count in tally.take(2 * len(JOBS))
    )


def _load(spark: SparkSession, options: Namespace) -> str:
    """Turn uploads into a folder of record tables for the queries."""
    return load_records(spark, options.source, options.output, dict(options.alias))


def _query(spark: SparkSession, options: Namespace) -> str:
    """Run a ready-made query and write its result as Parquet."""
    with publish(spark, options.output) as release:
        get_all_queries()[options.name](spark, options.data_dir).write.parquet(
            release.folder
        )
    return release.folder


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="colophon", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, **inputs: str) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        for name, meaning in {
            **inputs,
            "output": "where to publish the result",
        }.items():
            choices = list(get_all_queries()) if name == "name" else None
            own.add_argument(name, metavar=name, choices=choices, help=meaning)
        own.set_defaults(run=run)
        return own

    uploads = "a folder with a subfolder per conference, or a .parquet table of uploads"
    export = command(_export, source=f"an XML file, {uploads}")
    checklist = command(
        _checklist,
        rights="the publisher's rights export",
        toc="the track's table of contents",
        preamble="what precedes the paper number in its tracking numbers",
    )
    review = command(_review, checklist="the filled-in CSV sheets, or a .parquet table")
    report = command(
        _report, manifest="the list of tracks", form="the registration form's export"
    )
    batch = command(_batch, source=uploads)
    load = command(_load, source=uploads)
    command(_query, name="one of: %(choices)s", data_dir="the folder of record tables")

    checklist.add_argument(
        "--mode", choices=JOIN_TYPES, default="inner", help="what to keep unmatched"
    )
    report.add_argument(
        "--base-folder", default=".", help="where the manifest's paths start"
    )
    report.add_argument(
        "--flags", action="store_true", help="mark each status good or bad"
    )
    load.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("FOUND", "EXPECTED"),
        help="read an XML element or rights column under another name; may be repeated",
    )
    batch.add_argument("--jobs", nargs="+", choices=list(JOBS), default=list(JOBS))
    for own in (checklist, review):
        own.add_argument(
            "--checks", nargs="+", default=CHECKS, help="the check columns"
        )
    for own in (export, checklist, report):
        own.add_argument(
            "--keep-going",
            dest="strict",
            action="store_false",
            help="quarantine broken files and incomplete papers instead of failing",
        )
    return parser
