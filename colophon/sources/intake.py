"""Ingestion of each conference's latest uploads, parsed once and shared by downstream jobs."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.scaling.joins import matched, union_by_name, unmatched
from colophon.scaling.work import run_concurrently, spread
from colophon.schemas import (
    FORM_RECORD_SCHEMA,
    MANIFEST_RECORD_SCHEMA,
    PAPER_SCHEMA,
    RIGHTS_RECORD_SCHEMA,
)
from colophon.sources.delimited import parse_forms, parse_rights
from colophon.sources.manifest import parse_manifests
from colophon.sources.toc import parse_tocs
from colophon.sources.uploads import (
    FORM_FILENAME,
    MANIFEST_FILENAME,
    RIGHTS_FILENAME,
    Aliases,
    ParseResult,
    get_latest_uploads,
    is_toc,
    split_files_and_records,
)
from colophon.storage.scratch import materialize


class UploadKind(NamedTuple):
    """An upload type, defined by its filter predicate, parser, position column and record schema."""

    selects: Callable[[], Column]
    parser: Callable[[DataFrame, Aliases], DataFrame]
    position: str
    schema: str

    def scan(self, uploads: DataFrame) -> ParseResult:
        """Parse uploads of this kind lazily, so every action on the result parses them again."""
        return split_files_and_records(
            self.parser(spread(uploads, "conf_id", "file_id"), {}), self.position
        )

    def parse(self, uploads: DataFrame, aliases: Aliases | None = None) -> ParseResult:
        """Parse uploads of this kind once and materialize their records."""
        parsed_df = self.parser(
            spread(uploads, "conf_id", "file_id"), dict(aliases or {})
        )
        return split_files_and_records(materialize(parsed_df), self.position)


TOCS = UploadKind(is_toc, parse_tocs, "paper_pos", PAPER_SCHEMA)
MANIFESTS = UploadKind(
    lambda: F.col("path") == MANIFEST_FILENAME,
    parse_manifests,
    "track_pos",
    MANIFEST_RECORD_SCHEMA,
)
RIGHTS_EXPORTS = UploadKind(
    lambda: F.col("path") == RIGHTS_FILENAME,
    parse_rights,
    "record_no",
    RIGHTS_RECORD_SCHEMA,
)
FORMS = UploadKind(
    lambda: F.col("path") == FORM_FILENAME, parse_forms, "record_no", FORM_RECORD_SCHEMA
)
ALL_UPLOAD_KINDS = (TOCS, MANIFESTS, RIGHTS_EXPORTS, FORMS)


class Intake:
    """Conferences that have uploads, with their latest parsed files exposed as ``intake[kind]``."""

    def __init__(
        self, conferences: DataFrame, parse_results: Mapping[UploadKind, ParseResult]
    ):
        self.spark = conferences.sparkSession
        self.conferences = conferences
        self._parsed = parse_results

    @classmethod
    def read(
        cls,
        uploads: DataFrame,
        kinds: Iterable[UploadKind],
        aliases: Aliases | None = None,
    ) -> "Intake":
        """Parse the latest uploads of the given kinds, classifying each file by its path."""
        latest_df = get_latest_uploads(uploads)
        uploads_by_kind = {kind: latest_df.where(kind.selects()) for kind in kinds}
        parse_results = _parse_uploads(uploads.sparkSession, uploads_by_kind, aliases)
        return cls(uploads.select("conf_id").distinct(), parse_results)

    @classmethod
    def of(cls, uploads_by_kind: Mapping[UploadKind, DataFrame]) -> "Intake":
        """Parse uploads that are already grouped by kind, regardless of their paths."""
        conferences = union_by_name(
            df.select("conf_id") for df in uploads_by_kind.values()
        ).distinct()
        return cls(
            conferences, _parse_uploads(conferences.sparkSession, uploads_by_kind)
        )

    def __getitem__(self, kind: UploadKind) -> ParseResult:
        return self._parsed[kind]

    def only(self, conferences: DataFrame) -> "Intake":
        """Return an intake filtered to the given conferences."""
        return self._narrowed(lambda df: matched(df, conferences, ["conf_id"]))

    def without(self, conferences: DataFrame) -> "Intake":
        """Return an intake that excludes the given conferences."""
        return self._narrowed(lambda df: unmatched(df, conferences, ["conf_id"]))

    def _narrowed(
        self, filter_fn: Callable[[DataFrame, Aliases], DataFrame]
    ) -> "Intake":
        parse_results = {
            kind: ParseResult(*map(filter_fn, result))
            for kind, result in self._parsed.items()
        }
        return Intake(filter_fn(self.conferences), parse_results)


def _parse_uploads(
    spark: SparkSession,
    uploads_by_kind: Mapping[UploadKind, DataFrame],
    aliases: Aliases | None = None,
) -> dict[UploadKind, ParseResult]:
    parse_actions = (
        partial(kind.parse, df, aliases) for kind, df in uploads_by_kind.items()
    )
    return dict(
        zip(uploads_by_kind, run_concurrently(spark, *parse_actions), strict=True)
    )
