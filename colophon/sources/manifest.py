"""Parser for the track manifest: one line per track, with its tag and table-of-contents path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.status import NOT_AVAILABLE, OTHER_TRACK
from colophon.functions.text import TOKEN_PATTERN
from colophon.sources.uploads import RECORD_METADATA_COLUMNS, Aliases, explode_records

# The report groups registrations without a paper under these tags, so no track may use them.
RESERVED_TAGS = (OTHER_TRACK, NOT_AVAILABLE)


def parse_manifests(uploads: DataFrame, aliases: Aliases) -> DataFrame:
    """Parse manifests into one ``tag, listed_path`` record per track.

    Repeated tags are deduplicated, keeping the first occurrence's position and the last one's path.
    """
    tokenized_lines = F.transform(
        F.split(F.regexp_replace("content", r"\n\z", ""), "\n"),
        lambda line: F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0),
    )
    entries = F.transform(
        "lines",
        lambda tokens, i: F.struct(
            F.get(tokens, 0).alias("tag"),
            i.alias("line"),
            F.get(tokens, 1).alias("listed_path"),
        ),
    )
    tracks = F.zip_with(
        _find_tag_boundaries(step=-1),
        _find_tag_boundaries(step=1),
        lambda first, last: F.struct(
            first.line, last.dropFields("line").alias("track")
        ),
    )
    return explode_records(
        uploads.withColumn("lines", tokenized_lines).withColumn(
            "by_tag", F.sort_array(entries)
        ),
        F.sort_array(tracks).track,
        {
            "empty": F.col("content") == "",
            "token_count": F.exists("lines", lambda tokens: F.size(tokens) != 2),
            "reserved_tag": F.exists(
                "by_tag", lambda entry: entry.tag.isin(*RESERVED_TAGS)
            ),
        },
    ).select(*RECORD_METADATA_COLUMNS, "record.*")


def _find_tag_boundaries(step: int) -> Column:
    """Return the ``by_tag`` entries whose tag differs from that of the entry at offset ``step``."""
    return F.filter(
        "by_tag", lambda entry, i: ~entry.tag.eqNullSafe(F.get("by_tag", i + step).tag)
    )
