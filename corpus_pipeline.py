"""Turn raw documents into token ids for training: filter, deduplicate, clean and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
``labels`` and ``benchmark``. All but the last stage return rows of ``docs`` with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.corpus import filter_trusted_documents, without
from colophon.llm.decontamination import decontaminate
from colophon.llm.jaccard_join import drop_near_duplicates
from colophon.llm.perplexity_filter import apply_perplexity_filter
from colophon.llm.pieces import encode_pieces, load_codec
from colophon.llm.queries import PIECE_MODEL, read, resolve_tokenizer_path
from colophon.llm.secret_scan import redact_secrets
from colophon.storage.scratch import materialize, drop_materialized


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or whose perplexity is an outlier relative to trusted text."""
    scored_df = apply_perplexity_filter(
        docs, filter_trusted_documents(docs, read(spark, sf_dir, "labels"))
    )
    return without(docs, materialize(scored_df.where(~F.col("kept"))))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null text are kept."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, piece_ids, n_pieces, round_trip``. Null text has no pieces."""
    return encode_pieces(docs, load_codec(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_df)
    return docs
