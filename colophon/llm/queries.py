"""Queries that run each operator on a data directory. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.corpus import filter_trusted_documents
from colophon.llm.decontamination import flag_contaminated
from colophon.llm.jaccard_join import find_similarity_components
from colophon.llm.language_id import identify_languages, train_language_trees
from colophon.llm.likelihood_ratio import apply_quality_rules, fit_log_ratios
from colophon.llm.partenum import SimilarityConfig
from colophon.llm.perplexity_filter import apply_perplexity_filter
from colophon.llm.pieces import encode_pieces, load_codec
from colophon.llm.repeated_spans import remove_repeated_spans
from colophon.llm.secret_scan import RULES, scan_secrets
from colophon.llm.token_store import read_token_store, write_token_store
from colophon.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from colophon.sources.tables import get_table_path
from colophon.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    docs = read(spark, data_dir)
    trusted = filter_trusted_documents(docs, read(spark, data_dir, "labels"))
    return apply_perplexity_filter(docs, trusted).drop("text_key")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.85 on four-word shingles)."""
    components = find_similarity_components(
        read(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the ``held_out`` quarter."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_trees(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, carry=("doc_id", "held_out"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_store(
        read(spark, data_dir), store_path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    return read_token_store(spark, store_path, with_ids=False)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, likelihood-ratio score and whether it is kept."""
    docs = read(spark, data_dir)
    trusted = filter_trusted_documents(docs, read(spark, data_dir, "labels"))
    scored = apply_quality_rules(docs, fit_log_ratios(docs, trusted))
    return scored.select(*scored.drop("score").columns, "score")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_spans(read(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's plaintext secrets, and spans for all secrets."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    plaintext = F.filter("findings", lambda finding: finding.depth == 0)
    counts = (
        F.size(plaintext) - F.size(F.array_remove(plaintext.kind, kind))
        for kind in RULES
    )
    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in zip(RULES, counts)),
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and locate the largest match in each."""
    return flag_contaminated(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``SITE_RULES``."""
    return classify_urls(read(spark, data_dir, "pages"), SITE_RULES)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(
        read(spark, data_dir), load_codec(resolve_tokenizer_path(PIECE_MODEL))
    )
