"""Draft a programme by clustering each conference's papers into sessions by title similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.text import words
from colophon.scaling.joins import null_safe_join, union_by_name, unmatched
from colophon.scaling.ordering import number_rows
from colophon.storage.scratch import materialize, drop_materialized

OPEN_SESSION = "open session"

# Stop words of three or more letters; shorter words are filtered out separately.
_STOP_WORDS = """
    about across and are aware based between can demo does driven for free from how into its keynote
    need new not oriented over paper poster the their through toward towards under using via what
    when why with without
""".split()

_TOPIC_KEY = ["conf_id", "topic"]


def draft_sessions(papers: DataFrame, session_size: int = 5) -> DataFrame:
    """Assign each paper a ``session`` of at most ``session_size`` papers and a ``slot`` within it.

    Titles are represented as TF-IDF vectors. Each paper selects its highest-scoring word, where the
    score is the mean similarity to other titles containing the word times the number of candidate
    papers, capped at ``session_size``. A word selected by enough papers becomes a ``topic``.
    Unassigned papers repeat this with a lower minimum topic size each round, and finally join the
    closest existing topic. Papers with no matching topic go into open sessions, and large topics
    are split evenly. Titles are compared with each word's summed title vector, never pairwise.
    """
    if session_size < 2:
        raise ValueError("A session must have room for at least two papers.")
    candidates = _compute_topic_affinities(papers)
    assignments = []
    for min_topic_size in sorted(
        {session_size, (session_size + 2) // 2, 2}, reverse=True
    ):
        unassigned = (
            unmatched(candidates, union_by_name(assignments), ["paper_key"])
            if assignments
            else candidates
        )
        assignments.append(
            materialize(_assign_topics(unassigned, min_topic_size, session_size))
        )
    assignments.append(_assign_remaining_papers(candidates, union_by_name(assignments)))
    topics = union_by_name(assignments).select("paper_key", "topic")
    paper_details = papers.select("paper_key", "conf_id", "tag", "paper_title")
    papers_with_topic = paper_details.join(topics, "paper_key", "left")
    numbered = number_rows(papers_with_topic, _TOPIC_KEY, ["tag", "paper_key"], "place")
    n_sessions = F.ceil(F.col("count") / session_size)
    session_index = F.floor((F.col("place") - 1) * n_sessions / F.col("count"))
    session_name = F.concat_ws(
        " ",
        F.coalesce("topic", F.lit(OPEN_SESSION)),
        F.when(n_sessions > 1, session_index + 1),
    )
    return _with_group_count(numbered, _TOPIC_KEY).select(
        "conf_id",
        session_name.alias("session"),
        (F.col("place") - F.ceil(session_index * F.col("count") / n_sessions))
        .cast("int")
        .alias("slot"),
        "topic",
        "paper_key",
        "paper_title",
    )


def _compute_shared_tfidf_weights(papers: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF weights for words shared by multiple titles in a conference."""
    tokens = materialize(
        papers.select("paper_key", "conf_id", words("paper_title").alias("words"))
        .select(
            "paper_key", "conf_id", F.explode(F.array_distinct("words")).alias("word")
        )
        .where(F.col("word").rlike(r"\p{L}{3}") & ~F.col("word").isin(_STOP_WORDS))
    )
    idf_by_word = tokens.groupBy("word").agg(
        F.log1p(papers.count() / F.count("*")).alias("idf")
    )
    l2_norm = F.sqrt(F.sum(F.pow("idf", 2)).over(Window.partitionBy("paper_key")))
    weights = materialize(
        null_safe_join(
            _with_group_count(tokens, ["conf_id", "word"]), idf_by_word, ["word"]
        )
        .withColumn("weight", F.col("idf") / l2_norm)
        .where(F.col("count") > 1)
    )
    drop_materialized(tokens)
    return weights


def _compute_topic_affinities(papers: DataFrame) -> DataFrame:
    """Score each of a paper's shared words as a candidate topic.

    The ``affinity`` is the mean cosine similarity to the other titles containing that word.
    """
    weights = _compute_shared_tfidf_weights(papers)
    topics = weights.select(
        "paper_key",
        F.col("word").alias("topic"),
        (F.col("count") - 1).alias("n_others"),
    )
    topic_weights = weights.join(topics, "paper_key")
    weight_totals = topic_weights.groupBy(*_TOPIC_KEY, "word").agg(
        F.sum("weight").alias("total")
    )
    mean_cosine = F.sum(
        F.col("weight") * (F.col("total") - F.col("weight")) / F.col("n_others")
    )
    affinities = materialize(
        null_safe_join(topic_weights, weight_totals, [*_TOPIC_KEY, "word"])
        .groupBy("paper_key", *_TOPIC_KEY)
        .agg(F.round(mean_cosine, 9).alias("affinity"))
    )
    drop_materialized(weights)
    return affinities


def _assign_topics(
    candidates: DataFrame, min_topic_size: int, session_size: int
) -> DataFrame:
    """Assign each paper its best ``topic``, keeping those with ``count >= min_topic_size``."""
    meets_min_size = F.col("count") >= min_topic_size
    score = F.col("affinity") * F.least("count", F.lit(session_size))
    best_topics = (
        _with_group_count(candidates, _TOPIC_KEY)
        .where(meets_min_size)
        .groupBy("conf_id", "paper_key")
        .agg(F.max(F.struct(score, "topic")).topic.alias("topic"))
    )
    return _with_group_count(best_topics, _TOPIC_KEY).where(meets_min_size)


def _assign_remaining_papers(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Assign each remaining paper to the closest existing topic found in its title, if any."""
    topics = assignments.select(*_TOPIC_KEY).distinct()
    return (
        null_safe_join(
            unmatched(candidates, assignments, ["paper_key"]), topics, _TOPIC_KEY
        )
        .groupBy("paper_key")
        .agg(F.max(F.struct("affinity", "topic")).topic.alias("topic"))
    )


def _with_group_count(df: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(df, df.groupBy(keys).count(), keys)
