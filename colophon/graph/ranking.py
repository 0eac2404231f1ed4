"""Author PageRank, using a random walk from an author to a paper to one of its authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize, materialize_and_count

# Checkpointing the scores limits both query plan size and recomputation after an executor failure.
_STEPS_PER_CHECKPOINT = 2


def compute_random_walk_scores(
    edges: DataFrame, n_steps: int, damping: float
) -> DataFrame:
    """Return ``address, n_papers, score`` after ``n_steps`` on distinct ``paper_key, address`` edges.

    Scores propagate through papers, so a paper with n authors needs n edges rather than n squared.
    """
    edges = materialize(edges)
    authors, n_authors = materialize_and_count(
        edges.groupBy("address")
        .agg(F.count("*").alias("n_papers"))
        .withColumn("author", F.monotonically_increasing_id())
    )
    # These edges are shuffled in every iteration, so replace email addresses with numeric IDs.
    indexed_edges = materialize(
        null_safe_join(edges, authors, ["address"]).drop("address")
    )
    uniform_score = 1 / max(n_authors, 1)
    scores = authors.select("author", F.lit(uniform_score).alias("score"))
    # Each window partition is bounded: it holds one paper's authors, which came from one record.
    contribution = F.avg(F.col("score") / F.col("n_papers")).over(
        Window.partitionBy("paper_key")
    )
    for step in range(1, n_steps + 1):
        scores = (
            null_safe_join(indexed_edges, scores, ["author"])
            .select("author", contribution.alias("share"))
            .groupBy("author")
            .agg(
                ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
                    "score"
                )
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < n_steps:
            scores = materialize(scores)
    return authors.join(scores, "author").drop("author")
