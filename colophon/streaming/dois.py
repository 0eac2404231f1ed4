"""Match papers to their DOIs as soon as both the paper and its rights record have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.titles import TITLE_KEY, get_granted_dois, with_title_key
from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.scaling.work import run_concurrently
from colophon.storage.tables import AppendOnlyTable
from colophon.streaming.live import LiveTable

_TITLE_SCHEMA = "conf_id BIGINT, p_title STRING, arrival STRING"
_PAPER_SCHEMA = f"{_TITLE_SCHEMA}, paper_key BIGINT, tag STRING"
_RIGHTS_RECORD_SCHEMA = f"{_TITLE_SCHEMA}, rights_id BIGINT, doi STRING"
_PAIR_SCHEMA = "paper_key BIGINT, rights_id BIGINT, conf_id BIGINT, tag STRING, p_title STRING, doi STRING"


class DoiAssignments(LiveTable):
    """Papers joined to rights records by title, one row per pair. Start it with both streams.

    Either side may arrive arbitrarily late. Spark's stream-stream join would keep all rows for a
    title in a single task's state. Instead, each side is appended to a log, and each micro-batch is
    joined to the other side's log with a batch join, which can split a skewed title across tasks.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._papers = AppendOnlyTable(
            spark, f"{location}/papers", _PAPER_SCHEMA, TITLE_KEY
        )
        self._records = AppendOnlyTable(
            spark, f"{location}/rights", _RIGHTS_RECORD_SCHEMA, TITLE_KEY
        )
        self._pairs = AppendOnlyTable(
            spark, f"{location}/pairs", _PAIR_SCHEMA, ["paper_key"]
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _prepare(self, papers: DataFrame, rights: DataFrame) -> DataFrame:
        keyed_papers = (
            with_title_key(papers)
            .select(*TITLE_KEY, "paper_key", "tag")
            .dropna(subset="p_title")
        )
        return union_by_name(
            [
                keyed_papers,
                get_granted_dois(rights).select(*TITLE_KEY, "rights_id", "doi"),
            ]
        )

    def _commit(self, batch: DataFrame, label: str) -> None:
        labelled_batch = batch.withColumn("arrival", F.lit(label))
        new_papers, new_rights = run_concurrently(
            self.spark,
            lambda: self._papers.append(
                labelled_batch.dropna(subset="paper_key"), label
            ),
            lambda: self._records.append(
                labelled_batch.dropna(subset="rights_id"), label
            ),
        )
        existing_papers = self._papers.rows_of(new_rights).where(
            F.col("arrival") != label
        )
        join_inputs = [
            (new_papers, self._records.rows_of(new_papers)),
            (existing_papers, new_rights),
        ]
        pairs = union_by_name(
            null_safe_join(left, right.drop("arrival"), TITLE_KEY)
            for left, right in join_inputs
        )
        self._pairs.append(pairs, label)
