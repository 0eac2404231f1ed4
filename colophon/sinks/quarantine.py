"""Quarantine for rejected input and rejection reasons, so one bad record does not fail a job."""

from pyspark.sql import DataFrame

QUARANTINE_DIR = "quarantine"


class RejectedInputError(ValueError):
    """Raised when a run in strict mode encounters input that it cannot process."""


def write_quarantine(
    rejects: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write rejected records to a release and return them. If ``strict``, raise if any exist."""
    path = f"{folder}/{QUARANTINE_DIR}"
    rejects.write.parquet(path)
    quarantined_df = rejects.sparkSession.read.schema(rejects.schema).parquet(path)
    if strict and (n_rejects := quarantined_df.count()):
        raise RejectedInputError(f"{n_rejects} item(s) were rejected; see {path}.")
    return quarantined_df
