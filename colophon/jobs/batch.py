"""Resumable batch run of the export, checklist and report jobs for all uploaded conferences.

The ledger has one row per conference and job. It records whether the required files were found, a
fingerprint of the uploads and the output ``folder``. A row is committed only after its output is
complete, so readers that use the ledger never see partial output. Later runs skip rows whose
uploads are unchanged, which lets interrupted runs resume and makes nightly runs incremental.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.jobs import checklist, export, report
from colophon.operators.files import (
    checklist_needs,
    summarize_completeness,
    export_needs,
    report_needs,
)
from colophon.scaling.joins import matched
from colophon.scaling.work import run_concurrently, build_range_predicates
from colophon.sources.intake import TOCS, Intake, UploadKind
from colophon.sources.uploads import FILE_COLUMNS, read_uploads
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize_and_count, short_lived
from colophon.storage.tables import UpsertTable

_LEDGER_SCHEMA = (
    "conf_id BIGINT, job STRING, state STRING, n_needed INT, n_absent INT, n_broken INT, "
    "first_problem STRING, fingerprint BIGINT, folder STRING"
)


class Job(NamedTuple):
    """A job definition: the upload kinds to parse, the required files and the output writer."""

    kinds: Sequence[UploadKind]
    needs: Callable[[Intake], DataFrame]
    write: Callable[[Intake, str], DataFrame]


JOBS = {
    "export": Job([TOCS], export_needs, export.write_export),
    "checklist": Job(
        checklist.UPLOAD_KINDS, checklist_needs, checklist.write_checklists
    ),
    "report": Job(report.KINDS, report_needs, report.write_reports),
}


class BatchRun:
    """Run batch jobs and manage their outputs and ledger under one output path."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.ledger = UpsertTable(
            spark, f"{output}/ledger", _LEDGER_SCHEMA, ["conf_id", "job"]
        )
        self._committing = Lock()

    def run(
        self, source: str, jobs: Sequence[str] = tuple(JOBS), wave_size: int = 300_000
    ) -> DataFrame:
        """Run the pending ``jobs`` for the uploads at ``source`` and return the ledger.

        Work is committed in waves of about ``wave_size`` ledger rows, so an interruption loses at
        most one wave. Each wave rescans the uploads, except where they are clustered by conference.
        """
        if not jobs or set(jobs) - set(JOBS):
            raise ValueError(f"The jobs must be among {', '.join(JOBS)}.")
        uploads = read_uploads(self.spark, source)
        pending, n_pending = materialize_and_count(self._pending(uploads, jobs))
        n_waves = ceil(n_pending / wave_size) or 1
        for predicate in build_range_predicates(pending, "conf_id", n_waves):
            with short_lived(self.spark):
                self._run_wave(uploads.where(predicate), pending.where(predicate))
        return self.ledger.read()

    def folder(self, conf_id: int, job: str) -> str:
        """Return the release path of the current output for a conference and job."""
        predicate = (F.col("conf_id") == conf_id) & (F.col("job") == job)
        if entry := self.ledger.read().where(predicate).first():
            return entry.folder
        raise FileNotFoundError(f"The {job} of conference {conf_id} has not been run.")

    def _pending(self, uploads: DataFrame, jobs: Sequence[str]) -> DataFrame:
        requested = (
            uploads.groupBy("conf_id")
            .agg(F.bit_xor(F.xxhash64(*FILE_COLUMNS)).alias("fingerprint"))
            .withColumn("job", F.explode(F.lit(sorted(set(jobs)))))
        )
        return requested.join(
            self.ledger.read(), ["conf_id", "job", "fingerprint"], "left_anti"
        )

    def _run_wave(self, uploads: DataFrame, pending: DataFrame) -> None:
        count_exprs = [F.count_if(F.col("job") == name) for name in JOBS]
        n_conferences, *pending_counts = pending.agg(
            F.count_distinct("conf_id"), *count_exprs
        ).first()
        counts_by_job = {
            name: count
            for name, count in zip(JOBS, pending_counts, strict=True)
            if count
        }
        kinds = {kind for name in counts_by_job for kind in JOBS[name].kinds}
        intake = Intake.read(matched(uploads, pending, ["conf_id"]), kinds)
        tasks = []
        for name, count in counts_by_job.items():
            job_pending = pending.where(F.col("job") == name)
            job_intake = intake if count == n_conferences else intake.only(job_pending)
            tasks.append(partial(self._run_job, name, job_intake, job_pending))
        run_concurrently(self.spark, *tasks)

    def _run_job(self, name: str, intake: Intake, pending: DataFrame) -> None:
        with publish(self.spark, f"{self.output}/{name}") as release:
            JOBS[name].write(intake, release.folder)
        entries = summarize_completeness(pending, JOBS[name].needs(intake)).join(
            pending, "conf_id"
        )
        with self._committing:
            self.ledger.upsert(entries.withColumn("folder", F.lit(release.folder)))
