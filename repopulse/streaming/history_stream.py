"""Incremental history maintenance with Structured Streaming.

Payload files land in a folder over time, in any order, and one micro-batch may hold
several runs or only part of one. ``fetch_runs`` and ``repo_listings`` are static
lookups. Each micro-batch is folded into the stored history with the same selection,
look-back, keys and run precedence as the batch refresh, so once every file has been
processed the history equals the batch refresh over everything landed, whatever the
arrival order, batch sizes or restarts.

- Views, clones, referrers and labels: a payload row holds a repository's whole answer
  for a run, so the micro-batch rows are folded in directly.
- Commits: a run's commits may span files. The runs a micro-batch touches are
  recomputed from the files landed so far, then folded in; the recomputed batch of a
  run is a superset of any partial one, so it replaces it. A few ranges of run ids are
  pushed to the scan, so files and row groups of other runs are skipped.
- General: a run's snapshot needs its pulls, commits and errors, which land as three
  streams. Its key date is the run's own date, so every date a micro-batch touches is
  recomputed whole from the landed files and its partition replaced.

The stored history (with each row's run precedence) is the only state: no watermark,
no state store, so a late run still applies and loses to newer runs already stored.
The Structured Streaming checkpoint records which files were processed; replaying a
micro-batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import utc_date
from repopulse.operators.selection import runs_fetching
from repopulse.plans.histories import batches, fold, label_rows
from repopulse.plans.store import DatedHistory, LabelsHistory
from repopulse.schemas import LANDED
from repopulse.session import stored
from repopulse.sources import Landing

SOURCES: dict[str, tuple[str, ...]] = {
    "commits": ("commit_payloads",),
    "views": ("view_traffic",),
    "clones": ("clone_traffic",),
    "referrers": ("referrer_responses",),
    "referrers_by_site": ("referrer_responses",),
    "labels": ("issue_payloads",),
    "general": ("pull_payloads", "commit_payloads", "fetch_errors"),
}


# Ranges of run ids that are pushed to a scan at most.
RUN_RANGES = 16


def run_ranges(runs: DataFrame) -> Column:
    """A condition on ``run_id`` that a scan can use: the ranges that the given runs lie in.

    A run that lands late lies far from the others and gets a range of its own.
    """
    least, most = runs.agg(F.min("run_id"), F.max("run_id")).first()
    if least is None:
        return F.lit(False)
    width = (most - least) // RUN_RANGES + 1
    ranges = runs.groupBy(F.expr(f"(run_id - {least}) div {width}")).agg(F.min("run_id"), F.max("run_id")).collect()
    return reduce(lambda a, b: a | b, [F.col("run_id").between(low, high) for _, low, high in ranges])


class HistoryStream:
    """Keep one history up to date from payload files landing in folders.

    ``landing`` maps each source table of the metric to the folder its files land in;
    ``lookups`` gives the static ``fetch_runs`` and ``repo_listings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        metric: str,
        landing: dict[str, str],
        lookups: Landing,
        history_path: str,
        checkpoint_path: str,
        max_files_per_trigger: int | None = None,
    ):
        if metric not in SOURCES:
            raise ValueError(f"unknown metric {metric!r}")
        self.spark = spark
        self.metric = metric
        self.landing = {t: landing[t] for t in SOURCES[metric]}
        self.lookups = lookups
        self.history_path = history_path
        self.checkpoint_path = checkpoint_path
        self.max_files_per_trigger = max_files_per_trigger
        self.by_site = metric == "referrers_by_site"
        self.base = "referrers" if self.by_site else metric

    def store(self) -> DatedHistory | LabelsHistory:
        if self.metric == "labels":
            return LabelsHistory(self.spark, self.history_path)
        store = DatedHistory(self.spark, self.history_path, self.base)
        if self.by_site:
            store.keys = ["date", "repo", "site"]
        return store

    def _source(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(LANDED[table])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.landing[table])

    def _stream(self) -> DataFrame:
        tables = SOURCES[self.metric]
        if len(tables) == 1:
            return self._source(tables[0])
        # Several payload streams only signal which runs changed.
        out = None
        for t in tables:
            part = self._source(t).select("run_id")
            out = part if out is None else out.unionByName(part)
        return out

    def landed(self, touched_runs: DataFrame) -> Landing:
        """The landed rows of the given runs."""
        # Written once, their size is known, so that Spark can broadcast them instead of shuffling payloads.
        runs = stored(touched_runs.distinct(), "touched_runs")
        near = run_ranges(runs)
        frames = {t: self.spark.read.schema(LANDED[t]).parquet(p).where(near).join(runs, "run_id", "left_semi") for t, p in self.landing.items()}
        return self.lookups.with_tables(frames=frames)

    def apply(self, micro_batch: DataFrame, epoch_id: int | None = None) -> None:
        """Fold one micro-batch into the stored history."""
        store = self.store()
        if self.metric == "labels":
            land = self.lookups.with_tables(frames={"issue_payloads": micro_batch})
            store.upsert(label_rows(land))
            return
        if self.metric in ("views", "clones", "referrers", "referrers_by_site"):
            land = self.lookups.with_tables(frames={SOURCES[self.metric][0]: micro_batch})
            store.upsert(fold(batches(land, self.metric), self.base, self.by_site), batch_wins=False)
            return
        touched = micro_batch.select("run_id").distinct()
        if self.metric == "commits":
            land = self.landed(touched)
            store.upsert(fold(batches(land, "commits"), "commits"), batch_wins=False)
            return
        # general: recompute every date touched, plus dates not stored yet.
        runs = runs_fetching(self.lookups.fetch_runs, "general")
        run_dates = runs.select("run_id", utc_date("started_at").alias("date"))
        touched_dates = run_dates.join(touched, "run_id", "left_semi").select("date")
        missing = run_dates.select("date").where(~F.col("date").cast("string").isin(store.parts()))
        dates = [r[0] for r in touched_dates.union(missing).distinct().collect()]
        if not dates:
            return
        date_runs = run_dates.where(F.col("date").isin(dates)).select("run_id")
        land = self.landed(date_runs)
        store.replace_dates(fold(batches(land, "general"), "general"), dates)

    def run(self, available_now: bool = True, timeout: float | None = None) -> DataFrame:
        """Process everything landed so far (or run until stopped); returns the history."""
        writer = (
            self._stream()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint_path)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
        return self.store().read()
