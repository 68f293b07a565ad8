"""Stored histories.

A history is a Parquet table in parts: dated histories (commits, views, clones, referrers,
general) have a part for each date, the labels history has one for each bucket of repositories. An
upsert reads only the parts that its batch touches and rewrites only those, so its cost
follows the batch, not the whole history. Rows of dated histories keep the fetch run that wrote
them (``_run_started_at``, ``_run_id``, ``_pos``), so precedence never depends on arrival order.

Each part has two places under ``rows/slot=<0|1>``, of which one is in use. A write fills the
unused place of every part that it replaces. Then it writes one small file that names the
places now in use, and readers follow the newest such file. A write that stops at any step
leaves the old content whole, and no more than two copies of a part are ever kept.

One writer per table is assumed. Rows that were read stay readable during the next write, but not
during the one after it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from repopulse.operators.upsert import keep_last
from repopulse.schemas import HISTORY_COLUMNS, HISTORY_KEYS, PRECEDENCE_NAMES, column_names, stored_schema, struct_of

RUN_ORDER = ("_run_started_at", "_run_id", "_pos")
# The places in use: one row in one file, so it is there as a whole or not at all.
IN_USE = "number BIGINT, buckets INT, slots MAP<STRING, INT>"


class HistoryTable:
    """A history table at ``path`` for one metric, with a part for each value of ``part``."""

    part: str

    def __init__(self, spark: SparkSession, path: str, metric: str, buckets: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.metric = metric
        self.buckets = buckets
        self.keys = list(HISTORY_KEYS[metric])
        self.columns = column_names(HISTORY_COLUMNS[metric])

    def _in_use(self) -> Row:
        """The newest complete list of places in use."""
        try:
            found = self.spark.read.schema(IN_USE).option("recursiveFileLookup", "true").json(f"{self.path}/in_use").collect()
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            found = []
        whole = [row for row in found if row.number is not None and row.slots is not None]
        return max(whole, key=lambda row: row.number, default=Row(number=0, buckets=self.buckets, slots={}))

    def exists(self) -> bool:
        return self._in_use().number > 0

    def parts(self) -> list[str]:
        """The parts that have rows, as text."""
        return sorted(self._in_use().slots)

    def _name(self) -> Column:
        return F.coalesce(F.col(self.part).cast("string"), F.lit(""))

    def _rows(self, state: Row, parts: Sequence[str] | None = None) -> DataFrame:
        wanted = state.slots if parts is None else {p: state.slots[p] for p in parts if p in state.slots}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        places = [(F.col("slot") == slot) & self._name().isin([p for p, s in wanted.items() if s == slot]) for slot in set(wanted.values())]
        schema = struct_of(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields) + ", slot INT")
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        return rows.where(places[0] if len(places) == 1 else places[0] | places[1]).select(self.schema.names)

    def _names(self, rows: DataFrame) -> list[str]:
        # At most one value for each date or bucket.
        return [row[0] for row in rows.select(self._name()).distinct().collect()]

    def _put(self, state: Row, rows: DataFrame, parts: Sequence[str], emptied: Sequence[str] = ()) -> None:
        """Make ``rows`` the whole content of ``parts``, which all have rows, and drop ``emptied``."""
        slots = {p: 1 - state.slots.get(p, 1) for p in parts}
        if parts:
            second = self._name().isin([p for p, slot in slots.items() if slot])
            (
                rows.select(*self.schema.names, F.when(second, 1).otherwise(0).alias("slot"))
                # Group rows by part before writing, so that each gets few files; adaptive
                # execution splits an oversized part and merges small ones.
                .hint("rebalance", self.part)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("slot", self.part)
                .parquet(f"{self.path}/rows")
            )
        self._use(state, {p: s for p, s in {**state.slots, **slots}.items() if p not in set(emptied)})

    def _use(self, state: Row, slots: dict[str, int]) -> None:
        """Switch readers to the given places, leaving the list that they follow now as it is."""
        number = state.number + 1
        row = self.spark.createDataFrame([(number, state.buckets, slots)], IN_USE).coalesce(1)
        row.write.mode("overwrite").option("partitionOverwriteMode", "static").json(f"{self.path}/in_use/{number % 2}")

    def _conform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns that are stored."""
        raise NotImplementedError

    def rewrite(self, rows: DataFrame, touched: DataFrame) -> None:
        """Make ``rows`` the content of every part that ``touched`` has a row of; other parts stay.

        Rows of ``rows`` in other parts are ignored.
        """
        parts = self._names(self._conform(touched))

        def replace(rows: DataFrame) -> None:
            found = self._names(rows)
            self._put(self._in_use(), rows, found, set(parts) - set(found))

        if parts:
            self._persisted(self._conform(rows).where(self._name().isin(parts)), replace)

    def _persisted(self, rows: DataFrame, use: Callable[[DataFrame], None]) -> None:
        """Run ``use`` on rows that are computed once."""
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            use(rows)
        finally:
            rows.unpersist()


class DatedHistory(HistoryTable):
    """A dated history: one part for each date."""

    part = "date"

    def __init__(self, spark: SparkSession, path: str, metric: str):
        super().__init__(spark, path, metric)
        self.schema = stored_schema(metric)

    def read_stored(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Stored rows with their precedence columns, of all dates or of some (as text)."""
        return self._rows(self._in_use(), dates)

    def read(self) -> DataFrame:
        """The history's own columns."""
        return self.read_stored().select(*self.columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        )

    def write(self, rows: DataFrame) -> None:
        """Write rows, replacing exactly the dates present in ``rows``."""
        self._persisted(self._conform(rows), lambda rows: self._put(self._in_use(), rows, self._names(rows)))

    def upsert(self, batch: DataFrame, order: Sequence[str | Column] = RUN_ORDER, batch_wins: bool = True) -> None:
        """Fold ``batch`` into the table, rewriting only the dates it touches.

        With ``batch_wins`` (the history's own rule) a batch row replaces the stored
        row of its key whatever its run. Without it, stored and batch rows compete by
        ``order`` only, and the batch wins ties, which makes replays idempotent and
        lets a late-landing older run lose to a newer run already applied. An empty batch
        leaves the table exactly as it is.
        """

        def fold(batch: DataFrame) -> None:
            dates = self._names(batch)
            if dates:
                state = self._in_use()
                tagged = self._rows(state, dates).withColumn("_batch", F.lit(0)).unionByName(batch.withColumn("_batch", F.lit(1)))
                rank = ["_batch", *order] if batch_wins else [*order, "_batch"]
                self._put(state, keep_last(tagged, self.keys, rank), dates)

        self._persisted(self._conform(batch), fold)

    def replace_dates(self, rows: DataFrame, dates: list) -> None:
        """Recompute whole dates: ``rows`` become their full content, which may be none."""

        def replace(rows: DataFrame) -> None:
            found = self._names(rows)
            self._put(self._in_use(), rows, found, {str(d) for d in dates} - set(found))

        if dates:
            self._persisted(self._conform(rows.where(F.col("date").isin(dates))), replace)


class LabelsHistory(HistoryTable):
    """The labels history: distinct rows that are never removed, in buckets by repository.

    ``buckets`` is set by the first write. A bucket may grow to any size; it is then written in
    several files.
    """

    part = "bucket"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        super().__init__(spark, path, "labels", buckets)
        self.schema = struct_of(HISTORY_COLUMNS["labels"] + ", bucket INT")

    def read(self) -> DataFrame:
        return self._rows(self._in_use()).select(*self.columns)

    read_stored = read

    def _conform(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("repo"), F.lit(self._in_use().buckets)).cast("int").alias("bucket")
        return rows.select(*self.columns, bucket).distinct()

    def upsert(self, batch: DataFrame) -> None:
        """Add the rows of ``batch`` that are new, rewriting only their buckets."""
        state = self._in_use()

        def add(batch: DataFrame) -> None:
            new = batch.subtract(self._rows(state, self._names(batch)))
            self._persisted(new, lambda new: put(new, self._names(new)))

        def put(new: DataFrame, buckets: list[str]) -> None:
            if buckets:
                self._put(state, self._rows(state, buckets).unionByName(new), buckets)

        self._persisted(self._conform(batch), add)

    write = upsert


def set_aside(rejects: DataFrame, path: str) -> None:
    """Keep what could not be used beside the history at ``path``, one folder for each write."""
    rejects.write.parquet(f"{path.rstrip('/')}_rejects/written={time.time_ns() // 1000}")


def with_precedence(batch: DataFrame, runs: DataFrame, pos: str | None = None) -> DataFrame:
    """Attach the fetch run's start time (and list position) to batch rows."""
    out = batch.join(runs.select("run_id", F.col("started_at").alias("_run_started_at")), "run_id")
    out = out.withColumnRenamed("run_id", "_run_id")
    if pos:
        out = out.withColumnRenamed(pos, "_pos")
    else:
        out = out.withColumn("_pos", F.lit(None).cast("int"))
    return out


__all__ = ["DatedHistory", "LabelsHistory", "set_aside", "with_precedence", "RUN_ORDER", "PRECEDENCE_NAMES"]
