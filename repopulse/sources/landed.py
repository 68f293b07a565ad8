"""Scans of the landed fetch records, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from repopulse.schemas import LANDED


class Landing:
    """The landed tables under one folder, one table per entity.

    ``Landing(spark, base_dir).table("commit_payloads")`` scans
    ``<base_dir>/commit_payloads.parquet`` with the declared schema, so column
    pruning and filter pushdown reach the Parquet reader. With ``fmt="json"`` the
    tables are JSON-lines folders ``<base_dir>/<name>.json`` read with the same
    schemas (timestamps in ISO 8601).
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tables: dict[str, str] | None = None,
        frames: dict[str, DataFrame] | None = None,
        runs_filter: Column | None = None,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.fmt = fmt
        self.base_dir = base_dir.rstrip("/")
        # Optional per-table path overrides, e.g. a landing folder fed by a stream.
        self.paths = dict(tables or {})
        # Optional tables given as DataFrames, e.g. one micro-batch of a stream.
        self.frames = dict(frames or {})
        self.runs_filter = runs_filter

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.base_dir}/{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            df = self.frames[name]
        else:
            df = self.spark.read.schema(LANDED[name]).format(self.fmt).load(self.path(name))
        if name == "fetch_runs" and self.runs_filter is not None:
            df = df.where(self.runs_filter)
        return df

    def with_tables(self, tables: dict[str, str] | None = None, frames: dict[str, DataFrame] | None = None) -> Landing:
        """A copy reading some tables from other folders or from given DataFrames."""
        return Landing(
            self.spark,
            self.base_dir,
            {**self.paths, **(tables or {})},
            {**self.frames, **(frames or {})},
            self.runs_filter,
            self.fmt,
        )

    def restrict_runs(self, condition: Column) -> Landing:
        """A copy that only sees fetch runs meeting ``condition``, e.g. to replay the
        history as it stood at some date. Every job reaches payloads through their run,
        so rows of other runs drop out everywhere."""
        combined = condition if self.runs_filter is None else (self.runs_filter & condition)
        return Landing(self.spark, self.base_dir, self.paths, self.frames, combined, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.table(name)
        raise AttributeError(name)
