"""CSV export and import of histories, and JSON output of reports.

CSV is for exchange with other tools; the stored histories stay Parquet. The writer is
set so text survives a round trip byte for byte: quotes are escaped by doubling, padding
is kept, and empty strings stay distinct from nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from repopulse.schemas import HISTORY_COLUMNS, column_names, struct_of

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # Nulls are written as a NUL character so that an empty string reads back as an
    # empty string rather than as null.
    "nullValue": "\u0000",
}


def export_csv(history: DataFrame, path: str, metric: str) -> None:
    """Write a history as CSV with a header, sorted by its columns (dates first).

    ``path`` must not exist yet; an export never replaces files it did not write.
    """
    cols = column_names(HISTORY_COLUMNS[metric])
    order = [c for c in ("date", "repo") if c in cols] + [c for c in cols if c not in ("date", "repo")]
    history.select(*cols).orderBy(*order).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_history_csv(spark: SparkSession, path: str, metric: str) -> DataFrame:
    """Read an exported history with its declared schema.

    A missing folder gives an empty typed table; a header that does not match the
    schema or a row that does not parse raises, so a corrupt file is never mistaken
    for an empty history.
    """
    schema = struct_of(HISTORY_COLUMNS[metric])
    try:
        return (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("enforceSchema", "false")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_report(report: DataFrame, path: str) -> None:
    """Write one report's rows as JSON lines under ``path``, which must not exist yet."""
    report.write.mode("errorifexists").json(path)
