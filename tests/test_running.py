"""Running totals and stacked bars of groups that are too large for one task."""

import datetime as dt
import random

from pyspark.sql import functions as F

from repopulse.operators.reports import commit_stack
from repopulse.operators.running import totals_before


def test_totals_before_match_a_loop(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b"]), i, rng.choice([None, 1, 2, 7])) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, i int, v long").repartition(4)
    for group in (["g"], []):
        found = {r.i: r.before for r in totals_before(table, group, ["i"], {"before": "v"}).collect()}
        sums = {}
        for g, i, v in rows:
            key = g if group else 0
            assert found[i] == sums.get(key, 0)
            sums[key] = sums.get(key, 0) + (v or 0)
    assert totals_before(table.where("false"), ["g"], ["i"], {"before": "v"}).count() == 0


def test_one_busy_date_is_stacked_by_many_tasks(spark):
    day = dt.date(2025, 9, 1)
    history = spark.range(100_000).select(F.lit(day).alias("date"), F.format_string("acme/%06d", "id").alias("repo"), (F.col("id") % 3).alias("commits"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stacked = commit_stack(history)
        per_task = [r[0] for r in stacked.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert max(per_task) < 50_000
        checked = stacked.where(F.col("stack_top") != F.col("stack_base") + F.col("commits")).count()
        last = stacked.orderBy(F.col("repo").desc()).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert checked == 0 and last.stack_top == sum(i % 3 for i in range(100_000))
