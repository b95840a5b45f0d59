"""The skew-safe ordered scan against a plain window, on generated rows with
one hot group spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mirrorlog.operators.sequence import ordered_scan


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        g = 7 if rnd.random() < 0.4 else rnd.randint(0, 40)  # group 7 is hot
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 500))
        rows.append((g, rnd.randint(0, 10_000), i, v))
    return rows


def test_sequence_and_running_max_match_a_window(spark):
    df = spark.createDataFrame(_rows(1), "g int, t int, id int, v double")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = ordered_scan(df, ["g"], order, value="v", num_partitions=13)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select(
        "g", "t", "id", "v",
        F.row_number().over(w).alias("_seq"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"),
    )
    cols = ["g", "t", "id", "_seq", "_prev_max"]
    assert got.filter(F.isnan("_prev_max")).count() == 0
    a = sorted(tuple(r) for r in got.select(*cols).fillna(-1.0, ["_prev_max"]).collect())
    b = sorted(tuple(r) for r in want.select(*cols).fillna(-1.0, ["_prev_max"]).collect())
    assert a == b


def test_hot_group_spans_partitions(spark):
    df = spark.createDataFrame(_rows(2), "g int, t int, id int, v double")
    got = ordered_scan(df, ["g"], [F.col("t").desc(), F.col("id").desc()], num_partitions=13)
    parts = got.filter("g = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    seqs = [r[0] for r in got.filter("g = 7").select("_seq").collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_global_sequence_without_groups(spark):
    df = spark.createDataFrame(_rows(3), "g int, t int, id int, v double")
    got = ordered_scan(df, [], [F.col("id").asc()], num_partitions=5)
    assert sorted((r.id, r._seq) for r in got.collect()) == [(i, i + 1) for i in range(3000)]
