"""Ordered scans within groups that survive skew.

``row_number()`` or a running ``max`` over ``Window.partitionBy(group)``
sends every row of a group to one task. When one key holds a large share of
all rows (a hot stock row, one busy customer), that task holds it all. The
scan here splits groups instead:

1. range-partition the rows on (group, order), so a hot group spans many
   partitions, and sort within each partition; the result is written to the
   shared checkpoint folder so both passes below see the same split;
2. summarize each partition (first and last group, rows and running value of
   its last group): one small row per partition, collected;
3. carry those summaries forward on the driver (bounded by the number of
   partitions) and finish each partition in a ``mapInPandas`` pass that adds
   the carry of the groups it continues.

Outputs per row: ``_seq`` (1-based position within its group in the given
order) and, when ``value`` is given, ``_prev_max``: the largest ``value`` of
the group's earlier rows (null for the first row).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlog.operators.sinks import cut_lineage

_G = "_scan_group"
_P = "_scan_part"


def _summaries(value: str | None):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = None
        first = last = None
        n = last_n = 0
        last_max = None
        for b in batches:
            if b.empty:
                continue
            pid = int(b[_P].iloc[0])
            groups = b[_G].to_numpy()
            if first is None:
                first = groups[0]
            vals = b[value].to_numpy(dtype="float64") if value else None
            tail_group = groups[-1]
            mask = groups == tail_group
            tail_n = int(mask.sum())
            tail_max = float(np.nanmax(vals[mask])) if value and np.isfinite(vals[mask]).any() else None
            if tail_group == last and mask.all():
                last_n += tail_n
                if tail_max is not None:
                    last_max = tail_max if last_max is None else max(last_max, tail_max)
            else:
                last, last_n, last_max = tail_group, tail_n, tail_max
            n += len(b)
        if pid is not None:
            yield pd.DataFrame(
                {"pid": [pid], "first": [first], "last": [last], "n": [n], "last_n": [last_n], "last_max": [last_max]}
            )

    return summarize


_SUMMARY = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("last_n", T.LongType()),
        T.StructField("last_max", T.DoubleType()),
    ]
)


def _carries(rows) -> dict[int, tuple[str, int, float | None]]:
    """Per partition: (group it may continue, rows of that group before it,
    largest value of that group before it)."""
    carry_group, carry_n, carry_max = None, 0, None
    out = {}
    for r in sorted(rows, key=lambda r: r.pid):
        if r.first == carry_group:
            cin_n, cin_max = carry_n, carry_max
        else:
            cin_n, cin_max = 0, None
        out[r.pid] = (r.first, cin_n, cin_max)
        if r.first == r.last and r.last_n == r.n:
            carry_group = r.first
            carry_n = cin_n + r.n
            carry_max = cin_max if r.last_max is None else (r.last_max if cin_max is None else max(cin_max, r.last_max))
        else:
            carry_group, carry_n, carry_max = r.last, r.last_n, r.last_max
    return out


def _finish(carries, value: str | None, out_cols: list[str]):
    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for b in batches:
            if b.empty:
                continue
            if state is None:
                state = carries.get(int(b[_P].iloc[0]), (None, 0, None))
            group, count, top = state
            groups = b[_G].to_numpy()
            starts = np.empty(len(b), dtype=bool)
            starts[0] = True
            starts[1:] = groups[1:] != groups[:-1]
            segment = np.cumsum(starts) - 1
            first_index = np.flatnonzero(starts)
            seq = np.arange(len(b)) - first_index[segment] + 1
            continues = groups[0] == group
            if continues:
                seq[segment == 0] += count
            out = b.drop(columns=[_G, _P])
            out["_seq"] = seq.astype("int64")
            if value:
                vals = pd.Series(b[value].to_numpy(dtype="float64"))
                running = vals.groupby(segment).cummax().groupby(segment).ffill()
                prev = running.groupby(segment).shift(1).to_numpy()
                if continues and top is not None:
                    head = segment == 0
                    prev[head] = np.fmax(prev[head], top)
                out["_prev_max"] = pd.array(prev, dtype="Float64")
                last_vals = vals[segment == segment[-1]].to_numpy()
                last_top = np.nanmax(last_vals) if np.isfinite(last_vals).any() else None
            last_n = int(seq[-1])
            if value:
                if segment[-1] == 0 and continues and top is not None:
                    last_top = top if last_top is None else max(top, last_top)
                state = (groups[-1], last_n, last_top)
            else:
                state = (groups[-1], last_n, None)
            yield out[out_cols]

    return finish


def _append(carries, value: str | None):
    """Number each batch from its group and value alone and leave every other column as it is.

    A null would turn a column of whole numbers into floating point in pandas,
    so the rows themselves stay in Arrow.
    """
    added = ["_seq", "_prev_max"] if value else ["_seq"]

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def narrow() -> Iterator[pd.DataFrame]:
            for b in batches:
                if b.num_rows:
                    waiting.append(b)
                    yield b.select([_G, _P, *([value] if value else [])]).to_pandas()

        for numbers in _finish(carries, value, added)(narrow()):
            b = waiting.pop(0)
            names = [n for n in b.schema.names if n not in (_G, _P)]
            columns = [b.column(n) for n in names] + [pa.array(numbers[n], from_pandas=True) for n in added]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    return append


def ordered_scan(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    value: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_seq`` (and ``_prev_max`` of ``value``) within groups, in order.

    ``order`` lists sort expressions (e.g. ``F.col('ts').desc_nulls_last()``);
    ``value`` names a numeric column. ``num_partitions`` defaults to the
    session's shuffle partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_key = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("")
    keyed = df.withColumn(_G, group_key)
    sort = [F.col(_G).asc(), *order]
    ranged = keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    frozen = cut_lineage(ranged).withColumn(_P, F.spark_partition_id())
    summary = frozen.select(_G, _P, *([value] if value else [])).mapInPandas(_summaries(value), _SUMMARY).collect()
    carries = _carries(summary)
    out_fields = [f for f in frozen.schema.fields if f.name not in (_G, _P)]
    out_fields.append(T.StructField("_seq", T.LongType()))
    if value:
        out_fields.append(T.StructField("_prev_max", T.DoubleType()))
    out_schema = T.StructType(out_fields)
    return frozen.mapInArrow(_append(carries, value), out_schema)
