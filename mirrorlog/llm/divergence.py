"""How the word use of one source of texts differs from the other sources of its language.

Words are counted per (language, source). A group's rate of a term is smoothed
and kept as a whole number, so every result is exact. The audit ranks, for each
group, the other sources by the summed difference of all rates, and the terms
that the group uses more than its language does.

A term's difference depends only on how often the group and its language hold
it. Terms are therefore first gathered in cells of equal counts, each cell is
evaluated and ranked once, and only cells that reach the report are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorlog.llm.texts import pieces
from mirrorlog.operators.sinks import run_folder, write_table

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
#: Terms reported for each group.
TOP_TERMS = 50
#: Rates are counted in billionths; every count is raised by SMOOTHING.
SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms and sources (of each side) that one comparing task holds at most, on average.
BUCKET_TERMS = 4096
BLOCK_SOURCES = 256
#: Bytes of text whose words are counted together.
RUN_BYTES = 8 << 20

GROUP = ["lang", "source"]

#: ASCII letters and every byte of a non-ASCII character belong to a term.
_IN_TERM = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of a run of texts, the term of each occurrence and the text it stands in."""
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    kept = np.concatenate(([0], np.cumsum(inside)))
    bounds = np.append(kept[starts], kept[-1]).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.searchsorted(offsets, starts, "right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str], int] = {}
        codes = np.array([seen.setdefault(g, len(seen)) for g in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)], np.int64)
        langs, sources = (pa.array([g[i] for g in seen], pa.string()) for i in (0, 1))
        for row, data, offsets in pieces(batch.column(2), RUN_BYTES, 1 << 20):
            if not len(data):
                continue
            terms, term, text = _terms(data, offsets)
            # Once per text and term, with its occurrences; then once per group and term.
            once, occurrences = np.unique(text * len(terms) + term, return_counts=True)
            key = codes[row + once // max(len(terms), 1)] * len(terms) + once % max(len(terms), 1)
            cells, at, documents = np.unique(key, return_inverse=True, return_counts=True)
            group = pa.array(cells // max(len(terms), 1))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(group), sources.take(group), terms.take(pa.array(cells % max(len(terms), 1))),
                    pa.array(np.bincount(at, occurrences, len(cells)).astype(np.int64)), pa.array(documents),
                ],
                [*GROUP, "term", "n", "documents"],
            )


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of every term in every (``lang``, ``source``).

    Terms are runs of ASCII letters and non-ASCII characters, A-Z read as a-z.
    Nulls read as empty text. Counted per task first, so only distinct terms are shuffled.
    """
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    counted = filled.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _rate(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact for any counts."""
    part = (F.col(n) if isinstance(n, str) else n).cast("decimal(28,0)") + SMOOTHING
    whole = F.col(total).cast("decimal(28,0)") + F.col(terms).cast("decimal(20,0)") * SMOOTHING
    return (F.call_function("div", (part * SCALE).cast("decimal(38,0)"), whole.cast("decimal(38,0)")) + 1).cast("long")


def _source_pairs(rates: DataFrame, groups: DataFrame, terms: int) -> DataFrame:
    """Summed rate differences of all pairs of sources of a language.

    A term that neither source holds adds the difference of their base rates.
    So all terms are taken to add that, and tasks correct it for the terms they hold.
    """
    buckets = max(1, terms // BUCKET_TERMS)
    block = F.floor(F.col("number") / BLOCK_SOURCES)
    columns = ["lang", "bucket", "term", "number", "sources", "rate", "base"]
    # A row without a term names each source to every bucket, also where it holds none of the terms.
    every = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))
    every = every.where("terms > 0").withColumns({"term": F.lit(None).cast("string"), "rate": F.col("base")})
    placed = (
        rates.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets))).select(*columns).unionByName(every.select(*columns))
        .withColumn("block", block).withColumn("blocks", F.floor((F.col("sources") - 1) / BLOCK_SOURCES))
        .select("lang", "bucket", "term", "number", "rate", "base", "block", F.explode(F.expr("sequence(0L, blocks)")).alias("other"))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        numbers, first, source = np.unique(table["number"].to_numpy(), return_index=True, return_inverse=True)
        named = table["term"].is_valid().to_numpy()
        terms = table["term"].drop_null().combine_chunks().dictionary_encode()
        base = table["base"].to_numpy()[first]
        held = np.repeat(base[:, None], len(terms.dictionary), axis=1)
        held[source[named], terms.indices.to_numpy()] = table["rate"].to_numpy()[named]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right, sums = [], [], []
        for i in np.flatnonzero(numbers // BLOCK_SOURCES == low):
            others = np.flatnonzero((numbers // BLOCK_SOURCES == high) & (numbers > numbers[i]))
            left.append(np.full(len(others), numbers[i]))
            right.append(numbers[others])
            sums.append(np.abs(held[others] - held[i]).sum(axis=1) - held.shape[1] * np.abs(base[others] - base[i]))
        columns = [np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in (left, right, sums)]
        return pa.table([pa.array([table["lang"][0].as_py()] * len(columns[0]), pa.string()), *map(pa.array, columns)], ["lang", "a", "b", "change"])

    changes = placed.groupBy("lang", "bucket", "low", "high").applyInArrow(compare, "lang string, a long, b long, change long")
    changes = changes.groupBy("lang", "a", "b").agg(F.sum("change").alias("change"))
    one = groups.select("lang", "source", F.col("number").alias("_n"), "base", "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("_m"), F.col("base").alias("_base"))
    pairs = one.join(other, "lang").where("_n <> _m").withColumn("a", F.least("_n", "_m")).withColumn("b", F.greatest("_n", "_m"))
    value = F.coalesce(F.col("terms") * F.abs(F.col("base") - F.col("_base")), F.lit(0)) + F.coalesce("change", F.lit(0))
    return pairs.join(changes, ["lang", "a", "b"], "left").select(*GROUP, "item", value.cast("long").alias("value"))


def _top_terms(counts: DataFrame, top: int) -> DataFrame:
    """The terms that a group uses more than its language does, by difference and then by name."""
    cell = [*GROUP, "n", "n_lang"]
    cells = counts.groupBy(*cell).agg(F.count("*").alias("size"), F.first("rate").alias("rate"), F.first("rate_lang").alias("rate_lang"))
    valued = cells.where("rate > rate_lang").withColumn("value", F.col("rate") - F.col("rate_lang"))
    # Terms before a value: the sizes of all cells with a greater one.
    sizes = valued.groupBy(*GROUP, "value").agg(F.sum("size").alias("size"))
    before = Window.partitionBy(*GROUP).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    reached = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).where(F.col("before") < top).drop("size")
    shown = valued.select(*cell, "value").join(reached, [*GROUP, "value"])
    place = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))
    named = counts.select(*cell, "term").join(shown, cell).withColumn("place", place).where(F.col("place") <= top)
    return named.select(*GROUP, F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).cast("int").alias("rank")).where(F.col("rank") <= top)


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Audit of every (language, source) of ``docs`` (columns ``text, lang, source``).

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` ranks all
    other sources of the language by their summed difference; part ``term``
    the group's ``top`` terms. Equal values rank by item in UTF-8 order. Only
    terms in at least ``least_documents`` of a language's documents count.
    Null text, language and source read as empty text, groups without terms are
    compared too, and repeated rows count again. Other columns are ignored. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "divergence")
    counts = write_table(count_terms(docs), f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).drop("documents")
    languages = kept.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("terms"))
    held = counts.drop("documents").join(kept, ["lang", "term"])
    totals = held.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP)).distinct()
    in_language = Window.partitionBy("lang")
    groups = (
        names.join(totals, GROUP, "left").join(languages, "lang", "left").withColumn("total", F.coalesce("total", F.lit(0)))
        .withColumn("number", (F.row_number().over(in_language.orderBy("source")) - 1).cast("long"))
        .withColumn("sources", F.count("*").over(in_language))
        .withColumn("base", F.when(F.col("terms") > 0, _rate(F.lit(0), "total", "terms")))
    )
    groups = write_table(groups, f"{folder}/groups")
    rated = held.join(groups, GROUP).withColumn("rate", _rate("n", "total", "terms")).withColumn("rate_lang", _rate("n_lang", "total_lang", "terms"))
    rated = write_table(rated.select(*GROUP, "term", "n", "n_lang", "rate", "rate_lang", "number", "sources", "base"), f"{folder}/rates")
    terms = groups.agg(F.max("terms")).first()[0] or 0
    ranked = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    pairs = _source_pairs(rated, groups, terms).withColumn("rank", ranked)
    return pairs.withColumn("part", F.lit("pair")).unionByName(_top_terms(rated, top).withColumn("part", F.lit("term"))).select(*GROUP, "part", "item", "value", "rank")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of every language over all documents."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
