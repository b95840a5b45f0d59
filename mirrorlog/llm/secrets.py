"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression tells which trigrams a matching text must hold.
An index lists the documents of each such trigram; intersecting its lists
leaves few candidates for the expression itself. A rule without mandatory
trigrams runs over every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``certain`` is an optional cheaper expression that every text with such a match satisfies.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    certain: str | None = None


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24, certain=r"[0-9a-f]{24}"),
)
#: Further well-known credential formats.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]+", least=39),
)
RULES = BASE_RULES + MORE_RULES
SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def trigram_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """Postings ``doc_id, gram`` of the given lower-case trigrams in ``doc_id, text`` rows, each once however many rows share an id."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), g) for g in grams]))
    return folded.select("doc_id", F.explode(present).alias("gram")).distinct()


def candidates(index: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Documents that may match: ``doc_id, kinds``, by intersecting the postings of each rule's query."""
    wanted = [(r.kind, n, g, len(query)) for r in rules for n, query in enumerate(trigram_query(r.pattern) or []) for g in sorted(query)]
    entry = "struct<kind: string, alternative: int, needed: int>"
    terms = {}
    for kind, n, gram, needed in wanted:
        terms.setdefault(gram, []).append(F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("alternative"), F.lit(needed).alias("needed")))
    of_gram = reduce(lambda out, g: out.when(F.col("gram") == g, F.array(*terms[g])), sorted(terms), F.when(F.lit(False), F.lit(None).cast(f"array<{entry}>")))
    postings = index.select("doc_id", F.inline(of_gram))
    met = postings.groupBy("doc_id", "kind", "alternative", "needed").count().where("count = needed")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of a rule in one text, from the texts between its matches and the matches themselves."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("found"), F.split(text, rule.pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        match, begin = part["found"], state["at"] + F.length(part["gap"])
        end = begin + F.length(match)
        length = F.length(F.regexp_extract(match, rule.pattern, rule.group)) if rule.group else F.length(match)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(length >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.when(match.isNull(), state).otherwise(F.struct(end.alias("at"), spans.alias("spans")))

    return F.aggregate(parts, start, step)["spans"]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: spans (start, rank, kind, end) in code points, end exclusive.

    Spans are ordered by start, then by the order of the rules. Null and empty
    texts have none. Each row is searched by itself, so repeated rows and ids
    have their own spans, and every other column is kept. A column of ``docs``
    that is called ``secrets`` is replaced.
    """
    grams = sorted({g for r in rules for query in trigram_query(r.pattern) or [] for g in query})
    none = F.array().cast(f"array<{SPAN}>")
    rows = docs.drop("secrets")
    kinds = rows
    if grams:
        likely = candidates(trigram_index(rows, grams), rules).select(F.col("doc_id").alias("_candidate"), "kinds")
        kinds = rows.join(likely, rows["doc_id"].eqNullSafe(likely["_candidate"]), "left")
    spans = []
    for rank, rule in enumerate(rules):
        maybe = F.array_contains(likely["kinds"], rule.kind) if trigram_query(rule.pattern) else rows["text"].rlike(rule.certain or rule.pattern)
        spans.append(F.when(maybe, _spans(rows["text"], rule, rank)).otherwise(none))
    return kinds.select(*[rows[c] for c in rows.columns], F.array_sort(F.concat(*spans)).alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; overlapping spans are replaced once.

    All other columns stay, whatever their names.
    """
    found = find_secrets(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), rules)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return (
            F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit("[secret]")).alias("out")))
            .otherwise(F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["out"].alias("out")))
        )

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def spell_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, their checksum and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(spell_spans(base), 256).alias("base_sha256"), spell_spans(F.col("secrets")).alias("spans"))
