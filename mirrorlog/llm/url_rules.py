"""Allow or block URLs by a list of sites and by rules mined from it.

Listed sites decide their own URLs. Those URLs are also the labels from which
frequent combinations of URL tokens are mined (FP-growth); combinations that
point to one verdict with enough confidence decide the remaining URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.operators.sinks import run_folder, write_table

#: Share of the labelled URLs that must hold a combination.
SUPPORT = 0.01
#: Share of those URLs that must have the verdict.
CONFIDENCE = 0.8
#: Verdict of URLs that no site and no combination decides.
DEFAULT = "allow"
_VERDICT = "verdict="


@dataclass(frozen=True)
class SiteRule:
    """Decides the URLs of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        return ((F.col("host") == self.host) | F.col("host").endswith("." + self.host)) & F.col("path").startswith(self.path)


SITES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and for text without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url, pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), upper, lower)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def by_site(parts: DataFrame, sites: tuple[SiteRule, ...] = SITES) -> DataFrame:
    """Add ``rule`` and ``listed``, the longest fitting site rule and its verdict, or nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site in sorted(sites, key=lambda s: (len(s.host + s.path), s.host, s.path)):
        rule, verdict = F.when(site.fits(), site.host + site.path).otherwise(rule), F.when(site.fits(), site.verdict).otherwise(verdict)
    return parts.withColumns({"rule": rule, "listed": verdict})


def url_tokens() -> Column:
    """Distinct tokens of a URL: each domain ending, each path folder, file ending, query keys; numbers read alike."""
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(3))), lambda n: F.concat(F.lit("site="), F.array_join(F.slice(labels, -n, n), ".")))
    first = F.concat(F.lit("part="), F.element_at(labels, 1))
    folders = F.transform(F.filter(F.split("path", "/"), lambda p: p != ""), lambda p: F.concat(F.lit("path="), F.regexp_replace(p, "[0-9]+", "0")))
    keys = F.transform(F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda k: F.concat(F.lit("query="), k))
    return F.array_sort(F.array_distinct(F.concat(endings, F.array(first), folders, keys)))


def token_classes(labelled: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """Frequent tokens of labelled URLs, each with the first token that stands in exactly the same URLs.

    The folders of one long path always come together. Mined one by one, each
    would double the number of combinations. A frequent token is in ``support``
    of the URLs, so there are few.
    """
    rows = labelled.select("tokens", F.xxhash64(F.monotonically_increasing_id()).alias("row"))
    least = support * rows.count()
    held = rows.select(F.explode("tokens").alias("token"), "row").groupBy("token")
    frequent = held.agg(F.count("*").alias("n"), F.bit_xor("row").alias("rows"), F.sum(F.col("row").cast("decimal(38,0)")).alias("sum")).where(F.col("n") >= least)
    first: dict[tuple, str] = {}
    return {r.token: first.setdefault((r.n, r["rows"], r["sum"]), r.token) for r in frequent.orderBy("token").collect()}


def in_classes(tokens: Column, classes: dict[str, str]) -> Column:
    """The classes that a URL's tokens belong to; tokens without one are dropped."""
    if not classes:
        return F.array().cast("array<string>")
    names = F.create_map(*[F.lit(x) for pair in classes.items() for x in pair])
    return F.array_sort(F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(names, t)))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules ``tokens, verdict, confidence, support`` from rows with ``tokens`` and ``listed``.

    A rule is dropped when a part of its tokens points to the same verdict with
    no less confidence. Their number is bounded by the support, not the rows.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "listed"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    verdict = F.element_at("consequent", 1)
    found = rules.where(verdict.startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(verdict, len(_VERDICT) + 1, 1_000).alias("verdict"), "confidence", "support"
    )
    shorter = found.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"), F.explode("tokens").alias("token"))
    parts = shorter.join(found.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")), "token")
    parts = parts.where("verdict = same and sure >= confidence and size(part) < size(tokens)")
    needless = parts.groupBy("tokens", "verdict", "part").count().where("count = size(part)").select("tokens", "verdict").distinct()
    return found.join(needless, ["tokens", "verdict"], "left_anti")


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Best rule of each distinct token list: ``tokens, mined, confidence, matched``.

    The rules are indexed by token. A rule fits when all its tokens are met;
    the most confident one wins, then the one with more support.
    """
    index = rules.select(F.col("tokens").alias("matched"), "verdict", "confidence", "support", F.explode("tokens").alias("token"))
    met = tokens.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    full = met.groupBy("tokens", "matched", "verdict", "confidence", "support").count().where("count = size(matched)")
    best = full.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict", "matched")).alias("best"))
    return best.select("tokens", F.col("best.verdict").alias("mined"), F.col("best.confidence").alias("confidence"), F.col("best.matched").alias("matched"))


def judge_urls(pages: DataFrame, sites: tuple[SiteRule, ...] = SITES) -> DataFrame:
    """Verdict on every URL: ``page_id, host, path, rule, verdict, confidence, matched``.

    Reads ``page_id`` and ``url`` only and judges row by row, so repeated rows
    have the same verdict. ``rule`` is the site rule that decided, else null;
    ``confidence`` and ``matched`` tell of the mined rule (tokens that always
    come together are named by the first of them), and are null where a
    site or the default decided. Without labelled URLs nothing is mined.
    """
    parts = by_site(url_parts(pages.select("page_id", "url")), sites).withColumn("tokens", url_tokens())
    labelled = write_table(parts.where("listed is not null").select("tokens", "listed"), run_folder(pages.sparkSession, "labelled_urls"))
    # From here on a URL is known by the classes of its tokens. Tokens in no frequent class can fit no rule.
    classes = token_classes(labelled)
    rules = write_table(mine_rules(labelled.withColumn("tokens", in_classes(F.col("tokens"), classes))), run_folder(pages.sparkSession, "url_rules"))
    used = {r.token for r in rules.select(F.explode("tokens").alias("token")).distinct().collect()}
    unlisted = parts.where("listed is null").withColumn("tokens", in_classes(F.col("tokens"), {t: c for t, c in classes.items() if c in used}))
    mined = unlisted.join(match_rules(unlisted, rules), "tokens", "left")
    judged = mined.unionByName(parts.where("listed is not null"), allowMissingColumns=True)
    verdict = F.coalesce("listed", "mined", F.lit(DEFAULT)).alias("verdict")
    return judged.select("page_id", "host", "path", "rule", verdict, "confidence", "matched")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
