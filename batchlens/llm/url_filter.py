"""Judge page addresses by a written policy and, beyond it, by mined association rules.

The policy decides where one of its entries fits. Its decisions are the labels from which
Spark's FP-growth mines combinations of URL tokens that go with a verdict. Rules pruned by
support and confidence then judge the addresses that no entry fits: an inverted index from
token to rule finds the rules whose tokens are all present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from batchlens.llm.documents import free_name, lower_ascii
from batchlens.sources.tables import TableFolder

# Verdict and rule; a rule is a host and the start of a path.
POLICY = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

VERDICT_ITEM = "verdict="
# Parts that pages with the same tokens are dealt over, as one host may have a third of all pages.
SPREAD = 32


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case.
    Empty for null and for an address without ``://``."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def policy_entry(host: Column, path: Column, policy: Sequence[tuple[str, str]]) -> Column:
    """The policy's longest fitting entry as a struct with ``rule`` and ``verdict``, or null.
    An entry fits its host and all subdomains where the path starts with the entry's."""
    entries = []
    for verdict, rule in policy:
        rule_host, slash, rest = rule.partition("/")
        entries.append(F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest),
            F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                     F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*entries)) if entries else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of an address: host labels, path segments and parameter names."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = [
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(lower_ascii(path), "/"), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1))),
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda x: ~x.endswith(":")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with a verdict: ``items, verdict, confidence, support``.

    ``labelled`` has ``tokens`` and ``verdict``. Support is the share of labelled rows that
    hold the combination with the verdict. No labelled row gives no rule.
    """
    baskets = labelled.select(
        F.array_append("tokens", F.concat(F.lit(VERDICT_ITEM), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules
            .filter(F.col("consequent")[0].startswith(VERDICT_ITEM)
                    & ~F.exists("antecedent", lambda x: x.startswith(VERDICT_ITEM)))
            .select(F.array_sort("antecedent").alias("items"),
                    F.substr(F.col("consequent")[0], F.lit(len(VERDICT_ITEM) + 1)).alias("verdict"),
                    "confidence", "support"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule for each distinct token set: ``tokens, verdict, confidence``.

    The index lists each rule under all its tokens. A rule fits when as many tokens meet it
    as it has. The most confident rule wins, then the better supported, the longer and the
    first in order of its tokens. Token sets that no rule fits have no row.
    """
    index = rules.withColumn("item", F.explode("items"))
    postings = token_sets.select("tokens", F.explode("tokens").alias("item")).join(index, "item")
    return (postings.groupBy("tokens", "items", "verdict", "confidence", "support")
            .agg(F.count(F.lit(1)).alias("met"))
            .filter(F.col("met") == F.size("items"))
            .groupBy("tokens")
            .agg(F.max(F.struct("confidence", "support", F.size("items").alias("size"), "items", "verdict"))
                 .alias("best"))
            .select("tokens", "best.verdict", "best.confidence"))


def filter_urls(pages: DataFrame, policy: Sequence[tuple[str, str]] = POLICY, url: str = "url",
                min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """Add ``host, path, rule, verdict, confidence`` to pages.

    Where a policy entry fits, ``rule`` names it and the confidence is 1. Elsewhere ``rule``
    is null and the mined rules judge; an address that none fits gets the verdict that most
    labelled addresses have (``allow`` among equals or without labels) and a null confidence.
    Input columns named like a result are replaced. Null addresses have an empty host and path.
    """
    entry, tokens, sign, part = (free_name(pages, c) for c in ("_entry", "_tokens", "_sign", "_part"))
    told_apart = [f.name for f in pages.schema if isinstance(f.dataType, (IntegerType, LongType, StringType))]
    address = free_name(pages, "_url")
    pages = pages.withColumns({address: F.col(url), part: F.pmod(F.xxhash64(*told_apart), F.lit(SPREAD))})
    judged = (pages.drop("host", "path", "rule", "verdict", "confidence")
              .withColumns({"host": url_host(F.col(address)), "path": url_path(F.col(address))})
              .withColumn(entry, policy_entry(F.col("host"), F.col("path"), policy))
              .withColumn(tokens, url_tokens(F.col("host"), F.col("path"), F.col(address)))
              .drop(address))
    labelled = judged.filter(F.col(entry).isNotNull()).select(
        F.col(tokens).alias("tokens"), F.col(f"{entry}.verdict").alias("verdict"))
    votes = {r["verdict"]: r["n"] for r in labelled.groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    usual = min(votes, key=lambda v: (-votes[v], v), default="allow")
    if not votes:
        return judged.select(*[c for c in judged.columns if c not in (entry, tokens, part)],
                             F.lit(None).cast("string").alias("rule"), F.lit(usual).alias("verdict"),
                             F.lit(None).cast("double").alias("confidence"))
    rules = mine_rules(labelled, min_support, min_confidence)
    # Tokens of any rule: each is in at least min_support of the labelled rows, so there
    # are at most (tokens an address) / min_support of them, however many rows there are.
    known = sorted(r[0] for r in rules.select(F.explode("items")).distinct().collect())
    known_items = F.array(*map(F.lit, known)) if known else F.array().cast("array<string>")
    judged = judged.withColumn(sign, F.when(
        F.col(entry).isNull(), F.array_sort(F.array_intersect(F.col(tokens), known_items))))
    token_sets = judged.select(F.col(sign).alias("tokens")).filter("size(tokens) > 0").distinct()
    found = match_rules(token_sets, rules).select(
        F.col("tokens").alias(sign), F.struct("verdict", "confidence").alias(tokens),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias(part))
    return (judged.drop(tokens).join(found, [sign, part], "left")
            .select(*[c for c in judged.columns if c not in (entry, tokens, sign, part)],
                    F.col(f"{entry}.rule").alias("rule"),
                    F.coalesce(F.col(f"{entry}.verdict"), F.col(f"{tokens}.verdict"), F.lit(usual)).alias("verdict"),
                    F.when(F.col(entry).isNotNull(), 1.0).otherwise(F.col(f"{tokens}.confidence"))
                    .alias("confidence")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page address: ``page_id, host, path, rule, verdict, confidence``."""
    pages = TableFolder(spark, data_dir).table("pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "confidence")
