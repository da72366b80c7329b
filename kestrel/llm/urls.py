"""Allows or blocks URLs, first by explicit rules and then by learned ones.

An explicit rule names a host, all of its subdomains included, and the start
of a path; the longest fitting rule decides. For all other URLs, frequent
combinations of URL tokens that were mostly seen on unwanted pages serve as
association rules: a URL that holds all tokens of such a rule is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

UNWANTED = "label=unwanted"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers count as one token."""
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.concat(F.lit("path="), F.regexp_replace(w, r"^\p{N}+$", "0")))
    labels = F.transform(F.filter(F.split(host, r"\."), lambda w: w != ""), lambda w: F.concat(F.lit("host="), w))
    return F.array_distinct(F.concat(labels, words))


def explicit_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):  # later ones are longer and win
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        choice = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(choice)
    return choice


def merged_tokens(baskets: DataFrame) -> DataFrame:
    """Tokens that occur in exactly the same rows of ``baskets`` (``tokens``), together in one row.

    Returns ``item``, the first of them by name, and all ``alternatives``.
    """
    where_found = [F.count("*"), F.sum(F.xxhash64("tokens").cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(1), "tokens").cast("decimal(38,0)"))]
    marks = baskets.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(F.struct(*where_found).alias("places"))
    return marks.groupBy("places").agg(F.array_sort(F.collect_set("token")).alias("alternatives")).select(
        F.col("alternatives")[0].alias("item"), "alternatives")


def learn_token_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark unwanted pages, mined from ``tokens`` and ``unwanted``.

    A combination is kept if it is frequent among the labelled URLs, if most
    of them are unwanted, and if no part of it is a rule by itself. Tokens
    that always occur together are mined as one item, as the number of
    combinations would double with each of them. A rule's ``tokens`` name the
    first of them, and its ``alternatives`` all, of which a URL needs one.
    """
    merged = stored(merged_tokens(labelled), "url_items")
    others = merged.select(F.explode(F.slice("alternatives", 2, F.size("alternatives"))).alias("token"))
    numbered = labelled.select("unwanted", "tokens", F.xxhash64("tokens").alias("url_id"))
    distinct = numbered.dropDuplicates(["url_id"]).select("url_id", F.explode("tokens").alias("token"))
    items = distinct.join(others, "token", "left_anti").groupBy("url_id").agg(F.collect_list("token").alias("items"))
    kept = F.coalesce("items", F.array().cast("array<string>"))
    baskets = numbered.join(items, "url_id", "left").select(F.when(F.col("unwanted"), F.array_append(kept, F.lit(UNWANTED))).otherwise(kept).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.element_at("consequent", 1) == UNWANTED)
             .select(F.array_sort("antecedent").alias("items"), "confidence"))
    smaller = found.select(F.col("items").alias("part"), F.explode("items").alias("item"))
    covered = (found.withColumn("item", F.explode("items")).join(smaller, "item")
               .where((F.size("part") < F.size("items")) & (F.size(F.array_except("part", "items")) == 0))
               .select("items").distinct())
    return (found.join(covered, "items", "left_anti").withColumn("item", F.explode("items")).join(merged, "item")
            .groupBy("items", "confidence").agg(F.collect_list("alternatives").alias("alternatives")).withColumnRenamed("items", "tokens"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``url_id`` of each row of ``urls`` whose ``tokens`` hold a whole rule.

    Works as an inverted index: URLs and rules meet on single tokens, and a
    rule fits once each of its entries has met one.
    """
    index = (rules.select(F.xxhash64("tokens").alias("rule_id"), F.size("tokens").alias("needed"), F.posexplode("alternatives").alias("entry", "any_of"))
             .select("rule_id", "needed", "entry", F.explode("any_of").alias("token")))
    return (urls.select("url_id", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("url_id", "rule_id", "needed").agg(F.count_distinct("entry").alias("met")).where("met = needed")
            .select("url_id").distinct())


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict for each row of ``pages`` (``page_id``, ``url``).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) says which pages are
    unwanted: low quality or toxic. A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed. Repeated rows each get
    their verdict. Without usable labels, only explicit rules block.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumns({"choice": explicit_rule(F.col("host"), F.col("path"), rules),
                                "tokens": url_tokens(F.col("host"), F.col("path"))})
    marks = (labels.groupBy(F.col("doc_id").alias("page_id"))
             .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")).where("unwanted is not null"))
    learned = stored(learn_token_rules(judged.join(marks, "page_id").select("tokens", "unwanted")), "url_rules")
    # Equal hosts and paths get equal verdicts, so each pair is matched once.
    open_urls = judged.where("choice is null").select(F.xxhash64("host", "path").alias("url_id"), "tokens").dropDuplicates(["url_id"])
    blocked = matching_rules(open_urls, learned).select("url_id", F.lit(True).alias("hit"))
    return (judged.withColumn("url_id", F.xxhash64("host", "path")).join(blocked, "url_id", "left")
            .select("page_id", "host", "path", F.col("choice.rule").alias("rule"),
                    F.coalesce("choice.verdict", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict")))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "labels"))
