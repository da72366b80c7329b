"""Suggests tags for posts: a naive Bayes classifier over weighted words, as joins of sparse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import words
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table


def weighted_words(posts: DataFrame) -> DataFrame:
    """The words of ``posts`` (``line_id``, ``tokens``), with their count in the post times their rarity."""
    counted = (posts.select("line_id", F.explode("tokens").alias("word")).where("not startswith(word, '#')")
               .groupBy("line_id", "word").agg(F.count("*").alias("times")))
    found_in = counted.groupBy("word").agg(F.count("*").alias("posts"))
    total = posts.agg(F.count("*")).scalar()
    rarity = found_in.select("word", F.log((total + 1) / (F.col("posts") + 1)).alias("rarity"))
    return counted.join(rarity, "word").select("line_id", "word", (F.col("times") * F.col("rarity")).alias("weight"))


def possible_without_words(tags: DataFrame) -> DataFrame:
    """The ``tags`` that can win for a post with none of their words.

    There, a tag's score is ``prior - weight * cost`` for a post of that
    weight, so only tags count that have a higher prior than all cheaper ones,
    and the first by name of those that are equal. For posts without any known
    word, the first by name of those with the highest prior counts too. Costs
    are compared within ranges, so that no task has to sort all tags.
    """
    ranged = tags.withColumn("part", F.floor(F.col("cost") * 100))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.max("prior").alias("best")).select("part", F.max("best").over(earlier).alias("cheaper_part"))
    cheaper = Window.partitionBy("part").orderBy("cost", F.desc("prior"), "tag").rowsBetween(Window.unboundedPreceding, -1)
    higher = ranged.withColumn("cheaper", F.max("prior").over(cheaper)).join(parts, "part")
    front = higher.where(F.col("prior") > F.coalesce(F.greatest("cheaper", "cheaper_part"), F.lit(float("-inf"))))
    first = tags.groupBy("prior").agg(F.min_by(F.struct(*tags.columns), "tag").alias("t")).orderBy(F.desc("prior")).limit(1)
    return front.select(tags.columns).union(first.select("t.*")).distinct()


def suggest_tags(posts: DataFrame) -> DataFrame:
    """The likeliest tag for each of ``posts`` (``line_id``, ``line``) that has none, with its score.

    Tags are words that begin with ``#``; posts that have some are the
    examples. Posts whose words no example has get the most frequent tag.

    A score is a part that depends only on the tag and on the post's total
    weight, and a sum, never negative, over the words that post and tag share. So
    posts meet the tags with which they share words, and apart from these only
    the few that can win without.
    """
    posts = posts.select("line_id", F.coalesce(words("line"), F.array().cast("array<string>")).alias("tokens"))
    weights = cut_lineage(weighted_words(posts))
    tagged = posts.select("line_id", F.explode(F.array_distinct(F.filter("tokens", lambda t: t.startswith("#")))).alias("tag"))
    untagged = posts.where(~F.exists("tokens", lambda t: t.startswith("#"))).select("line_id")

    learned = cut_lineage(tagged.join(weights, "line_id").groupBy("tag", "word").agg(F.sum("weight").alias("weight")))
    known = learned.select("word").distinct()
    examples = tagged.groupBy("tag").agg(F.count("*").alias("examples"))
    sizes = learned.groupBy("tag").agg(F.sum("weight").alias("size"))
    tags = cut_lineage(examples.join(sizes, "tag", "left").select(
        "tag", F.log(F.col("examples") / examples.agg(F.sum("examples")).scalar()).alias("prior"),
        F.log(F.coalesce("size", F.lit(0.0)) + known.agg(F.count("*")).scalar()).alias("cost")))

    own = weights.join(untagged, "line_id", "left_semi").join(known, "word", "left_semi")
    totals = untagged.join(own.groupBy("line_id").agg(F.sum("weight").alias("total")), "line_id", "left").select("line_id", F.coalesce("total", F.lit(0.0)).alias("total"))
    shared = (own.join(learned.select("tag", "word", F.log(F.col("weight") + 1).alias("gain")), "word")
              .groupBy("line_id", "tag").agg(F.sum(F.col("weight") * F.col("gain")).alias("gain")))
    # Without examples' words the cost is the logarithm of 0, that is null, and no post has a weight.
    def ranked(tag: Column, prior: Column, cost: Column, gain: Column) -> Column:
        """Sorts before others if the score is higher or, of equal ones, the tag smaller."""
        return F.struct((-F.round(prior - F.coalesce(F.col("total") * cost, F.lit(0.0)) + gain, 9)).alias("minus"), tag.alias("tag"))

    meeting = (shared.join(tags, "tag").join(totals, "line_id")
               .select("line_id", ranked(*map(F.col, ("tag", "prior", "cost", "gain"))).alias("choice")))
    few = possible_without_words(tags).agg(F.collect_list(F.struct("tag", "prior", "cost"))).scalar()
    apart = totals.withColumn("few", few).select("line_id", F.array_min(F.transform(
        "few", lambda t: ranked(t["tag"], t["prior"], t["cost"], F.lit(0.0)))).alias("choice"))
    best = meeting.union(apart).groupBy("line_id").agg(F.min("choice").alias("best")).where("best is not null")
    return best.select("line_id", "best.tag", (0.0 - F.col("best.minus")).alias("score"))


def post_tag_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """A tag for every message without one."""
    return suggest_tags(read_table(spark, folder, "log_lines").where("feed = 'message'"))


POST_TAG_SUGGEST_SQL = """
WITH p AS (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS tokens FROM log_lines WHERE feed = 'message'),
     k AS (SELECT line_id, unnest(tokens) AS w FROM p),
     c AS (SELECT line_id, w, count(*) AS times FROM k WHERE w NOT LIKE '#%' GROUP BY line_id, w),
     d AS (SELECT w, ln(((SELECT count(*) FROM p) + 1) / (count(*) + 1)) AS rarity FROM c GROUP BY w),
     x AS (SELECT line_id, w, times * rarity AS weight FROM c JOIN d USING (w)),
     e AS (SELECT DISTINCT line_id, w AS tag FROM k WHERE w LIKE '#%'),
     l AS (SELECT tag, w, sum(weight) AS weight FROM e JOIN x USING (line_id) GROUP BY tag, w),
     v AS (SELECT count(DISTINCT w) AS n FROM l),
     t AS (SELECT tag, ln(count(*) / (SELECT count(*) FROM e)) AS prior,
                  coalesce((SELECT sum(weight) FROM l WHERE l.tag = e.tag), 0) AS size FROM e GROUP BY tag),
     u AS (SELECT line_id FROM p WHERE line_id NOT IN (SELECT line_id FROM e)),
     o AS (SELECT line_id, w, weight FROM x WHERE w IN (SELECT w FROM l)),
     s AS (SELECT u.line_id, t.tag, round(any_value(t.prior) + coalesce(sum(o.weight * ln((coalesce(l.weight, 0) + 1) / (t.size + v.n))), 0), 9) AS score
           FROM u CROSS JOIN t CROSS JOIN v LEFT JOIN o ON o.line_id = u.line_id LEFT JOIN l ON l.tag = t.tag AND l.w = o.w
           GROUP BY u.line_id, t.tag)
SELECT line_id, arg_min(tag, (-score, tag)) AS tag, max(score) AS score FROM s GROUP BY line_id
"""
