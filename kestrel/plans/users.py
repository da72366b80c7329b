"""Site users across clicks, page views, the forum and the member list.

``site_members`` (user_id unique, name, joined_at) is a lookup table that
grows with the business but not with traffic; it is broadcast after a size
check. ``page_views`` and ``forum_log`` are event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import cogroup
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.catalog import save_as_table, unique_name
from kestrel.sources.sinks import json_sink
from kestrel.sources.tables import read_table


def _users(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def all_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null user seen in clicks, page views or forum activity, once.

    Each source is deduplicated on its own (combined per task), then the
    union is deduplicated.
    """
    parts = [_users(read_table(spark, folder, t)) for t in ("adclick_log", "page_views", "forum_log")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def users_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """Users who viewed site pages and were active in the forum."""
    return _users(read_table(spark, folder, "page_views")).intersect(
        _users(read_table(spark, folder, "forum_log")))


def page_views_with_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every page view with the member's name, null for anonymous or unknown users."""
    views = read_table(spark, folder, "page_views").select("view_id", "ts", "url", "user_id")
    members = read_table(spark, folder, "site_members").select("user_id", "name")
    return (views.join(members, "user_id", "left")
            .select("view_id", "ts", "url", "user_id", "name"))


def member_view_report(spark: SparkSession, folder: str, members_table: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Views per member through the catalog and SQL, written as JSON lines.

    site_members is saved as a catalog table (replacing it), page_views is
    registered as a temporary view, and one SQL statement joins them. Views
    are counted per user before the join (combined per task), so the join
    sees one row per user however many views a hot user has.
    """
    members_table = members_table or unique_name("site_members")
    save_as_table(spark, read_table(spark, folder, "site_members"), members_table)
    view = unique_name("page_views_v")
    read_table(spark, folder, "page_views").createOrReplaceTempView(view)
    report = spark.sql(f"""
        SELECT m.user_id, m.name, sum(v.n) AS views
        FROM `{members_table}` m
        JOIN (SELECT user_id, count(*) AS n FROM `{view}` GROUP BY user_id) v
          ON m.user_id = v.user_id
        GROUP BY m.user_id, m.name
        ORDER BY views DESC, m.user_id ASC""")
    report = cut_lineage(report)
    json_sink(report, out or run_folder(spark, "member_view_report"))
    return report


def forum_page_uv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers per forum page per day of the feed; anonymous viewers are one user (-1).

    The daily counterpart of the five-second stream metric. The distinct
    count is planned as an aggregation on (day, page, user) followed by a
    count per (day, page), both combined per task before the shuffle, so a
    hot page spreads over its users rather than landing in one task.
    """
    views = read_table(spark, folder, "forum_log").where(F.col("action") == "View")
    viewer = F.coalesce(F.col("user_id"), F.lit(-1).cast("bigint"))
    return (views.groupBy("day", "page_id")
            .agg(F.count_distinct(viewer).alias("uv")))


def user_activity_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: their view ids, forum message offsets and member names, side by side."""
    views = read_table(spark, folder, "page_views").where(F.col("user_id").isNotNull())
    forum = read_table(spark, folder, "forum_log").where(F.col("user_id").isNotNull())
    members = read_table(spark, folder, "site_members").where(F.col("user_id").isNotNull())
    return cogroup([(views, "view_id", "views"), (forum, "msg_offset", "messages"),
                    (members, "name", "names")], "user_id")


# Exact DuckDB statements of the same reports, used by the tests.
ALL_ACTIVE_USERS_SQL = """
SELECT user_id FROM adclick_log WHERE user_id IS NOT NULL
UNION SELECT user_id FROM page_views WHERE user_id IS NOT NULL
UNION SELECT user_id FROM forum_log WHERE user_id IS NOT NULL
"""

USERS_IN_BOTH_SQL = """
SELECT user_id FROM page_views WHERE user_id IS NOT NULL
INTERSECT SELECT user_id FROM forum_log WHERE user_id IS NOT NULL
"""

PAGE_VIEWS_WITH_MEMBERS_SQL = """
SELECT v.view_id, v.ts, v.url, v.user_id, m.name
FROM page_views v LEFT JOIN site_members m ON v.user_id = m.user_id
"""

MEMBER_VIEW_REPORT_SQL = """
SELECT m.user_id, m.name, count(*) AS views
FROM site_members m JOIN page_views v ON m.user_id = v.user_id
GROUP BY m.user_id, m.name
"""

USER_ACTIVITY_COGROUP_SQL = """
WITH k AS (SELECT user_id FROM page_views WHERE user_id IS NOT NULL
           UNION SELECT user_id FROM forum_log WHERE user_id IS NOT NULL
           UNION SELECT user_id FROM site_members WHERE user_id IS NOT NULL),
     v AS (SELECT user_id, list_sort(list(view_id), 'ASC', 'NULLS FIRST') AS views FROM page_views GROUP BY user_id),
     f AS (SELECT user_id, list_sort(list(msg_offset), 'ASC', 'NULLS FIRST') AS messages FROM forum_log GROUP BY user_id),
     m AS (SELECT user_id, list_sort(list(name), 'ASC', 'NULLS FIRST') AS names FROM site_members GROUP BY user_id)
SELECT k.user_id, coalesce(v.views, []::BIGINT[]) AS views, coalesce(f.messages, []::BIGINT[]) AS messages,
       coalesce(m.names, []::VARCHAR[]) AS names
FROM k LEFT JOIN v ON k.user_id = v.user_id LEFT JOIN f ON k.user_id = f.user_id
LEFT JOIN m ON k.user_id = m.user_id
"""

FORUM_PAGE_UV_DAILY_SQL = """
SELECT day, page_id, count(DISTINCT coalesce(user_id, -1)) AS uv
FROM forum_log WHERE action = 'View'
GROUP BY day, page_id
"""
