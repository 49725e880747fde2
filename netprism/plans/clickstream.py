"""Clickstream queries: per-visitor features, visit boundaries and last hits.

Every per-visitor or per-visit step is an aggregate (``count_if``, ``max`` of an ordering struct)
that combines map-side, so a crawler-like visitor with a large share of the hits does not put its
hits into one sort. Feature rules are case-sensitive substring tests; NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.operators.relational import dedupe_by_key
from netprism.sources.tables import read_table

#: Counters of the visitor feature table: (name, [(column, substring), ...]); all must match.
VISITOR_COUNTERS = [
    ("browse_plp_cnt", [("evar4", "browse"), ("prop30", "plp")]),
    ("browse_scat_cnt", [("prop30", "subcategory"), ("evar4", "browse")]),
    ("int_srch_scat_cnt", [("prop30", "subcategory"), ("evar4", "internal search")]),
    ("int_srch_pip_cnt", [("evar4", "internal search"), ("prop30", "pip")]),
    ("pd_cmpgn_content_cnt", [("evar4", "paid campaign"), ("prop30", "content")]),
    ("pip_cnt", [("prop30", "pip")]),
    ("plp_cnt", [("prop30", "plp")]),
    ("content", [("prop30", "content")]),
    ("spc_buy", [("prop30", "special buy")]),
    ("thumbnail_vw_cnt", [("page_event_var2", "product thumbnail click")]),
    ("refind_srch_cnt", [("page_event_var2", "Refine Search")]),
    ("acct_sgn_in", [("page_event_var2", "account sign in")]),
    ("search_cnt", [("channel", "search")]),
    ("appliances", [("channel", "appliances")]),
]
ORDER_PHRASE = ("page_event_var2", "submit order")
FEATURE_COLUMNS = [name for name, _ in VISITOR_COUNTERS] + ["page_view_cnt", "visit_duration"]


def has_text(col: str, needle: str) -> Column:
    """Case-sensitive substring test; NULL is false."""
    return F.coalesce(F.col(col).contains(needle), F.lit(False))


def hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web hits with re-delivered copies dropped."""
    return dedupe_by_key(read_table(spark, base_dir, "web_hit"), "hit_id")


def visitor_features_from(h: DataFrame) -> DataFrame:
    """One row per visitor: order flag, the counters, and the last hit's page number and duration."""
    aggs = [F.max(has_text(*ORDER_PHRASE).cast("int")).alias("order")]
    for name, rules in VISITOR_COUNTERS:
        cond = None
        for col, needle in rules:
            c = has_text(col, needle)
            cond = c if cond is None else cond & c
        aggs.append(F.count_if(cond).alias(name))
    last = F.max(F.struct("hit_time_gmt", "visit_num", "visit_page_num", "hit_id",
                          "visit_start_time_gmt")).alias("_last")
    out = h.groupBy("post_visid").agg(*aggs, last)
    lp = F.col("_last.visit_page_num")
    lt = F.col("_last.hit_time_gmt")
    ls = F.col("_last.visit_start_time_gmt")
    complete = lp.isNotNull() & lt.isNotNull() & ls.isNotNull()
    return out.select(
        "post_visid", "order", *[name for name, _ in VISITOR_COUNTERS],
        F.when(complete, lp).otherwise(0).cast("bigint").alias("page_view_cnt"),
        F.when(complete, (lt - ls) / 60.0).otherwise(0.0).alias("visit_duration"))


def visitor_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-visitor order flag, page-type and channel counters, page views and visit duration."""
    return visitor_features_from(hits(spark, base_dir))


def _like(col: str, needle: str) -> str:
    return f"coalesce(contains({col}, '{needle}'), false)"


VISITOR_FEATURES_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM web_hit),
lr AS (SELECT post_visid,
              arg_max({{'p': visit_page_num, 'ht': hit_time_gmt, 'st': visit_start_time_gmt}},
                      (hit_time_gmt, visit_num, coalesce(visit_page_num, -1), hit_id)) AS r
       FROM h GROUP BY post_visid),
l AS (SELECT post_visid, r.p AS p, r.ht AS ht, r.st AS st FROM lr)
SELECT h.post_visid,
       CAST(max(CAST({_like('page_event_var2', 'submit order')} AS INTEGER)) AS INTEGER) AS "order",
       count(*) FILTER (WHERE {_like('evar4', 'browse')} AND {_like('prop30', 'plp')}) AS browse_plp_cnt,
       count(*) FILTER (WHERE {_like('prop30', 'subcategory')} AND {_like('evar4', 'browse')}) AS browse_scat_cnt,
       count(*) FILTER (WHERE {_like('prop30', 'subcategory')} AND {_like('evar4', 'internal search')}) AS int_srch_scat_cnt,
       count(*) FILTER (WHERE {_like('evar4', 'internal search')} AND {_like('prop30', 'pip')}) AS int_srch_pip_cnt,
       count(*) FILTER (WHERE {_like('evar4', 'paid campaign')} AND {_like('prop30', 'content')}) AS pd_cmpgn_content_cnt,
       count(*) FILTER (WHERE {_like('prop30', 'pip')}) AS pip_cnt,
       count(*) FILTER (WHERE {_like('prop30', 'plp')}) AS plp_cnt,
       count(*) FILTER (WHERE {_like('prop30', 'content')}) AS content,
       count(*) FILTER (WHERE {_like('prop30', 'special buy')}) AS spc_buy,
       count(*) FILTER (WHERE {_like('page_event_var2', 'product thumbnail click')}) AS thumbnail_vw_cnt,
       count(*) FILTER (WHERE {_like('page_event_var2', 'Refine Search')}) AS refind_srch_cnt,
       count(*) FILTER (WHERE {_like('page_event_var2', 'account sign in')}) AS acct_sgn_in,
       count(*) FILTER (WHERE {_like('channel', 'search')}) AS search_cnt,
       count(*) FILTER (WHERE {_like('channel', 'appliances')}) AS appliances,
       CASE WHEN any_value(l.p) IS NULL OR any_value(l.ht) IS NULL OR any_value(l.st) IS NULL THEN 0
            ELSE any_value(l.p) END::BIGINT AS page_view_cnt,
       CASE WHEN any_value(l.p) IS NULL OR any_value(l.ht) IS NULL OR any_value(l.st) IS NULL THEN 0.0
            ELSE (any_value(l.ht) - any_value(l.st)) / 60.0 END AS visit_duration
FROM h JOIN l USING (post_visid)
GROUP BY h.post_visid
"""


def single_hit_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors whose first and last hit times are equal, with that time and their distinct hits."""
    h = read_table(spark, base_dir, "web_hit")
    agg = h.groupBy("post_visid").agg(F.min("hit_time_gmt").alias("_lo"), F.max("hit_time_gmt").alias("_hi"),
                                      F.count_distinct("hit_id").alias("hits"))
    return agg.where(F.col("_lo") == F.col("_hi")).select("post_visid", F.col("_lo").alias("hit_time_gmt"), "hits")


SINGLE_HIT_VISITORS_SQL = """
SELECT post_visid, min(hit_time_gmt) AS hit_time_gmt, count(DISTINCT hit_id) AS hits
FROM web_hit GROUP BY post_visid HAVING min(hit_time_gmt) = max(hit_time_gmt)
"""


def visit_first_last_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hit with flags for the first and last hit of its visit (visitor and visit number).

    The order is hit time, then page number with NULL last, then hit id. The first and last keys
    of each visit are aggregates, joined back to the hits on the visit key.
    """
    h = hits(spark, base_dir).select("hit_id", "post_visid", "visit_num", "hit_time_gmt", "visit_page_num")
    # NULL page numbers sort last: the flag puts them after every present number.
    key = F.struct("hit_time_gmt", F.col("visit_page_num").isNull().alias("_pn_null"),
                   F.coalesce("visit_page_num", F.lit(0)).alias("_pn"), "hit_id")
    h = h.withColumn("_key", key)
    ends = h.groupBy("post_visid", "visit_num").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"),
                                                    F.count(F.lit(1)).alias("hits"))
    return (h.join(ends, ["post_visid", "visit_num"])
            .select("hit_id", "post_visid", "visit_num", (F.col("_key") == F.col("_first")).alias("is_first"),
                    (F.col("_key") == F.col("_last")).alias("is_last"), "hits"))


VISIT_FIRST_LAST_FLAGS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, post_visid, visit_num, hit_time_gmt, visit_page_num FROM web_hit),
r AS (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY post_visid, visit_num) AS hits FROM h
      WINDOW w AS (PARTITION BY post_visid, visit_num ORDER BY hit_time_gmt, visit_page_num NULLS LAST, hit_id))
SELECT hit_id, post_visid, visit_num, rn = 1 AS is_first, rn = hits AS is_last, hits FROM r
"""


def visitor_last_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's last hit (page and time) and first and last non-NULL customer id."""
    h = hits(spark, base_dir)
    order = [F.col("hit_time_gmt"), F.col("visit_num"), F.col("visit_page_num"), F.col("hit_id")]
    # Struct comparison puts a NULL page number first, as the order requires.
    last = F.max(F.struct(*order, "pagename", "date_time")).alias("_last")
    cust = F.when(F.col("cust_visid").isNotNull(), F.struct(*order, "cust_visid"))
    agg = h.groupBy("post_visid").agg(last, F.min(cust).alias("_fc"), F.max(cust).alias("_lc"))
    return agg.select("post_visid", F.col("_last.hit_id").alias("hit_id"), F.col("_last.pagename").alias("pagename"),
                      F.col("_last.date_time").alias("date_time"),
                      F.col("_fc.cust_visid").alias("first_cust_visid"), F.col("_lc.cust_visid").alias("last_cust_visid"))


VISITOR_LAST_HIT_SQL = """
WITH h AS (SELECT DISTINCT * FROM web_hit),
o AS (SELECT *, row_number() OVER (PARTITION BY post_visid
                                   ORDER BY hit_time_gmt DESC, visit_num DESC, visit_page_num DESC NULLS LAST,
                                            hit_id DESC) AS rn_desc FROM h),
c AS (SELECT post_visid,
             arg_min(cust_visid, (hit_time_gmt, visit_num, coalesce(visit_page_num, -2147483648), hit_id))
               FILTER (WHERE cust_visid IS NOT NULL) AS first_cust_visid,
             arg_max(cust_visid, (hit_time_gmt, visit_num, coalesce(visit_page_num, -2147483648), hit_id))
               FILTER (WHERE cust_visid IS NOT NULL) AS last_cust_visid
      FROM h GROUP BY post_visid)
SELECT o.post_visid, o.hit_id, o.pagename, o.date_time, c.first_cust_visid, c.last_cust_visid
FROM o JOIN c USING (post_visid) WHERE o.rn_desc = 1
"""
