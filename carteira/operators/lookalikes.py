"""Find the index that another one follows or holds part of.

Two portfolios of a day are alike if one holds most of the smaller one's tickers.
Then they also share one of the smaller one's rarest tickers, so only portfolios that
meet in one of these are compared, and tickers that nearly every index holds bring
nobody together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.snapshots import daily_rows


def alike_portfolios(members: DataFrame, least_share: float = 0.8) -> DataFrame:
    """(anomesdia, small, large, shared, n_small, n_large) of every two portfolios of a day that are alike.

    ``members`` are distinct (index_code, anomesdia, codigo).  At least ``least_share`` of
    the tickers of ``small`` are in ``large``; of two equally large ones, ``small`` has the
    smaller code.  No pair is lost: a portfolio of n tickers that shares k with another
    one shares one of any n - k + 1 of them.
    """
    holders = F.count("*").over(Window.partitionBy("anomesdia", "codigo"))
    portfolios = members.withColumn("holders", holders).groupBy("anomesdia", "index_code").agg(
        F.array_sort(F.collect_list(F.struct("holders", "codigo"))).alias("held")
    ).select("anomesdia", "index_code", F.col("held.codigo").alias("tickers"), F.size("held").alias("n"))
    # rounding may only make the list of rare tickers longer
    rarest = F.slice("tickers", F.lit(1), (F.col("n") - F.ceil(F.col("n") * least_share - 1e-6) + 1).cast("int"))
    rare = portfolios.select("anomesdia", F.col("index_code").alias("small"), F.col("n").alias("n_small"), F.explode(rarest).alias("codigo"))
    every = portfolios.select("anomesdia", F.col("index_code").alias("large"), F.col("n").alias("n_large"), F.explode("tickers").alias("codigo"))
    in_order = F.struct("n_small", "small") < F.struct(F.col("n_large").alias("n_small"), F.col("large").alias("small"))
    met = rare.join(every, ["anomesdia", "codigo"]).filter(in_order).select("anomesdia", "small", "large").distinct()
    side = lambda name: portfolios.select(
        "anomesdia", F.col("index_code").alias(name), F.col("tickers").alias(f"of_{name}"), F.col("n").alias(f"n_{name}")
    )
    compared = met.join(side("small"), ["anomesdia", "small"]).join(side("large"), ["anomesdia", "large"])
    shared = F.size(F.array_intersect("of_small", "of_large"))
    return compared.withColumn("shared", shared).filter(F.col("shared") >= F.col("n_small") * least_share - 1e-6).select(
        "anomesdia", "small", "large", "shared", "n_small", "n_large"
    )


def house_index_relations(house: DataFrame, detail: DataFrame, least_share: float = 0.8) -> DataFrame:
    """What each house index has in common with published ones and with other house indices.

    One row for each house index and another index whose portfolios are alike on at least
    half of the days that both have.  Over the days on which they are alike, ``jaccard`` is
    the share of all their tickers that both hold, and ``own_share`` the share of the house
    index's own.  ``relation`` is ``copy`` if each holds ``least_share`` of the other's
    tickers, else ``part`` if the house index is the smaller one, else ``whole``.  Tickers listed
    twice count once; empty portfolios are like no other.
    """
    own = house.select("index_code", "anomesdia", F.explode("members").alias("codigo"))
    published = daily_rows(detail).select("index_code", "anomesdia", "codigo")
    members = own.unionByName(published).dropna().distinct()
    pairs = alike_portfolios(members, least_share)
    seen_from = lambda me, other: pairs.select(
        F.col(me).alias("index_code"), F.col(other).alias("other_code"), "shared",
        F.col(f"n_{me}").alias("n_own"), F.col(f"n_{other}").alias("n_other"),
    )
    houses = house.select("index_code").distinct()
    totals = (
        seen_from("small", "large").unionByName(seen_from("large", "small")).join(houses, "index_code", "left_semi")
        .groupBy("index_code", "other_code").agg(
            F.count("*").alias("days_alike"), F.sum("shared").alias("shared"),
            F.sum("n_own").alias("n_own"), F.sum("n_other").alias("n_other"),
        )
    )
    days = members.groupBy("index_code").agg(F.collect_set("anomesdia").alias("days"))  # a calendar at most
    other_days = days.select(F.col("index_code").alias("other_code"), F.col("days").alias("other_days"))
    jaccard = F.col("shared") / (F.col("n_own") + F.col("n_other") - F.col("shared"))
    return (
        totals.join(days, "index_code").join(other_days, "other_code")
        .withColumns({"common_days": F.size(F.array_intersect("days", "other_days")).cast("long"), "jaccard": jaccard})
        .filter(2 * F.col("days_alike") >= F.col("common_days"))
        .select(
            "index_code", "other_code",
            F.when(F.col("shared") >= F.greatest("n_own", "n_other") * least_share - 1e-6, "copy").when(F.col("n_own") <= F.col("n_other"), "part")
            .otherwise("whole").alias("relation"),
            "days_alike", "common_days", "jaccard", (F.col("shared") / F.col("n_own")).alias("own_share"),
        )
    )


HOUSE_INDEX_RELATIONS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM (
    SELECT index_code, anomesdia, unnest(members) AS codigo FROM house_indices
    UNION ALL SELECT index_code, anomesdia, codigo FROM portfolio_detail WHERE ingestion_type = 'daily')
  WHERE index_code IS NOT NULL AND anomesdia IS NOT NULL AND codigo IS NOT NULL),
s AS (SELECT index_code, anomesdia, count(*) AS n FROM m GROUP BY ALL),
x AS (
  SELECT a.anomesdia, a.index_code, b.index_code AS other_code, count(*) AS shared
  FROM m a JOIN m b ON a.anomesdia = b.anomesdia AND a.codigo = b.codigo AND a.index_code <> b.index_code GROUP BY ALL),
d AS (
  SELECT a.index_code, b.index_code AS other_code, a.n AS n_own, b.n AS n_other, coalesce(shared, 0) AS shared,
         5 * coalesce(shared, 0) >= 4 * least(a.n, b.n) AS alike
  FROM s a JOIN s b ON a.anomesdia = b.anomesdia AND a.index_code <> b.index_code
  LEFT JOIN x ON x.anomesdia = a.anomesdia AND x.index_code = a.index_code AND x.other_code = b.index_code
  WHERE a.index_code IN (SELECT index_code FROM house_indices)),
t AS (
  SELECT index_code, other_code, count(*) AS common_days, count(*) FILTER (alike) AS days_alike,
         sum(shared) FILTER (alike) AS shared, sum(n_own) FILTER (alike) AS n_own, sum(n_other) FILTER (alike) AS n_other
  FROM d GROUP BY ALL)
SELECT index_code, other_code,
       CASE WHEN 5 * shared >= 4 * greatest(n_own, n_other) THEN 'copy' WHEN n_own <= n_other THEN 'part' ELSE 'whole' END AS relation,
       days_alike, common_days, CAST(shared AS DOUBLE) / CAST(n_own + n_other - shared AS DOUBLE) AS jaccard,
       CAST(shared AS DOUBLE) / CAST(n_own AS DOUBLE) AS own_share
FROM t WHERE days_alike > 0 AND 2 * days_alike >= common_days
"""
