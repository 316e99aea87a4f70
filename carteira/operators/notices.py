"""Notices about coming portfolio changes: rebalance days and corporate actions.

An event is announced, corrected and sometimes withdrawn by several notices;
the latest one stands.  Events are few, so they are reduced first and the
detail table is joined by index or ticker only to what is left of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.dates import date_to_day_key, local_day_key
from carteira.operators.snapshots import consecutive_pairs, daily_rows, snapshot_values


def standing_events(notices: DataFrame, kind: str) -> DataFrame:
    """One row per event of ``kind`` with what its latest notice says.

    Events whose latest notice is withdrawn or names no day are left out.
    ``announced_at`` is the time of the first notice, ``notices`` their number.
    """
    told = F.struct("status", date_to_day_key("effective_date").alias("effective_day"), "codigo", "factor")
    return (
        notices.filter(F.col("kind") == kind)
        .groupBy("index_code", "event_ref")
        .agg(
            F.max_by(told, F.struct("published_at", "notice_id")).alias("latest"),
            F.min("published_at").alias("announced_at"), F.count("*").alias("notices"),
        )
        .select("index_code", "event_ref", "latest.*", "announced_at", "notices")
        .filter((F.col("status") != "withdrawn") & F.col("effective_day").isNotNull())
    )


def rebalance_calendar(notices: DataFrame, detail: DataFrame) -> DataFrame:
    """The day on which each theoretical portfolio takes effect, and the loaded
    snapshots around it: the last quarter day before and the first daily day from then on.

    Each index's loaded days travel as one list, which the calendar bounds.
    """
    days_of = lambda kind: F.collect_set(F.when(F.col("ingestion_type") == kind, F.col("anomesdia")))
    loaded = detail.groupBy("index_code").agg(days_of("quarter").alias("quarter_days"), days_of("daily").alias("daily_days"))
    effective = F.col("effective_day")
    return standing_events(notices, "rebalance").join(loaded, "index_code", "left").select(
        "index_code", "event_ref", "effective_day", local_day_key("announced_at").alias("announced_day"), "notices",
        F.array_max(F.filter("quarter_days", lambda d: d < effective)).alias("last_quarter_day"),
        F.array_min(F.filter("daily_days", lambda d: d >= effective)).alias("first_daily_day"),
    )


REBALANCE_CALENDAR_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY index_code, event_ref ORDER BY published_at DESC, notice_id DESC) AS n,
         min(published_at) OVER (PARTITION BY index_code, event_ref) AS first_at,
         count(*) OVER (PARTITION BY index_code, event_ref) AS notices
  FROM index_notices WHERE kind = 'rebalance'),
e AS (
  SELECT index_code, event_ref, strftime(effective_date, '%Y%m%d') AS effective_day,
         strftime(timezone('America/Sao_Paulo', first_at), '%Y%m%d') AS announced_day, notices
  FROM ranked WHERE n = 1 AND status <> 'withdrawn' AND effective_date IS NOT NULL)
SELECT e.*,
  (SELECT max(anomesdia) FROM portfolio_detail p
   WHERE p.index_code = e.index_code AND ingestion_type = 'quarter' AND anomesdia < effective_day) AS last_quarter_day,
  (SELECT min(anomesdia) FROM portfolio_detail p
   WHERE p.index_code = e.index_code AND ingestion_type = 'daily' AND anomesdia >= effective_day) AS first_daily_day
FROM e
"""


def rebalance_due(days: DataFrame, notices: DataFrame, horizon: int) -> DataFrame:
    """``days`` (index_code, anomesdia) with ``due``: whether a rebalance is expected within ``horizon`` weekdays.

    Only notices published by the end of each day count, so that the past can be
    replayed.  Where nothing is announced yet, the time between the last two
    rebalances tells when the next one should come.
    """
    said = F.struct("published_at", "notice_id", F.when(F.col("status") != "withdrawn", F.col("effective_date")).alias("effective"))
    events = (
        notices.filter(F.col("kind") == "rebalance")
        .groupBy("index_code", "event_ref").agg(F.collect_list(said).alias("notices"))
        .groupBy("index_code").agg(F.collect_list("notices").alias("events"))
    )
    day = F.try_to_date("anomesdia", "yyyyMMdd")
    by_then = lambda notice: local_day_key(notice["published_at"]) <= F.col("anomesdia")
    known = F.array_compact(F.transform("events", lambda own: F.array_max(F.filter(own, by_then))["effective"]))
    last, before = F.get("past", F.lit(0)), F.get("past", F.lit(1))
    return (
        days.select("index_code", "anomesdia").distinct().join(events, "index_code", "left")
        .withColumn("known", F.array_distinct(known)).withColumns({
            "past": F.sort_array(F.filter("known", lambda d: d <= day), asc=False),
            "coming": F.array_min(F.filter("known", lambda d: d > day)),
        })
        .withColumn("next", F.coalesce("coming", F.date_add(last, F.datediff(last, before))))
        .select("index_code", "anomesdia", F.coalesce(
            (F.col("next") > day) & (F.col("next") <= F.date_add(day, horizon * 7 // 5)), F.lit(False)
        ).alias("due"))
    )


def _product(factors: Column) -> Column:
    return F.aggregate(factors, F.lit(1.0), lambda total, factor: total * factor)


def _adjustments(notices: DataFrame) -> DataFrame:
    """Standing corporate actions that name a ticker and a factor."""
    return standing_events(notices, "adjustment").filter(F.col("codigo").isNotNull() & F.col("factor").isNotNull())


def _by_ticker(adjustments: DataFrame) -> DataFrame:
    """Each ticker's ``actions`` in an index as one list, which the company's history bounds."""
    return adjustments.groupBy("index_code", "codigo").agg(
        F.array_sort(F.collect_list(F.struct("effective_day", "factor"))).alias("actions")
    )


def _actions_where(holds) -> Column:
    """The ``actions`` that ``holds`` accepts; an empty list for tickers without any."""
    return F.coalesce(F.filter("actions", holds), F.array().cast("array<struct<effective_day:string,factor:double>>"))


def with_announced_change(rows: DataFrame, notices: DataFrame, since: str, upto: str) -> DataFrame:
    """``rows`` with ``announced``, the factor by which corporate actions after day ``since`` and
    up to day ``upto`` change the quantity of their ticker; 1 without any."""
    here = _actions_where(lambda a: (a["effective_day"] > F.col(since)) & (a["effective_day"] <= F.col(upto)))
    joined = rows.join(_by_ticker(_adjustments(notices)), ["index_code", "codigo"], "left").withColumn("here", here)
    return joined.withColumn("announced", _product(F.col("here.factor"))).drop("actions", "here")


def adjusted_quantity_history(detail: DataFrame, notices: DataFrame) -> DataFrame:
    """Past theoretical quantities of the daily portfolios, restated for later corporate actions.

    An adjustment multiplies the quantities of days before it takes effect, once
    the index has a daily portfolio from then on.  On an index's latest day
    nothing changes.
    """
    daily = daily_rows(detail)
    latest = daily.groupBy("index_code").agg(F.max("anomesdia").alias("latest_day"))
    applied = _adjustments(notices).join(latest, "index_code").filter(F.col("effective_day") <= F.col("latest_day"))
    quantities = snapshot_values(daily, ["index_code", "anomesdia"]).filter(F.col("qtde").isNotNull())
    later = _actions_where(lambda a: a["effective_day"] > F.col("anomesdia"))
    return quantities.join(_by_ticker(applied), ["index_code", "codigo"], "left").withColumn("later", later).select(
        "index_code", "anomesdia", "codigo", F.col("qtde").alias("qtde_teorica"),
        F.size("later").cast("long").alias("adjustments"),
        (F.col("qtde") * _product(F.col("later.factor"))).alias("adjusted_qtde"),
    )


ADJUSTED_QUANTITY_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY index_code, event_ref ORDER BY published_at DESC, notice_id DESC) AS n
  FROM index_notices WHERE kind = 'adjustment'),
q AS (
  SELECT index_code, anomesdia, codigo, max(qtde_teorica) AS qtde_teorica
  FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL HAVING max(qtde_teorica) IS NOT NULL),
latest AS (
  SELECT index_code, max(anomesdia) AS latest_day FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL),
a AS (
  SELECT index_code, codigo, strftime(effective_date, '%Y%m%d') AS effective_day, factor
  FROM ranked JOIN latest USING (index_code)
  WHERE n = 1 AND status <> 'withdrawn' AND effective_date IS NOT NULL AND codigo IS NOT NULL AND factor IS NOT NULL
    AND strftime(effective_date, '%Y%m%d') <= latest_day)
SELECT index_code, anomesdia, codigo, qtde_teorica, adjustments, qtde_teorica * coalesce(change, 1) AS adjusted_qtde
FROM (
  SELECT q.*, count(a.factor) AS adjustments, product(a.factor) AS change
  FROM q LEFT JOIN a ON a.index_code = q.index_code AND a.codigo = q.codigo AND a.effective_day > q.anomesdia
  GROUP BY ALL)
"""


def corporate_action_audit(detail: DataFrame, notices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Announced corporate actions against the quantities that daily portfolios show around them.

    One row for each ticker and loaded day on which an action takes effect, or
    on which the quantity changed without a rebalance.  ``status`` is

    * ``rebalanced`` if a rebalance falls there too, so that nothing can be said,
    * ``unannounced`` if the quantity changed without an action,
    * ``confirmed`` if it changed by the product of the factors, give or take ``tolerance``,
    * ``contradicted`` if it changed by anything else, or not at all.

    Tickers without a quantity on both days are left out.
    """
    quantities = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).drop("weight")
    pairs = consecutive_pairs(quantities, ["index_code"], ["qtde"]).filter("qtde is not null and prev_qtde is not null")
    rebalances = standing_events(notices, "rebalance").groupBy("index_code").agg(
        F.collect_set("effective_day").alias("rebalance_days")
    )
    falls_here = lambda day: (day > F.col("prev_anomesdia")) & (day <= F.col("anomesdia"))
    seen = (
        pairs.join(_by_ticker(_adjustments(notices)), ["index_code", "codigo"], "left")
        .join(rebalances, "index_code", "left")
        .withColumns({
            "here": _actions_where(lambda a: falls_here(a["effective_day"])),
            "rebalanced": F.coalesce(F.exists("rebalance_days", falls_here), F.lit(False)),
        })
        .filter((F.size("here") > 0) | ((F.col("qtde") != F.col("prev_qtde")) & ~F.col("rebalanced")))
        .withColumns({
            "expected_ratio": _product(F.col("here.factor")),
            "ratio": F.try_divide(F.col("qtde").cast("double"), F.col("prev_qtde").cast("double")),
        })
    )
    as_announced = F.abs(F.col("ratio") - F.col("expected_ratio")) <= tolerance * F.abs("expected_ratio")
    return seen.select(
        "index_code", "codigo", "anomesdia", "prev_anomesdia", "prev_qtde", "qtde",
        F.size("here").cast("long").alias("adjustments"), "expected_ratio", "ratio",
        F.when(F.col("rebalanced"), "rebalanced").when(F.size("here") == 0, "unannounced")
        .when(as_announced, "confirmed").otherwise("contradicted").alias("status"),
    )


CORPORATE_ACTION_AUDIT_SQL = """
WITH e AS (
  SELECT kind, index_code, codigo, strftime(effective_date, '%Y%m%d') AS effective_day, factor
  FROM (SELECT *, row_number() OVER (
          PARTITION BY kind, index_code, event_ref ORDER BY published_at DESC, notice_id DESC) AS n FROM index_notices)
  WHERE n = 1 AND status <> 'withdrawn' AND effective_date IS NOT NULL
    AND (kind = 'rebalance' OR (kind = 'adjustment' AND codigo IS NOT NULL AND factor IS NOT NULL))),
v AS (SELECT index_code, anomesdia, codigo, max(qtde_teorica) AS qtde
      FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL),
d AS (SELECT index_code, anomesdia, lag(anomesdia) OVER (PARTITION BY index_code ORDER BY anomesdia) AS prev_anomesdia
      FROM (SELECT DISTINCT index_code, anomesdia FROM v) s),
p AS (
  SELECT d.index_code, c.codigo, d.anomesdia, d.prev_anomesdia, b.qtde AS prev_qtde, c.qtde,
         CASE WHEN b.qtde <> 0 THEN CAST(c.qtde AS DOUBLE) / b.qtde END AS ratio
  FROM d JOIN v c ON c.index_code = d.index_code AND c.anomesdia = d.anomesdia
         JOIN v b ON b.index_code = d.index_code AND b.anomesdia = d.prev_anomesdia AND b.codigo = c.codigo
  WHERE c.qtde IS NOT NULL AND b.qtde IS NOT NULL),
a AS (
  SELECT p.*, count(e.factor) AS adjustments, coalesce(product(e.factor), 1) AS expected_ratio,
         EXISTS (SELECT 1 FROM e r WHERE r.kind = 'rebalance' AND r.index_code = p.index_code
                 AND r.effective_day > p.prev_anomesdia AND r.effective_day <= p.anomesdia) AS rebalanced
  FROM p LEFT JOIN e ON e.kind = 'adjustment' AND e.index_code = p.index_code AND e.codigo = p.codigo
                    AND e.effective_day > p.prev_anomesdia AND e.effective_day <= p.anomesdia
  GROUP BY ALL)
SELECT index_code, codigo, anomesdia, prev_anomesdia, prev_qtde, qtde, adjustments, expected_ratio, ratio,
       CASE WHEN rebalanced THEN 'rebalanced' WHEN adjustments = 0 THEN 'unannounced'
            WHEN abs(ratio - expected_ratio) <= 0.01 * abs(expected_ratio) THEN 'confirmed' ELSE 'contradicted' END AS status
FROM a WHERE adjustments > 0 OR (qtde <> prev_qtde AND NOT rebalanced)
"""
