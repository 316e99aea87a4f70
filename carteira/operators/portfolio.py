"""Portfolio analytics over the detail table: membership changes, weights,
concentration, overlap between indices and re-weighting.

Each function takes the detail table (codigo, acao, tipo, qtde_teorica,
percentual_participacao, anomesdia, ingestion_type, index_code) and returns a
DataFrame; nothing is collected.  The ``*_SQL`` constants state the same
results in plain SQL over a ``portfolio_detail`` view, as executable
specifications that the tests run on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import month_of
from carteira.operators.snapshots import (
    SNAPSHOT,
    consecutive_pairs,
    daily_rows,
    series_days,
    snapshot_values,
)

# ---------------------------------------------------------------- membership


def constituent_changes(detail: DataFrame) -> DataFrame:
    """Tickers added to or removed from each (index, type) between consecutive loaded days."""
    members = detail.select("index_code", "ingestion_type", "anomesdia", "codigo").distinct()
    pairs = consecutive_pairs(members, ["index_code", "ingestion_type"], [])
    change = F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
    return pairs.select(
        "index_code", "ingestion_type", "anomesdia", "prev_anomesdia", "codigo", change.alias("change")
    ).filter(F.col("change").isNotNull())


CONSTITUENT_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT index_code, ingestion_type, anomesdia, codigo FROM portfolio_detail),
d AS (
  SELECT index_code, ingestion_type, anomesdia,
         lag(anomesdia) OVER (PARTITION BY index_code, ingestion_type ORDER BY anomesdia) AS prev_anomesdia
  FROM (SELECT DISTINCT index_code, ingestion_type, anomesdia FROM m) s)
SELECT d.index_code, d.ingestion_type, d.anomesdia, d.prev_anomesdia, c.codigo, 'added' AS change
FROM d JOIN m c USING (index_code, ingestion_type, anomesdia)
WHERE d.prev_anomesdia IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m p WHERE p.index_code = d.index_code AND p.ingestion_type = d.ingestion_type
    AND p.anomesdia = d.prev_anomesdia AND p.codigo = c.codigo)
UNION ALL
SELECT d.index_code, d.ingestion_type, d.anomesdia, d.prev_anomesdia, p.codigo, 'removed' AS change
FROM d JOIN m p ON p.index_code = d.index_code AND p.ingestion_type = d.ingestion_type
  AND p.anomesdia = d.prev_anomesdia
WHERE NOT EXISTS (
  SELECT 1 FROM m c WHERE c.index_code = d.index_code AND c.ingestion_type = d.ingestion_type
    AND c.anomesdia = d.anomesdia AND c.codigo = p.codigo)
"""


def rebalance_preview_diff(detail: DataFrame) -> DataFrame:
    """Same-day theoretical (quarter) vs daily portfolio: entering, leaving and
    quantity-changed tickers, for (index, day) having both types."""
    vals = snapshot_values(detail, SNAPSHOT)
    both = (
        vals.groupBy("index_code", "anomesdia")
        .agg(F.countDistinct("ingestion_type").alias("_types"))
        .filter(F.col("_types") == 2)
        .drop("_types")
    )
    per_ticker = vals.groupBy("index_code", "anomesdia", "codigo").agg(
        F.max(F.col("ingestion_type") == "daily").alias("in_daily"),
        F.max(F.col("ingestion_type") == "quarter").alias("in_quarter"),
        F.max(F.when(F.col("ingestion_type") == "daily", F.col("qtde"))).alias("daily_qtde"),
        F.max(F.when(F.col("ingestion_type") == "quarter", F.col("qtde"))).alias("quarter_qtde"),
    )
    status = (
        F.when(F.col("in_quarter") & ~F.col("in_daily"), "entering")
        .when(F.col("in_daily") & ~F.col("in_quarter"), "leaving")
        .when(~F.col("daily_qtde").eqNullSafe(F.col("quarter_qtde")), "quantity_changed")
    )
    return (
        per_ticker.join(both, ["index_code", "anomesdia"], "left_semi")
        .select("index_code", "anomesdia", "codigo", status.alias("status"), "daily_qtde", "quarter_qtde")
        .filter(F.col("status").isNotNull())
    )


REBALANCE_PREVIEW_DIFF_SQL = """
WITH v AS (
  SELECT index_code, anomesdia, ingestion_type, codigo, max(qtde_teorica) AS qtde
  FROM portfolio_detail GROUP BY ALL),
t AS (
  SELECT index_code, anomesdia, codigo,
    bool_or(ingestion_type = 'daily') AS in_daily, bool_or(ingestion_type = 'quarter') AS in_quarter,
    max(qtde) FILTER (WHERE ingestion_type = 'daily') AS daily_qtde,
    max(qtde) FILTER (WHERE ingestion_type = 'quarter') AS quarter_qtde
  FROM v GROUP BY ALL),
b AS (SELECT index_code, anomesdia FROM v GROUP BY ALL HAVING count(DISTINCT ingestion_type) = 2)
SELECT index_code, anomesdia, codigo,
  CASE WHEN in_quarter AND NOT in_daily THEN 'entering'
       WHEN in_daily AND NOT in_quarter THEN 'leaving'
       ELSE 'quantity_changed' END AS status, daily_qtde, quarter_qtde
FROM t JOIN b USING (index_code, anomesdia)
WHERE (in_quarter AND NOT in_daily) OR (in_daily AND NOT in_quarter)
   OR (daily_qtde IS DISTINCT FROM quarter_qtde)
"""


def membership_spans(detail: DataFrame) -> DataFrame:
    """Maximal runs of an index's consecutive loaded (daily) days on which a ticker is present."""
    members = daily_rows(detail).select("index_code", "anomesdia", "codigo").distinct()
    days = series_days(members, ["index_code"])
    numbered = members.join(days.select("index_code", "anomesdia", "day_no"), ["index_code", "anomesdia"])
    w = Window.partitionBy("index_code", "codigo").orderBy("day_no")
    grouped = numbered.withColumn("_island", F.col("day_no") - F.row_number().over(w))
    return grouped.groupBy("index_code", "codigo", "_island").agg(
        F.min("anomesdia").alias("span_start"),
        F.max("anomesdia").alias("span_end"),
        F.count("*").alias("days"),
    ).drop("_island")


MEMBERSHIP_SPANS_SQL = """
WITH m AS (SELECT DISTINCT index_code, anomesdia, codigo FROM portfolio_detail WHERE ingestion_type = 'daily'),
d AS (SELECT index_code, anomesdia, row_number() OVER (PARTITION BY index_code ORDER BY anomesdia) AS day_no
      FROM (SELECT DISTINCT index_code, anomesdia FROM m) s),
n AS (SELECT m.*, d.day_no,
        d.day_no - row_number() OVER (PARTITION BY m.index_code, m.codigo ORDER BY d.day_no) AS island
      FROM m JOIN d USING (index_code, anomesdia))
SELECT index_code, codigo, min(anomesdia) AS span_start, max(anomesdia) AS span_end, count(*) AS days
FROM n GROUP BY index_code, codigo, island
"""


def first_last_seen(detail: DataFrame) -> DataFrame:
    return detail.groupBy("index_code", "ingestion_type", "codigo").agg(
        F.min("anomesdia").alias("first_day"),
        F.max("anomesdia").alias("last_day"),
        F.countDistinct("anomesdia").alias("days"),
    )


FIRST_LAST_SEEN_SQL = """
SELECT index_code, ingestion_type, codigo, min(anomesdia) AS first_day, max(anomesdia) AS last_day,
       count(DISTINCT anomesdia) AS days
FROM portfolio_detail GROUP BY ALL
"""


def ticker_index_count(detail: DataFrame) -> DataFrame:
    return daily_rows(detail).groupBy("anomesdia", "codigo").agg(
        F.countDistinct("index_code").alias("indices")
    )


TICKER_INDEX_COUNT_SQL = """
SELECT anomesdia, codigo, count(DISTINCT index_code) AS indices
FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL
"""


def index_overlap(detail: DataFrame) -> DataFrame:
    """Per day, every pair of indices sharing daily constituents: shared count and Jaccard.

    The pair counts come from a self-join of daily members on (day, ticker);
    the work is the sum over tickers of pairs of indices holding them, which
    is what the answer itself enumerates.  A ticker held by very many indices
    is a skewed join key, split by adaptive skew-join handling.
    """
    members = daily_rows(detail).select("anomesdia", "index_code", "codigo").distinct()
    sizes = members.groupBy("anomesdia", "index_code").agg(F.count("*").alias("n"))
    a = members.select("anomesdia", "codigo", F.col("index_code").alias("index_a"))
    b = members.select("anomesdia", "codigo", F.col("index_code").alias("index_b"))
    shared = (
        a.join(b, ["anomesdia", "codigo"])
        .filter(F.col("index_a") < F.col("index_b"))
        .groupBy("anomesdia", "index_a", "index_b")
        .agg(F.count("*").alias("shared"))
    )
    sa = sizes.select("anomesdia", F.col("index_code").alias("index_a"), F.col("n").alias("n_a"))
    sb = sizes.select("anomesdia", F.col("index_code").alias("index_b"), F.col("n").alias("n_b"))
    return (
        shared.join(sa, ["anomesdia", "index_a"]).join(sb, ["anomesdia", "index_b"])
        .select(
            "anomesdia", "index_a", "index_b", "shared",
            (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
        )
    )


INDEX_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT anomesdia, index_code, codigo FROM portfolio_detail WHERE ingestion_type = 'daily'),
n AS (SELECT anomesdia, index_code, count(*) AS n FROM m GROUP BY ALL),
s AS (SELECT a.anomesdia, a.index_code AS index_a, b.index_code AS index_b, count(*) AS shared
      FROM m a JOIN m b ON a.anomesdia = b.anomesdia AND a.codigo = b.codigo AND a.index_code < b.index_code
      GROUP BY ALL)
SELECT s.anomesdia, index_a, index_b, shared,
       shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.anomesdia = s.anomesdia AND na.index_code = s.index_a
       JOIN n nb ON nb.anomesdia = s.anomesdia AND nb.index_code = s.index_b
"""


def index_size_rollup(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct daily tickers per (family, index), per family and overall, as one rollup."""
    families = catalog.select("index_code", "family")
    members = daily_rows(detail).select("index_code", "codigo").distinct()
    with_family = members.join(families, "index_code", "left").withColumn(
        "family", F.coalesce(F.col("family"), F.lit("unassigned"))
    )
    rolled = with_family.rollup("family", "index_code").agg(
        F.countDistinct("codigo").alias("distinct_tickers"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "index").when(F.col("_gid") == 1, "family").otherwise("all")
    return rolled.select(level.alias("level"), "family", "index_code", "distinct_tickers")


INDEX_SIZE_ROLLUP_SQL = """
WITH m AS (
  SELECT DISTINCT coalesce(c.family, 'unassigned') AS family, d.index_code, d.codigo
  FROM portfolio_detail d LEFT JOIN index_catalog c USING (index_code)
  WHERE d.ingestion_type = 'daily')
SELECT 'index' AS level, family, index_code, count(DISTINCT codigo) AS distinct_tickers FROM m GROUP BY family, index_code
UNION ALL
SELECT 'family', family, NULL, count(DISTINCT codigo) FROM m GROUP BY family
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT codigo) FROM m
"""

# ------------------------------------------------------------------- weights


def _weights(detail: DataFrame, keys: list[str]) -> DataFrame:
    """Snapshot weight per keys + codigo, tickers without any weight left out."""
    return (
        detail.groupBy(*keys, "codigo")
        .agg(F.max("percentual_participacao").alias("weight"))
        .filter(F.col("weight").isNotNull())
    )


def top_weights(detail: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` heaviest constituents of every snapshot (ties by codigo).

    The rank filter lets Spark cut each partition to its top ``n`` before the
    window's shuffle (window group limit).
    """
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("weight").desc(), F.col("codigo").asc())
    return (
        _weights(detail, SNAPSHOT)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*SNAPSHOT, "rank", "codigo", "weight")
    )


TOP_WEIGHTS_SQL = """
SELECT index_code, anomesdia, ingestion_type, rank, codigo, weight FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY index_code, anomesdia, ingestion_type
                                    ORDER BY weight DESC, codigo) AS INTEGER) AS rank
  FROM (SELECT index_code, anomesdia, ingestion_type, codigo, max(percentual_participacao) AS weight
        FROM portfolio_detail GROUP BY ALL) s WHERE weight IS NOT NULL) r
WHERE rank <= 5
"""


def cumulative_weight_rank(detail: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("weight").desc(), F.col("codigo").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _weights(detail, SNAPSHOT).select(
        *SNAPSHOT, "codigo",
        F.row_number().over(w).cast("int").alias("rank"),
        "weight",
        F.sum("weight").over(running).alias("cum_weight"),
    )


CUMULATIVE_WEIGHT_RANK_SQL = """
SELECT index_code, anomesdia, ingestion_type, codigo,
  CAST(row_number() OVER w AS INTEGER) AS rank, weight,
  sum(weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_weight
FROM (SELECT index_code, anomesdia, ingestion_type, codigo, max(percentual_participacao) AS weight
      FROM portfolio_detail GROUP BY ALL) s
WHERE weight IS NOT NULL
WINDOW w AS (PARTITION BY index_code, anomesdia, ingestion_type ORDER BY weight DESC, codigo)
"""


def concentration_index(detail: DataFrame) -> DataFrame:
    """Herfindahl index (sum of squared weight fractions) of every snapshot."""
    return _weights(detail, SNAPSHOT).groupBy(*SNAPSHOT).agg(
        F.count("*").alias("constituents"),
        F.sum((F.col("weight") / 100) ** 2).alias("hhi"),
        F.max("weight").alias("max_weight"),
    )


CONCENTRATION_INDEX_SQL = """
SELECT index_code, anomesdia, ingestion_type, count(*) AS constituents,
       sum((weight / 100) * (weight / 100)) AS hhi, max(weight) AS max_weight
FROM (SELECT index_code, anomesdia, ingestion_type, codigo, max(percentual_participacao) AS weight
      FROM portfolio_detail GROUP BY ALL) s
WHERE weight IS NOT NULL GROUP BY ALL
"""


def weight_drift(detail: DataFrame) -> DataFrame:
    """Day-over-day weight change of tickers weighted on both consecutive loaded days."""
    # every loaded day counts in the day series, even one whose weights are all null
    vals = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).select(
        "index_code", "anomesdia", "codigo", "weight"
    )
    pairs = consecutive_pairs(vals, ["index_code"], ["weight"])
    return pairs.filter(F.col("weight").isNotNull() & F.col("prev_weight").isNotNull()).select(
        "index_code", "anomesdia", "prev_anomesdia", "codigo", "prev_weight", "weight",
        (F.col("weight") - F.col("prev_weight")).alias("change"),
    )


WEIGHT_DRIFT_SQL = """
WITH v AS (SELECT index_code, anomesdia, codigo, max(percentual_participacao) AS weight
           FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL),
d AS (SELECT index_code, anomesdia, lag(anomesdia) OVER (PARTITION BY index_code ORDER BY anomesdia) AS prev_anomesdia
      FROM (SELECT DISTINCT index_code, anomesdia FROM v) s)
SELECT d.index_code, d.anomesdia, d.prev_anomesdia, c.codigo, p.weight AS prev_weight, c.weight,
       c.weight - p.weight AS change
FROM d JOIN v c ON c.index_code = d.index_code AND c.anomesdia = d.anomesdia
       JOIN v p ON p.index_code = d.index_code AND p.anomesdia = d.prev_anomesdia AND p.codigo = c.codigo
WHERE c.weight IS NOT NULL AND p.weight IS NOT NULL
"""


def quantity_changes(detail: DataFrame) -> DataFrame:
    """Tickers whose theoretical quantity differs between consecutive loaded days."""
    vals = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).select(
        "index_code", "anomesdia", "codigo", "qtde"
    )
    pairs = consecutive_pairs(vals, ["index_code"], ["qtde"])
    return pairs.filter(
        F.col("qtde").isNotNull() & F.col("prev_qtde").isNotNull() & (F.col("qtde") != F.col("prev_qtde"))
    ).select(
        "index_code", "anomesdia", "prev_anomesdia", "codigo", "prev_qtde", "qtde",
        (F.col("qtde").cast("double") / F.col("prev_qtde").cast("double")).alias("ratio"),
    )


QUANTITY_CHANGES_SQL = """
WITH v AS (SELECT index_code, anomesdia, codigo, max(qtde_teorica) AS qtde
           FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL),
d AS (SELECT index_code, anomesdia, lag(anomesdia) OVER (PARTITION BY index_code ORDER BY anomesdia) AS prev_anomesdia
      FROM (SELECT DISTINCT index_code, anomesdia FROM v) s)
SELECT d.index_code, d.anomesdia, d.prev_anomesdia, c.codigo, p.qtde AS prev_qtde, c.qtde,
       CAST(c.qtde AS DOUBLE) / CAST(p.qtde AS DOUBLE) AS ratio
FROM d JOIN v c ON c.index_code = d.index_code AND c.anomesdia = d.anomesdia
       JOIN v p ON p.index_code = d.index_code AND p.anomesdia = d.prev_anomesdia AND p.codigo = c.codigo
WHERE c.qtde IS NOT NULL AND p.qtde IS NOT NULL AND c.qtde <> p.qtde
"""


def index_turnover(detail: DataFrame) -> DataFrame:
    """One-way turnover: half the summed absolute weight change between consecutive loaded days."""
    vals = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).select(
        "index_code", "anomesdia", "codigo", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")
    )
    pairs = consecutive_pairs(vals, ["index_code"], ["weight"])
    diff = F.abs(F.coalesce(F.col("weight"), F.lit(0.0)) - F.coalesce(F.col("prev_weight"), F.lit(0.0)))
    return pairs.groupBy("index_code", "anomesdia", "prev_anomesdia").agg(
        (F.sum(diff) / 2).alias("turnover")
    )


INDEX_TURNOVER_SQL = """
WITH v AS (SELECT index_code, anomesdia, codigo, coalesce(max(percentual_participacao), 0) AS weight
           FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL),
d AS (SELECT index_code, anomesdia, lag(anomesdia) OVER (PARTITION BY index_code ORDER BY anomesdia) AS prev_anomesdia
      FROM (SELECT DISTINCT index_code, anomesdia FROM v) s)
SELECT d.index_code, d.anomesdia, d.prev_anomesdia,
       sum(abs(coalesce(c.weight, 0) - coalesce(p.weight, 0))) / 2 AS turnover
FROM d
JOIN (SELECT DISTINCT d2.index_code, d2.anomesdia, x.codigo FROM d d2 JOIN v x
        ON x.index_code = d2.index_code AND (x.anomesdia = d2.anomesdia OR x.anomesdia = d2.prev_anomesdia)) u
  ON u.index_code = d.index_code AND u.anomesdia = d.anomesdia
LEFT JOIN v c ON c.index_code = d.index_code AND c.anomesdia = d.anomesdia AND c.codigo = u.codigo
LEFT JOIN v p ON p.index_code = d.index_code AND p.anomesdia = d.prev_anomesdia AND p.codigo = u.codigo
WHERE d.prev_anomesdia IS NOT NULL
GROUP BY ALL
"""


def monthly_average_weight(detail: DataFrame) -> DataFrame:
    vals = _weights(daily_rows(detail), ["index_code", "anomesdia"])
    return vals.groupBy("index_code", month_of("anomesdia").alias("month"), "codigo").agg(
        F.count("*").alias("days"), F.avg("weight").alias("avg_weight")
    )


MONTHLY_AVERAGE_WEIGHT_SQL = """
SELECT index_code, substr(anomesdia, 1, 6) AS month, codigo, count(*) AS days, avg(weight) AS avg_weight
FROM (SELECT index_code, anomesdia, codigo, max(percentual_participacao) AS weight
      FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL) s
WHERE weight IS NOT NULL GROUP BY 1, 2, 3
"""


def segment_weight_mix(detail: DataFrame) -> DataFrame:
    """Weight share by listing segment (last token of the share-type text)."""
    last = F.regexp_extract(F.col("tipo"), r"(\S+)\s*$", 1)
    segment = F.when(last.isin("NM", "N1", "N2", "MA"), last).otherwise("NONE")
    per_ticker = (
        detail.withColumn("segment", segment)
        .groupBy(*SNAPSHOT, "codigo")
        .agg(F.max("percentual_participacao").alias("weight"), F.max("segment").alias("segment"))
        .filter(F.col("weight").isNotNull())
    )
    return per_ticker.groupBy(*SNAPSHOT, "segment").agg(
        F.count("*").alias("tickers"), F.sum("weight").alias("weight")
    )


SEGMENT_WEIGHT_MIX_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_extract(tipo, '(\\S+)\\s*$', 1) IN ('NM', 'N1', 'N2', 'MA')
                 THEN regexp_extract(tipo, '(\\S+)\\s*$', 1) ELSE 'NONE' END AS segment
  FROM portfolio_detail),
t AS (SELECT index_code, anomesdia, ingestion_type, codigo,
             max(percentual_participacao) AS weight, max(segment) AS segment
      FROM r GROUP BY index_code, anomesdia, ingestion_type, codigo)
SELECT index_code, anomesdia, ingestion_type, segment, count(*) AS tickers, sum(weight) AS weight
FROM t WHERE weight IS NOT NULL GROUP BY ALL
"""


def implied_relative_prices(detail: DataFrame) -> DataFrame:
    """weight / quantity per ticker, scaled so each daily snapshot averages one."""
    vals = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).filter(
        (F.col("qtde") > 0) & F.col("weight").isNotNull()
    )
    raw = F.col("weight") / F.col("qtde")
    w = Window.partitionBy("index_code", "anomesdia")
    return vals.select(
        "index_code", "anomesdia", "codigo", (raw / F.avg(raw).over(w)).alias("rel_price")
    )


IMPLIED_RELATIVE_PRICES_SQL = """
WITH v AS (SELECT index_code, anomesdia, codigo, max(qtde_teorica) AS qtde, max(percentual_participacao) AS weight
           FROM portfolio_detail WHERE ingestion_type = 'daily' GROUP BY ALL)
SELECT index_code, anomesdia, codigo,
       (weight / qtde) / avg(weight / qtde) OVER (PARTITION BY index_code, anomesdia) AS rel_price
FROM v WHERE qtde > 0 AND weight IS NOT NULL
"""


def capped_weights(detail: DataFrame, cap: float = 10.0) -> DataFrame:
    """Cap every daily constituent at ``cap`` percent, spreading the excess over
    the others in proportion (the fixed point of cap-and-redistribute).

    With weights sorted descending, if the first ``m`` are capped the rest
    scale by ``k = (100 - cap*m) / S`` (S = their weight sum).  The answer is
    the smallest ``m`` whose first uncapped weight stays within the cap, found
    with running sums over one window per snapshot; no iteration is needed.
    """
    w = _weights(daily_rows(detail), ["index_code", "anomesdia"]).filter(F.col("weight") != 0)
    snap = Window.partitionBy("index_code", "anomesdia")
    ordered = snap.orderBy(F.col("weight").desc(), F.col("codigo").asc())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    staged = (
        w.withColumn("_i", F.row_number().over(ordered))
        .withColumn("_n", F.count("*").over(snap))
        .withColumn("_rest", F.sum("weight").over(snap) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .filter(F.col("_n") * F.lit(cap) >= 100)
    )
    k_i = (F.lit(100.0) - F.lit(cap) * (F.col("_i") - 1)) / F.col("_rest")
    staged = staged.withColumn("_k", k_i).withColumn(
        "_fits", F.col("_k") * F.col("weight") <= F.lit(cap) * (1 + 1e-12)
    )
    first_fit = F.min(F.when(F.col("_fits"), F.struct("_i", "_k"))).over(snap)
    k = first_fit.getField("_k")
    capped = F.least(F.lit(cap), F.coalesce(k, F.lit(0.0)) * F.col("weight"))
    return staged.withColumn("capped", capped).select(
        "index_code", "anomesdia", "codigo", "weight", "capped",
        (F.abs(F.col("capped") - F.lit(cap)) <= 1e-9).alias("is_capped"),
    )
