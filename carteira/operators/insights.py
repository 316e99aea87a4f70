"""Exploratory analytics without a single fixed answer: index clusters,
quantity anomalies and membership forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.graph import connected_components
from carteira.operators.notices import rebalance_due
from carteira.operators.portfolio import index_overlap
from carteira.operators.snapshots import consecutive_pairs, daily_rows, series_days, snapshot_values
from carteira.session import stage


def index_similarity_clusters(detail: DataFrame, min_jaccard: float = 0.5, min_containment: float = 0.9) -> DataFrame:
    """Cluster indices whose daily constituent sets overlap strongly over time.

    For each pair of indices, ``jaccard`` is the sum of daily Jaccard
    similarities divided by the loaded days of the index with the shorter
    history (days without overlap count as zero), and ``containment`` is the
    shared count over the smaller portfolio's size summed over days, which
    finds nested indices.  Pairs above either threshold are linked and the
    connected components are the clusters (cluster_id = smallest code).
    Pair counts come from the per-day overlap join, never from all pairs of
    indices.
    """
    daily = daily_rows(detail)
    members = daily.select("anomesdia", "index_code", "codigo").distinct()
    sizes = members.groupBy("anomesdia", "index_code").agg(F.count("*").alias("n"))
    days = sizes.groupBy("index_code").agg(F.count("*").alias("loaded_days"))
    ov = index_overlap(detail)
    sa = sizes.select("anomesdia", F.col("index_code").alias("index_a"), F.col("n").alias("n_a"))
    sb = sizes.select("anomesdia", F.col("index_code").alias("index_b"), F.col("n").alias("n_b"))
    da = days.select(F.col("index_code").alias("index_a"), F.col("loaded_days").alias("days_a"))
    db = days.select(F.col("index_code").alias("index_b"), F.col("loaded_days").alias("days_b"))
    pairs = (
        ov.join(sa, ["anomesdia", "index_a"]).join(sb, ["anomesdia", "index_b"])
        .groupBy("index_a", "index_b")
        .agg(
            F.sum("jaccard").alias("_jsum"),
            F.sum("shared").alias("_shared"),
            F.sum(F.least("n_a", "n_b")).alias("_smaller"),
        )
        .join(da, "index_a").join(db, "index_b")
        .select(
            "index_a", "index_b",
            (F.col("_jsum") / F.least("days_a", "days_b")).alias("jaccard"),
            (F.col("_shared") / F.col("_smaller")).alias("containment"),
        )
    )
    linked = pairs.filter((F.col("jaccard") >= min_jaccard) | (F.col("containment") >= min_containment))
    comps = connected_components(
        linked.select(F.col("index_a").alias("u"), F.col("index_b").alias("v")),
        days.select(F.col("index_code").alias("node")),
    )
    both_ways = pairs.unionByName(
        pairs.select(F.col("index_b").alias("index_a"), F.col("index_a").alias("index_b"), "jaccard", "containment")
    )
    best_w = Window.partitionBy("index_a").orderBy(F.col("jaccard").desc(), F.col("index_b"))
    best = both_ways.withColumn("_r", F.row_number().over(best_w)).filter(F.col("_r") == 1).select(
        F.col("index_a").alias("index_code"), F.col("index_b").alias("nearest_index"),
        F.col("jaccard").alias("nearest_jaccard"), F.col("containment").alias("nearest_containment"),
    )
    size = Window.partitionBy("cluster_id")
    return (
        comps.select(F.col("node").alias("index_code"), F.col("component").alias("cluster_id"))
        .withColumn("cluster_size", F.count("*").over(size))
        .join(best, "index_code", "left")
    )


def quantity_anomalies(detail: DataFrame, min_jump: float = 0.4, min_z: float = 6.0) -> DataFrame:
    """Flag day-over-day quantity or weight jumps unlike the ticker's own history.

    Log changes between consecutive loaded days of each index's daily
    portfolio are scored against the ticker's median change and median
    absolute deviation (robust z-score).  A flagged jump is labelled
    ``reverting_spike`` when the next day undoes it (typical of a bad scrape),
    ``decimal_shift`` when it is close to a power of ten (typical of a
    mis-parsed number), else ``unexplained``; a persistent jump in quantity
    with a steady weight (a split) is not flagged, where steady means that the
    weight is known on both days and changes by less than ``min_jump``.
    """
    vals = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"])
    pairs = consecutive_pairs(vals, ["index_code"], ["qtde", "weight"]).filter(
        F.col("_cur").isNotNull() & F.col("_prev").isNotNull()
    )
    q = F.when((F.col("qtde") > 0) & (F.col("prev_qtde") > 0), F.log(F.col("qtde") / F.col("prev_qtde")))
    w = F.when((F.col("weight") > 0) & (F.col("prev_weight") > 0), F.log(F.col("weight") / F.col("prev_weight")))
    keys = ["index_code", "anomesdia", "prev_anomesdia", "codigo"]
    changes = pairs.select(
        *keys, F.lit("quantity").alias("metric"), F.col("prev_qtde").cast("double").alias("prev_value"),
        F.col("qtde").cast("double").alias("value"), q.alias("log_change"), w.alias("weight_change"),
    ).unionByName(
        pairs.select(
            *keys, F.lit("weight").alias("metric"), F.col("prev_weight").alias("prev_value"),
            F.col("weight").alias("value"), w.alias("log_change"), w.alias("weight_change"),
        )
    ).filter(F.col("log_change").isNotNull())
    stats = changes.groupBy("index_code", "codigo", "metric").agg(
        F.percentile_approx("log_change", 0.5, 1000).alias("_med"),
    )
    scored = changes.join(stats, ["index_code", "codigo", "metric"])
    mad = scored.groupBy("index_code", "codigo", "metric").agg(
        F.percentile_approx(F.abs(F.col("log_change") - F.col("_med")), 0.5, 1000).alias("_mad")
    )
    scored = scored.join(mad, ["index_code", "codigo", "metric"]).withColumn(
        "robust_z", (F.col("log_change") - F.col("_med")) / (1.4826 * F.col("_mad") + 1e-6)
    )
    nxt = Window.partitionBy("index_code", "codigo", "metric").orderBy("anomesdia")
    scored = scored.withColumn("_next", F.lead("log_change").over(nxt))
    decades = F.abs(F.col("log_change")) / F.log(F.lit(10.0))
    reason = (
        F.when(
            F.col("_next").isNotNull() & (F.abs(F.col("log_change") + F.col("_next")) <= 0.1 * F.abs(F.col("log_change"))),
            "reverting_spike",
        )
        .when((decades >= 0.9) & (F.abs(decades - F.round(decades)) <= 0.05), "decimal_shift")
        .otherwise("unexplained")
    )
    flagged = scored.filter((F.abs("log_change") >= min_jump) & (F.abs("robust_z") >= min_z)).withColumn("reason", reason)
    # a lasting quantity change with a steady weight is a corporate action, not an error
    steady = F.coalesce(F.abs("weight_change") < min_jump, F.lit(False))
    return flagged.filter(~((F.col("metric") == "quantity") & (F.col("reason") == "unexplained") & steady)).select(
        "index_code", "anomesdia", "prev_anomesdia", "codigo", "metric", "prev_value", "value",
        "log_change", "robust_z", "reason",
    )


def membership_features(detail: DataFrame, notices: DataFrame, horizon: int = 20) -> DataFrame:
    """Per (index, loaded day, ticker seen in either portfolio that day): features
    and the label ``member_later`` = in the daily portfolio ``horizon`` loaded
    days later (null when that day is not loaded yet).

    ``next_member`` says whether the ticker is in the portfolio that should hold
    by then: the theoretical one if a rebalance is due, else today's."""
    def held(kind, value):
        return F.max(F.when(F.col("ingestion_type") == kind, value))

    # an index's day is brought together once, for the grouping, both joins and the ranks within the day
    rows = detail.select("index_code", "anomesdia", "codigo", "ingestion_type", "percentual_participacao")
    per = rows.repartition("index_code", "anomesdia").groupBy("index_code", "anomesdia", "codigo").agg(
        F.max((F.col("ingestion_type") == "daily").cast("int")).alias("in_daily"),
        F.max((F.col("ingestion_type") == "quarter").cast("int")).alias("in_quarter"),
        held("daily", F.col("percentual_participacao")).alias("daily_weight"),
        held("quarter", F.col("percentual_participacao")).alias("quarter_weight"),
    )
    days = series_days(daily_rows(detail), ["index_code"])
    numbered = per.join(days.select("index_code", "anomesdia", "day_no"), ["index_code", "anomesdia"])
    numbered = numbered.join(rebalance_due(days, notices, horizon), ["index_code", "anomesdia"])
    day = Window.partitionBy("index_code", "anomesdia")
    has_quarter = F.max("in_quarter").over(day) == 1
    ranked = numbered.select(
        "*", F.percent_rank().over(day.orderBy(F.coalesce("daily_weight", F.lit(0.0)))).alias("weight_rank"),
        F.when(F.col("due") & has_quarter, F.col("in_quarter")).otherwise(F.col("in_daily")).alias("next_member"),
    )
    hist = Window.partitionBy("index_code", "codigo").orderBy("day_no")
    later = F.max(F.when(F.col("codigo").isNotNull(), F.col("in_daily"))).over(hist.rangeBetween(horizon, horizon))
    feats = ranked.withColumns(
        {
            "days_in_daily": F.sum("in_daily").over(hist.rowsBetween(Window.unboundedPreceding, 0)),
            "recent_daily": F.avg("in_daily").over(hist.rowsBetween(-5, 0)),
            "_later": later,
        }
    ).fillna({"daily_weight": 0.0, "quarter_weight": 0.0})
    last = days.groupBy("index_code").agg(F.max("day_no").alias("_last"))
    return (
        feats.join(last, "index_code")
        .withColumn(
            "member_later",
            F.when(F.col("day_no") + horizon <= F.col("_last"), F.coalesce("_later", F.lit(0)).cast("double")),
        )
        .drop("_later", "_last")
    )


FEATURES = ["next_member", "in_daily", "in_quarter", "daily_weight", "quarter_weight", "days_in_daily", "recent_daily", "weight_rank"]


def membership_forecast(
    detail: DataFrame, notices: DataFrame, horizon: int = 20, holdout_share: float = 0.2
) -> tuple[DataFrame, dict]:
    """Forecast each ticker's membership of an index ``horizon`` loaded days
    ahead from daily and theoretical (quarter) snapshots and rebalance notices.

    A logistic regression (Spark ML, trained on the executors) learns from
    the earlier labelled days of each index; the last ``holdout_share`` of
    them measure held-out accuracy.  With no labelled day (too short a
    history) no model is fitted and probabilities are null.  The forecast is made for each index's latest
    loaded day: ``change`` is ``enter`` for a predicted member not in today's
    daily portfolio, ``leave`` for the reverse, else ``stay`` or ``out``.
    Returns the forecast and the held-out metrics.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    data = stage(membership_features(detail, notices, horizon), "membership_features")
    ends = data.groupBy("index_code").agg(
        F.max(F.when(F.col("member_later").isNotNull(), F.col("day_no"))).alias("_last_labelled"),
        F.max("day_no").alias("_max_day"),
    )
    data = data.join(ends, "index_code")
    labelled = data.filter(F.col("member_later").isNotNull())
    cut = F.col("_last_labelled") * (1 - holdout_share)
    train = labelled.filter(F.col("day_no") <= cut)
    test = labelled.filter(F.col("day_no") > cut)
    latest = data.filter(F.col("day_no") == F.col("_max_day"))
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        empty = latest.select(
            "index_code", "anomesdia", "codigo", "in_daily", "in_quarter",
            F.lit(None).cast("double").alias("p_member"), F.lit(None).cast("int").alias("predicted_member"),
            F.lit(None).cast("string").alias("change"),
        )
        return empty, {"holdout_auc": None, "holdout_accuracy": None, "baseline_accuracy": None}
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="member_later", maxIter=50),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="member_later", rawPredictionCol="rawPrediction").evaluate(scored)
    acc = scored.select(F.avg((F.col("prediction") == F.col("member_later")).cast("double"))).first()[0]
    base = test.select(F.avg((F.col("in_daily").cast("double") == F.col("member_later")).cast("double"))).first()[0]
    from pyspark.ml.functions import vector_to_array

    forecast = model.transform(latest).select(
        "index_code", "anomesdia", "codigo", "in_daily", "in_quarter",
        vector_to_array("probability")[1].alias("p_member"),
        F.col("prediction").cast("int").alias("predicted_member"),
    )
    change = (
        F.when((F.col("predicted_member") == 1) & (F.col("in_daily") == 0), "enter")
        .when((F.col("predicted_member") == 0) & (F.col("in_daily") == 1), "leave")
        .when(F.col("predicted_member") == 1, "stay")
        .otherwise("out")
    )
    metrics = {"holdout_auc": auc, "holdout_accuracy": acc, "baseline_accuracy": base}
    return forecast.withColumn("change", change), metrics
