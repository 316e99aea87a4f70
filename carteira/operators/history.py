"""Ticker identity over time: company-name history and ticker groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.text import with_nfc
from carteira.operators.graph import connected_components


def daily_names(detail: DataFrame) -> DataFrame:
    """(codigo, anomesdia, acao): the greatest NFC name among the ticker's rows that day."""
    named = with_nfc(detail.select("codigo", "anomesdia", "acao"), "acao")
    return named.groupBy("codigo", "anomesdia").agg(F.max("acao").alias("acao"))


def name_versions(days: DataFrame) -> DataFrame:
    """Day names -> versions: maximal runs of consecutive days with one name.

    ``last_day`` is the last day on which a version's name was seen.
    """
    w = Window.partitionBy("codigo").orderBy("anomesdia")
    flagged = days.withColumn(
        "_new", F.coalesce(F.lag("acao").over(w) != F.col("acao"), F.lit(True)).cast("int")
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = flagged.groupBy("codigo", "_version").agg(
        F.first("acao").alias("acao"), F.min("anomesdia").alias("valid_from"), F.max("anomesdia").alias("last_day")
    )
    nxt = Window.partitionBy("codigo").orderBy("valid_from")
    return versions.select(
        "codigo", "acao", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"), "last_day"
    ).withColumn("is_current", F.col("valid_to").isNull())


def security_history(detail: DataFrame) -> DataFrame:
    """Slowly changing (type 2) history of each ticker's company name.

    A window per ticker orders its days (bounded by the calendar); a name
    that returns later opens a new version.
    """
    return name_versions(daily_names(detail))


def merge_security_history(history: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge day names (codigo, anomesdia, acao) newer than each ticker's known
    history into an existing history: the current version is extended or
    closed and new versions are opened.  Days at or before a ticker's last
    known day change nothing, so re-running with the same days is a no-op.
    """
    current = history.filter(F.col("is_current"))
    covered = current.select("codigo", F.col("last_day").alias("covered_to"))
    fresh = new_days.join(covered, "codigo", "left").filter(
        F.col("covered_to").isNull() | (F.col("anomesdia") > F.col("covered_to"))
    ).select("codigo", "anomesdia", "acao")
    known = current.select("codigo", F.explode(F.array("valid_from", "last_day")).alias("anomesdia"), "acao")
    return history.filter(~F.col("is_current")).unionByName(name_versions(known.unionByName(fresh)))


def ticker_identity_groups(detail: DataFrame) -> DataFrame:
    """Tickers linked transitively by ever sharing a company name (NFC).

    Each name links its tickers to the smallest of them (a star, never all
    pairs), then connected components merge the stars.
    """
    names = with_nfc(detail.select("codigo", "acao"), "acao").select("codigo", "acao").distinct()
    star = names.groupBy("acao").agg(F.min("codigo").alias("_hub"))
    edges = names.join(star, "acao").select(F.col("codigo").alias("u"), F.col("_hub").alias("v")).filter(
        F.col("u") != F.col("v")
    )
    nodes = detail.select(F.col("codigo").alias("node"))
    comps = connected_components(edges, nodes)
    size = Window.partitionBy("component")
    return comps.select(
        F.col("node").alias("codigo"),
        F.col("component").alias("group_id"),
        F.count("*").over(size).alias("group_size"),
    )
