"""How snapshots changed on their way: restated by newer runs, or between the stages that hold them."""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import LOCAL_ZONE, local_day_key
from carteira.functions.numbers import parse_grouped_integer
from carteira.operators.pages import page_tables, snapshot_rows
from carteira.operators.snapshots import SNAPSHOT
from carteira.session import cut_lineage
from carteira.sources.landed import snapshot_files, snapshot_lines, typed_detail


def _totals(quantity: Column | str) -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum(quantity).alias("sum_qtde_teorica")]


def run_totals(objects: DataFrame) -> DataFrame:
    """Rows and total quantity of each landed run, by portfolio type."""
    lines = snapshot_lines(objects).filter(F.col("ingestion_type").isNotNull())
    return lines.groupBy(
        "index_code", F.col("name_day").alias("anomesdia"), "ingestion_type", "run_kind", "run_ref", "run_order"
    ).agg(*_totals(parse_grouped_integer("qtde_teorica")))


def restatement_history(objects: DataFrame) -> DataFrame:
    """The runs that supplied each snapshot, one after the other, as they landed.

    A run arrives with its last file.  It becomes the supplier unless a newer
    run is there already.  The version known at a time ``t`` is the one with
    ``known_from <= t`` and ``known_to`` null or after ``t``; the last version
    is what a detail load takes.
    """
    arrivals = snapshot_files(objects.drop("body")).groupBy(
        "index_code", F.col("name_day").alias("anomesdia"), "run_kind", "run_ref"
    ).agg(F.max("landed_at").alias("known_from"))
    runs = run_totals(objects).join(arrivals, ["index_code", "anomesdia", "run_kind", "run_ref"])
    by_arrival = Window.partitionBy(*SNAPSHOT).orderBy("known_from", F.desc("run_order"))
    newest_before = F.max("run_order").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    suppliers = runs.withColumn("newest_before", newest_before).filter(
        F.col("newest_before").isNull() | (F.col("run_order") > F.col("newest_before"))
    )
    versions = Window.partitionBy(*SNAPSHOT).orderBy("known_from")
    return suppliers.select(
        *SNAPSHOT, F.row_number().over(versions).alias("version"), "run_kind", "run_ref", "known_from",
        F.lead("known_from").over(versions).alias("known_to"), "row_count", "sum_qtde_teorica",
        (F.col("sum_qtde_teorica") - F.lag("sum_qtde_teorica").over(versions)).alias("change"),
    )


#: What tells two rows of one snapshot apart.
ROW_VALUES = ["codigo", "acao", "tipo", "qtde_teorica", "percentual_participacao"]


def detail_changes(objects: DataFrame, since: datetime | None = None) -> DataFrame:
    """The rows that each newly arrived run adds to the detail table or takes from it.

    ``change`` is the number of copies that came (above 0) or went (below 0) at
    ``changed_at``.  A row with one altered value goes once and comes once, and a
    run with the same rows as the one before changes nothing.  With ``since``,
    only changes after that instant are given, and only the runs they involve are compared.
    """
    versions = cut_lineage(restatement_history(objects)).select(
        "index_code", F.col("anomesdia").alias("name_day"), "ingestion_type", "run_kind", "run_ref",
        "version", "known_from", "known_to",
    )
    after = lambda at: F.lit(True) if since is None else F.col(at) > F.lit(since)
    versions = versions.filter(after("known_from") | after("known_to"))
    lines = snapshot_lines(objects).join(versions, ["index_code", "name_day", "ingestion_type", "run_kind", "run_ref"])
    # a run's rows come when it takes over and go when the next one does
    comes = F.struct(F.col("version"), F.col("known_from").alias("changed_at"), F.lit(1).alias("copies"))
    goes = F.struct((F.col("version") + 1).alias("version"), F.col("known_to").alias("changed_at"), F.lit(-1).alias("copies"))
    moves = typed_detail(lines.withColumn("moves", F.array(comes, goes)), "moves").select(
        *SNAPSHOT, *ROW_VALUES, F.inline("moves")
    )
    return (
        moves.filter(F.col("changed_at").isNotNull() & after("changed_at"))
        .groupBy(*SNAPSHOT, "version", "changed_at", *ROW_VALUES).agg(F.sum("copies").alias("change"))
        .filter("change <> 0")
    )


def apply_changes(detail: DataFrame, changes: DataFrame) -> DataFrame:
    """``detail`` after ``changes``, as :func:`detail_changes` gives them.

    Copies are added up, so changes can be applied all at once or in portions, in order.
    """
    row = [*SNAPSHOT, *ROW_VALUES]
    counted = detail.groupBy(*row).agg(F.count("*").alias("change")).unionByName(changes.select(*row, "change"))
    copies = counted.groupBy(*row).agg(F.sum("change").alias("copies")).filter("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*detail.columns)


def weekday_mornings(first: datetime, last: datetime, hour: int = 9, zone: str = LOCAL_ZONE) -> list[datetime]:
    """``hour`` o'clock in ``zone`` on every Monday to Friday between two instants, both included."""
    local = ZoneInfo(zone)
    day, found = first.astimezone(local).date(), []
    while (at := datetime.combine(day, time(hour), local)) <= last:
        if at >= first and day.weekday() < 5:
            found.append(at)
        day += timedelta(days=1)
    return found


def known_versions(versions: DataFrame, times: list[datetime]) -> DataFrame:
    """For each index and its latest snapshot known at each of ``times``: (index_code, times, anomesdia, version, run_kind, run_ref).

    ``versions`` are those of one portfolio type.  A snapshot once known stays known,
    so one running maximum over an index's arrivals gives all reports at once; each
    arrival then takes the times up to the next one, in microseconds.
    """
    arrivals = Window.partitionBy("index_code").orderBy("known_from")
    latest = F.max(F.struct("anomesdia", "version", "run_kind", "run_ref")).over(arrivals)
    states = versions.select("index_code", "known_from", latest.alias("latest")).distinct()
    start, end = F.unix_micros("known_from"), F.unix_micros(F.lead("known_from").over(arrivals))
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    instants = F.array(*[F.lit((t - epoch) // timedelta(microseconds=1)).cast("long") for t in times])
    states = states.withColumns({"start": start, "end": end}).withColumn(
        "times", F.filter(instants, lambda t: (t >= F.col("start")) & (F.col("end").isNull() | (t < F.col("end"))))
    )
    return states.filter(F.size("times") > 0).select("index_code", "times", "latest.*")


def portfolios_as_known(objects: DataFrame, times: list[datetime] | None = None) -> DataFrame:
    """Each index's daily portfolio as it was known at each of ``times``, by default every weekday at 9.

    Files that landed after a report time change none of its rows.  Rows are joined
    once per version and only then repeated for the reports that show it.
    """
    versions = cut_lineage(restatement_history(objects).filter(F.col("ingestion_type") == "daily"))
    if times is None:
        first, last = versions.agg(F.min(F.unix_micros("known_from")), F.max(F.unix_micros("known_from"))).first()
        instant = lambda micros: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
        times = [] if first is None else weekday_mornings(instant(first), instant(last))
    shown = known_versions(versions, times).withColumnRenamed("anomesdia", "name_day")
    lines = snapshot_lines(objects).filter(F.col("ingestion_type") == "daily")
    rows = lines.join(shown, ["index_code", "name_day", "run_kind", "run_ref"])
    typed = typed_detail(rows, "times").withColumn("report", F.explode("times"))
    return typed.select(
        local_day_key(F.timestamp_micros("report")).alias("report_day"), "index_code",
        F.col("anomesdia").alias("snapshot_day"), "codigo", "qtde_teorica", "percentual_participacao",
    )


def _newest(runs: DataFrame, order: str) -> DataFrame:
    """Rows and total of the newest run of each snapshot."""
    newest = F.max_by(F.struct("row_count", "sum_qtde_teorica"), order).alias("newest")
    return runs.groupBy(*SNAPSHOT).agg(newest).select(*SNAPSHOT, "newest.*")


def stage_reconciliation(pages: DataFrame, objects: DataFrame, detail: DataFrame) -> DataFrame:
    """Rows and total quantity of every snapshot as archived pages, landed files and the detail table have it.

    ``status`` is ``incomplete`` where a stage lacks the snapshot, ``equal``
    where all agree, else ``different``.  Each stage is reduced to one row per
    snapshot before the three meet.
    """
    rows, _ = snapshot_rows(page_tables(pages))
    page_runs = rows.groupBy(*SNAPSHOT, "run_id").agg(*_totals(parse_grouped_integer("qtde_teorica")))
    stages = {
        "page": _newest(page_runs, "run_id"),
        "file": _newest(run_totals(objects), "run_order"),
        "detail": detail.groupBy(*SNAPSHOT).agg(*_totals("qtde_teorica")),
    }
    named = [
        totals.select(*SNAPSHOT, F.col("row_count").alias(f"{name}_rows"), F.col("sum_qtde_teorica").alias(f"{name}_total"))
        for name, totals in stages.items()
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    together = stacked.groupBy(*SNAPSHOT).agg(
        *[F.max(f"{name}_{what}").alias(f"{name}_{what}") for name in stages for what in ("rows", "total")]
    ).fillna(0, [f"{name}_rows" for name in stages])
    same = lambda what: F.col(f"page_{what}").eqNullSafe(F.col(f"file_{what}")) & F.col(f"file_{what}").eqNullSafe(
        F.col(f"detail_{what}")
    )
    missing = F.least(*[f"{name}_rows" for name in stages]) == 0
    return together.withColumn(
        "status", F.when(missing, "incomplete").when(same("rows") & same("total"), "equal").otherwise("different")
    )
