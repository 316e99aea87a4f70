"""Catalog tables: definitions from the catalog listing, safe partition
replacement and partition discovery.

Tables are Parquet, partitioned by their catalog partition keys, and created
with ``partitionOverwriteMode=dynamic`` so that an overwriting insert replaces
exactly the partitions present in its input and never touches the others,
whatever the session's setting.  An empty input replaces nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators.files import spark_type
from carteira.operators.snapshots import SNAPSHOT
from carteira.session import stage


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[tuple[str, str], ...]  # (name, catalog type) in table order, partition keys last
    partitions: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.names if c not in self.partitions]


def spec_from_catalog(catalog_columns: DataFrame, table: str) -> TableSpec:
    """Read a table's definition from the catalog listing (a few metadata rows)."""
    rows = (
        catalog_columns.filter(F.col("table_name") == table)
        .dropDuplicates(["column_name"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"table {table!r} is not in the catalog listing")
    cols = tuple((r["column_name"], r["column_type"]) for r in rows)
    parts = tuple(r["column_name"] for r in rows if r["is_partition"])
    return TableSpec(cols, parts)


DETAIL_SPEC = TableSpec(
    (
        ("codigo", "string"), ("acao", "string"), ("tipo", "string"), ("qtde_teorica", "bigint"),
        ("percentual_participacao", "double"), ("anomesdia", "string"), ("ingestion_type", "string"),
        ("index_code", "string"),
    ),
    ("anomesdia", "ingestion_type", "index_code"),
)

#: The detail table with one more column for all that the catalog doesn't list yet: an object of text values by name.
OPEN_DETAIL_SPEC = TableSpec(
    (*DETAIL_SPEC.columns[:5], ("unlisted", "variant"), *DETAIL_SPEC.columns[5:]), DETAIL_SPEC.partitions
)

#: The detail table with one partition for each day.  The number of its folders doesn't grow with the number of indices.
DAILY_DETAIL_SPEC = TableSpec(DETAIL_SPEC.columns[:5] + DETAIL_SPEC.columns[6:] + DETAIL_SPEC.columns[5:6], ("anomesdia",))

AGGREGATE_SPEC = TableSpec(
    (("sum_qtde_teorica", "bigint"), ("ingestion_type", "string"), ("anomesdia", "string"), ("index_code", "string")),
    ("anomesdia", "index_code"),
)


def create_table(spark: SparkSession, name: str, spec: TableSpec, location: str) -> None:
    cols = ", ".join(f"`{c}` {spark_type(t)}" for c, t in spec.columns)
    parts = ", ".join(f"`{p}`" for p in spec.partitions)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY ({parts}) "
        f"LOCATION '{location}' OPTIONS ('partitionOverwriteMode' 'dynamic')"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name)]


def replace_partitions(df: DataFrame, name: str) -> None:
    """Overwrite exactly the partitions of ``name`` present in ``df``.

    Columns are bound by name in table order (missing ones as typed nulls,
    extras dropped).  See :func:`dealt` for how rows are spread over write tasks;
    it counts partitions first, so ``df`` should be cheap to read again (staged).
    """
    spark = df.sparkSession
    schema = {f.name: f.dataType for f in spark.table(name).schema.fields}
    columns = spark.catalog.listColumns(name)
    selected = df.select(
        *[(F.col(c.name) if c.name in df.columns else F.lit(None)).cast(schema[c.name]).alias(c.name) for c in columns]
    )
    parts = [c.name for c in columns if c.isPartition]
    dealt(selected, parts).write.insertInto(name, overwrite=True)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def replace_snapshots(df: DataFrame, name: str) -> None:
    """Overwrite exactly the snapshots (index, day, type) of ``name`` present in ``df``.

    Where a partition holds several snapshots, as in a table partitioned by day,
    the others in it keep their rows, repeated ones included, and partitions
    without a snapshot of ``df`` are not written.  ``df`` is read several times,
    so it should be staged.
    """
    parts = partition_columns(df.sparkSession, name)
    if not set(SNAPSHOT) <= set(parts):
        table = df.sparkSession.table(name)
        new = df.select(*[F.col(c).alias(f"new_{c}") for c in SNAPSHOT]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in SNAPSHOT]
        others = table.join(df.select(*parts).distinct(), parts, "left_semi").join(new, same, "left_anti")
        df = stage(others.unionByName(df.select(*[c for c in df.columns if c in table.columns]), True), "touched_partitions")
    replace_partitions(df, name)


def dealt(df: DataFrame, parts: list[str], files_a_task: int = 250, rows_a_task: int = 1_000_000) -> DataFrame:
    """Rows brought together by partition, in as many tasks as their files and their volume need.

    A few partitions are left to Spark, which sizes tasks by volume: small partitions
    share a task, and one beyond the advisory size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) is split over several.
    With many partitions the time goes into creating files, however small they are.
    Each task then gets a range of partitions in order, so that it makes few folders
    that others make too, and whole folders are moved when the write is committed.
    The rows' hash lets a range end inside a large partition.
    """
    files, rows = df.groupBy(*parts).count().agg(F.count("*"), F.sum("count")).first()
    if files <= files_a_task:
        return df.hint("rebalance", *parts)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(files // files_a_task, rows // rows_a_task, min(cores, files // 20)) + 1
    values = [c for c, kind in df.dtypes if c not in parts and kind != "variant"]
    return df.repartitionByRange(tasks, *parts, F.xxhash64(*values))


def write_by_path(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write partition folders straight to storage, outside the catalog."""
    dealt(df.select(*spec.names), list(spec.partitions)).write.mode("append").partitionBy(*spec.partitions).parquet(path)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register every partition folder under the table's location.

    Errors propagate: a failed recovery fails the job.
    """
    spark.catalog.recoverPartitions(name)
