"""A per-run workspace: a fresh database and folder under the shared root."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from carteira.plans.tables import AGGREGATE_SPEC, DETAIL_SPEC, TableSpec, create_database, create_table
from carteira.session import unique_name, work_path


class Workspace:
    """Tables and state of one job run, isolated from every other run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.database = unique_name(f"carteira_{name}")
        create_database(spark, self.database, os.path.join(self.root, "warehouse"))

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def table(self, name: str, spec: TableSpec) -> str:
        qualified = f"{self.database}.{name}"
        create_table(self.spark, qualified, spec, self.path("tables", name))
        return qualified

    def detail_table(self, name: str = "idx_detail") -> str:
        return self.table(name, DETAIL_SPEC)

    def aggregate_table(self, name: str = "idx_aggregate") -> str:
        return self.table(name, AGGREGATE_SPEC)
