"""Session helpers: shared work folders and table loading.

Lineage is cut and job state (stream checkpoints, staged tables) is kept under
the shared folder named by ``spark.checkpoint.dir``.  A session that runs on
this machine alone may leave the setting out and gets a fresh temporary
folder; on a cluster a missing setting is an error, because executors could
not see such a folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="carteira-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "carteira", name, uuid.uuid4().hex[:12])


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``prefix_1a2b3c4d``."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stream_files(reader: DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """Stream the Parquet tables in ``folder`` whose names match ``pattern``.

    A table may be one file or a folder of part files.
    """
    # the braces make every name a pattern, which Spark's file stream needs to take a single file
    return reader.parquet(os.path.join(folder, "{" + pattern + "}"))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the Parquet table that :func:`read_table` reads."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    return stream_files(reader, tables_dir, f"{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so that plans stay small and a lost executor only
    recomputes from the last checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Later readers start from the files, so the rows are computed once, survive
    lost executors, and have a size that Spark knows when it plans joins.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
