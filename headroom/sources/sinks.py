"""Writing results: whole-table overwrites, stored steps and a Parquet dataset layout."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headroom.session import ensure_checkpoint_dir


def write_parquet(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored data, read back.

    Reading back cuts the lineage: later steps start from the stored files, so
    a lost executor never recomputes the upstream plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result to a new folder below the shared checkpoint folder and read it back.

    Unlike a checkpoint of rows, later steps read single columns of it and Spark
    plans with its real size.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/headroom-steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rebuild_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace a catalog table in full with ``df``, written to the new folder ``path``.

    The table is pointed at the folder once it is complete, so readers of the name
    see the old rows or the new ones, and frames already read from the old
    folder stay valid. Returns the stored rows.
    """
    stored, spark = write_parquet(df, path), df.sparkSession
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=stored.schema)
    return stored


@dataclass(frozen=True)
class DatasetLayout:
    """Folders for one mode (``training`` or ``inference``): raw and processed layers."""

    root: str
    mode: str = "training"

    def raw(self, name: str) -> str:
        return f"{self.root}/{self.mode}/raw/{name}"

    def processed(self, name: str) -> str:
        return f"{self.root}/{self.mode}/processed/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"


def stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
