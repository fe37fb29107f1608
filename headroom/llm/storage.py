"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; without one, a temporary folder if everything runs on this machine."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="headroom-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


class Scratch:
    """Parquet tables of one run, written to cut lineage and removable once they are spent."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        # Texts reach Python in batches of this size at most; several copies of a batch are alive at once.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        self.root = f"{shared_folder(spark)}/tables-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame, *partitions: str) -> DataFrame:
        """Write ``df``, in a folder for each value of the given columns, and return a frame that reads the written rows."""
        path = f"{self.root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        schema = df.schema
        df.write.partitionBy(*partitions).parquet(path)
        stored = self.spark.read.schema(schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Remove tables that :meth:`store` wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for df in stored:
            path = jvm.org.apache.hadoop.fs.Path(self._paths[id(df)])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
