"""Loading a query result from a remote SQL warehouse over JDBC.

The query runs in the warehouse; Spark reads its result in parallel ranges of
a numeric or date column, so no single connection carries the whole result.
Credentials come from the caller's options, never from this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    extra: dict | None = None,
) -> dict:
    """Reader options for a warehouse query, split into ranges of ``partition_column`` when given."""
    options = {"url": url, "fetchsize": str(fetch_size), **(extra or {})}
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update({
            "dbtable": f"({query}) AS warehouse_query",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    else:
        options["query"] = query
    return options


def read_warehouse(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """The result of ``query`` in the warehouse at ``url`` as a DataFrame (see :func:`jdbc_options`)."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()


def store_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Store a loaded result as a Parquet table partitioned by ``partition_by``; returns it read back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)
