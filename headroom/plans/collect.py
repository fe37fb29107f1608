"""Named queries: run one, or run all, store each and merge them.

A mode (``training`` or ``inference``) names a set of queries. Each query is
either a registered DataFrame builder or a Spark SQL file in the mode's
folder, run over the input tables registered as temporary views. Adding a
``.sql`` file to the folder adds a query, as does registering a builder.
:func:`collect_query_files` runs the SQL files of any folder and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from headroom.operators.relational import merge_all
from headroom.plans.build import CreditBuild
from headroom.sources.sinks import DatasetLayout, write_parquet
from headroom.sources.tables import REQUIRED_COLUMNS, Tables

QueryBuilder = Callable[[CreditBuild], DataFrame]

# Registered builders per mode.
QUERIES: dict[str, dict[str, QueryBuilder]] = {
    "training": {
        "ccf_training_set": lambda b: b.training,
        "limit_timeline": lambda b: b.timeline,
    },
    "inference": {
        "ccf_inference_set": lambda b: b.inference_set,
    },
}

# Query files that come with the library: one row per customer with the number of their entries per source.
CUSTOMER_ENTRIES = files("headroom") / "queries" / "customer_entries"


def query_files(folder: str | Traversable) -> dict[str, Traversable]:
    """The folder's ``.sql`` files by name without ending, in name order; none if it does not exist."""
    folder = Path(folder) if isinstance(folder, str) else folder
    found = folder.iterdir() if folder.is_dir() else ()
    return {f.name.removesuffix(".sql"): f for f in sorted(found, key=lambda f: f.name) if f.name.endswith(".sql")}


def _builders(mode: str) -> dict[str, QueryBuilder]:
    if mode not in QUERIES:
        raise ValueError(f"No queries belong to mode {mode!r}; use one of {', '.join(sorted(QUERIES))}")
    return QUERIES[mode]


def _mode_files(sql_dir: str | None, mode: str) -> dict[str, Traversable]:
    return query_files(f"{sql_dir}/{mode}") if sql_dir else {}


def query_names(mode: str = "training", sql_dir: str | None = None) -> list[str]:
    """Names of the mode's queries, sorted, so the merge order never depends on listing order."""
    return sorted(_builders(mode).keys() | _mode_files(sql_dir, mode).keys())


def offer_tables(tables: Tables) -> None:
    """Register the input tables as temporary views; one that is absent is simply not offered to SQL."""
    for name in REQUIRED_COLUMNS:
        tables.spark.catalog.dropTempView(name)  # of another folder
        try:
            tables[name].createOrReplaceTempView(name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise


def run_query(build: CreditBuild, name: str, mode: str = "training", sql_dir: str | None = None) -> DataFrame:
    """Run one named query of a mode.

    Raises ``ValueError`` for an unknown mode and ``FileNotFoundError`` for an
    unknown query. A SQL file takes precedence over a builder of the same name.
    """
    builders, sql = _builders(mode), _mode_files(sql_dir, mode)
    if name in sql:
        offer_tables(build.t)
        return build.t.spark.sql(sql[name].read_text(encoding="utf-8"))
    if name in builders:
        return builders[name](build)
    raise FileNotFoundError(f"No {mode} query named {name!r}")


def _store_and_merge(results: dict[str, Callable[[], DataFrame]], layout: DatasetLayout, merge_on: str, how: str) -> DataFrame:
    """Store each result under ``raw/<name>``, then merge what was stored, left to right, into ``processed/merged_data``.

    Outputs are overwritten, so a rerun after a stop leaves complete files. Types
    and nulls are kept.
    """
    stored = [write_parquet(run(), layout.raw(name)) for name, run in results.items()]
    return write_parquet(merge_all(stored, on=merge_on, how=how), layout.processed("merged_data"))


def collect_and_store(
    build: CreditBuild,
    layout: DatasetLayout,
    merge_on: str = "user_id",
    how: str = "inner",
    sql_dir: str | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Run every query of the layout's mode, store each under raw, merge and store the merge."""
    names = list(names) if names is not None else query_names(layout.mode, sql_dir)
    if not names:
        raise ValueError(f"No {layout.mode} query to run")
    results = {n: lambda n=n: run_query(build, n, layout.mode, sql_dir) for n in names}
    return _store_and_merge(results, layout, merge_on, how)


def collect_query_files(
    tables: Tables, layout: DatasetLayout, folder: str | Traversable = CUSTOMER_ENTRIES,
    merge_on: str = "user_id", how: str = "left",
) -> DataFrame:
    """Run every ``.sql`` file of a folder in name order, store each result, merge them and store the merge.

    Columns that two results share get the suffixes ``_x`` and ``_y``. A file put into
    the folder takes part in the next run; a folder without one is an error.
    """
    sql = query_files(folder)
    if not sql:
        raise FileNotFoundError(f"No .sql file in {folder}")
    offer_tables(tables)
    results = {name: lambda f=f: tables.spark.sql(f.read_text(encoding="utf-8")) for name, f in sql.items()}
    return _store_and_merge(results, layout, merge_on, how)
