"""The market snapshot: eleven tables, loaded lazily with declared schemas.

A ``Market`` is an immutable bundle of DataFrames. Operators that change the
registry or the ledger return a new ``Market``; nothing is changed in place. A changed
market is persisted as a folder of changes beside the snapshot it came from: rows added to
a table, or the whole of a table that was rewritten. The ledger is thus never copied.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .schema import ALL_TABLES, MARKET_TABLES, check_schema

Source = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Added:
    """Rows to add to a table, given to ``Market.replace`` in place of a whole table."""

    rows: DataFrame


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a snapshot directory."""
    return os.path.join(root, f"{name}.parquet")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the mark that every table of ``folder`` is there; the last step of writing one."""
    spark.range(1).coalesce(1).write.parquet(table_path(folder, "complete"))


def is_complete(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, table_path(folder, "complete"))


class IncompleteChange(ValueError):
    """A folder of changes whose writing was stopped."""


def _added_path(changes: str, name: str) -> str:
    return os.path.join(changes, "added", f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, root: str, name: str, *changes: str) -> DataFrame:
    """Read one table with its declared schema, failing on a missing or mistyped column.

    The files' own schemas are taken from their footers first; then the data is read with
    the declared schema so every reader sees the same types. ``changes`` are folders written
    by ``Market.write_changes``, oldest first.
    """
    paths = [table_path(root, name)]
    for folder in changes:
        if _exists(spark, table_path(folder, name)):
            paths = [table_path(folder, name)]
        if _exists(spark, _added_path(folder, name)):
            paths.append(_added_path(folder, name))
    declared = ALL_TABLES[name]
    for path in paths:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(*paths)


class Market:
    """An immutable, lazily loaded set of the eleven market tables."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]):
        unknown = set(sources) - set(ALL_TABLES)
        if unknown:
            raise KeyError(f"not market tables: {sorted(unknown)}")
        self.spark = spark
        self._sources = dict(sources)
        self._loaded: dict[str, DataFrame] = {}
        self._added: dict[str, DataFrame] = {}
        self._rewritten: frozenset[str] = frozenset()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._loaded:
            src = self._sources.get(name)
            if src is None:
                df = self.spark.createDataFrame([], ALL_TABLES[name])
            elif isinstance(src, DataFrame):
                df = src
            else:
                df = src()
            self._loaded[name] = df
        return self._loaded[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame | Added) -> Market:
        """A new market with some tables swapped or added to; the others are shared."""
        changed: dict[str, Source] = {**self._sources, **self._loaded}
        added = dict(self._added)
        rewritten = self._rewritten
        for name, new in tables.items():
            if isinstance(new, Added):
                changed[name] = self.table(name).unionByName(new.rows)
                if name not in rewritten:
                    added[name] = added[name].unionByName(new.rows) if name in added else new.rows
            else:
                changed[name] = new
                rewritten |= {name}
                added.pop(name, None)
        market = Market(self.spark, changed)
        market._added, market._rewritten = added, rewritten
        return market

    def register_views(self, names: Iterable[str] = MARKET_TABLES) -> None:
        """Expose tables as temporary views under their own names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def write_changes(self, folder: str) -> None:
        """Write what ``replace`` changed to a new folder, for ``load_market`` to lay over the snapshot."""
        for name in sorted(self._rewritten):
            self.table(name).write.parquet(table_path(folder, name))
        for name, rows in self._added.items():
            rows.write.parquet(_added_path(folder, name))
        mark_complete(self.spark, folder)


def load_market(spark: SparkSession, root: str, *changes: str) -> Market:
    """A market over the Parquet snapshot in ``root`` and folders of later changes to it.

    Each table is read on first use. A folder of changes that was not written to the end is
    refused with ``IncompleteChange``.
    """
    for folder in changes:
        if not is_complete(spark, folder):
            raise IncompleteChange(folder)

    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: read_table(spark, root, name, *changes)

    return Market(spark, {n: loader(n) for n in ALL_TABLES})


def market_from_rows(spark: SparkSession, **rows: list) -> Market:
    """A market built from Python rows, one list per table; missing tables are empty."""
    return Market(spark, {n: spark.createDataFrame(r, ALL_TABLES[n]) for n, r in rows.items()})
