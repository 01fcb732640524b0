"""Changing several tables of a folder in one step.

A change first writes its data beside the old.  It then adds one small file to
the folder's versions, which switches all readers.  A job that stops half-way
leaves the old tables whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import Tables
from blotter.sources.versions import VERSIONS, is_stored, latest_version


def opened(spark: SparkSession, folder: str, target: str) -> Tables:
    """The tables of ``target`` if something was published there, else those of ``folder``."""
    store = Tables(spark, target)
    return store if store.version.number else Tables(spark, folder)


def publish(tables: Tables, target: str, replaced: dict[str, DataFrame] | None = None,
            added: dict[str, DataFrame] | None = None, outdated: tuple[str, ...] = (),
            by: dict[str, str] | None = None) -> Tables:
    """Replace some of ``tables`` and add rows to others, all in one step, as the next version of ``target``.

    ``target`` may be the folder of ``tables`` or another one, which then
    refers to the data it has not changed: nothing is copied.  Tables that are
    ``outdated`` by the change are no longer part of it.  ``by`` names the
    column that a table is stored by, with a folder for each value; read
    such a table with ``Tables.read_stored_by``.  ``tables`` must still
    be the newest version of ``target``, or the change is refused.  Let one job
    at a time publish to a folder.  Data of earlier versions stays.
    """
    spark, target = tables.spark, target.rstrip("/")
    paths = {name: data for name, data in tables.version.tables.items() if name not in outdated}
    for name, rows in {**(replaced or {}), **(added or {})}.items():
        path = f"{target}/data/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*[column for table, column in (by or {}).items() if table == name]).parquet(path)
        earlier = [] if name in (replaced or {}) else [p for p in tables.paths(name) if is_stored(spark, p)]
        paths[name] = [*earlier, path]
    newest = latest_version(spark, target).number
    if newest != (tables.version.number if tables.folder.rstrip("/") == target else 0):
        raise RuntimeError(f"{target} has a newer version; start again from it")
    row = (newest + 1, tables.version.base, paths)
    # One row in one file, which appears by one rename.
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{target}/versions.parquet")
    return Tables(spark, target)
