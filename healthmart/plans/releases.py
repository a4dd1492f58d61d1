"""Releases: what readers see of a warehouse that is being loaded.

A release names one version of each of the five tables.  Loads write new
versions beside them, and only a refresh that passes all its checks becomes the
next release, in one step.  After a failed one the next run starts again from
the tables last released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from healthmart.operators.checks import QualityCheckFailed
from healthmart.plans.loads import refresh_tables
from healthmart.plans.storage import Warehouse
from healthmart.schemas import WAREHOUSE_TABLES

RELEASE = "publicacao"


def released(wh: Warehouse) -> Warehouse | None:
    """The warehouse as last released, for reading; None before the first."""
    tables = wh.read_version(RELEASE)
    if tables is None:
        return None
    return Warehouse(wh.spark, wh.root, pinned={r["tabela"]: r["versao"] for r in tables.collect()})


def refresh_and_release(wh: Warehouse, sources: dict[str, DataFrame], row_minimums: dict[str, int] | None = None) -> bool:
    """Refresh the tables from where the last release left them, and release
    them if every check passes.  Returns whether it did; the report of either
    run is ``relatorios/quality_report``.

    ``wh`` must not publish tables as it writes them (``publishes=False``).
    """
    last = released(wh)
    for table in WAREHOUSE_TABLES if last else ():
        if last.current_snapshot(table) != wh.current_snapshot(table):
            wh.write_version(table, last.read_version(table))
    try:
        refresh_tables(wh, sources, row_minimums)
    except QualityCheckFailed:
        return False
    wh.write_version(RELEASE, wh.spark.createDataFrame(
        [(table, wh.current_snapshot(table)) for table in WAREHOUSE_TABLES], "tabela string, versao int"))
    return True
