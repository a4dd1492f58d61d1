"""Warehouse storage on plain Parquet.

Every table keeps numbered versions under ``versoes/<table>/snap=N``.  A load
reads the current version and writes the next one, so a stopped or failed write
never damages the table being read.  Dimensions and reports are also published
under their own names, each folder holding exactly the current rows, for
readers that know nothing of versions.  What a fact's versions list is
described in :mod:`healthmart.plans.facts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart import schemas
from healthmart.plans.facts import FactStore
from healthmart.session import list_dirs

SNAPSHOT = "snap"

DIMENSION_SCHEMAS = {
    "dim_calendario": schemas.DIM_CALENDARIO,
    "dim_operadora": schemas.DIM_OPERADORA,
    "dim_produto": schemas.DIM_PRODUTO,
}


class Warehouse:
    """The star schema's tables under one root folder.

    ``pinned`` names the version to read of some or all tables; without it the
    current ones are read.  With ``publishes`` off, new versions of dimensions
    are stored but not published.  One load at a time may write to a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, pinned: dict[str, int] | None = None, publishes: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pinned = pinned or {}
        self.publishes = publishes
        self.metrics: dict[str, dict] = {}

    def path(self, table: str) -> str:
        """Where the current rows of a dimension or report are published."""
        return f"{self.root}/{table}"

    # -- versions ---------------------------------------------------------
    def current_snapshot(self, table: str) -> int | None:
        """Number of the version to read, or None.

        Read from the folder listing (``snap=N``): a write commits its
        folder only when the job succeeds, so no query is needed.
        """
        if table in self.pinned:
            return self.pinned[table]
        numbers = [int(name.split("=", 1)[1]) for name in list_dirs(self.spark, f"{self.root}/versoes/{table}")
                   if name.startswith(f"{SNAPSHOT}=") and name.split("=", 1)[1].isdigit()]
        return max(numbers) if numbers else None

    def read_version(self, table: str) -> DataFrame | None:
        """The current version of a table, or None before the first write."""
        snap = self.current_snapshot(table)
        if snap is None:
            return None
        reader = self.spark.read
        if table in DIMENSION_SCHEMAS:
            reader = reader.schema(DIMENSION_SCHEMAS[table])
        return reader.parquet(f"{self.root}/versoes/{table}/{SNAPSHOT}={snap}")

    def write_version(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the next version of a table."""
        if self.pinned:
            raise RuntimeError("a pinned warehouse is for reading")
        snap = (self.current_snapshot(table) or 0) + 1
        (df.withColumn(SNAPSHOT, F.lit(snap)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT)
         .parquet(f"{self.root}/versoes/{table}"))
        if self.current_snapshot(table) != snap:
            # Without rows there was no partition to write.
            self.spark.createDataFrame([], df.schema).write.parquet(f"{self.root}/versoes/{table}/{SNAPSHOT}={snap}")

    # -- dimensions and reports -------------------------------------------
    def read_dimension(self, table: str) -> DataFrame | None:
        """The current rows of a dimension, or None before the first load."""
        return self.read_version(table)

    def write_dimension(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's rows, publish them and return them as
        stored.  What is published comes from the stored version, so a stop in
        between is mended by the next write."""
        schema = DIMENSION_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        self.write_version(table, df)
        stored = self.read_version(table)
        if self.publishes:
            stored.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(table))
        return stored

    # -- facts ------------------------------------------------------------
    def facts(self, table: str) -> FactStore:
        return FactStore(self, table)

    def read_fact(self, table: str) -> DataFrame:
        """The stored fact; empty with the right columns before the first load."""
        return self.facts(table).read()

    def read_rejects(self, table: str) -> DataFrame:
        """Rows set aside by loads of a fact, with ``motivo`` and their text."""
        return self.facts(table).rejects()

    # -- other tables --------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """Any warehouse table by name."""
        if name in schemas.FACT_SCHEMAS:
            return self.read_fact(name)
        df = self.read_dimension(name)
        if df is None:
            schema = DIMENSION_SCHEMAS.get(name)
            if schema is None:
                raise KeyError(name)
            return self.spark.createDataFrame([], schema)
        return df
