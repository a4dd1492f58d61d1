"""Exporting warehouse tables to a relational database for the BI tool.

Spark's JDBC writer inserts each partition in batches over its own
connection; ``max_connections`` caps how many partitions write at once so
the database is not flooded.  At scale, publish the reports (a few rows per
insurer and period) rather than the facts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from healthmart.plans.storage import Warehouse
from healthmart.schemas import WAREHOUSE_TABLES


def publish_jdbc(wh: Warehouse, url: str, properties: dict[str, str],
                 tables: Iterable[str] = WAREHOUSE_TABLES, batch_size: int = 10_000,
                 max_connections: int = 8) -> dict[str, DataFrame]:
    """Replace each table in the database with the warehouse's rows and
    return the tables as read back over JDBC."""
    spark = wh.spark
    out = {}
    for table in tables:
        (wh.table(table).write.mode("overwrite").option("truncate", "true")
         .option("batchsize", batch_size).option("numPartitions", max_connections)
         .jdbc(url, table, properties=properties))
        out[table] = spark.read.jdbc(url, table, properties=properties)
    return out
