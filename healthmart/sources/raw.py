"""Raw delivery tables as landed, every business column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.schemas import SOURCES, SourceSpec


class MissingColumnsError(ValueError):
    """A source lacks a column the warehouse cannot do without."""


def source_path(base_dir: str, name: str) -> str:
    """Location of a landed source table under a base folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform_source(df: DataFrame, spec: SourceSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Landing columns plus every business column of ``spec`` as text, then
    the ``extra`` columns as they are.

    Raises :class:`MissingColumnsError` when a required column is absent;
    optional absent columns become NULL.
    """
    present = set(df.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnsError(f"{spec.name}: missing required columns {missing}")
    cols = [F.col(c) for c in spec.landing if c in present]
    cols += [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in spec.columns
    ]
    return df.select(*cols, *extra)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed source table by name from ``base_dir``."""
    return conform_source(spark.read.parquet(source_path(base_dir, name)), SOURCES[name])


def read_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All four sources; every required column is checked before returning."""
    return {name: read_source(spark, base_dir, name) for name in SOURCES}
