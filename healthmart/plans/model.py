"""The star model that reports read: dimensions and valid-period facts.

A :class:`Star` comes either from the stored warehouse or straight from the
raw sources (cleaned in flight, nothing written).  Reports treat both the
same way: they aggregate the fact first and then join the insurer
dimension, and that inner join is also what accepts a row (its insurer is
known).  Aggregating before joining means the join and any shuffle see one
row per group and insurer instead of one per source row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthmart.operators.cleaning import (
    clean_enrollment_rows,
    clean_insurer_registry,
    clean_ledger_rows,
    clean_plan_catalog,
)


@dataclass
class Star:
    dim_insurer: DataFrame
    dim_plan: DataFrame
    enrollment: DataFrame
    """Enrolment rows with a valid month; rows of unknown insurers drop out
    when a report joins the insurer dimension."""
    ledger: DataFrame
    """Ledger rows with a valid date, on the same terms."""

    @classmethod
    def from_sources(cls, sources: dict[str, DataFrame]) -> Star:
        """Clean the raw sources in flight."""
        return cls(
            dim_insurer=clean_insurer_registry(sources["insurer_registry"]),
            dim_plan=clean_plan_catalog(sources["plan_catalog"]),
            enrollment=clean_enrollment_rows(sources["enrollment_counts"])
            .where(F.col("sk_data").isNotNull()),
            ledger=clean_ledger_rows(sources["ledger_lines"]).where(F.col("sk_data").isNotNull()),
        )

    @classmethod
    def from_warehouse(cls, wh) -> Star:
        """Read the stored tables of a :class:`~healthmart.plans.storage.Warehouse`."""
        return cls(dim_insurer=wh.table("dim_operadora"), dim_plan=wh.table("dim_produto"),
                   enrollment=wh.table("fact_beneficiarios"),
                   ledger=wh.table("fact_financeiro"))

    def insurer_codes(self) -> DataFrame:
        return self.dim_insurer.select("registro_ans")

    def accept(self, df: DataFrame) -> DataFrame:
        """Keep rows (usually pre-aggregated) whose insurer is known."""
        return df.join(self.insurer_codes(), "registro_ans", "left_semi")

    def accepted_enrollment(self) -> DataFrame:
        return self.accept(self.enrollment)

    def accepted_ledger(self) -> DataFrame:
        return self.accept(self.ledger)
