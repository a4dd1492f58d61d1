"""Stored facts and the rows their loads set aside.

Each load, micro-batch or rewrite of a fact puts its rows into a folder of its
own, accepted and rejected ones apart and split by period::

    <fact>/lote=<load>/situacao=aceita/<period>/...
    <fact>/lote=<load>/situacao=rejeitada/<period>/...

Nothing there is changed afterwards.  A version of the fact is the list of the
parts that count.  Writing the next list is the only step that readers notice:
it takes in new parts, accepted and rejected ones together, and leaves out the
ones they replace.  A load that stops before it leaves the fact as it was.

Streams, batch loads and repairs all work on that list, so they can take turns
on one fact.  Parts that are no longer listed stay on disk, for readers still at
work and for earlier versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthmart import schemas
from healthmart.functions.dates import quarter_label
from healthmart.operators.cleaning import EARLIER_REASON
from healthmart.operators.facts import REJECTED_LINE, UNKNOWN_INSURER
from healthmart.session import checkpointed, file_sizes, list_dirs

if TYPE_CHECKING:
    from healthmart.plans.storage import Warehouse

ACCEPTED, REJECTED = "aceita", "rejeitada"
BATCH, STATUS, REASON, LINE = "lote", "situacao", "motivo", "linha"
NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"
# A part that may hold any state's rows.
ALL_STATES = "*"
NO_STATE = ""

LIST_SCHEMA = "lote string, situacao string, periodo string, uf string, numero long"
# Entries of the list that are no parts: the next free row id, and the last
# micro-batch taken in from each stream.
NEXT_ID, STREAM = "ids", "fluxo"


# Periods below this size are kept in one file when facts are compacted.
FILE_BYTES = 128 * 2**20


class InvalidBatchError(ValueError):
    """A batch lacks values that its table requires."""


class Part(NamedTuple):
    """Rows of one load, status and period.  ``uf`` is their state where the
    load was of one state, else ``ALL_STATES``."""

    lote: str
    situacao: str
    periodo: str
    uf: str


class FactStore:
    """One fact of a warehouse."""

    def __init__(self, wh: Warehouse, table: str):
        self.wh, self.table = wh, table
        self.spark = wh.spark
        self.period = schemas.FACT_PERIOD[table]
        self.schema = schemas.FACT_SCHEMAS[table]
        self.id_col = schemas.FACT_ID[table]
        self.folder = f"{wh.root}/{table}"
        source = schemas.FACT_SOURCE[table]
        line = [T.StructField("src_file", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
        line += [T.StructField(c, T.StringType()) for c in source.columns]
        inner = [f for f in self.schema.fields if f.name != self.period]
        self.stored = T.StructType([
            *inner, T.StructField(REASON, T.StringType()), T.StructField(LINE, T.StructType(line)),
            T.StructField(BATCH, T.StringType()), T.StructField(STATUS, T.StringType()), self.schema[self.period]])

    # -- the list of parts --------------------------------------------------
    def parts(self) -> tuple[list[Part], int, dict[str, int]]:
        """The parts that count, the next free row id, and the last micro-batch
        of each stream.  One entry for each load and period: few."""
        listed = self.wh.read_version(self.table)
        parts, next_id, streams = [], 0, {}
        for r in listed.collect() if listed is not None else []:
            if r["situacao"] == NEXT_ID:
                next_id = r["numero"]
            elif r["situacao"] == STREAM:
                streams[r["lote"]] = r["numero"]
            else:
                parts.append(Part(r["lote"], r["situacao"], r["periodo"], r["uf"]))
        return parts, next_id, streams

    def commit(self, parts: Iterable[Part], next_id: int, streams: dict[str, int]) -> None:
        """Make ``parts`` the fact."""
        rows = [(*p, None) for p in parts] + [(None, NEXT_ID, None, None, next_id)]
        rows += [(stream, STREAM, None, None, batch) for stream, batch in streams.items()]
        self.wh.write_version(self.table, self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1))

    def part_path(self, part: Part) -> str:
        return f"{self.folder}/{BATCH}={part.lote}/{STATUS}={part.situacao}/{self.period}={part.periodo}"

    def rows(self, parts: Iterable[Part]) -> DataFrame:
        """The rows of some parts, with every stored column."""
        paths = [self.part_path(p) for p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).option("basePath", self.folder).parquet(*paths)

    def read(self) -> DataFrame:
        """The accepted rows."""
        return self.rows(p for p in self.parts()[0] if p.situacao == ACCEPTED).select(*self.schema.names)

    def rejects(self) -> DataFrame:
        """The rejected rows: why and when, then their line as it was delivered."""
        rejected = self.rows(p for p in self.parts()[0] if p.situacao == REJECTED)
        return rejected.select(REASON, self.period, "registro_ans", "dt_carga", f"{LINE}.*")

    # -- writing --------------------------------------------------------------
    def write(self, rows: DataFrame, uf: str = ALL_STATES, name: str | None = None) -> list[Part]:
        """Write rows in stored form as new parts, without listing them.  Files
        are sized by their data: small periods are merged, large ones split."""
        name = name or uuid.uuid4().hex
        folder = f"{self.folder}/{BATCH}={name}"
        (rows.drop(BATCH).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(STATUS, self.period).parquet(folder))
        return [Part(name, status, value.split("=", 1)[1], uf)
                for status in (ACCEPTED, REJECTED)
                for value in list_dirs(self.spark, f"{folder}/{STATUS}={status}")]

    def write_resolved(self, resolved: DataFrame, next_id: int, run_ts: dt.datetime, uf: str = ALL_STATES,
                       name: str | None = None) -> tuple[list[Part], int]:
        """Write resolved rows (``motivo`` set where rejected, and then
        ``linha_rejeitada`` the delivered row) in one pass.  Returns their
        parts and the next free id."""
        accepted = F.col(REASON).isNull()
        obs = Observation(f"load-{uuid.uuid4().hex}")
        shaped = (resolved.withColumn(STATUS, F.when(accepted, ACCEPTED).otherwise(REJECTED))
                  .withColumn(LINE, F.col(REJECTED_LINE))
                  .hint("rebalance", F.col(STATUS), F.col(self.period))
                  .withColumn(self.id_col, F.lit(next_id) + F.monotonically_increasing_id())
                  .withColumn("dt_carga", F.lit(run_ts).cast("timestamp")))
        for field in self.schema.fields:
            if field.name not in shaped.columns:
                shaped = shaped.withColumn(field.name, F.lit(None).cast(field.dataType))
        observed = shaped.select(*[F.col(f.name).cast(f.dataType) for f in self.stored.fields if f.name != BATCH]).observe(
            obs, F.count(F.lit(1)).alias("linhas"), F.count_if(F.col(REASON).isNotNull()).alias("rejeitadas"),
            F.count_if(F.col(REASON) == UNKNOWN_INSURER).alias("operadora_desconhecida"),
            F.max(self.id_col).alias("maior_id"))
        parts = self.write(observed, uf, name)
        metrics = {"linhas": 0, "rejeitadas": 0, "operadora_desconhecida": 0} | dict(obs.get)
        largest = metrics.pop("maior_id", None)
        total = metrics["linhas"]
        metrics["taxa_operadora_desconhecida"] = metrics["operadora_desconhecida"] / total if total else 0.0
        self.wh.metrics[self.table] = metrics
        return parts, next_id if largest is None else largest + 1

    # -- loads ------------------------------------------------------------------
    def replace_periods(self, resolved: DataFrame, run_ts: dt.datetime) -> None:
        """Load rows so that they replace the periods among the accepted ones.

        A rejected row is stored once, however often it is delivered: earlier
        rejects that are among these rows go, whether they are accepted now or
        not, and all other ones stay.
        """
        parts, next_id, streams = self.parts()
        new, next_id = self.write_resolved(resolved, next_id, run_ts)
        loaded = {p.periodo for p in new if p.situacao == ACCEPTED}
        touched = {p.periodo for p in new}
        again = [p for p in parts if p.situacao == REJECTED and p.periodo in touched]
        if again:
            new += self.write(self._not_delivered(self.rows(again), resolved, new))
        gone = {p for p in parts if p.situacao == ACCEPTED and p.periodo in loaded} | set(again)
        self.commit([p for p in parts if p not in gone] + new, next_id, streams)

    def _not_delivered(self, earlier: DataFrame, resolved: DataFrame, new: list[Part]) -> DataFrame:
        """The earlier rejects that are not among the resolved rows, whose parts
        are ``new``.

        Most are rejected again, which the new rejects tell.  Accepted rows are
        looked through only for insurers that have other rejects.
        """
        def without(lines: DataFrame, rows: DataFrame) -> DataFrame:
            return rows.join(lines.select(LINE).distinct(), LINE, "left_anti").select(*earlier.columns)

        left = without(self.rows(p for p in new if p.situacao == REJECTED), earlier)
        codes = checkpointed(left.select("registro_ans").distinct())
        if codes.isEmpty():
            return left
        return without(resolved.where(F.col(REASON).isNull()).join(F.broadcast(codes), "registro_ans", "left_semi"), left)

    def replace_state(self, resolved: DataFrame, uf: str | None, run_ts: dt.datetime) -> None:
        """Load one state's rows so that they replace that state in the periods
        among the accepted ones, and its rejected rows.

        Parts of this state alone are left out of the list.  Parts that hold
        several states are written again without it.
        """
        parts, next_id, streams = self.parts()
        state = NO_STATE if uf is None else uf
        new, next_id = self.write_resolved(resolved, next_id, run_ts, state)
        loaded = {p.periodo for p in new if p.situacao == ACCEPTED}
        touched = [p for p in parts if p.uf in (state, ALL_STATES) and (p.situacao == REJECTED or p.periodo in loaded)]
        mixed = [p for p in touched if p.uf == ALL_STATES]
        if mixed:
            new += self.write(self.rows(mixed).where(~F.col("uf").eqNullSafe(F.lit(uf))))
        self.commit([p for p in parts if p not in set(touched)] + new, next_id, streams)

    def append(self, resolved: DataFrame, run_ts: dt.datetime, stream: str | None = None, batch: int = 0) -> set[str]:
        """Add rows without replacing any; returns the periods that gained
        accepted ones.  A micro-batch of a stream that was taken in before
        changes nothing."""
        parts, next_id, streams = self.parts()
        name = None
        if stream is not None:
            if streams.get(stream, -1) >= batch:
                return set()
            name, streams[stream] = f"{stream}-{batch}", batch
        new, next_id = self.write_resolved(resolved, next_id, run_ts, name=name)
        self.commit(parts + new, next_id, streams)
        return {p.periodo for p in new if p.situacao == ACCEPTED}

    def rewrite(self, chosen: Callable[[Part], bool], change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace some parts by what ``change`` makes of their rows.  Row ids
        and load times stay."""
        parts, next_id, streams = self.parts()
        old = [p for p in parts if chosen(p)]
        if old:
            new = self.write(change(self.rows(old)))
            self.commit([p for p in parts if p not in set(old)] + new, next_id, streams)

    def files(self, parts: Iterable[Part]) -> dict[tuple[str, str], list[int]]:
        """Sizes of the files that hold each status and period."""
        sizes: dict[tuple[str, str], list[int]] = {}
        for part in parts:
            sizes.setdefault((part.situacao, part.periodo), []).extend(file_sizes(self.spark, self.part_path(part)))
        return sizes

    def compact(self, size: int = FILE_BYTES) -> None:
        """Merge the files of periods that have too many: into one where they
        take less than ``size`` bytes together, else into fewer large ones.
        Other periods are left alone, and so are all rows."""
        sizes = self.files(self.parts()[0])
        small = {k for k, found in sizes.items() if len(found) > 1 and sum(found) < size}
        large = {k for k, found in sizes.items() if sum(found) >= size and len(found) > 4 * -(-sum(found) // size)}
        self.rewrite(lambda part: (part.situacao, part.periodo) in small, lambda rows: rows.repartition(STATUS, self.period))
        self.rewrite(lambda part: (part.situacao, part.periodo) in large,
                     lambda rows: rows.hint("rebalance", F.col(STATUS), F.col(self.period)))

    def load_keyed(self, batch: DataFrame, run_ts: dt.datetime) -> None:
        """Load rows that already have their keys; they replace the periods
        among them.

        Omitted columns get the table's defaults.  A required column that is
        omitted without a default, or holds a NULL, or an insurer key that the
        dimension lacks, raises :class:`InvalidBatchError` before anything is
        written.
        """
        defaults = schemas.FACT_DEFAULTS[self.table]
        required = schemas.FACT_REQUIRED[self.table]
        missing = [c for c in required if c not in batch.columns and c not in defaults]
        if missing:
            raise InvalidBatchError(f"{self.table}: missing required columns {missing}")
        given = [F.col(f.name).cast(f.dataType) if f.name in batch.columns else
                 F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name)
                 for f in self.schema.fields if f.name not in (self.id_col, "dt_carga", "registro_ans")]
        insurers = self.wh.table("dim_operadora").select("sk_operadora", "registro_ans")
        rows = batch.select(*given).join(insurers, "sk_operadora", "left")
        if "trimestre_ref" in self.schema.names and "trimestre_ref" not in batch.columns:
            rows = rows.withColumn("trimestre_ref", quarter_label("sk_data"))
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in (*required, "registro_ans")]).first().asDict()
        if any(nulls.values()):
            raise InvalidBatchError(f"{self.table}: rows without a value by column {({c: n for c, n in nulls.items() if n})}")
        line = self.stored[LINE].dataType
        self.replace_periods(rows.withColumn(REASON, F.lit(None).cast("string")).withColumn(LINE, F.lit(None).cast(line))
                             .withColumn(REJECTED_LINE, F.col(LINE)), run_ts)

    def retry_rejects(self, resolve: Callable[[DataFrame], DataFrame], run_ts: dt.datetime) -> DataFrame:
        """Judge every rejected row again.  Those now accepted join the fact;
        the rest stay as they are, with their load time.

        ``resolve`` turns delivered rows into resolved ones.  Returns
        (motivo, recuperadas, restantes), by the reason of the first rejection.
        Rows leave the rejects and join the fact in one step, so a stop loses
        and repeats none.
        """
        parts, next_id, streams = self.parts()
        rejected = [p for p in parts if p.situacao == REJECTED]
        earlier = self.rows(rejected)
        judged = resolve(earlier.select(f"{LINE}.*", F.col(REASON).alias(EARLIER_REASON)))
        recovered = judged.where(F.col(REASON).isNull())
        counts = judged.groupBy(EARLIER_REASON).agg(
            F.count_if(F.col(REASON).isNull()), F.count_if(F.col(REASON).isNotNull())).collect()
        if any(n for _, n, _ in counts):
            new, next_id = self.write_resolved(recovered, next_id, run_ts)
            lines = recovered.select(LINE).distinct()
            new += self.write(earlier.join(lines, LINE, "left_anti").select(*earlier.columns))
            self.commit([p for p in parts if p not in set(rejected)] + new, next_id, streams)
        return self.spark.createDataFrame(counts, "motivo string, recuperadas long, restantes long")
