"""Load properties: reruns change nothing, keys never change, other periods
stay, and accepted plus rejected rows equal the input."""

import datetime as dt

from pyspark.sql import functions as F

from healthmart.operators.keys import assign_keys, number_in_order
from healthmart.operators.upsert import insert_if_absent, upsert
from healthmart.plans import loads
from healthmart.plans.maintenance import landed_before, same_rows
from healthmart.plans.storage import Warehouse
from healthmart.sources.raw import read_source


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_overwrites_with_nulls_and_keeps_absent_rows(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "k string, v string, w string")
    batch = spark.createDataFrame([("a", None, "z"), ("c", "3", "q")], "k string, v string, w string")
    out = {r["k"]: r for r in upsert(target, batch, ["k"], origin_col="origem").collect()}
    assert (out["a"]["v"], out["a"]["w"], out["a"]["origem"]) == (None, "z", "atualizada")
    assert (out["b"]["v"], out["b"]["origem"]) == ("2", "mantida")
    assert (out["c"]["v"], out["c"]["origem"]) == ("3", "inserida")
    again = upsert(upsert(target, batch, ["k"]), batch, ["k"])
    assert same_rows(again, upsert(target, batch, ["k"]))
    empty = spark.createDataFrame([], "k string, v string, w string")
    assert same_rows(upsert(target, empty, ["k"]), target)


def test_insert_if_absent(spark):
    target = spark.createDataFrame([("a", "1")], "k string, v string")
    batch = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    out = sorted(tuple(r) for r in insert_if_absent(target, batch, ["k"]).collect())
    assert out == [("a", "1"), ("b", None)]


def test_numbering_is_dense_and_partition_independent(spark):
    df = spark.createDataFrame([(f"{i:05d}",) for i in range(997)], "k string")
    one = _keys(number_in_order(df.coalesce(1), ["k"], "sk", start=10, partitions=1), ["k", "sk"])
    many = _keys(number_in_order(df.repartition(7), ["k"], "sk", start=10, partitions=5),
                 ["k", "sk"])
    sized_by_spark = _keys(number_in_order(df.repartition(7), ["k"], "sk", start=10), ["k", "sk"])
    assert one == many == sized_by_spark
    assert [sk for _, sk in one] == list(range(11, 1008))


def test_new_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "k string, sk int")
    batch = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    out = _keys(assign_keys(existing, batch, ["k"], "sk"), ["k", "sk", "nova"])
    assert out == [("a", 3, True), ("b", 1, False), ("c", 4, True), ("d", 2, False)]


def test_dimension_reload_keeps_keys_and_first_load_time(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    reg = read_source(spark, small, "insurer_registry")
    first = loads.load_dim_insurer(wh, reg.where(F.col("src_file") == "cadop_2025_06.csv"),
                                   dt.datetime(2025, 7, 1))
    first_pairs = _keys(first, ["registro_ans", "sk_operadora", "dt_carga"])
    second = loads.load_dim_insurer(wh, reg, dt.datetime(2026, 1, 1))
    second_rows = {r["registro_ans"]: r for r in second.collect()}
    for code, sk, loaded in first_pairs:
        assert second_rows[code]["sk_operadora"] == sk
        assert second_rows[code]["dt_carga"] == loaded
    sks = [r["sk_operadora"] for r in second_rows.values()]
    assert len(sks) == len(set(sks)) and min(sks) >= 1
    third = loads.load_dim_insurer(wh, reg, dt.datetime(2026, 2, 1))
    assert same_rows(third, second) and _keys(third, ["registro_ans", "sk_operadora"]) == \
        _keys(second, ["registro_ans", "sk_operadora"])
    empty = loads.load_dim_insurer(wh, reg.limit(0), dt.datetime(2026, 3, 1))
    assert same_rows(empty, second)


def test_fact_periods_reload_and_row_balance(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    loads.load_dim_plan(wh, read_source(spark, small, "plan_catalog"))
    enr = read_source(spark, small, "enrollment_counts")
    # Materialised: a reload replaces the files a lazy read would list.
    fact = loads.load_fact_enrollment(wh, enr).checkpoint()
    total = enr.count()
    rejected = wh.read_rejects("fact_beneficiarios").count()
    assert fact.count() + rejected == total
    before = fact.where(F.col("sk_data") != dt.date(2025, 1, 1)).checkpoint()
    ids = [r[0] for r in fact.select("sk_beneficiarios").collect()]
    assert len(ids) == len(set(ids))
    # Reload one month only: the other months are untouched.
    january = enr.where(F.col("id_cmpt_movel").isin("2025-01", "2025-1"))
    after = loads.load_fact_enrollment(wh, january)
    assert same_rows(after, fact)
    untouched = after.where(F.col("sk_data") != dt.date(2025, 1, 1))
    assert untouched.exceptAll(before).isEmpty() and before.exceptAll(untouched).isEmpty()
    # An empty batch changes nothing; a full rerun adds no duplicates.
    assert same_rows(loads.load_fact_enrollment(wh, enr.limit(0)), fact)
    assert same_rows(loads.load_fact_enrollment(wh, enr), fact)
    metrics = wh.metrics["fact_beneficiarios"]
    assert metrics["linhas"] == total and 0 < metrics["taxa_operadora_desconhecida"] < 1


def test_rejects_leave_once_their_insurer_is_known(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    registry = read_source(spark, small, "insurer_registry")
    unknown = F.coalesce(F.lpad(F.trim("registro_operadora"), 6, "0") == "000300", F.lit(False))
    loads.load_dim_insurer(wh, registry.where(~unknown))
    led = read_source(spark, small, "ledger_lines")
    before = loads.load_fact_ledger(wh, led).count()
    assert before + wh.read_rejects("fact_financeiro").count() == led.count()
    loads.load_dim_insurer(wh, registry)
    after = loads.load_fact_ledger(wh, led).count()
    assert after > before
    assert after + wh.read_rejects("fact_financeiro").count() == led.count()
    # A load of one file leaves the rejects of the others alone.
    rejects = wh.read_rejects("fact_financeiro").count()
    one = led.first()["src_file"]
    loads.load_fact_ledger(wh, led.where((F.col("src_file") == one) & F.lit(False)))
    assert wh.read_rejects("fact_financeiro").count() == rejects


def load_until(wh, sources, cutoff):
    """Both facts from the rows landed before ``cutoff``."""
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    loads.load_dim_plan(wh, sources["plan_catalog"])
    loads.load_fact_enrollment(wh, sources["enrollment_counts"].where(landed_before(cutoff)))
    loads.load_fact_ledger(wh, sources["ledger_lines"].where(landed_before(cutoff)))


def test_late_rejects_are_set_aside(spark, small, scratch):
    from healthmart.plans.maintenance import incremental_period_refresh
    from healthmart.sources.raw import read_sources

    wh = Warehouse(spark, scratch)
    sources = read_sources(spark, small)
    load_until(wh, sources, dt.datetime(2025, 6, 1))
    for _ in range(2):
        incremental_period_refresh(wh, sources, dt.datetime(2025, 6, 1))
    for source, fact in (("enrollment_counts", "fact_beneficiarios"), ("ledger_lines", "fact_financeiro")):
        assert wh.read_fact(fact).count() + wh.read_rejects(fact).count() == sources[source].count()


def test_ledger_rows_balance_and_reasons(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    led = read_source(spark, small, "ledger_lines")
    fact = loads.load_fact_ledger(wh, led)
    rejects = wh.read_rejects("fact_financeiro")
    assert fact.count() + rejects.count() == led.count()
    assert {r[0] for r in rejects.select("motivo").distinct().collect()} <= {
        "data_invalida", "operadora_desconhecida"}
    assert fact.where(F.col("sk_operadora").isNull()).isEmpty()


def test_incremental_refresh_equals_full_load(spark, small, scratch):
    import os

    from healthmart.plans.maintenance import incremental_period_refresh
    from healthmart.sources.raw import read_sources

    sources = read_sources(spark, small)
    inc = Warehouse(spark, os.path.join(scratch, "incremental"))
    load_until(inc, sources, dt.datetime(2025, 10, 1))
    rebuilt = incremental_period_refresh(inc, sources, dt.datetime(2025, 10, 1))
    periods = {(r["fato"], r["periodo"]) for r in rebuilt.collect()}
    assert ("fact_beneficiarios", "2025-12") in periods and ("fact_beneficiarios", "2024-01") not in periods

    full = Warehouse(spark, os.path.join(scratch, "full"))
    loads.load_dim_insurer(full, sources["insurer_registry"])
    loads.load_dim_plan(full, sources["plan_catalog"])
    loads.load_fact_enrollment(full, sources["enrollment_counts"])
    loads.load_fact_ledger(full, sources["ledger_lines"])
    for fact in ("fact_beneficiarios", "fact_financeiro"):
        assert same_rows(inc.read_fact(fact), full.read_fact(fact)), fact
    ids = inc.read_fact("fact_beneficiarios").select("sk_beneficiarios")
    assert ids.distinct().count() == ids.count()


def test_missing_required_column_fails_before_writing(spark, small, scratch):
    import os

    import pytest

    from healthmart.sources.raw import MissingColumnsError, conform_source
    from healthmart.schemas import LEDGER_LINES

    ledger = spark.read.parquet(os.path.join(small, "ledger_lines.parquet")).drop("descricao")
    with pytest.raises(MissingColumnsError):
        conform_source(ledger, LEDGER_LINES)
    optional = spark.read.parquet(os.path.join(small, "ledger_lines.parquet")).drop(
        "cd_conta_contabil")
    assert conform_source(optional, LEDGER_LINES).where("cd_conta_contabil is not null").isEmpty()


def test_rows_without_code_are_set_aside(spark, scratch):
    from healthmart.schemas import INSURER_REGISTRY
    from healthmart.sources.raw import conform_source

    cols = "src_file string, src_line long, " + ", ".join(
        f"{c} string" for c in INSURER_REGISTRY.columns)
    # Made-up registry lines: one good, one with a NULL code, one with a blank code.
    rows = [("cadop_2025_06.csv", 1, "12", None, "A", "a", "m", "c", "SP", None),
            ("cadop_2025_06.csv", 2, None, None, "B", "b", "m", "c", "SP", None),
            ("cadop_2025_06.csv", 3, " \t", None, "C", "c", "m", "c", "SP", None)]
    raw = conform_source(spark.createDataFrame(rows, cols), INSURER_REGISTRY)
    wh = Warehouse(spark, scratch)
    dim = loads.load_dim_insurer(wh, raw)
    assert [r["registro_ans"] for r in dim.collect()] == ["000012"]
    aside = spark.read.parquet(f"{scratch}/rejeitados/dim_operadora")
    assert sorted(r["razao_social"] for r in aside.collect()) == ["B", "C"]


def test_rows_are_judged_where_they_are_read(spark, small, scratch, capsys):
    wh = Warehouse(spark, scratch)
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    loads.load_dim_plan(wh, read_source(spark, small, "plan_catalog"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loads.resolved_ledger(wh, read_source(spark, small, "ledger_lines")).explain()
        ledger = capsys.readouterr().out
        loads.resolved_enrollment(wh, read_source(spark, small, "enrollment_counts")).explain()
        enrollment = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in ledger and "hashpartitioning" not in ledger
    # Only plans are looked up by a shuffle.
    assert "BroadcastHashJoin" in enrollment and enrollment.count("SortMergeJoin") == 1
