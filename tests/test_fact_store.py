"""Streams, batch loads, state loads and repairs take turns on one fact without
losing or repeating a row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from healthmart import jobs
from healthmart.functions.text import normalize_state
from healthmart.plans import loads, maintenance
from healthmart.plans.facts import InvalidBatchError
from healthmart.plans.maintenance import same_rows
from healthmart.plans.releases import refresh_and_release, released
from healthmart.plans.storage import Warehouse
from healthmart.schemas import FACT_ID
from healthmart.sources.raw import read_sources

NOW = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
FACTS = {"fact_beneficiarios": "enrollment_counts", "fact_financeiro": "ledger_lines"}


@pytest.fixture(scope="module")
def sources(spark, small):
    return read_sources(spark, small)


def with_dimensions(spark, root, sources):
    wh = Warehouse(spark, root)
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    loads.load_dim_plan(wh, sources["plan_catalog"])
    return wh


@pytest.fixture(scope="module")
def full(spark, sources, tmp_path_factory):
    """Both facts from one load each."""
    wh = with_dimensions(spark, str(tmp_path_factory.mktemp("full")), sources)
    loads.load_fact_enrollment(wh, sources["enrollment_counts"])
    loads.load_fact_ledger(wh, sources["ledger_lines"])
    return wh


def assert_same_facts(wh, other, facts=tuple(FACTS)):
    for fact in facts:
        assert same_rows(wh.read_fact(fact), other.read_fact(fact)), fact
        assert same_rows(wh.read_rejects(fact), other.read_rejects(fact)), fact
        ids = wh.read_fact(fact).select(FACT_ID[fact])
        assert ids.distinct().count() == ids.count()


def test_appended_rows_then_reloaded_periods_then_more_rows(spark, sources, full, scratch):
    wh, early = with_dimensions(spark, scratch, sources), maintenance.landed_before(dt.datetime(2025, 7, 1))
    for fact, source in FACTS.items():
        store, rows = wh.facts(fact), sources[source]
        store.append(loads.RESOLVE[fact](wh, rows.where(early)), NOW, "a", 0)
        period = F.col("id_cmpt_movel").isin("2025-01", "2025-1") if source == "enrollment_counts" else F.col("data") == "2025-01-01"
        before = store.read().count(), store.rejects().count()
        if source == "enrollment_counts":
            store.replace_periods(loads.RESOLVE[fact](wh, rows.where(early & period)), NOW)
            assert (store.read().count(), store.rejects().count()) == before
        store.append(loads.RESOLVE[fact](wh, rows.where(~early)), NOW, "a", 1)
    assert_same_facts(wh, full)


def test_rejects_keep_their_text_and_can_be_retried(spark, sources, full, scratch):
    wh = Warehouse(spark, scratch)
    loads.load_dim_insurer(wh, sources["insurer_registry"].where("src_file = 'cadop_2025_12.csv'").limit(9))
    loads.load_dim_plan(wh, sources["plan_catalog"])
    for fact, source in FACTS.items():
        loads.RESOLVE[fact](wh, sources[source])
        wh.facts(fact).replace_periods(loads.RESOLVE[fact](wh, sources[source]), NOW)
        kept = wh.read_rejects(fact).select(*sources[source].columns)
        assert kept.exceptAll(sources[source]).isEmpty()
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    for fact in FACTS:
        assert loads.retry_rejects(wh, fact).agg(F.sum("recuperadas")).first()[0] > 0
        version = wh.current_snapshot(fact)
        assert loads.retry_rejects(wh, fact).agg(F.sum("recuperadas")).first()[0] == 0
        assert wh.current_snapshot(fact) == version
        # Keys differ, since the insurers arrived in another order.
        for mine, theirs in ((wh.read_fact(fact), full.read_fact(fact)), (wh.read_rejects(fact), full.read_rejects(fact))):
            assert same_rows(mine.drop("sk_operadora"), theirs.drop("sk_operadora"))


def test_a_state_replaces_only_itself(spark, sources, full, scratch):
    wh, rows = with_dimensions(spark, scratch, sources), sources["enrollment_counts"]
    loads.load_fact_enrollment(wh, rows)
    # Over parts that hold all states, then over its own, then the rows without a state.
    for uf in ("CE", "CE", None):
        loads.load_state_enrollment(wh, rows.where(normalize_state("sg_uf").eqNullSafe(F.lit(uf))), uf)
    assert_same_facts(wh, full, ["fact_beneficiarios"])
    loads.load_state_enrollment(wh, rows.where("false"), "SP")
    assert wh.read_fact("fact_beneficiarios").count() == full.read_fact("fact_beneficiarios").count()


def test_compaction_changes_no_row(spark, sources, scratch):
    wh = with_dimensions(spark, scratch, sources)
    store, rows = wh.facts("fact_financeiro"), loads.resolved_ledger(wh, sources["ledger_lines"])
    for batch, part in enumerate(rows.randomSplit([0.5, 0.5], 3)):
        store.append(part, NOW, "a", batch)
    before = store.read()
    store.compact()
    after = store.read()
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert all(len(sizes) == 1 for sizes in store.files(store.parts()[0]).values())
    version = wh.current_snapshot("fact_financeiro")
    store.compact()
    assert wh.current_snapshot("fact_financeiro") == version


def test_keyed_rows_get_defaults_or_fail_before_writing(spark, sources, scratch):
    wh = with_dimensions(spark, scratch, sources)
    store, day = wh.facts("fact_financeiro"), dt.date(2025, 7, 1)
    columns = "vl_saldo_final int, sk_operadora int, sk_data date"
    for rows, schema in (([(None, 1, day)], columns), ([(1, None, day)], columns), ([(1, 1, None)], columns),
                         ([(1, 10**6, day)], columns), ([(1, day)], "vl_saldo_final int, sk_data date")):
        with pytest.raises(InvalidBatchError):
            store.load_keyed(spark.createDataFrame(rows, schema), NOW)
        assert wh.current_snapshot("fact_financeiro") is None
    batch = spark.createDataFrame([(5, 1, day), (5, 1, day)], columns)
    for _ in range(2):
        store.load_keyed(batch, NOW)
        got = store.read().collect()
        assert [(r.vl_saldo_final, r.vl_saldo_inicial, r.trimestre_ref, r.descricao_conta) for r in got] == [(5, 0, "3T2025", None)] * 2
        assert len({r.sk_financeiro for r in got}) == 2 and all(r.registro_ans and r.dt_carga for r in got)
    lives = wh.facts("fact_beneficiarios")
    lives.load_keyed(batch.select("sk_operadora", "sk_data"), NOW)
    assert [r.qtd_beneficiarios for r in lives.read().collect()] == [0, 0]


def test_only_checked_refreshes_are_released(spark, sources, scratch):
    wh = Warehouse(spark, scratch, publishes=False)
    assert released(wh) is None
    assert not refresh_and_release(wh, sources, {"fact_financeiro": 10**9}) and released(wh) is None
    small = sources | {"ledger_lines": sources["ledger_lines"].where("data LIKE '2024%'")}
    assert refresh_and_release(wh, small)
    seen = released(wh).table("fact_financeiro").count()
    assert not refresh_and_release(wh, sources, {"fact_financeiro": 10**9})
    assert wh.read_dimension("relatorios/quality_report").where("status = 'FAIL'").count() == 1
    assert released(wh).table("fact_financeiro").count() == seen < wh.table("fact_financeiro").count()


def test_accepted_rows_go_on_without_their_text(spark, sources, full):
    for fact, source in FACTS.items():
        resolved = loads.RESOLVE[fact](full, sources[source])
        kept = F.when(F.col("motivo").isNotNull(), F.col("linha"))
        assert resolved.where(~F.col("linha_rejeitada").eqNullSafe(kept)).isEmpty()
        assert not resolved.where("linha_rejeitada IS NOT NULL").isEmpty()


def test_a_reload_takes_back_only_the_rejects_that_it_delivers(spark, sources, full, scratch):
    wh, rows = Warehouse(spark, scratch), sources["ledger_lines"]
    loads.load_dim_insurer(wh, sources["insurer_registry"].where("src_file = 'cadop_2025_12.csv'").limit(9))
    loads.load_fact_ledger(wh, rows)
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    # Half of the rows again: now accepted, they replace whole quarters.
    half = F.crc32(F.concat_ws("|", *rows.columns)) % 2 == 0
    before = wh.read_rejects("fact_financeiro").select(*rows.columns)
    loads.load_fact_ledger(wh, rows.where(half))
    after, resolved = wh.read_rejects("fact_financeiro").select(*rows.columns), loads.resolved_ledger(wh, rows.where(half))
    again = resolved.where("motivo IS NOT NULL").select("linha.*")
    assert not before.where(half).exceptAll(again).isEmpty()
    assert same_rows(after, before.where(~half).unionByName(again))


def test_states_are_delivered_apart(spark, sources):
    rows = sources["enrollment_counts"]
    apart = jobs._state_deliveries(spark, rows)
    assert same_rows(apart.drop("_uf"), rows)
    assert all("/_uf=" in file for file in apart.inputFiles())
    assert apart.where(~F.col("_uf").eqNullSafe(normalize_state("sg_uf"))).isEmpty()


def test_reloads_look_through_accepted_rows_where_they_are_read(spark, sources, scratch, capsys):
    wh, rows = with_dimensions(spark, scratch, sources), sources["ledger_lines"]
    store = wh.facts("fact_financeiro")
    store.append(loads.resolved_ledger(wh, rows), NOW)
    earlier = store.rows(p for p in store.parts()[0] if p.situacao == "rejeitada")
    again = loads.resolved_ledger(wh, rows.where("data = '2025-01-01'"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store._not_delivered(earlier, again, []).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [registro_ans" in plan and "SortMergeJoin [registro_ans" not in plan
