"""Versions of insurers, on a few invented deliveries."""

import functools

from pyspark.sql import DataFrame

from healthmart.plans.history import HISTORY_COLUMNS, insurers_at, load_insurer_history
from healthmart.plans.storage import Warehouse

COLUMNS = ("src_file string, src_line long, registro_operadora string, razao_social string, nome_fantasia string, "
           "modalidade string, uf string, cidade string, cnpj string, data_registro_ans string")


def delivery(spark, name, *insurers):
    rows = [(name, line, code, *values, "city", None, None) for line, (code, *values) in enumerate(insurers)]
    return spark.createDataFrame(rows, COLUMNS)


def stored(history):
    return sorted(tuple(r) for r in history.select(*HISTORY_COLUMNS).collect())


def deliveries(spark):
    a, b, gone = ("1", "A", None, "m", "SP"), ("1", "B", "nan", "m", "sp"), ("2", "C", "c", None, None)
    return [delivery(spark, "f1", b, a, gone, (None, "no code", "x", "m", "SP")), delivery(spark, "f2", b),
            delivery(spark, "f3", b, gone), delivery(spark, "f4", a)]


EXPECTED = [("000001", 1, "f1", "f2", "A", None, "m", "SP"), ("000001", 2, "f2", "f4", "B", None, "m", "SP"),
            ("000001", 3, "f4", None, "A", None, "m", "SP"), ("000002", 1, "f1", None, "C", "c", None, None)]


def test_deliveries_may_arrive_in_any_order(spark, scratch):
    first, second, third, fourth = deliveries(spark)
    wh = Warehouse(spark, scratch)
    for batch in (third, fourth.unionByName(first), second):
        history = load_insurer_history(wh, batch)
    assert stored(history) == EXPECTED


def test_a_delivery_counts_once_and_can_be_corrected(spark, scratch):
    files, wh = deliveries(spark), Warehouse(spark, scratch)
    for batch in (functools.reduce(DataFrame.unionByName, files), files[1]):
        history = load_insurer_history(wh, batch)
    assert stored(history) == EXPECTED
    assert [r.razao_social for r in insurers_at(history, "f3").orderBy("registro_ans").collect()] == ["B", "C"]
    corrected = load_insurer_history(wh, delivery(spark, "f4", ("1", "B", None, "m", "SP")))
    assert [r[:4] for r in stored(corrected)] == [("000001", 1, "f1", "f2"), ("000001", 2, "f2", None), ("000002", 1, "f1", None)]


def test_a_version_without_rows_replaces_the_earlier_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert load_insurer_history(wh, deliveries(spark)[0].where("false")).count() == 0
    assert load_insurer_history(wh, deliveries(spark)[1]).count() == 1
    assert load_insurer_history(wh, delivery(spark, "f2", (None, "no code", None, None, None))).count() == 0
