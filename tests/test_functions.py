"""Column functions on literal inputs, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from healthmart.functions.accounts import classify_account
from healthmart.functions.dates import parse_date, parse_month_key, quarter_label
from healthmart.functions.numbers import parse_count, parse_money, percent_rounded
from healthmart.functions.text import (
    copay_flag,
    normalize_state,
    nullify_sentinel,
    pad_registry_code,
    strip_text,
)
from healthmart.sources.headers import HeaderCollisionError, normalize_header, normalize_headers


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_pad_registry_code(spark):
    assert apply(spark, pad_registry_code, [" 582 ", "1234567", None, "", "\t000582\n"]) == [
        "000582", "1234567", None, None, "000582"]


def test_strip_unicode_space(spark):
    assert apply(spark, strip_text, ["  a  b 　", "x\t"]) == ["a  b", "x"]


def test_normalize_state(spark):
    assert apply(spark, normalize_state, [" ce ", "Bahia", None, "  "]) == ["CE", "BA", None, None]


def test_nullify_sentinel(spark):
    assert apply(spark, nullify_sentinel, ["NaN", "Nancy", "nan", None]) == [
        None, "Nancy", None, None]


def test_parse_money(spark):
    values = ["3.094.590,67", "1 234,5", "1.234", "nan", "", None, "R$ 1.234,56", "R$ -500,00",
              "R$ -", "abc", "0", "1,005", "99999999999999999999,00"]
    assert apply(spark, parse_money, values) == [
        Decimal("3094590.67"), Decimal("1234.50"), Decimal("1234.00"), Decimal("0.00"),
        Decimal("0.00"), Decimal("0.00"), Decimal("1234.56"), Decimal("-500.00"),
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("1.01"), Decimal("0.00")]


def test_parse_count(spark):
    assert apply(spark, parse_count, ["12", "3.7", "-3.7", "x", None, "n/d", "-", "", " 12.7 ",
                                      "99999999999"]) == [12, 3, -3, 0, 0, 0, 0, 0, 12, 0]


def test_parse_date(spark):
    values = ["2025-07-01", "2025-07-01T00:00:00.000", "01/07/2025", "2025-02-30",
              "0000-00-00", None, "2025-7-1", " 2024-01-31 "]
    d = dt.date
    assert apply(spark, parse_date, values) == [
        d(2025, 7, 1), d(2025, 7, 1), d(2025, 7, 1), None, None, None, None, d(2024, 1, 31)]


def test_parse_month_key(spark):
    assert apply(spark, parse_month_key, ["2026-01", "2026-1", "2026-13", "202601", "2026-00",
                                          None]) == [
        dt.date(2026, 1, 1), dt.date(2026, 1, 1), None, None, None, None]


def test_quarter_label(spark):
    assert apply(spark, quarter_label, [dt.date(2025, 7, 1), dt.date(2024, 1, 31)], "date") == [
        "3T2025", "1T2024"]


def test_classify_account(spark):
    values = ["Prêmio de sinistros", "Exames", "Renda fixa", "Despesas com pessoal",
              "Aplicações financeiras", "Contraprestações de assistência à saúde", None,
              "  contraprestação emitida  "]
    assert apply(spark, classify_account, values) == [
        "RECEITA_EVENTOS", "DESPESA_ASSISTENCIAL", "RECEITA_FINANCEIRA", "DESPESA_ADM",
        "OUTROS", "DESPESA_ASSISTENCIAL", "OUTROS", "RECEITA_EVENTOS"]


def test_copay_flag(spark):
    assert apply(spark, copay_flag, ["Coparticipação", "Sem coparticipação", "Co-participação",
                                     "S", None]) == ["S", "S", "N", "N", "N"]


@pytest.mark.parametrize("n,d,expected", [
    ("12344999.99", "100000000.00", Decimal("12.34")),
    ("123.45", "1000.00", Decimal("12.35")),
    ("-123.45", "1000.00", Decimal("-12.35")),
    ("123.45", "-1000.00", Decimal("-12.35")),
    ("5.00", "0.00", None),
    ("0.00", "-3.00", Decimal("0.00")),
])
def test_percent_rounded_once(spark, n, d, expected):
    df = spark.createDataFrame([(Decimal(n), Decimal(d))], "n decimal(18,2), d decimal(18,2)")
    assert df.select(percent_rounded("n", "d")).first()[0] == expected


def test_normalize_headers(spark):
    assert normalize_header("Nome Fantasia") == "nome_fantasia"
    assert normalize_header("UF/Estado") == "uf_estado"
    assert normalize_header("Data.Registro") == "data_registro"
    df = spark.createDataFrame([(1, 2)], "`Razão Social` int, `Data.Registro` int")
    assert normalize_headers(df).columns == ["razao_social", "data_registro"]
    with pytest.raises(HeaderCollisionError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A b` int, `a.B` int"))


def test_values_at_the_edge_of_what_is_accepted(spark):
    from healthmart.functions.dates import parse_date, parse_month_key
    from healthmart.functions.numbers import percent_rounded
    from healthmart.functions.text import normalize_state

    row = spark.sql("SELECT 'CE\\n' AS uf, '2025-01-01T99:99:99' AS t, '0000-01-01' AS d, '0000-01' AS m, "
                    "CAST(99999999999999.99 AS DECIMAL(18,2)) AS n, CAST(0.01 AS DECIMAL(18,2)) AS one").select(
        normalize_state("uf").alias("uf"), parse_date("t").alias("t"), parse_date("d").alias("d"), parse_month_key("m").alias("m"),
        percent_rounded("n", "one").cast("string").alias("p")).first()
    assert tuple(row) == ("CE", None, None, None, "999999999999999900.00")
