"""Cleaning and keep-last on made-up deliveries with odd rows."""

import datetime as dt

from healthmart.operators.cleaning import clean_insurer_registry, clean_plan_catalog
from healthmart.operators.dedup import keep_last
from healthmart.schemas import INSURER_REGISTRY, PLAN_CATALOG
from healthmart.sources.raw import conform_source

REG_COLS = "src_file string, src_line long, " + ", ".join(
    f"{c} string" for c in INSURER_REGISTRY.columns)


def registry(spark, rows):
    return conform_source(spark.createDataFrame(rows, REG_COLS), INSURER_REGISTRY)


def test_later_row_wins_whole_and_codes_unify(spark):
    # Made-up registry lines: two spellings of one code, a NULL code and a 'nan' name.
    rows = [
        ("cadop_2025_06.csv", 1, "582", "1", "OLD SA", "Old", "Autogestão", "X", "sp", "2020-01-01"),
        ("cadop_2025_06.csv", 2, "000582", None, " NEW SA ", "NaN", None, "Y", " ce ",
         "31/12/2019"),
        ("cadop_2025_06.csv", 3, None, "2", "NULL CODE", "n", "m", "Z", "RJ", None),
        ("cadop_2025_06.csv", 4, "  ", "3", "EMPTY CODE", "n", "m", "Z", "RJ", None),
        ("cadop_2025_06.csv", 5, "1234567", "4", "LONG", "Long", "m", "Z", "Bahia", "2010-02-30"),
    ]
    out = {r["registro_ans"]: r for r in clean_insurer_registry(registry(spark, rows)).collect()}
    assert set(out) == {"000582", "1234567"}
    r = out["000582"]
    assert (r["razao_social"], r["nome_fantasia"], r["modalidade"], r["uf"], r["cnpj"]) == (
        "NEW SA", None, None, "CE", None)
    assert r["data_registro"] == dt.date(2019, 12, 31)
    assert out["1234567"]["uf"] == "BA" and out["1234567"]["data_registro"] is None


def test_later_delivery_wins(spark):
    rows = [
        ("cadop_2025_12.csv", 1, "7", None, "LATER", "L", "m", "c", "SP", None),
        ("cadop_2025_06.csv", 9, "7", None, "EARLIER", "E", "m", "c", "SP", None),
    ]
    assert clean_insurer_registry(registry(spark, rows)).first()["razao_social"] == "LATER"


def test_plan_catalog_codes_and_flags(spark):
    cols = "src_file string, src_line long, " + ", ".join(
        f"{c} string" for c in PLAN_CATALOG.columns)
    # Made-up catalogue lines: a padded plan code, a repeated key and a plan without code.
    rows = [
        ("planos_2025_06.csv", 1, "359017", "001 ", "A", "s", "IND", "x", "Coparticipação",
         "2020-01-01", "Ativo"),
        ("planos_2025_06.csv", 2, "359017", "001", "B", "s", "COL_EMP", "x", "Co-participação",
         "0000-00-00", "Ativo"),
        ("planos_2025_06.csv", 3, "1", "001", "C", "s", "ADESAO", "x", None, None, None),
        ("planos_2025_06.csv", 4, "1", " ", "D", "s", "IND", "x", None, None, None),
    ]
    df = conform_source(spark.createDataFrame(rows, cols), PLAN_CATALOG)
    out = {(r["registro_ans"], r["cd_produto"]): r for r in clean_plan_catalog(df).collect()}
    assert set(out) == {("359017", "001"), ("000001", "001")}
    assert out[("359017", "001")]["nome_plano"] == "B"
    assert out[("359017", "001")]["tipo_contratacao"] == "Coletivo Empresarial"
    assert out[("359017", "001")]["coparticipacao"] == "N"
    assert out[("000001", "001")]["tipo_contratacao"] == "ADESAO"


def test_keep_last_is_partition_independent(spark):
    rows = [(k % 7, i, f"v{i}") for i, k in enumerate(range(500))]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    one = sorted(tuple(r) for r in keep_last(df.coalesce(1), ["k"], ["o"]).collect())
    many = sorted(tuple(r) for r in keep_last(df.repartition(13), ["k"], ["o"]).collect())
    assert one == many
    assert len(one) == 7 and all(r[1] >= 493 for r in one)
