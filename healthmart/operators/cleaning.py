"""Raw deliveries to typed, normalised rows.

The registry and the plan catalogue become one current row per natural key;
enrolment and ledger rows keep one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthmart.functions.accounts import classify_account
from healthmart.functions.dates import parse_date, parse_month_key, quarter_label
from healthmart.functions.numbers import parse_count, parse_money
from healthmart.functions.text import (
    clean_text,
    copay_flag,
    expand_contract_type,
    normalize_state,
    nullify_sentinel,
    pad_registry_code,
    strip_text,
)
from healthmart.operators.dedup import keep_last
from healthmart.schemas import ENROLLMENT_COUNTS, LEDGER_LINES, SourceSpec

# Reason of an earlier rejection, carried along when a row is judged again.
EARLIER_REASON = "motivo_anterior"
DELIVERY_ORDER = ("src_file", "src_line")

INSURER_COLUMNS = ("registro_ans", "razao_social", "nome_fantasia", "modalidade", "uf",
                   "municipio", "cnpj", "data_registro")
PLAN_COLUMNS = ("registro_ans", "cd_produto", "nome_plano", "segmentacao", "tipo_contratacao",
                "abrangencia", "coparticipacao", "dt_registro_produto", "situacao_produto")
ENROLLMENT_COLUMNS = ("sk_data", "registro_ans", "cd_produto", "uf", "municipio", "sexo",
                      "faixa_etaria", "tipo_contratacao", "qtd_beneficiarios")
LEDGER_COLUMNS = ("sk_data", "registro_ans", "cd_conta_contabil", "descricao_conta",
                  "grupo_conta", "vl_saldo_inicial", "vl_saldo_final", "trimestre_ref")


def insurer_rows(raw: DataFrame) -> DataFrame:
    """Typed registry rows with their delivery order, NULL codes dropped."""
    return raw.select(
        "src_file", "src_line",
        pad_registry_code("registro_operadora").alias("registro_ans"),
        clean_text("razao_social").alias("razao_social"),
        nullify_sentinel(clean_text("nome_fantasia")).alias("nome_fantasia"),
        clean_text("modalidade").alias("modalidade"),
        normalize_state("uf").alias("uf"),
        F.col("cidade").alias("municipio"),
        F.col("cnpj"),
        parse_date("data_registro_ans").alias("data_registro"),
    ).where(F.col("registro_ans").isNotNull())


def clean_insurer_registry(raw: DataFrame) -> DataFrame:
    """One current row per insurer code: the row last in delivery order wins."""
    rows = insurer_rows(raw)
    return keep_last(rows, ["registro_ans"], DELIVERY_ORDER).select(*INSURER_COLUMNS)


def plan_rows(raw: DataFrame) -> DataFrame:
    """Typed catalogue rows with their delivery order, rows without a key dropped."""
    return raw.select(
        "src_file", "src_line",
        pad_registry_code("registro_operadora").alias("registro_ans"),
        clean_text("cd_plano").alias("cd_produto"),
        F.col("nm_plano").alias("nome_plano"),
        F.col("sgmt_assistencial").alias("segmentacao"),
        expand_contract_type(strip_text("gr_contratacao")).alias("tipo_contratacao"),
        F.col("abrangencia_cobertura").alias("abrangencia"),
        copay_flag("fator_moderador").alias("coparticipacao"),
        parse_date("dt_registro_plano").alias("dt_registro_produto"),
        F.col("situacao_plano").alias("situacao_produto"),
    ).where(F.col("registro_ans").isNotNull() & F.col("cd_produto").isNotNull())


def clean_plan_catalog(raw: DataFrame) -> DataFrame:
    """One current row per (insurer, plan code): the last row wins whole."""
    rows = plan_rows(raw)
    return keep_last(rows, ["registro_ans", "cd_produto"], DELIVERY_ORDER).select(*PLAN_COLUMNS)


def _origin(raw: DataFrame, spec: SourceSpec) -> list[F.Column]:
    """Where a row came from, and the row itself as it was delivered."""
    line = [F.col("received_at").cast("timestamp_ntz").alias(c) if c == "received_at" else F.col(c)
            for c in (*spec.landing, *spec.columns)]
    earlier = [F.col(c) for c in (EARLIER_REASON,) if c in raw.columns]
    return [F.col("src_file"), F.col("received_at"), *earlier, F.struct(*line).alias("linha")]


def clean_enrollment_rows(raw: DataFrame, landing: bool = False) -> DataFrame:
    """Typed enrolment rows, one per input row; nothing is dropped.

    With ``landing`` each row also keeps its source file, its landing time and
    its delivered text (``linha``), which loads need.
    """
    extra = _origin(raw, ENROLLMENT_COUNTS) if landing else []
    return raw.select(
        *extra,
        parse_month_key("id_cmpt_movel").alias("sk_data"),
        pad_registry_code("cd_operadora").alias("registro_ans"),
        clean_text("cd_plano").alias("cd_produto"),
        normalize_state("sg_uf").alias("uf"),
        F.col("nm_municipio").alias("municipio"),
        F.col("tp_sexo").alias("sexo"),
        F.col("de_faixa_etaria").alias("faixa_etaria"),
        F.col("de_contratacao_plano").alias("tipo_contratacao"),
        parse_count("qt_beneficiario_ativo").alias("qtd_beneficiarios"),
    )


def clean_ledger_rows(raw: DataFrame, landing: bool = False) -> DataFrame:
    """Typed, classified and quarter-labelled ledger rows, one per input row;
    ``landing`` as for enrolment rows."""
    extra = _origin(raw, LEDGER_LINES) if landing else []
    typed = raw.select(
        *extra,
        parse_date("data").alias("sk_data"),
        pad_registry_code("reg_ans").alias("registro_ans"),
        F.col("cd_conta_contabil"),
        F.col("descricao").alias("descricao_conta"),
        classify_account("descricao").alias("grupo_conta"),
        parse_money("vl_saldo_inicial").alias("vl_saldo_inicial"),
        parse_money("vl_saldo_final").alias("vl_saldo_final"),
    )
    return typed.withColumn(
        "trimestre_ref", F.when(F.col("sk_data").isNotNull(), quarter_label("sk_data"))
    )
