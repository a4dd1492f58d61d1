"""Raw source layouts and the warehouse's star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    """A raw delivery table: its business columns, which of them are
    required, and the landing columns that record where a row came from."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    landing: tuple[str, ...]


INSURER_REGISTRY = SourceSpec(
    "insurer_registry",
    ("registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade",
     "cidade", "uf", "data_registro_ans"),
    ("registro_operadora", "razao_social", "nome_fantasia", "modalidade", "uf",
     "data_registro_ans"),
    ("src_file", "src_line"),
)
PLAN_CATALOG = SourceSpec(
    "plan_catalog",
    ("registro_operadora", "cd_plano", "nm_plano", "sgmt_assistencial", "gr_contratacao",
     "abrangencia_cobertura", "fator_moderador", "dt_registro_plano", "situacao_plano"),
    ("registro_operadora", "cd_plano"),
    ("src_file", "src_line"),
)
ENROLLMENT_COUNTS = SourceSpec(
    "enrollment_counts",
    ("id_cmpt_movel", "cd_operadora", "sg_uf", "cd_municipio", "nm_municipio", "tp_sexo",
     "de_faixa_etaria", "de_contratacao_plano", "de_segmentacao_plano", "tp_vigencia_plano",
     "cd_plano", "qt_beneficiario_ativo", "qt_beneficiario_aderido",
     "qt_beneficiario_cancelado"),
    ("id_cmpt_movel", "cd_operadora", "sg_uf", "cd_plano", "qt_beneficiario_ativo"),
    ("src_file", "received_at"),
)
LEDGER_LINES = SourceSpec(
    "ledger_lines",
    ("data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial",
     "vl_saldo_final"),
    ("reg_ans", "data", "descricao", "vl_saldo_inicial", "vl_saldo_final"),
    ("src_file", "received_at"),
)
SOURCES = {s.name: s for s in (INSURER_REGISTRY, PLAN_CATALOG, ENROLLMENT_COUNTS, LEDGER_LINES)}

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.BooleanType()
_SH, _TS, _M = T.ShortType(), T.TimestampType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_CALENDARIO = _schema(
    ("sk_data", _D), ("ano", _SH), ("semestre", _SH), ("trimestre", _SH), ("mes", _SH),
    ("nome_mes", _S), ("semana_ano", _SH), ("dia", _SH), ("dia_semana", _S),
    ("is_fim_semana", _B),
)
DIM_OPERADORA = _schema(
    ("sk_operadora", _I), ("registro_ans", _S), ("nome_fantasia", _S), ("razao_social", _S),
    ("modalidade", _S), ("uf", _S), ("municipio", _S), ("cnpj", _S), ("situacao", _S),
    ("data_registro", _D), ("dt_carga", _TS),
)
DIM_PRODUTO = _schema(
    ("sk_produto", _I), ("registro_ans", _S), ("cd_produto", _S), ("nome_plano", _S),
    ("segmentacao", _S), ("tipo_contratacao", _S), ("abrangencia", _S),
    ("cobertura_acidente", _S), ("coparticipacao", _S), ("dt_registro_produto", _D),
    ("situacao_produto", _S), ("dt_carga", _TS),
)
# Facts keep their natural keys next to the surrogate keys, so reports and
# period reloads never need to join back to the dimensions for them.
FACT_BENEFICIARIOS = _schema(
    ("sk_beneficiarios", _L), ("sk_operadora", _I), ("sk_produto", _I),
    ("registro_ans", _S), ("cd_produto", _S), ("uf", _S), ("municipio", _S),
    ("faixa_etaria", _S), ("sexo", _S), ("tipo_contratacao", _S),
    ("qtd_beneficiarios", _I), ("dt_carga", _TS), ("sk_data", _D),
)
FACT_FINANCEIRO = _schema(
    ("sk_financeiro", _L), ("sk_data", _D), ("sk_operadora", _I), ("registro_ans", _S),
    ("cd_conta_contabil", _S), ("descricao_conta", _S), ("grupo_conta", _S),
    ("vl_saldo_inicial", _M), ("vl_saldo_final", _M), ("dt_carga", _TS),
    ("trimestre_ref", _S),
)
FACT_SCHEMAS = {"fact_beneficiarios": FACT_BENEFICIARIOS, "fact_financeiro": FACT_FINANCEIRO}
FACT_ID = {"fact_beneficiarios": "sk_beneficiarios", "fact_financeiro": "sk_financeiro"}
FACT_SOURCE = {"fact_beneficiarios": ENROLLMENT_COUNTS, "fact_financeiro": LEDGER_LINES}

# Columns of keyed batches that must hold a value, and what omitted ones get.
FACT_REQUIRED = {"fact_beneficiarios": ("sk_data", "sk_operadora", "qtd_beneficiarios"),
                 "fact_financeiro": ("sk_data", "sk_operadora", "vl_saldo_inicial", "vl_saldo_final")}
FACT_DEFAULTS = {"fact_beneficiarios": {"qtd_beneficiarios": 0},
                 "fact_financeiro": {"vl_saldo_inicial": 0, "vl_saldo_final": 0}}

# Period column by which each fact is stored and replaced.
FACT_PERIOD = {"fact_beneficiarios": "sk_data", "fact_financeiro": "trimestre_ref"}

# Longest text each warehouse column may hold.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "dim_operadora": {
        "registro_ans": 10, "nome_fantasia": 200, "razao_social": 200, "modalidade": 100,
        "uf": 2, "municipio": 120, "cnpj": 18,
    },
    "dim_produto": {
        "registro_ans": 10, "cd_produto": 30, "nome_plano": 300, "segmentacao": 100,
        "tipo_contratacao": 80, "abrangencia": 80, "coparticipacao": 5,
        "situacao_produto": 60,
    },
    "fact_beneficiarios": {
        "uf": 2, "municipio": 120, "faixa_etaria": 30, "sexo": 1, "tipo_contratacao": 80,
    },
    "fact_financeiro": {
        "cd_conta_contabil": 30, "descricao_conta": 300, "grupo_conta": 100,
        "trimestre_ref": 6,
    },
}

WAREHOUSE_TABLES = ("dim_calendario", "dim_operadora", "dim_produto", "fact_beneficiarios",
                    "fact_financeiro")
