"""The cleaning rules written as DuckDB SQL over the raw tables.

These statements state independently what the cleaning jobs must return;
the test suite runs them with DuckDB over the same Parquet tables and
compares.  ``STAR_CTES`` is the shared prefix (cleaned dimensions and
accepted facts) that report statements build on.
"""

from __future__ import annotations

from healthmart.functions.accounts import ACCOUNT_RULES, OTHER_GROUP
from healthmart.functions.text import CONTRACT_TYPE_CODES, WHITESPACE_CLASS

_WS = WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_sql(x: str) -> str:
    return f"nullif({strip_sql(x)}, '')"


def pad_sql(x: str) -> str:
    c = clean_sql(x)
    return f"(CASE WHEN length({c}) < 6 THEN lpad({c}, 6, '0') ELSE {c} END)"


def state_sql(x: str) -> str:
    return f"substr(upper({clean_sql(x)}), 1, 2)"


def date_sql(x: str) -> str:
    t = strip_sql(x)
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
    br = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
    return (f"(CASE WHEN regexp_matches({t}, '{iso}') "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '{br}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)")


def month_sql(x: str) -> str:
    t = strip_sql(x)
    y = f"TRY_CAST(split_part({t}, '-', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, '-', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}$') "
            f"AND {m} BETWEEN 1 AND 12 THEN make_date({y}, {m}, 1) END)")


_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def money_sql(x: str) -> str:
    t = f"replace(replace(regexp_replace({x}, 'R\\$|{_WS}', '', 'g'), '.', ''), ',', '.')"
    return (f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') "
            f"THEN coalesce(TRY_CAST({t} AS DECIMAL(18,2)), 0) ELSE 0 END)::DECIMAL(18,2)")


def count_sql(x: str) -> str:
    t = strip_sql(x)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    return (f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') "
            f"THEN coalesce(TRY_CAST({whole} AS INTEGER), 0) ELSE 0 END)::INTEGER")


def classify_sql(x: str) -> str:
    branches = []
    for group, keywords in ACCOUNT_RULES:
        cond = " OR ".join(f"contains(upper({x}), '{k}')" for k in keywords)
        branches.append(f"WHEN {cond} THEN '{group}'")
    return f"(CASE {' '.join(branches)} ELSE '{OTHER_GROUP}' END)"


def contract_sql(x: str) -> str:
    t = strip_sql(x)
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CONTRACT_TYPE_CODES.items())
    return f"(CASE {t} {whens} ELSE {t} END)"


def quarter_label_sql(d: str) -> str:
    return (f"(CASE WHEN {d} IS NOT NULL THEN CAST(quarter({d}) AS VARCHAR) || 'T' || "
            f"lpad(CAST(year({d}) AS VARCHAR), 4, '0') END)")


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


INSURER_ROWS_CTE = f"""ins_rows AS (
  SELECT src_file, src_line,
    {pad_sql('registro_operadora')} AS registro_ans,
    {clean_sql('razao_social')} AS razao_social,
    CASE WHEN lower({clean_sql('nome_fantasia')}) = 'nan' THEN NULL
         ELSE {clean_sql('nome_fantasia')} END AS nome_fantasia,
    {clean_sql('modalidade')} AS modalidade,
    {state_sql('uf')} AS uf,
    cidade AS municipio, cnpj,
    {date_sql('data_registro_ans')} AS data_registro
  FROM insurer_registry)"""

DIM_INSURER_CTE = """dim_insurer AS (
  SELECT registro_ans, razao_social, nome_fantasia, modalidade, uf, municipio, cnpj,
         data_registro
  FROM (SELECT *, row_number() OVER (PARTITION BY registro_ans
                                     ORDER BY src_file DESC, src_line DESC) AS rn
        FROM ins_rows WHERE registro_ans IS NOT NULL)
  WHERE rn = 1)"""

DIM_PLAN_CTE = f"""plan_rows AS (
  SELECT src_file, src_line,
    {pad_sql('registro_operadora')} AS registro_ans,
    {clean_sql('cd_plano')} AS cd_produto,
    nm_plano AS nome_plano, sgmt_assistencial AS segmentacao,
    {contract_sql('gr_contratacao')} AS tipo_contratacao,
    abrangencia_cobertura AS abrangencia,
    CASE WHEN contains(lower(fator_moderador), 'copart') THEN 'S' ELSE 'N' END
      AS coparticipacao,
    {date_sql('dt_registro_plano')} AS dt_registro_produto,
    situacao_plano AS situacao_produto
  FROM plan_catalog),
dim_plan AS (
  SELECT registro_ans, cd_produto, nome_plano, segmentacao, tipo_contratacao, abrangencia,
         coparticipacao, dt_registro_produto, situacao_produto
  FROM (SELECT *, row_number() OVER (PARTITION BY registro_ans, cd_produto
                                     ORDER BY src_file DESC, src_line DESC) AS rn
        FROM plan_rows WHERE registro_ans IS NOT NULL AND cd_produto IS NOT NULL)
  WHERE rn = 1)"""

ENROLLMENT_ROWS_CTE = f"""enr_rows AS (
  SELECT src_file, received_at,
    {month_sql('id_cmpt_movel')} AS sk_data,
    {pad_sql('cd_operadora')} AS registro_ans,
    {clean_sql('cd_plano')} AS cd_produto,
    {state_sql('sg_uf')} AS uf,
    nm_municipio AS municipio, tp_sexo AS sexo, de_faixa_etaria AS faixa_etaria,
    de_contratacao_plano AS tipo_contratacao,
    {count_sql('qt_beneficiario_ativo')} AS qtd_beneficiarios
  FROM enrollment_counts)"""

LEDGER_ROWS_CTE = f"""led_typed AS (
  SELECT src_file, received_at,
    {date_sql('data')} AS sk_data,
    {pad_sql('reg_ans')} AS registro_ans,
    cd_conta_contabil, descricao AS descricao_conta,
    {classify_sql('descricao')} AS grupo_conta,
    {money_sql('vl_saldo_inicial')} AS vl_saldo_inicial,
    {money_sql('vl_saldo_final')} AS vl_saldo_final
  FROM ledger_lines),
led_rows AS (SELECT *, {quarter_label_sql('sk_data')} AS trimestre_ref FROM led_typed)"""

# Accepted facts: a valid period and a known insurer.
FACTS_CTE = """E AS (
  SELECT r.* FROM enr_rows r JOIN dim_insurer d ON r.registro_ans = d.registro_ans
  WHERE r.sk_data IS NOT NULL),
F AS (
  SELECT r.* FROM led_rows r JOIN dim_insurer d ON r.registro_ans = d.registro_ans
  WHERE r.sk_data IS NOT NULL)"""

STAR_CTES = ",\n".join([INSURER_ROWS_CTE, DIM_INSURER_CTE, DIM_PLAN_CTE, ENROLLMENT_ROWS_CTE,
                        LEDGER_ROWS_CTE, FACTS_CTE])

CLEAN_INSURER_REGISTRY_SQL = with_ctes(
    f"{INSURER_ROWS_CTE},\n{DIM_INSURER_CTE}", "SELECT * FROM dim_insurer")

CLEAN_PLAN_CATALOG_SQL = with_ctes(DIM_PLAN_CTE, "SELECT * FROM dim_plan")

CLEAN_ENROLLMENT_ROWS_SQL = with_ctes(
    ENROLLMENT_ROWS_CTE,
    "SELECT sk_data, registro_ans, cd_produto, uf, municipio, sexo, faixa_etaria, "
    "tipo_contratacao, qtd_beneficiarios FROM enr_rows")

CLEAN_LEDGER_ROWS_SQL = with_ctes(
    LEDGER_ROWS_CTE,
    "SELECT sk_data, registro_ans, cd_conta_contabil, descricao_conta, grupo_conta, "
    "vl_saldo_inicial, vl_saldo_final, trimestre_ref FROM led_rows")

CLASSIFY_ACCOUNTS_SQL = (
    f"SELECT descricao, {classify_sql('descricao')} AS grupo_conta "
    "FROM (SELECT DISTINCT descricao FROM ledger_lines)")

PARSE_MONEY_SQL = (
    f"SELECT raw, {money_sql('raw')} AS valor FROM ("
    "SELECT vl_saldo_inicial AS raw FROM ledger_lines UNION "
    "SELECT vl_saldo_final FROM ledger_lines)")

PARSE_COUNTS_SQL = (
    f"SELECT raw, {count_sql('raw')} AS qtd FROM ("
    "SELECT DISTINCT qt_beneficiario_ativo AS raw FROM enrollment_counts)")

PARSE_DATES_SQL = (
    f"SELECT raw, {date_sql('raw')} AS dia FROM ("
    "SELECT data_registro_ans AS raw FROM insurer_registry UNION "
    "SELECT dt_registro_plano FROM plan_catalog UNION SELECT data FROM ledger_lines)")

PARSE_MONTH_KEY_SQL = (
    f"SELECT raw, {month_sql('raw')} AS sk_data FROM ("
    "SELECT DISTINCT id_cmpt_movel AS raw FROM enrollment_counts)")


def _delivery_cte(name: str, src_file: str) -> str:
    return f"""{name} AS (
  SELECT registro_ans, razao_social, nome_fantasia, modalidade, uf, municipio, cnpj,
         data_registro
  FROM (SELECT *, row_number() OVER (PARTITION BY registro_ans
                                     ORDER BY src_file DESC, src_line DESC) AS rn
        FROM ins_rows WHERE registro_ans IS NOT NULL AND src_file = '{src_file}')
  WHERE rn = 1)"""


_DELIVERIES = (f"{INSURER_ROWS_CTE},\n{_delivery_cte('tgt', 'cadop_2025_06.csv')},\n"
               f"{_delivery_cte('bat', 'cadop_2025_12.csv')}")
_INSURER_COLS = ("registro_ans", "razao_social", "nome_fantasia", "modalidade", "uf",
                 "municipio", "cnpj", "data_registro")

UPSERT_INSURER_DELIVERY_SQL = with_ctes(
    _DELIVERIES,
    "SELECT " + ", ".join(
        f"CASE WHEN b.registro_ans IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}"
        for c in _INSURER_COLS)
    + ", CASE WHEN b.registro_ans IS NOT NULL AND t.registro_ans IS NOT NULL "
      "THEN 'atualizada' WHEN b.registro_ans IS NOT NULL THEN 'inserida' ELSE 'mantida' END "
      "AS origem FROM tgt t FULL OUTER JOIN bat b ON t.registro_ans = b.registro_ans")

INSERT_NEW_INSURERS_SQL = with_ctes(
    _DELIVERIES,
    "SELECT * FROM tgt UNION ALL SELECT registro_ans, NULL, NULL, NULL, NULL, NULL, NULL, "
    "NULL FROM bat WHERE registro_ans NOT IN (SELECT registro_ans FROM tgt)")

ASSIGN_SURROGATE_KEYS_SQL = with_ctes(
    f"{_DELIVERIES},\n{DIM_INSURER_CTE},\n"
    "old AS (SELECT registro_ans, CAST(row_number() OVER (ORDER BY registro_ans) AS INTEGER) "
    "AS sk_operadora FROM tgt),\n"
    "new AS (SELECT registro_ans FROM dim_insurer WHERE registro_ans NOT IN "
    "(SELECT registro_ans FROM old))",
    "SELECT registro_ans, sk_operadora, false AS nova FROM old UNION ALL "
    "SELECT registro_ans, CAST((SELECT max(sk_operadora) FROM old) + row_number() OVER "
    "(ORDER BY registro_ans) AS INTEGER), true FROM new")
