"""The reviews and repairs written as DuckDB SQL over the raw tables, with their
default parameters."""

from __future__ import annotations

from healthmart.operators.cleaning_sql import STAR_CTES, clean_sql, count_sql, month_sql, pad_sql, quarter_label_sql, with_ctes
from healthmart.plans.reports_sql import EXP, MONEY, REV, pct_sql

CUTOFF = "TIMESTAMP '2025-10-01 00:00:00'"


def _version(name: str, where: str) -> str:
    def total(group: str) -> str:
        return f"CAST(sum(CASE WHEN grupo_conta = '{group}' THEN vl_saldo_final ELSE 0 END) AS {MONEY})"

    return (f"{name} AS (SELECT registro_ans, trimestre_ref, {total(REV)} AS r, {total(EXP)} AS d "
            f"FROM F WHERE {where} GROUP BY ALL)")


RESTATED_LOSS_RATIOS_SQL = with_ctes(
    f"{STAR_CTES},\n{_version('b', f'received_at < {CUTOFF}')},\n{_version('a', 'true')}", f"""
SELECT a.registro_ans, i.nome_fantasia, a.trimestre_ref, b.r AS receita_antes, a.r AS receita_depois,
  b.d AS despesa_antes, a.d AS despesa_depois, {pct_sql('b.d', 'b.r')} AS sinistralidade_antes,
  {pct_sql('a.d', 'a.r')} AS sinistralidade_depois
FROM a LEFT JOIN b USING (registro_ans, trimestre_ref) JOIN dim_insurer i ON i.registro_ans = a.registro_ans
WHERE a.trimestre_ref IN (SELECT trimestre_ref FROM b) AND (b.r IS NULL OR b.r <> a.r OR b.d <> a.d)""")

MISSING_FILINGS_SQL = with_ctes(f"""{STAR_CTES},
months AS (SELECT registro_ans, sk_data, date_trunc('quarter', sk_data) AS q, sum(qtd_beneficiarios) AS v FROM E GROUP BY ALL),
lives AS (SELECT registro_ans, q, sum(v) AS total, CAST(arg_max(v, sk_data) AS BIGINT) AS vidas FROM months GROUP BY ALL),
filed AS (SELECT DISTINCT registro_ans, date_trunc('quarter', sk_data) AS q FROM F)""", f"""
SELECT registro_ans, {quarter_label_sql('q')} AS trimestre_ref, nome_fantasia, modalidade, vidas,
  (SELECT {quarter_label_sql('max(f.q)')} FROM filed f WHERE f.registro_ans = l.registro_ans AND f.q < l.q) AS ultimo_trimestre
FROM lives l JOIN dim_insurer USING (registro_ans)
WHERE total > 0 AND q IN (SELECT q FROM filed) AND (registro_ans, q) NOT IN (SELECT registro_ans, q FROM filed)""")

MEMBER_TURNOVER_SQL = with_ctes(f"""{STAR_CTES},
t AS (SELECT registro_ans, sk_data, CAST(sum(a) AS BIGINT) AS vidas, CAST(sum(j) AS BIGINT) AS entradas,
        CAST(sum(l) AS BIGINT) AS saidas
      FROM (SELECT {pad_sql('cd_operadora')} AS registro_ans, {month_sql('id_cmpt_movel')} AS sk_data,
              {count_sql('qt_beneficiario_ativo')} AS a, {count_sql('qt_beneficiario_aderido')} AS j,
              {count_sql('qt_beneficiario_cancelado')} AS l FROM enrollment_counts)
      WHERE sk_data IS NOT NULL GROUP BY ALL)""", f"""
SELECT registro_ans, t.sk_data, nome_fantasia, t.vidas, t.entradas, t.saidas, p.vidas AS vidas_anterior,
  t.vidas - p.vidas - t.entradas + t.saidas AS sem_explicacao, {pct_sql('t.saidas', 'p.vidas')} AS taxa_saida_pct
FROM t JOIN dim_insurer USING (registro_ans)
LEFT JOIN t p ON p.registro_ans = t.registro_ans AND p.sk_data = t.sk_data - INTERVAL 1 MONTH""")

_REJECTED = "(SELECT count(*) FROM {0}) - (SELECT count(*) FROM {1})"
_ENROLLMENT_REJECTED = _REJECTED.format("enrollment_counts", "E")
_LEDGER_REJECTED = _REJECTED.format("ledger_lines", "F")

LOAD_STATE_DELIVERIES_SQL = with_ctes(STAR_CTES, f"""
SELECT sk_data, uf, count(*) AS linhas, CAST(sum(qtd_beneficiarios) AS BIGINT) AS total_vidas FROM E GROUP BY ALL
UNION ALL SELECT NULL, NULL, {_ENROLLMENT_REJECTED}, NULL""")

STORED_PERIODS_SQL = with_ctes(STAR_CTES, f"""
SELECT 'fact_beneficiarios' AS fato, strftime(sk_data, '%Y-%m') AS periodo, count(*) AS linhas,
  CAST(sum(qtd_beneficiarios) AS {MONEY}) AS total FROM E GROUP BY ALL
UNION ALL SELECT 'fact_financeiro', trimestre_ref, count(*), CAST(sum(vl_saldo_final) AS {MONEY}) FROM F GROUP BY ALL
UNION ALL SELECT 'fact_beneficiarios', NULL, {_ENROLLMENT_REJECTED}, NULL
UNION ALL SELECT 'fact_financeiro', NULL, {_LEDGER_REJECTED}, NULL""")


def _retried(fact: str, rows: str, bad_period: str) -> str:
    return f"""
SELECT '{fact}' AS fato, CASE WHEN sk_data IS NULL THEN '{bad_period}' ELSE 'operadora_desconhecida' END AS motivo,
  count(*) AS rejeitadas, count(*) FILTER (sk_data IS NOT NULL AND registro_ans IN (SELECT registro_ans FROM dim_insurer)) AS recuperadas,
  rejeitadas - recuperadas AS restantes
FROM {rows} WHERE sk_data IS NULL OR registro_ans IS NULL OR registro_ans NOT IN (SELECT registro_ans FROM known)
GROUP BY ALL"""


RETRY_REJECTED_ROWS_SQL = with_ctes(f"""{STAR_CTES},
known AS (SELECT registro_ans FROM ins_rows WHERE src_file = 'cadop_2025_12.csv' AND registro_ans IS NOT NULL)""",
    _retried("fact_beneficiarios", "enr_rows", "mes_invalido") + "\nUNION ALL"
    + _retried("fact_financeiro", "led_rows", "data_invalida"))

FILL_MISSING_PLAN_KEYS_SQL = with_ctes(f"""{STAR_CTES},
early AS (SELECT DISTINCT {pad_sql('registro_operadora')} AS registro_ans, {clean_sql('cd_plano')} AS cd_produto
          FROM plan_catalog WHERE src_file = 'planos_2025_06.csv')""", """
SELECT E.sk_data, count(*) AS linhas, count(*) FILTER (k.cd_produto IS NULL) AS sem_plano_antes,
  count(*) FILTER (k.cd_produto IS NULL AND p.cd_produto IS NOT NULL) AS preenchidas,
  count(*) FILTER (p.cd_produto IS NULL) AS sem_plano_depois
FROM E LEFT JOIN early k USING (registro_ans, cd_produto) LEFT JOIN dim_plan p USING (registro_ans, cd_produto)
GROUP BY E.sk_data""")
