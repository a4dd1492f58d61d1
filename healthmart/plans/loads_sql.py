"""Row counts of the loads and the monthly refresh, written as DuckDB SQL
over the raw tables."""

from __future__ import annotations

from healthmart.operators.cleaning_sql import INSURER_ROWS_CTE, STAR_CTES, with_ctes
from healthmart.plans.reports_sql import (
    BEST_AND_WORST_SQL,
    ENROLLMENT_BASE_SQL,
    FOCUS_LOSS_RATIO_CARD_SQL,
    LIVES_BY_STATE_SQL,
    LOSS_RATIO_VIEW_SQL,
    MARKET_SHARE_VIEW_SQL,
    REVENUE_VS_EXPENSE_SQL,
    SHARE_BY_BRAND_GROUP_SQL,
)

STAGE_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS fonte, CAST(count(*) AS BIGINT) AS linhas FROM {t}"
    for t in ("insurer_registry", "plan_catalog", "enrollment_counts", "ledger_lines"))

# The calendar keeps its default 2020-2026 bounds unless a fact date falls
# outside them; then it covers whole years from the first to the last.
_CALENDAR_DAYS = """(SELECT CAST(date_diff('day',
    make_date(least(2020, year(min(d))), 1, 1),
    make_date(greatest(2026, year(max(d))), 12, 31)) + 1 AS BIGINT)
  FROM (SELECT sk_data AS d FROM E UNION ALL SELECT sk_data FROM F))"""

_TABLE_COUNTS = (
    f"SELECT 'dim_calendario' AS tabela, {_CALENDAR_DAYS} AS linhas "
    "UNION ALL SELECT 'dim_operadora', CAST(count(*) AS BIGINT) FROM dim_insurer "
    "UNION ALL SELECT 'dim_produto', CAST(count(*) AS BIGINT) FROM dim_plan "
    "UNION ALL SELECT 'fact_beneficiarios', CAST(count(*) AS BIGINT) FROM E "
    "UNION ALL SELECT 'fact_financeiro', CAST(count(*) AS BIGINT) FROM F")

REFRESH_WAREHOUSE_SQL = with_ctes(STAR_CTES, _TABLE_COUNTS)

RERUN_AFTER_STOP_SQL = with_ctes(
    STAR_CTES, f"SELECT tabela, linhas, true AS igual FROM ({_TABLE_COUNTS})")

_REPORTS = {
    "loss_ratio_view": LOSS_RATIO_VIEW_SQL, "market_share_view": MARKET_SHARE_VIEW_SQL,
    "lives_by_state": LIVES_BY_STATE_SQL, "share_by_brand_group": SHARE_BY_BRAND_GROUP_SQL,
    "enrollment_base": ENROLLMENT_BASE_SQL, "revenue_vs_expense": REVENUE_VS_EXPENSE_SQL,
    "best_and_worst": BEST_AND_WORST_SQL, "focus_loss_ratio_card": FOCUS_LOSS_RATIO_CARD_SQL,
}
MATERIALIZE_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relatorio, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS linhas"
    for name, sql in _REPORTS.items())

INCREMENTAL_PERIOD_REFRESH_SQL = with_ctes(STAR_CTES, """
SELECT 'fact_beneficiarios' AS fato, strftime(sk_data, '%Y-%m') AS periodo,
  CAST(count(*) AS BIGINT) AS linhas
FROM E WHERE sk_data IN (SELECT sk_data FROM E
                         WHERE received_at >= TIMESTAMP '2025-10-01 00:00:00')
GROUP BY 1, 2
UNION ALL
SELECT 'fact_financeiro', trimestre_ref, CAST(count(*) AS BIGINT)
FROM F WHERE trimestre_ref IN (SELECT trimestre_ref FROM F
                               WHERE received_at >= TIMESTAMP '2025-10-01 00:00:00')
GROUP BY 1, 2""")

_WEEKDAYS = "['Domingo', 'Segunda-feira', 'Terca-feira', 'Quarta-feira', 'Quinta-feira', " \
            "'Sexta-feira', 'Sabado']"
_MONTHS = "['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', " \
          "'Setembro', 'Outubro', 'Novembro', 'Dezembro']"

BUILD_CALENDAR_SQL = with_ctes(STAR_CTES + """,
bounds AS (
  SELECT make_date(least(2020, year(min(d))), 1, 1) AS lo,
         make_date(greatest(2026, year(max(d))), 12, 31) AS hi
  FROM (SELECT sk_data AS d FROM E UNION ALL SELECT sk_data FROM F))""", f"""
SELECT CAST(d AS DATE) AS sk_data, CAST(year(d) AS SMALLINT) AS ano,
  CAST(CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre,
  CAST(quarter(d) AS SMALLINT) AS trimestre, CAST(month(d) AS SMALLINT) AS mes,
  {_MONTHS}[month(d)] AS nome_mes, CAST(weekofyear(d) AS SMALLINT) AS semana_ano,
  CAST(day(d) AS SMALLINT) AS dia, {_WEEKDAYS}[dayofweek(d) + 1] AS dia_semana,
  dayofweek(d) IN (0, 6) AS is_fim_semana
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)""")

# Runs of deliveries that say the same of an insurer are one version.
LOAD_INSURER_HISTORY_SQL = with_ctes(f"""{INSURER_ROWS_CTE},
seen AS (SELECT * FROM ins_rows WHERE registro_ans IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY registro_ans, src_file ORDER BY src_line DESC) = 1),
starts AS (SELECT * FROM seen
           WINDOW w AS (PARTITION BY registro_ans ORDER BY src_file)
           QUALIFY row_number() OVER w = 1 OR razao_social IS DISTINCT FROM lag(razao_social) OVER w
             OR nome_fantasia IS DISTINCT FROM lag(nome_fantasia) OVER w
             OR modalidade IS DISTINCT FROM lag(modalidade) OVER w OR uf IS DISTINCT FROM lag(uf) OVER w)""", """
SELECT registro_ans, CAST(row_number() OVER w AS INTEGER) AS versao, src_file AS desde, lead(src_file) OVER w AS ate,
  razao_social, nome_fantasia, modalidade, uf
FROM starts WINDOW w AS (PARTITION BY registro_ans ORDER BY src_file)""")
