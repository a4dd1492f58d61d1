"""The reports, dashboard measures and diagnostics written as DuckDB SQL
over the raw tables, with their default parameters.

Each constant states what the job of the same name returns; the test suite
runs them with DuckDB and compares.  Ratios are rounded exactly on integer
cents: sign * ((|n| * 20000 + |d|) // (2 |d|)) hundredths.
"""

from __future__ import annotations

from healthmart.operators.cleaning_sql import STAR_CTES, with_ctes
from healthmart.sources.calendar import MONTH_NAMES

FOCUS = "000300"
REV, EXP = "RECEITA_EVENTOS", "DESPESA_ASSISTENCIAL"
MONEY = "DECIMAL(38,2)"


def pct_sql(n: str, d: str) -> str:
    """100 * n / d rounded once, half away from zero; NULL when d = 0."""
    nc, dc = f"CAST(({n}) * 100 AS HUGEINT)", f"CAST(({d}) * 100 AS HUGEINT)"
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) AND ({n}) <> 0 THEN -1 ELSE 1 END)"
    q = f"((abs({nc}) * 20000 + abs({dc})) // (2 * abs({dc})))"
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST({sign} * {q} AS {MONEY}) * 0.01 AS {MONEY}) END)"


def ratio_sql(n: str, d: str) -> str:
    """Unrounded 100 * n / d as a double; NULL when d is 0 or NULL."""
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) * 100.0 / CAST({d} AS DOUBLE) END)"


def _sums(zero: bool = True) -> str:
    other = " ELSE 0" if zero else ""
    return (f"sum(CASE WHEN grupo_conta = '{REV}' THEN vl_saldo_final{other} END) AS receita, "
            f"sum(CASE WHEN grupo_conta = '{EXP}' THEN vl_saldo_final{other} END) AS despesa")


def _q(select: str, extra_ctes: str = "") -> str:
    return with_ctes(STAR_CTES + (",\n" + extra_ctes if extra_ctes else ""), select)


_QUARTER_TOTALS = (f"qt AS (SELECT registro_ans, year(sk_data) AS ano, "
                   f"quarter(sk_data) AS trimestre, trimestre_ref, {_sums()} "
                   f"FROM F GROUP BY ALL)")
_MONTH_NAME = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"

LOSS_RATIO_VIEW_SQL = _q(f"""
SELECT registro_ans, d.nome_fantasia, d.modalidade, d.uf AS uf_operadora,
  CAST(ano AS INTEGER) AS ano, CAST(trimestre AS INTEGER) AS trimestre, trimestre_ref,
  CAST(receita AS {MONEY}) AS receita_eventos, CAST(despesa AS {MONEY}) AS despesa_assistencial,
  {pct_sql('despesa', 'receita')} AS sinistralidade_pct
FROM qt JOIN dim_insurer d USING (registro_ans)""", _QUARTER_TOTALS)

_MARKET_SHARE = """ms AS (
  SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, g.uf, d.modalidade,
    d.nome_fantasia, registro_ans, CAST(tv AS BIGINT) AS total_vidas,
    CAST(sum(tv) OVER (PARTITION BY ano, mes, g.uf) AS BIGINT) AS total_vidas_mercado
  FROM (SELECT year(sk_data) AS ano, month(sk_data) AS mes, uf, registro_ans,
               sum(qtd_beneficiarios) AS tv FROM E GROUP BY ALL) g
  JOIN dim_insurer d USING (registro_ans))"""

MARKET_SHARE_VIEW_SQL = _q(
    f"SELECT *, {pct_sql('total_vidas', 'total_vidas_mercado')} AS market_share_pct FROM ms",
    _MARKET_SHARE)

LIVES_BY_STATE_SQL = _q(f"""
SELECT uf, CAST(tv AS BIGINT) AS total_vidas, CAST(tm AS BIGINT) AS total_mercado,
  {pct_sql('tv', 'tm')} AS pct_mercado, CAST(vd AS BIGINT) AS vidas_destaque,
  CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes
FROM (SELECT *, sum(tv) OVER () AS tm FROM (
  SELECT uf, year(sk_data) AS ano, month(sk_data) AS mes, sum(qtd_beneficiarios) AS tv,
    sum(CASE WHEN registro_ans = '{FOCUS}' THEN qtd_beneficiarios ELSE 0 END) AS vd
  FROM E WHERE uf IS NOT NULL GROUP BY ALL))
ORDER BY total_vidas DESC""")

SHARE_BY_BRAND_GROUP_SQL = _q(f"""
SELECT modalidade, grupo_modalidade, CAST(ano AS INTEGER) AS ano, uf,
  CAST(tv AS BIGINT) AS total_vidas, {pct_sql('tv', 'm')} AS market_share_pct
FROM (SELECT *, sum(tv) OVER (PARTITION BY ano, uf) AS m FROM (
  SELECT d.modalidade,
    CASE WHEN contains(lower(d.nome_fantasia), 'sanacoop') THEN 'Sanacoop'
         ELSE d.modalidade END AS grupo_modalidade,
    year(E.sk_data) AS ano, E.uf, sum(E.qtd_beneficiarios) AS tv
  FROM E JOIN dim_insurer d USING (registro_ans) WHERE E.uf IS NOT NULL GROUP BY ALL))""")

ENROLLMENT_BASE_SQL = _q(f"""
SELECT CAST(year(E.sk_data) AS INTEGER) AS ano, CAST(month(E.sk_data) AS INTEGER) AS mes,
  {_MONTH_NAME}[month(E.sk_data)] AS nome_mes, E.uf, E.tipo_contratacao, d.nome_fantasia,
  d.modalidade, registro_ans,
  CASE WHEN registro_ans = '{FOCUS}' THEN 'Foco' ELSE 'Mercado' END AS destaque,
  CAST(sum(E.qtd_beneficiarios) AS BIGINT) AS total_vidas
FROM E JOIN dim_insurer d USING (registro_ans) WHERE E.uf IS NOT NULL GROUP BY ALL""")

REVENUE_VS_EXPENSE_SQL = _q(f"""
SELECT registro_ans, coalesce(d.nome_fantasia, d.razao_social) AS nome_operadora,
  d.modalidade, d.uf AS uf_operadora, trimestre_ref, CAST(ano AS INTEGER) AS ano,
  CAST(trimestre AS INTEGER) AS trimestre,
  CASE WHEN registro_ans = '{FOCUS}' THEN 'Foco' ELSE 'Mercado' END AS destaque,
  CAST(receita AS {MONEY}) AS receita_assistencial,
  CAST(despesa AS {MONEY}) AS despesa_assistencial,
  {pct_sql('despesa', 'receita')} AS sinistralidade_pct,
  CAST(receita - despesa AS {MONEY}) AS resultado_assistencial
FROM qt JOIN dim_insurer d USING (registro_ans)""", _QUARTER_TOTALS)

BEST_AND_WORST_SQL = _q(f"""
SELECT registro_ans, coalesce(d.nome_fantasia, d.razao_social) AS nome_operadora,
  d.modalidade, d.uf AS uf_operadora, CAST(receita AS {MONEY}) AS receita,
  CAST(despesa AS {MONEY}) AS despesa, CAST(resultado AS {MONEY}) AS resultado,
  CAST(rl AS INTEGER) AS rank_lucrativo, CAST(rp AS INTEGER) AS rank_prejuizo,
  CASE WHEN rl <= 10 THEN 'Top 10 Lucrativas' ELSE 'Top 10 Prejuízo' END AS categoria,
  CASE WHEN registro_ans = '{FOCUS}' THEN 'Foco' ELSE 'Outras' END AS destaque
FROM (SELECT *, receita - despesa AS resultado,
        row_number() OVER (ORDER BY receita - despesa DESC, registro_ans ASC) AS rl,
        row_number() OVER (ORDER BY receita - despesa ASC, registro_ans DESC) AS rp
      FROM (SELECT registro_ans, {_sums()} FROM F GROUP BY 1) WHERE receita > 0) r
JOIN dim_insurer d USING (registro_ans)
WHERE rl <= 10 OR rp <= 10""")

FOCUS_LOSS_RATIO_CARD_SQL = _q(f"""
SELECT registro_ans, coalesce(d.nome_fantasia, d.razao_social) AS nome_operadora, d.uf,
  trimestre_ref, CAST(ano AS INTEGER) AS ano, CAST(trimestre AS INTEGER) AS trimestre,
  CAST(receita AS {MONEY}) AS receita, CAST(despesa AS {MONEY}) AS despesa,
  {pct_sql('despesa', 'receita')} AS sinistralidade_pct,
  CAST(CASE WHEN receita > 0 AND despesa * 100 <= receita * 90 THEN 1
            WHEN receita < 0 AND despesa * 100 >= receita * 90 THEN 1 ELSE 0 END AS INTEGER)
    AS flag_saudavel
FROM qt JOIN dim_insurer d USING (registro_ans) WHERE registro_ans = '{FOCUS}'
ORDER BY ano, trimestre""", _QUARTER_TOTALS)

MARKET_KPIS_SQL = _q(f"""
SELECT CAST(t AS BIGINT) AS total_vidas, CAST(f AS BIGINT) AS vidas_destaque,
  {ratio_sql('f', 't')} AS share_destaque_pct, CAST(n AS BIGINT) AS operadoras_ativas
FROM (SELECT sum(qtd_beneficiarios) AS t,
        sum(CASE WHEN registro_ans = '{FOCUS}' THEN qtd_beneficiarios END) AS f,
        count(DISTINCT registro_ans) AS n FROM E)""")

FINANCIAL_KPIS_SQL = _q(f"""
SELECT escopo, CAST(receita AS {MONEY}) AS receita, CAST(despesa AS {MONEY}) AS despesa,
  {ratio_sql('despesa', 'receita')} AS sinistralidade_pct,
  CAST(CASE WHEN receita IS NULL AND despesa IS NULL THEN NULL
            ELSE coalesce(receita, 0) - coalesce(despesa, 0) END AS {MONEY}) AS resultado,
  CASE WHEN {ratio_sql('despesa', 'receita')} > 90 THEN 'CRÍTICO'
       WHEN {ratio_sql('despesa', 'receita')} > 75 THEN 'ATENÇÃO' ELSE 'OK' END AS status,
  CASE WHEN {ratio_sql('despesa', 'receita')} > 90 THEN '#E74C3C'
       WHEN {ratio_sql('despesa', 'receita')} > 75 THEN '#F39C12' ELSE '#27AE60' END AS cor,
  90 AS meta, 0 AS escala_min, 150 AS escala_max
FROM (SELECT 'Mercado' AS escopo, sum(receita) AS receita, sum(despesa) AS despesa FROM p
      UNION ALL
      SELECT 'Foco', sum(receita), sum(despesa) FROM p WHERE registro_ans = '{FOCUS}')""",
    f"p AS (SELECT registro_ans, {_sums(zero=False)} FROM F GROUP BY 1)")

LIVES_BREAKDOWN_SQL = _q("""
SELECT 'modalidade' AS dimensao, modalidade AS valor, CAST(sum(q) AS BIGINT) AS total_vidas
FROM j GROUP BY 2
UNION ALL SELECT 'uf_membro', uf, CAST(sum(q) AS BIGINT) FROM j GROUP BY 2
UNION ALL SELECT 'uf_operadora', uf_op, CAST(sum(q) AS BIGINT) FROM j GROUP BY 2""",
    "j AS (SELECT E.qtd_beneficiarios AS q, E.uf, d.modalidade, d.uf AS uf_op "
    "FROM E JOIN dim_insurer d USING (registro_ans))")

TOP_INSURERS_BY_LIVES_SQL = _q("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY tv DESC, nome_fantasia) AS INTEGER) AS posicao,
    nome_fantasia, CAST(tv AS BIGINT) AS total_vidas
  FROM (SELECT d.nome_fantasia, sum(E.qtd_beneficiarios) AS tv
        FROM E JOIN dim_insurer d USING (registro_ans)
        WHERE d.nome_fantasia IS NOT NULL GROUP BY 1))
WHERE posicao <= 10""")

PEER_COMPARISON_SQL = _q("""
SELECT registro_ans, d.nome_fantasia, CAST(sum(E.qtd_beneficiarios) AS BIGINT) AS total_vidas
FROM E JOIN dim_insurer d USING (registro_ans)
WHERE d.modalidade = 'Cooperativa Médica' GROUP BY 1, 2""")

MONTHLY_LIVES_SQL = _q("""
SELECT CAST(year(sk_data) AS INTEGER) AS ano, CAST(month(sk_data) AS INTEGER) AS mes,
  CAST(sum(qtd_beneficiarios) AS BIGINT) AS total_vidas FROM E GROUP BY 1, 2""")

LIVES_LOST_SQL = _q("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vd - va, registro_ans) AS INTEGER) AS posicao,
    registro_ans, d.nome_fantasia, CAST(va AS BIGINT) AS vidas_antes,
    CAST(vd AS BIGINT) AS vidas_depois, CAST(vd - va AS BIGINT) AS variacao
  FROM (SELECT registro_ans,
          sum(CASE WHEN sk_data = DATE '2025-11-01' THEN qtd_beneficiarios ELSE 0 END) AS va,
          sum(CASE WHEN sk_data = DATE '2025-12-01' THEN qtd_beneficiarios ELSE 0 END) AS vd
        FROM E WHERE sk_data IN (DATE '2025-11-01', DATE '2025-12-01') GROUP BY 1) p
  JOIN dim_insurer d USING (registro_ans) WHERE vd - va < 0)
WHERE posicao <= 10""")

_BOARD = f"""q AS (
  SELECT nome_fantasia, CAST(receita AS {MONEY}) AS receita, CAST(despesa AS {MONEY}) AS despesa,
    {ratio_sql('despesa', 'receita')} AS sinistralidade_pct,
    CAST(CASE WHEN receita IS NULL AND despesa IS NULL THEN NULL
              ELSE coalesce(receita, 0) - coalesce(despesa, 0) END AS {MONEY}) AS resultado
  FROM (SELECT d.nome_fantasia, sum(receita) AS receita, sum(despesa) AS despesa
        FROM (SELECT registro_ans, {_sums(zero=False)} FROM F GROUP BY 1) x
        JOIN dim_insurer d USING (registro_ans)
        WHERE d.nome_fantasia IS NOT NULL GROUP BY 1))"""


def _board(name: str, where: str, order: str) -> str:
    return (f"SELECT * FROM (SELECT '{name}' AS lista, CAST(row_number() OVER (ORDER BY {order}) "
            f"AS INTEGER) AS posicao, nome_fantasia, receita, despesa, sinistralidade_pct, "
            f"resultado FROM q WHERE {where}) WHERE posicao <= 10")


FINANCIAL_LEADERBOARDS_SQL = _q(
    " UNION ALL ".join([
        _board("receita", "receita IS NOT NULL", "receita DESC, nome_fantasia"),
        _board("lucro", "resultado IS NOT NULL", "resultado DESC, nome_fantasia"),
        _board("prejuizo", "resultado IS NOT NULL", "resultado ASC, nome_fantasia"),
    ]), _BOARD)

LIVES_BY_PLAN_ATTRIBUTES_SQL = _q("""
SELECT p.segmentacao, p.tipo_contratacao AS tipo_contratacao_plano, p.coparticipacao,
  CAST(sum(E.qtd_beneficiarios) AS BIGINT) AS total_vidas, CAST(count(*) AS BIGINT) AS linhas
FROM E LEFT JOIN dim_plan p
  ON E.registro_ans = p.registro_ans AND E.cd_produto = p.cd_produto
GROUP BY ALL""")

LIVES_BY_AGE_BAND_SEX_SQL = _q("""
SELECT CAST(year(sk_data) AS INTEGER) AS ano, CAST(month(sk_data) AS INTEGER) AS mes, uf,
  faixa_etaria, sexo, CAST(sum(qtd_beneficiarios) AS BIGINT) AS total_vidas
FROM E GROUP BY ALL""")

STATE_MARKET_LEADERS_SQL = _q(f"""
SELECT ano, mes, uf, registro_ans, nome_fantasia, total_vidas, total_vidas_mercado,
  market_share_pct
FROM (SELECT *, {pct_sql('total_vidas', 'total_vidas_mercado')} AS market_share_pct,
        row_number() OVER (PARTITION BY ano, mes, uf
                           ORDER BY total_vidas DESC, registro_ans) AS rn
      FROM ms WHERE uf IS NOT NULL)
WHERE rn = 1""", _MARKET_SHARE)

LOSS_RATIO_BY_TYPE_SQL = _q(f"""
SELECT modalidade, trimestre_ref, CAST(r AS {MONEY}) AS receita, CAST(x AS {MONEY}) AS despesa,
  {pct_sql('x', 'r')} AS sinistralidade_pct, CAST(n AS BIGINT) AS operadoras
FROM (SELECT d.modalidade, trimestre_ref, sum(receita) AS r, sum(despesa) AS x,
        count(DISTINCT registro_ans) AS n
      FROM qt JOIN dim_insurer d USING (registro_ans) GROUP BY ALL)""", _QUARTER_TOTALS)

LEDGER_GROUP_TOTALS_SQL = _q(f"""
SELECT trimestre_ref, grupo_conta, CAST(count(*) AS BIGINT) AS linhas,
  CAST(sum(vl_saldo_inicial) AS {MONEY}) AS saldo_inicial,
  CAST(sum(vl_saldo_final) AS {MONEY}) AS saldo_final,
  CAST(count(DISTINCT registro_ans) AS BIGINT) AS operadoras
FROM F GROUP BY 1, 2""")

FOCUS_SHARE_BY_MONTH_SQL = _q(f"""
SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, CAST(t AS BIGINT) AS total_vidas,
  CAST(f AS BIGINT) AS vidas_destaque, {pct_sql('f', 't')} AS share_pct
FROM (SELECT year(sk_data) AS ano, month(sk_data) AS mes, sum(qtd_beneficiarios) AS t,
        sum(CASE WHEN registro_ans = '{FOCUS}' THEN qtd_beneficiarios ELSE 0 END) AS f
      FROM E GROUP BY 1, 2)""")

INSURER_SCORECARD_SQL = _q(f"""
SELECT d.registro_ans, d.nome_fantasia, d.modalidade, d.uf AS uf_operadora,
  CAST(v.vidas AS BIGINT) AS vidas, CAST(t.receita AS {MONEY}) AS receita,
  CAST(t.despesa AS {MONEY}) AS despesa, {pct_sql('t.despesa', 't.receita')} AS sinistralidade_pct
FROM dim_insurer d
LEFT JOIN (SELECT registro_ans, sum(qtd_beneficiarios) AS vidas FROM E
           WHERE sk_data = DATE '2025-12-01' GROUP BY 1) v USING (registro_ans)
LEFT JOIN (SELECT registro_ans, {_sums()} FROM F WHERE trimestre_ref = '4T2025'
           GROUP BY 1) t USING (registro_ans)""")

UNMATCHED_INSURER_CODES_SQL = _q("""
SELECT fonte, registro_ans, CAST(linhas AS BIGINT) AS linhas, CAST(vidas AS BIGINT) AS vidas,
  CAST(linhas AS DOUBLE) / total AS taxa
FROM (SELECT 'enrollment_counts' AS fonte, registro_ans, count(*) AS linhas,
        sum(qtd_beneficiarios) AS vidas, (SELECT count(*) FROM enr_rows) AS total
      FROM enr_rows GROUP BY 2
      UNION ALL
      SELECT 'ledger_lines', registro_ans, count(*), NULL, (SELECT count(*) FROM led_rows)
      FROM led_rows GROUP BY 2)
WHERE registro_ans IS NULL OR registro_ans NOT IN (SELECT registro_ans FROM dim_insurer)""")

UNMATCHED_PLAN_CODES_SQL = _q("""
SELECT registro_ans, CAST(linhas AS BIGINT) AS linhas, CAST(sem AS BIGINT) AS sem_plano,
  CAST(vs AS BIGINT) AS vidas_sem_plano, CAST(sem AS DOUBLE) / linhas AS taxa
FROM (SELECT E.registro_ans, count(*) AS linhas,
        count(*) FILTER (WHERE p.cd_produto IS NULL) AS sem,
        coalesce(sum(E.qtd_beneficiarios) FILTER (WHERE p.cd_produto IS NULL), 0) AS vs
      FROM E LEFT JOIN dim_plan p
        ON E.registro_ans = p.registro_ans AND E.cd_produto = p.cd_produto
      GROUP BY 1)""")

FACT_REJECT_REPORT_SQL = _q("""
SELECT fato, src_file, motivo, CAST(count(*) AS BIGINT) AS linhas FROM (
  SELECT 'fact_beneficiarios' AS fato, src_file,
    CASE WHEN sk_data IS NULL THEN 'mes_invalido'
         WHEN registro_ans IS NULL OR registro_ans NOT IN (SELECT registro_ans FROM dim_insurer)
         THEN 'operadora_desconhecida' END AS motivo
  FROM enr_rows
  UNION ALL
  SELECT 'fact_financeiro', src_file,
    CASE WHEN sk_data IS NULL THEN 'data_invalida'
         WHEN registro_ans IS NULL OR registro_ans NOT IN (SELECT registro_ans FROM dim_insurer)
         THEN 'operadora_desconhecida' END
  FROM led_rows)
WHERE motivo IS NOT NULL GROUP BY ALL""")

REPEATED_SOURCE_ROWS_SQL = """
SELECT tabela, CAST(linhas AS BIGINT) AS linhas, CAST(d AS BIGINT) AS linhas_distintas,
  CAST(linhas - d AS BIGINT) AS excedentes
FROM (SELECT 'enrollment_counts' AS tabela, (SELECT count(*) FROM enrollment_counts) AS linhas,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment_counts)) AS d
      UNION ALL
      SELECT 'ledger_lines', (SELECT count(*) FROM ledger_lines),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_lines)))"""

LEDGER_SUBTOTAL_OVERLAP_SQL = _q(f"""
SELECT a.registro_ans, a.trimestre_ref, a.cd_conta_contabil,
  CAST(count(*) AS BIGINT) AS contas_filhas,
  CASE WHEN a.gmin = a.gmax THEN a.gmin END AS grupo_conta,
  CAST(a.sf AS {MONEY}) AS saldo_final
FROM c a JOIN c b
  ON a.registro_ans = b.registro_ans AND a.trimestre_ref = b.trimestre_ref
 AND starts_with(b.cd_conta_contabil, a.cd_conta_contabil)
 AND length(b.cd_conta_contabil) > length(a.cd_conta_contabil)
GROUP BY a.registro_ans, a.trimestre_ref, a.cd_conta_contabil, a.gmin, a.gmax, a.sf""",
    "c AS (SELECT registro_ans, trimestre_ref, cd_conta_contabil, sum(vl_saldo_final) AS sf, "
    "min(grupo_conta) AS gmin, max(grupo_conta) AS gmax FROM F "
    "WHERE cd_conta_contabil IS NOT NULL GROUP BY 1, 2, 3)")

LOSS_RATIO_TREND_SQL = _q(f"""
SELECT c.registro_ans, d.nome_fantasia, c.trimestre_ref, CAST(c.ano AS INTEGER) AS ano,
  CAST(c.trimestre AS INTEGER) AS trimestre, c.r AS sinistralidade_pct,
  p.r AS sinistralidade_anterior_pct, CAST(c.r - p.r AS {MONEY}) AS variacao_pp
FROM (SELECT *, {pct_sql('despesa', 'receita')} AS r, ano * 4 + trimestre AS q FROM qt) c
LEFT JOIN (SELECT registro_ans, {pct_sql('despesa', 'receita')} AS r, ano * 4 + trimestre AS q
           FROM qt) p ON p.registro_ans = c.registro_ans AND p.q = c.q - 1
JOIN dim_insurer d ON d.registro_ans = c.registro_ans""", _QUARTER_TOTALS)

LIVES_BY_CONTRACT_TYPE_SQL = _q("""
SELECT CAST(year(sk_data) AS INTEGER) AS ano, CAST(month(sk_data) AS INTEGER) AS mes,
  tipo_contratacao, CAST(sum(qtd_beneficiarios) AS BIGINT) AS total_vidas
FROM E GROUP BY ALL""")
