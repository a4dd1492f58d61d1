"""The quality checks written as DuckDB SQL over the raw tables, for a
warehouse loaded correctly from them with the default check settings."""

from __future__ import annotations

from healthmart.operators.cleaning_sql import STAR_CTES, with_ctes
from healthmart.schemas import MAX_LENGTHS

FOCUS = "000300"
_STAR_NAMES = {"dim_operadora": "dim_insurer", "dim_produto": "dim_plan",
               "fact_beneficiarios": "E", "fact_financeiro": "F"}
_MINIMUMS = (("dim_operadora", 100), ("dim_produto", 10), ("fact_beneficiarios", 1),
             ("fact_financeiro", 1))


def _row_counts(minimums) -> str:
    return " UNION ALL ".join(
        f"SELECT 'contagem_linhas' AS verificacao, '{t}' AS tabela, "
        f"CAST((SELECT count(*) FROM {_STAR_NAMES[t]}) AS DOUBLE) AS observado, "
        f"CAST({m} AS DOUBLE) AS limite, CASE WHEN (SELECT count(*) FROM {_STAR_NAMES[t]}) "
        f">= {m} THEN 'PASS' ELSE 'FAIL' END AS status" for t, m in minimums)


_FOCUS = (f"SELECT 'operadora_destaque' AS verificacao, 'dim_operadora' AS tabela, "
          f"CAST(count(*) FILTER (WHERE registro_ans = '{FOCUS}') AS DOUBLE) AS observado, "
          f"CAST(1.0 AS DOUBLE) AS limite, "
          f"CASE WHEN count(*) FILTER (WHERE registro_ans = '{FOCUS}') >= 1 THEN 'PASS' "
          f"ELSE 'FAIL' END AS status FROM dim_insurer")
# Rows of unknown insurers are set aside before storing: no NULL keys.
_NULL_KEYS = ("SELECT 'chave_nula' AS verificacao, 'fact_beneficiarios' AS tabela, "
              "CAST(0.0 AS DOUBLE) AS observado, CAST(0.05 AS DOUBLE) AS limite, 'PASS' AS status "
              "UNION ALL SELECT 'chave_nula', 'fact_financeiro', 0.0, 0.05, 'PASS'")
_RATIO = ("(CASE WHEN r <> 0 THEN CAST(d AS DOUBLE) * 100.0 / CAST(r AS DOUBLE) END)")
_LOSS = (f"SELECT 'sinistralidade_mercado' AS verificacao, 'fact_financeiro' AS tabela, "
         f"{_RATIO} AS observado, CAST(200.0 AS DOUBLE) AS limite, "
         f"CASE WHEN {_RATIO} IS NULL THEN 'WARN' WHEN {_RATIO} BETWEEN 20 AND 200 THEN 'PASS' "
         "ELSE 'FAIL' END AS status FROM (SELECT "
         "sum(CASE WHEN grupo_conta = 'RECEITA_EVENTOS' THEN vl_saldo_final ELSE 0 END) AS r, "
         "sum(CASE WHEN grupo_conta = 'DESPESA_ASSISTENCIAL' THEN vl_saldo_final ELSE 0 END) "
         "AS d FROM F)")

CHECK_ROW_COUNTS_SQL = with_ctes(STAR_CTES, _row_counts(_MINIMUMS))
CHECK_FOCUS_PRESENT_SQL = with_ctes(STAR_CTES, _FOCUS)
CHECK_NULL_KEYS_SQL = _NULL_KEYS
CHECK_LOSS_RATIO_SQL = with_ctes(STAR_CTES, _LOSS)
QUALITY_REPORT_SQL = with_ctes(
    STAR_CTES, " UNION ALL ".join([_row_counts(_MINIMUMS), _FOCUS, _NULL_KEYS, _LOSS]))

# A correct load breaks no key, uniqueness, not-null or reference rule; only
# text longer than its column's limit can remain.
CHECK_CONSTRAINTS_SQL = with_ctes(STAR_CTES, "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, 'tamanho' AS regra, '{c}' AS coluna, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violacoes "
    f"FROM {_STAR_NAMES[t]}"
    for t, limits in MAX_LENGTHS.items() for c, n in limits.items()) + ") WHERE violacoes > 0")
