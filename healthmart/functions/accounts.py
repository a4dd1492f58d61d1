"""Ledger account classification by ordered keyword rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthmart.functions.text import col_of

OTHER_GROUP = "OUTROS"

# Account groups and their keywords, in rule order: the first group with a
# keyword contained in the upper-cased description wins; anything else,
# NULL included, is OUTROS.  Accents are part of the keywords.
ACCOUNT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("RECEITA_EVENTOS", (
        "CONTRAPRESTACAO", "CONTRAPRESTAÇÃO", "MENSALIDADE", "RECEITA DE PLANO",
        "RECEITAS DE PLANO", "RECEITAS ASSISTENCIAIS", "PREMIO", "PRÊMIO",
    )),
    ("DESPESA_ASSISTENCIAL", (
        "EVENTOS INDENIZADOS", "SINISTROS", "ASSISTENCIA A SAUDE", "ASSISTÊNCIA À SAÚDE",
        "DESPESAS ASSISTENCIAIS", "INTERNACAO", "INTERNAÇÃO", "CONSULTA", "EXAME",
        "PROCEDIMENTO",
    )),
    ("RECEITA_FINANCEIRA", ("RECEITAS FINANCEIRAS", "APLICACOES FINANCEIRAS", "RENDA FIXA")),
    ("DESPESA_ADM", ("DESPESAS ADMINISTRATIVAS", "ADMINISTRATIVAS", "PESSOAL")),
)

REVENUE_GROUP = "RECEITA_EVENTOS"
EXPENSE_GROUP = "DESPESA_ASSISTENCIAL"


def classify_account(
    description: str | Column,
    rules: Sequence[tuple[str, Sequence[str]]] = ACCOUNT_RULES,
    default: str = OTHER_GROUP,
) -> Column:
    """Account group of a description under ordered keyword rules."""
    upper = F.upper(col_of(description))
    out = None
    for group, keywords in rules:
        cond = None
        for k in keywords:
            hit = upper.contains(k)
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    if out is None:
        return F.lit(default)
    return F.coalesce(out.otherwise(F.lit(default)), F.lit(default))
