"""Numbers written as text, and exactly rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthmart.functions.text import WHITESPACE_CHARS, col_of, strip_text

MONEY_TYPE = "decimal(18,2)"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def money_text(c: str | Column) -> Column:
    """Brazilian amount text reduced to a plain decimal literal.

    Removes every 'R$' and every white-space character, then the thousands
    dots, then turns the decimal comma into a point.
    """
    without_currency = F.replace(col_of(c), F.lit("R$"), F.lit(""))
    return F.translate(F.translate(without_currency, WHITESPACE_CHARS + ".", ""), ",", ".")


def parse_money(c: str | Column) -> Column:
    """Exact two-place amount, rounded half away from zero; 0 when unreadable.

    Values too large for decimal(18,2) also give 0.
    """
    t = money_text(c)
    value = F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast(MONEY_TYPE))
    return F.coalesce(value, F.lit(0).cast(MONEY_TYPE))


def parse_count(c: str | Column) -> Column:
    """Integer count truncated toward zero; 0 when unreadable or out of range."""
    t = strip_text(c)
    whole = F.substring_index(t, ".", 1)
    value = F.when(t.rlike(_DECIMAL_NUMBER), whole.try_cast("int"))
    return F.coalesce(value, F.lit(0))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def percent_rounded(numerator: str, denominator: str) -> Column:
    """100 * numerator / denominator, exact, rounded once to two places.

    Halves round away from zero.  NULL when the denominator is 0 or NULL.
    Both arguments are column names of integer or decimal type with the same
    scale.  Dividing a multiple of the divisor is exact, so no intermediate
    rounding happens, unlike ``round(n * 100 / d, 2)`` which rounds twice, and
    decimals hold ratios that a long integer can't.
    """
    n, d = _q(numerator), _q(denominator)
    an = f"abs(cast({n} as decimal(38,2)))"
    ad = f"abs(cast({d} as decimal(38,2)))"
    sign = f"(case when ({n} < 0) <> ({d} < 0) and {n} <> 0 then -1 else 1 end)"
    whole, parts = f"({an} * 20000 + {ad})", f"({ad} * 2)"
    hundredths = f"(({whole} - {whole} % {parts}) / {parts})"
    return F.expr(
        f"case when {d} <> 0 then "
        f"cast(cast({sign} * {hundredths} as decimal(38,0)) * 0.01 as decimal(38,2)) end"
    )


def percent_unrounded(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as a double; NULL when either side is
    NULL or the denominator is 0."""
    n, d = col_of(numerator), col_of(denominator)
    return F.when(d != 0, n.cast("double") * 100.0 / d.cast("double"))
