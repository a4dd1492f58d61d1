"""Text normalisation for registry codes, names and states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII controls \t \n \v \f \r
# and space, NEL, no-break space, Ogham space, the U+2000 block of spaces, line
# and paragraph separators, narrow no-break space, math space and ideographic
# space.  Written out so that every engine reading this pattern agrees.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same white-space characters as one string, for character-wise trimming
# and deletion without regular expressions.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; keep inner text.

    Character-set trimming (``btrim``), which costs far less per row than a
    regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(col_of(c), F.lit(""))


def clean_text(c: str | Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    return blank_to_null(strip_text(c))


def pad_registry_code(c: str | Column) -> Column:
    """Stripped insurer code left-padded with zeros to six characters.

    Longer codes are kept whole; an empty code is NULL.
    """
    t = clean_text(c)
    return F.lpad(t, F.greatest(F.length(t), F.lit(6)), F.lit("0"))


def normalize_state(c: str | Column) -> Column:
    """Two-letter upper-case state from free text ('Bahia' gives 'BA').

    Values already in that form skip the (costly) Unicode upper-casing.
    """
    c = col_of(c)
    return F.when(c.rlike(r"^[A-Z]{2}\z"), c).otherwise(
        F.substring(F.upper(clean_text(c)), 1, 2))


def nullify_sentinel(c: str | Column, sentinel: str = "nan") -> Column:
    """NULL when the value equals the sentinel ignoring case."""
    c = col_of(c)
    return F.when(F.lower(c) != sentinel.lower(), c)


def copay_flag(c: str | Column) -> Column:
    """'S' when the moderating-factor text mentions co-payment, else 'N'."""
    return F.when(F.lower(col_of(c)).contains("copart"), "S").otherwise("N")


# Contract-type codes of the plan catalogue and the names they stand for.
CONTRACT_TYPE_CODES = {
    "IND": "Individual",
    "COL_EMP": "Coletivo Empresarial",
}


def expand_contract_type(c: str | Column, codes: dict[str, str] | None = None) -> Column:
    """Replace exact contract-type codes with their names; other text passes."""
    codes = CONTRACT_TYPE_CODES if codes is None else codes
    c = col_of(c)
    out = c
    for code, name in codes.items():
        out = F.when(c == code, F.lit(name)).otherwise(out)
    return out
