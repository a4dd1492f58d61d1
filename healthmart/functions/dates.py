"""Dates, reporting months and quarter labels written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthmart.functions.text import col_of, strip_text

# Accepted date forms: ISO 'yyyy-MM-dd', optionally followed by 'T' and a time
# of day with optional fractional seconds, and Brazilian 'dd/MM/yyyy'.
# There is no year 0.
_TIME = r"T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?"
_ISO_DATE = rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({_TIME})?$"
_BR_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}$"
_MONTH_KEY = r"^(?!0000)[0-9]{4}-[0-9]{1,2}$"


def parse_date(c: str | Column) -> Column:
    """Calendar date from the accepted forms; NULL for anything else,
    impossible dates included ('2025-02-30', '0000-00-00')."""
    t = strip_text(c)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(_BR_DATE), F.try_to_date(t, "dd/MM/yyyy"))
    )


def parse_month_key(c: str | Column) -> Column:
    """First day of a 'yyyy-M' or 'yyyy-MM' reporting month; NULL otherwise.

    Four digits, '-', then one or two digits of 1 to 12.
    """
    t = strip_text(c)
    month_no = F.substring(t, 6, 2).try_cast("int")
    valid = t.rlike(_MONTH_KEY) & month_no.between(1, 12)
    return F.when(valid, F.make_date(F.substring(t, 1, 4).try_cast("int"), month_no, F.lit(1)))


def quarter_label(d: str | Column) -> Column:
    """Quarter label such as '3T2025' for a date in the third quarter of 2025."""
    d = col_of(d)
    return F.concat(
        F.quarter(d).cast("string"), F.lit("T"), F.lpad(F.year(d).cast("string"), 4, "0")
    )


def period_label(d: str | Column) -> Column:
    """'yyyy-MM' label of a month's first day."""
    return F.date_format(col_of(d), "yyyy-MM")
