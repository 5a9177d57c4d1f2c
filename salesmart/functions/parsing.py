"""Parsing of raw feed text into typed values.

All conversions use ``try_`` casts: bad text becomes NULL instead of failing
the job, which keeps ANSI mode on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a zero-padded month-day-year date such as 04-30-22.
PADDED_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
# Shape of a month-day-year date whose month and day may lack the zero.
LOOSE_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"
# A whole number made of digits only: no sign, fraction or space.
DIGITS_PATTERN = r"^[0-9]+$"

# Number text with a type suffix (2d, 1.5f) or in base 16: the cast accepts it, a feed does not mean it.
CODE_NUMBER_PATTERN = r"(?i)[0-9.][df]\s*\z|0x"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_blank(c: Column | str, label: str = "Unknown") -> Column:
    """NULL or empty text becomes ``label``; whitespace-only text is kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(label))


def strip_thousands(c: Column | str) -> Column:
    """Remove every comma (thousands separators) from the text."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """Parse zero-padded ``MM-dd-yy`` text to a date in 2000-2099.

    Unpadded, ISO or impossible dates (``02-30-22``) give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PADDED_DATE_PATTERN), F.try_to_date(c, "MM-dd-yy"))


def parse_date_lenient(c: Column | str) -> Column:
    """Parse ``M-d-yy`` text with optional zero padding to a midnight timestamp.

    Two-digit years 69-99 fall in the 1900s and 00-68 in the 2000s, the
    common pivot of C-library date parsers.  Anything else gives NULL.
    """
    c = _col(c)
    d = F.when(c.rlike(LOOSE_DATE_PATTERN), F.try_to_date(c, "M-d-yy"))
    d = F.when(F.year(d) > 2068, F.add_months(d, -1200)).otherwise(d)
    return d.cast("timestamp_ntz")


def month_key(d: Column | str) -> Column:
    """A date as ``yyyy-MM`` text (NULL stays NULL)."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(key: Column | str) -> Column:
    """``yyyy-MM`` text to the first day of that month."""
    return F.to_date(_col(key), "yyyy-MM")


def _to_double(c: Column | str) -> Column:
    # Spoiling such text, rather than testing for it, lets Spark see that only NULL or bad text gives NULL.
    return F.regexp_replace(_col(c), CODE_NUMBER_PATTERN, "?").try_cast("double")


def truncate_to_int(c: Column | str) -> Column:
    """Numeric text to int, truncating toward zero (``2.9`` gives 2).

    Surrounding spaces are ignored; junk, NaN and out-of-range values give
    NULL.  The value passes through double, so integers above 2^24 stay exact.
    """
    return _to_double(c).try_cast("int")


def parse_money(c: Column | str) -> Column:
    """Numeric text to ``decimal(18,2)``, rounded half up to cents.

    Text with a comma, ``n/a``, ``NaN``, ``inf`` or NULL gives NULL.
    """
    return _col(c).try_cast(MONEY_TYPE)


def number_or_zero(c: Column | str, type_name: str = "double") -> Column:
    """Numeric text to ``type_name``; NULL, junk or NaN text gives 0.

    Integer targets truncate toward zero.
    """
    as_double = F.nanvl(_to_double(c), F.lit(None).cast("double"))
    return F.coalesce(as_double.try_cast(type_name), F.lit(0).cast(type_name))


def digits_to_int(c: Column | str) -> Column:
    """After removing commas, cast only digit-only text to int; else NULL.

    A sign, fraction, space, placeholder such as ``Nill`` or a value beyond
    the int range gives NULL.
    """
    s = strip_thousands(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("int"))


def parse_bool(c: Column | str) -> Column:
    """true/false, t/f, yes/no, y/n and 1/0 in any case (spaces trimmed)."""
    return _col(c).try_cast("boolean")


def parse_bool_exact(c: Column | str) -> Column:
    """Exactly ``True`` gives true and exactly ``False`` false; else NULL."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
