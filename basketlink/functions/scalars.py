"""Column expressions shared by the order and receipt preparation and the scoring.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a delivery date at the start of an export field: ISO dashes or
# slashes, optionally followed by a time or other trailing text.
EXPORT_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})"

# Exported product codes longer than this carry a trailing check digit that the
# register form omits.
MAX_SHORT_UPC_LENGTH = 8


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_date(c: str | Column) -> Column:
    """Date from the leading ``YYYY-MM-DD`` or ``YYYY/MM/DD`` of an export text.

    ``NA``, impossible calendar dates and null all give null; trailing text such
    as a time of day is ignored. The pattern already fixes the text to
    ``YYYY-MM-DD``, so a plain (try) cast parses it, which is cheaper per row
    than a formatter-based ``to_date``.
    """
    lead = F.regexp_extract(col_of(c), EXPORT_DATE_PATTERN, 1)
    iso = F.regexp_replace(lead, "/", "-")
    return F.when(lead != "", iso.try_cast("date"))


def shorten_upc(c: str | Column, max_len: int = MAX_SHORT_UPC_LENGTH) -> Column:
    """Register form of an exported code: drop the last character of long codes.

    Spaces count as characters and are kept; null stays null.
    """
    code = col_of(c)
    return F.when(F.length(code) > max_len, code.substr(F.lit(1), F.length(code) - 1)).otherwise(code)


def exact_round(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half to even at ``places`` decimals, exactly.

    ``num`` and ``den`` are exact numbers (integers or decimals of scale at
    most 2). Their quotient is carried as a decimal with 18 fractional digits
    and then rounded half to even. That is exact: a quotient ``a/b`` that is
    not itself half-way lies at least ``1/(200*b)`` (in cents) from the nearest
    half-way point, far more than the 1e-18 the division can move it, so
    only true ties are rounded to even. Floating division or ``round``'s half-up
    rule would both decide some ties wrongly. Returns ``decimal(38, places)``,
    or null when ``den`` is zero or an operand is null.
    """
    quotient = F.try_divide(col_of(num).cast("decimal(20,2)"), col_of(den).cast("decimal(20,2)"))
    return F.bround(quotient, places).cast(f"decimal(38,{places})")


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """Exact half-even rounded ratio as a double, the form the match output uses."""
    return exact_round(num, den, places).cast("double")


def platform_tender(
    account: str | Column,
    codes: tuple[str, ...] = ("5391", "5553"),
    account_match: str = "prefix",
) -> Column:
    """1 when the account's first (or last) four characters name a platform card, else 0.

    A null account is not tender.
    """
    acc = col_of(account)
    part = F.substring(acc, 1, 4) if account_match == "prefix" else F.right(acc, F.lit(4))
    return F.when(part.isin(*codes), F.lit(1)).otherwise(F.lit(0)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    day = col_of(d)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
