"""Parsing of the feed's comma-grouped platform counters.

The rule: NULL, empty or whitespace-only means 0; otherwise every comma is
deleted, surrounding whitespace is ignored, and what is left must be an
optional sign followed by decimal digits that fit in 64 bits.  Anything else
is an error that fails the job, or NULL when ``on_error="null"``.

Blankness is tested before commas are removed, so a lone comma is an error
rather than 0.

The rule is evaluated with one anchored regular expression on the original
text (whitespace and commas at the edges, an optional sign, digits mixed
with commas) and a character deletion (``translate``) for the value, which
keeps it cheap inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as whitespace around a value: space, tab, CR, LF.
WHITESPACE = " \t\r\n"
# Original text whose comma-free form is: edge whitespace, optional sign, digits.
_SHAPE = "^[ \\t\\r\\n,]*[+-]?[0-9,]*[0-9][0-9,]*[ \\t\\r\\n,]*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, the empty string or whitespace only."""
    c = _col(c)
    return c.isNull() | (F.translate(c, WHITESPACE, "") == F.lit(""))


def _digits(c: Column) -> Column:
    """The value with commas and whitespace deleted (whitespace can only be at the edges)."""
    return F.translate(c, "," + WHITESPACE, "")


def _parsed(c: Column) -> Column:
    """The 64-bit value of a well-shaped text, NULL when it is not a valid integer."""
    return F.when(c.rlike(_SHAPE), _digits(c).try_cast("bigint"))


def is_counter_like(c: Column | str) -> Column:
    """True for a non-blank value the counter rule accepts (sign, digits, 64 bits)."""
    c = _col(c)
    return (~is_blank(c)) & _parsed(c).isNotNull()


def counter_parses(c: Column | str) -> Column:
    """True when the counter rule accepts the value, blanks included."""
    c = _col(c)
    return is_blank(c) | is_counter_like(c)


def parse_grouped_int(c: Column | str, on_error: str = "raise", label: str | None = None) -> Column:
    """Parse a comma-grouped counter to a 64-bit integer (blank gives 0).

    ``on_error="raise"`` fails the query with the offending value;
    ``on_error="null"`` returns NULL for it instead.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    c = _col(c)
    value = F.when(is_blank(c), F.lit(0).cast("bigint")).otherwise(_parsed(c))
    if on_error == "null":
        return value
    prefix = f"unparseable counter in {label}: " if label else "unparseable counter: "
    return F.coalesce(value, F.raise_error(F.concat(F.lit(prefix), F.lit("'"), c, F.lit("'"))).cast("bigint"))


def row_total(*cols: Column | str) -> Column:
    """Sum of already parsed counters within one row."""
    cols = [_col(c) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total
