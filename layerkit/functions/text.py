"""Text helpers.

Spark has no Unicode normalisation function, so NFC folding is a vectorised
pandas UDF.  Callers apply it to distinct values only (after an aggregate),
never to every line.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def empty_to_null(c: Column | str) -> Column:
    """The empty string (an empty file field) becomes NULL; all else is kept as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def upper_trim(c: Column | str) -> Column:
    """Surrounding whitespace removed, letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def nfc_lower_trim(c: Column | str) -> Column:
    """NFC form, surrounding whitespace removed, lower-cased by Unicode rules.

    The folding function is built here so it travels with the query by value
    and workers need nothing but the standard library.
    """

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        out = [None if v is None else unicodedata.normalize("NFC", v).strip().lower() for v in values]
        return pd.Series(out, index=values.index, dtype=object)

    return pandas_udf(fold, "string")(F.col(c) if isinstance(c, str) else c)
