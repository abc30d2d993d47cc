"""Text helpers built from Spark's own column functions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def epoch_ms(col: Column | str) -> Column:
    """Timestamp as whole epoch milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def ends_in_five_or_zero(text: Column) -> Column:
    """True when the last character is the ASCII digit 5 or 0 (a text test)."""
    return text.endswith("5") | text.endswith("0")


def place_key(country: Column, city: Column) -> Column:
    """country;city with no escaping; a null part is written as null."""
    return F.concat(F.coalesce(country, F.lit("null")), F.lit(";"), F.coalesce(city, F.lit("null")))


# Python workers need not have this package installed: ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).lower().strip()


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NFKC, full Unicode lower-casing, and outer Unicode white space removed.

    Spark has no Unicode normalisation function, so this runs as an Arrow
    batch UDF; callers apply it to distinct values after aggregation.
    """
    return s.map(_fold, na_action="ignore")
