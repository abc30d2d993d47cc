"""Repair of JSON payloads that are wrong in form but clear in meaning."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers need not have this package installed: ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED = re.compile(r"""("(?:[^"\\]|\\.)*+")|'((?:[^'\\]|\\.)*+)'""", re.S)
ESCAPE = re.compile(r"""\\(.)|(")""", re.S)


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def _standard_quotes(text: str) -> str:
    """``text`` with all strings in double quotes and no escaped single quotes."""
    def escape(m: re.Match) -> str:
        return "'" if m[1] == "'" else '\\"' if m[2] else m[0]
    return QUOTED.sub(lambda m: f'"{ESCAPE.sub(escape, m[1][1:-1] if m[1] else m[2])}"', text)


def _single(value):
    """What is left when arrays of one element are read as that element."""
    while isinstance(value, list) and len(value) == 1 and not isinstance(value, Members):
        value = value[0]
    return value


class Members(list):
    """An object as its (name, value) pairs in order, repeats included."""


def repaired_payload(text: str, fields: tuple[str, ...]) -> str | None:
    """The payload as compact JSON of its ``fields``, or None if its meaning is not clear.

    Allowed are single quotes around names and strings, names in any letter case, other fields, and arrays of
    one element in place of that element.  Of a repeated field the last value counts.
    """
    reader = json.JSONDecoder(object_pairs_hook=Members, parse_int=str, parse_float=str, parse_constant=_no_constant)
    try:
        found = _single(reader.raw_decode(_standard_quotes(text).lstrip(" \t\r\n"))[0])
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, Members):
        return None
    names = {f.lower(): f for f in fields}
    values = dict.fromkeys(fields)
    for name, value in found:
        field = names.get(name.lower()) if name.isascii() else None
        if field:
            values[field] = _single(value)
    if any(isinstance(v, list) for v in values.values()):
        return None
    texts = {f: str(v).lower() if isinstance(v, bool) else v for f, v in values.items()}
    return json.dumps(texts, ensure_ascii=False, separators=(",", ":"))


def repaired(text: Column, fields) -> Column:
    """Column form of ``repaired_payload``; meant for quarantined records only, which are few."""
    fields = tuple(fields)

    @F.pandas_udf("string")
    def repair(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: repaired_payload(t, fields), na_action="ignore")
    return repair(text)
