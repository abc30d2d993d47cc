"""Strict decoding and compact rendering of JSON payloads.

A payload is valid when it is non-null UTF-8 and, after leading white space,
begins with one complete JSON object whose field names all belong to the
topic's schema (exact case) and whose fields hold scalars or null.  Text after
the object is ignored, a repeated field keeps its last value and a missing
field is null.  Numbers and booleans keep their literal text (``1.50``, ``1e3``).

Everything is expressed with Spark's JSON and VARIANT functions, so decoding
stays in the JVM with no Python in the data path:

* ``from_json`` into ``map<string, variant>`` is null unless the text begins
  with a complete object; it lists every member in order, repeats included,
  and keeps each value's JSON type, which tells scalars from objects and arrays;
* a VARIANT holds a number's value, not its spelling, so a numeric field is read
  from the text itself: in a flat object the scalars alternate between names and values;
* VARIANT refuses objects that repeat a name; where one is nested, reading into
  text values tells a nested field or an array from broken text;
* ``try_parse_json`` tells a complete non-object value from broken text.

Most payloads are plain objects: each field once, in the schema's order, as a string
without escapes.  One regular expression tells and reads these; only the others are parsed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parser options: no single quotes, no NaN/Infinity; everything else strict by default.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reject reasons, in the order they are tested.
REASONS = ("null_payload", "bad_utf8", "empty", "not_json", "not_object",
           "nested_field", "unknown_field")


def _reason(value: Column, text: Column, members: Column, fields) -> Column:
    names = F.array(*[F.lit(f) for f in fields])
    nested = F.exists(F.map_values(members), lambda v: F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"))
    unknown = F.exists(F.map_keys(members), lambda k: ~F.array_contains(names, k))
    loose = F.try_parse_json(text)
    not_object = ((loose.isNotNull() & ~F.schema_of_variant(loose).startswith("OBJECT"))
                  | F.from_json(text, "array<string>", STRICT_OPTIONS).isNotNull())
    repeats_inside = F.from_json(text, "map<string, string>", STRICT_OPTIONS).isNotNull()
    return (F.when(value.isNull(), "null_payload")
            .when(~F.is_valid_utf8(text), "bad_utf8")
            .when(text.rlike(r"^\s*$"), "empty")
            .when(members.isNull(), F.when(repeats_inside, "nested_field").when(not_object, "not_object")
                  .otherwise("not_json"))
            .when(nested, "nested_field")
            .when(unknown, "unknown_field"))


# A string, or a bare literal: number, true, false, null.  Possessive, so long strings need no stack.
SCALAR = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s"{}:,]++'


def _field(text: Column, members: Column, name: str) -> Column:
    """A member's value as text; of repeated members the last one wins."""
    names = F.reverse(F.map_keys(members))
    at = F.size(names) - F.array_position(names, F.lit(name)).cast("int") + 1  # the last one, counted from 1
    value = F.try_element_at(F.map_values(members), at)
    literal = F.try_element_at(F.regexp_extract_all(text, F.lit(SCALAR), F.lit(0)), 2 * at)
    return (F.when(~F.array_contains(names, F.lit(name)), None)
            .when(F.schema_of_variant(value).rlike("^(STRING|BOOLEAN|VOID)"), F.variant_get(value, "$", "string"))
            .otherwise(literal))


def _plain(fields) -> str:
    """Pattern of a plain object with ``fields``.

    All quantifiers are possessive, so that a long text is read once.
    """
    white = r"[ \t\r\n]*+"
    members = [rf'{white}"{re.escape(f)}"{white}:{white}"[^"\\\x00-\x1F]*+"{white}' for f in fields]
    return rf"\A{white}\{{{','.join(members)}\}}"


def decode(df: DataFrame, fields, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add the decoded fields, ``valid`` and ``reason`` to ``df``.

    A payload that is not a plain object is parsed once, into ``map<string, variant>``
    (members in order, repeats kept); the reason and the fields are read off that column
    in the next projection.  ``reason`` is null for valid payloads and names
    the first failed test otherwise; invalid payloads give null fields.
    """
    keep = keep if keep is not None else [c for c in df.columns]
    text = F.col(value).cast("string")
    plain = F.coalesce(F.is_valid_utf8(text) & text.rlike(_plain(fields)), F.lit(False))
    told = df.select(*keep, F.col(value).alias("__v"), text.alias("__t"), plain.alias("__p"))
    # Each member of a plain object holds four quotes: those around its name and its value.
    parsed = told.select(*keep, "__v", "__t", "__p",
                         F.when(F.col("__p"), F.split("__t", '"', 4 * len(fields) + 1)).alias("__s"),
                         F.when(~F.col("__p"), F.from_json("__t", "map<string, variant>", STRICT_OPTIONS)).alias("__m"))
    reason = F.when(~F.col("__p"), _reason(F.col("__v"), F.col("__t"), F.col("__m"), fields))
    with_reason = parsed.select(*keep, "__t", "__p", "__s", "__m", reason.alias("reason"))
    out = [*[F.col(c) for c in keep],
           *[F.when(F.col("__p"), F.get("__s", F.lit(4 * n + 3)))
             .when(F.col("reason").isNull(), _field(F.col("__t"), F.col("__m"), f)).alias(f) for n, f in enumerate(fields)],
           F.col("reason").isNull().alias("valid"), F.col("reason")]
    # The rows leave through a generator: later filters on decoded columns
    # cannot be pushed beneath it, so the parse is never copied into them.
    return with_reason.select(F.inline(F.array(F.struct(*out))))


def compact_json(fields) -> Column:
    """The fields rendered as one compact JSON object, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
