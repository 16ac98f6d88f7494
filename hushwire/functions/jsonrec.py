"""Strict decoding of flat JSON records into string fields.

A record is accepted only when it is one JSON object in strict syntax
(double-quoted names and strings, no NaN or Infinity, no comments, no leading
zeros), optionally preceded by JSON whitespace; anything after the closing
brace is ignored.  Field values must be scalars.  Numbers and booleans are
kept as the JSON text written in the record (``1.50`` stays ``1.50``), string
values are unescaped, and a repeated field keeps its last value.

The decoder is built from JVM-side expressions only:

* a strict regular expression recognises a flat object and captures it; all
  quantifiers are possessive, so matching long texts neither backtracks nor
  recurses;
* one ``regexp_replace`` rewrites its pairs as a JSON array of
  [name, value text, null marker] triples, which Spark's JSON reader
  unescapes;
* records that are not flat objects are told apart (bad syntax versus a nested
  value) by Spark's JSON reader in strict mode.

A record that holds every field once, in the usual order and as a string or
null, needs no rewriting: the JSON reader takes its fields at once.

Rejection reasons, first applicable wins: ``null_value`` (null, empty or the
JSON ``null``), ``bad_json`` (syntax, truncation, not an object), ``bad_field``
(a name outside the schema, or an object or array value), ``missing_field``
(a required field null or missing).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WS = r"[ \t\n\r]*+"
_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
_STR = rf'"{_CONTENT}"'
_NUM = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf"(?:{_STR}|{_NUM}|true|false|null)"
_PAIR = rf"{_WS}{_STR}{_WS}:{_WS}{_SCALAR}{_WS}"

# Captures a flat JSON object at the start of the text (after whitespace).
FLAT_OBJECT = rf"^{_WS}(\{{(?:{_PAIR}(?:,{_PAIR})*+|{_WS})\}})"
# One name/value pair: the name in group 1; the value's inner text in group 2
# (string), 3 (number or boolean) or 4 (null).
PAIR_PARTS = rf'({_STR}){_WS}:{_WS}(?:"({_CONTENT})"|({_NUM}|true|false)|(null))'
# Rewrites a pair as the JSON array [name, value as a string, "null" or ""].
PAIR_AS_TRIPLE = '[$1,"$2$3","$4"]'


def plain_record(fields: list[str]) -> str:
    """Pattern of a record with exactly ``fields``, in that order, each a string or null."""
    pairs = [rf'{_WS}"{re.escape(name)}"{_WS}:{_WS}(?:{_STR}|null){_WS}' for name in fields]
    return rf"^{_WS}\{{{','.join(pairs)}\}}"


_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"
MISSING_FIELD = "missing_field"


def decode_flat_records(df: DataFrame, value: str, fields: list[str], required: list[str],
                        reason: str = "reason") -> DataFrame:
    """Add ``reason`` and one string column per field for the raw record column ``value``.

    ``reason`` is null for accepted records; field columns are null for
    rejected ones.  A flat object is rewritten in one regex pass into a JSON
    array of [name, value-as-string, null-marker] triples, which Spark's JSON
    reader then unescapes in one pass; numbers and booleans thereby keep the
    text they were written with.  A :func:`plain_record` is read as it is.
    """
    v = F.col(value)
    schema = ", ".join(f"`{f}` string" for f in fields)
    columns = df.columns
    df = df.withColumn("_jr_plain", F.when(F.regexp_like(v, F.lit(plain_record(fields))), F.from_json(v, schema)))
    plain = F.col("_jr_plain")
    obj = F.when(plain.isNull(), F.regexp_extract(v, FLAT_OBJECT, 1))
    rewritten = F.regexp_replace(obj, PAIR_PARTS, PAIR_AS_TRIPLE)
    as_array = F.concat(F.lit("["), F.expr("substring(_jr_rw, 2, length(_jr_rw) - 2)"), F.lit("]"))
    staged = (df.withColumn("_jr_obj", obj).withColumn("_jr_rw", rewritten)
              .withColumn("_jr_pairs", F.when(F.col("_jr_obj") != "", F.from_json(as_array, "array<array<string>>"))))
    pairs = F.col("_jr_pairs")
    # last pair of each name: [name, value text, "null" marker]
    def last_pair(name: str) -> Column:
        return F.try_element_at(F.filter(pairs, lambda p: p[0] == F.lit(name)), F.lit(-1))

    staged = staged.select("*", *[last_pair(f).alias("_jr_f_" + f) for f in fields])

    def field(name: str) -> Column:
        hit = F.col("_jr_f_" + name)
        return F.when(plain.isNotNull(), plain[name]).when(hit[2] != "null", hit[1])

    allowed = F.array(*[F.lit(f) for f in fields])
    unknown_name = F.exists(pairs, lambda p: ~F.array_contains(allowed, p[0]))
    missing = F.lit(False)
    for r in required:
        missing = missing | field(r).isNull()
    trimmed = F.regexp_replace(v, r"^[ \t\n\r]+|[ \t\n\r]+$", "")
    strict = F.from_json(v, "_probe string, _corrupt string", _STRICT_JSON)
    strict_object = strict.isNotNull() & strict["_corrupt"].isNull()
    why = (
        F.when(plain.isNotNull(), F.when(missing, F.lit(MISSING_FIELD)))
        .when(v.isNull() | (trimmed == "") | (trimmed == "null"), F.lit(NULL_VALUE))
        .when(pairs.isNotNull(), F.when(unknown_name, F.lit(BAD_FIELD)).when(missing, F.lit(MISSING_FIELD)))
        .when(strict_object, F.lit(BAD_FIELD))
        .otherwise(F.lit(BAD_JSON))
    )
    staged = staged.withColumn("_jr_why", why)
    ok = F.col("_jr_why").isNull()
    result = F.struct(F.col("_jr_why").alias(reason), *[F.when(ok, field(f)).alias(f) for f in fields])
    # The result comes out of a generator: a later filter on it (keeping only
    # accepted records) then runs above the decoder instead of being pushed
    # below it, where it would evaluate the whole decoder a second time.
    return staged.select(*columns, F.inline(F.array(result)))


def encode_flat_record(pairs: list[tuple[str, Column]]) -> Column:
    """Compact JSON object with the given fields in order, nulls written as null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in pairs]), {"ignoreNullFields": "false"})
