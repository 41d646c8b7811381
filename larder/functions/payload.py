"""Fields of the website's JSON event payloads.

Payloads are JSON objects held as text. Fields are read leniently: a missing
key, a JSON null, a null payload or text that is not valid JSON gives null, and
the event itself is kept. Values come back as text: strings decoded from their
JSON escapes, numbers as written, nested objects as compact JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

# JSON keys of an event payload that the reports read.
PAYLOAD_FIELDS = ("event", "page", "recipe_id")


# A JSON number that is not written as plain digits, and every number outside of
# strings: behind it, quotes come in pairs.
_DECIMAL = r"[:\[,\s]-?[0-9]+[.eE]"
_NUMBER = r"(?<![\w.+-])-?[0-9][0-9.eE+-]*+(?=[^\"\\]*+(?:\"(?:[^\"\\]|\\.)*+\"[^\"\\]*+)*+$)"
# Payloads that ``json_tuple`` may read differently: it takes single quotes and
# control characters, prints decimals anew and stops at halves of characters.
_UNUSUAL = rf"[\x00-\x1f']|\\u[dD]|{_DECIMAL}"
# Value that is put behind a payload, or at the end of its object. It is read
# back only if the payload is exactly one JSON value.
_END = "end-of-payload-9f1c"


def with_payload_fields(df: DataFrame, payload: str = "event_details", fields: Sequence[str] = PAYLOAD_FIELDS,
                        names: Sequence[str] | None = None) -> DataFrame:
    """``df`` plus one text column per top-level key in ``fields`` (named
    ``names``). ``json_tuple`` reads all of them in one parse, together with a
    last key that shows whether the text is valid to its end. Only unusual
    payloads are read by ``payload_map``."""
    free = "_p"
    while any(c.startswith(free) for c in df.columns):
        free += "p"
    text, unusual, end = F.rtrim(F.col(payload)), f"{free}_unusual", f"{free}_end"
    held = [f"{free}{i}" for i in range(len(fields))]
    ended = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.lit(f',"{_END}":"{_END}"}}'))
    usual = F.when(text.endswith("}") & ~F.col(unusual), ended)
    parsed = df.withColumn(unusual, F.col(payload).rlike(_UNUSUAL)).select("*", F.json_tuple(usual, *fields, _END).alias(*held, end))
    return parsed.select(*df.columns, *[
        F.when(F.col(unusual), payload_map(F.col(payload))[f]).when(F.col(end) == _END, F.col(h)).alias(n)
        for f, h, n in zip(fields, held, names or fields)])


def strip_stars(c: Column) -> Column:
    """Remove every leading and trailing '*' (and nothing else)."""
    return F.btrim(c, F.lit("*"))


def payload_map(payload: Column) -> Column:
    """All top-level keys of a JSON object as a text map; null unless the whole
    text is one valid JSON object. Numbers stay as written."""
    kind = MapType(StringType(), StringType())
    read = lambda text: _only(text, kind, lambda end: end["end"])
    # The parser prints 1.50 as 1.5, so payloads with such numbers are read again with all numbers quoted.
    quoted = _bound(read(F.regexp_replace(payload, _NUMBER, '"$0"')), lambda again: F.transform_values(
        read(payload), lambda key, value: F.when(value.rlike(r"^[\[{]"), value).otherwise(again[key])))
    return F.when(payload.rlike(_DECIMAL), quoted).otherwise(read(payload))


def payload_values(payload: Column) -> Column:
    """Like ``payload_map``, with typed (variant) values."""
    return _only(payload, MapType(StringType(), VariantType()), lambda end: F.try_variant_get(end["end"], "$", "string"))


def payload_text(payload: Column, key: str) -> Column:
    """The decoded string under ``key``; null if its value is not a JSON string."""
    return _bound(payload_values(payload)[key], lambda v: F.when(
        F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _only(payload: Column, kind: DataType, end: Callable[[Column], Column]) -> Column:
    """The text as one JSON value of type ``kind``, else null. ``end`` reads the
    text of the value that stands behind it in the same array."""
    text = F.concat(F.lit("["), payload, F.lit(f',{{"end":"{_END}"}}]'))
    inside = F.from_json(text, ArrayType(kind), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return _bound(inside, lambda a: F.when((F.size(a) == 2) & (end(F.get(a, F.lit(1))) == _END), a[0]))


def is_json(payload: Column) -> Column:
    """True when the whole text is exactly one JSON value, white space around it
    allowed. Null stays null."""
    text = _only(payload, StringType(), lambda end: F.get_json_object(end, "$.end"))
    # A JSON null reads as null too, but only after white space is ignored.
    return F.when(payload.isNotNull(), text.isNotNull() | payload.rlike(r"^[ \t\n\r]*null[ \t\n\r]*\z"))


def is_json_object(payload: Column) -> Column:
    """True when the text parses as a JSON object."""
    return payload_map(payload).isNotNull()


def require_json(payload: Column) -> Column:
    """The payload itself; text that is not valid JSON fails the job."""
    wrong = F.raise_error(F.concat(F.lit("event payload is not valid JSON: "), F.left(payload, F.lit(200))))
    return F.when(~is_json(payload), wrong).otherwise(payload)


def payload_status(payload: Column) -> Column:
    """``None`` for a JSON object, else ``null_payload``, ``invalid_json`` or
    ``not_object``."""
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(~is_json(payload), F.lit("invalid_json"))
        .when(~payload.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
    )
