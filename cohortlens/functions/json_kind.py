"""JSON classification of raw text.

A text counts only if all of it is one JSON value, with nothing but white
space around it.  Spark's parser stops after the first complete value, so the
text is placed into an array before a marker, which must come out as the second
element: trailing text breaks the array, ends it early or takes that place.
The marker is random, so no text can hold it.  Objects may repeat keys; the
last value counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

SCRAPED, INVALID, DROPPED = "scraped", "invalid", "dropped"

MARKER = uuid.uuid4().hex
STRICT = {"allowSingleQuotes": "false"}

# The marker stands in an array of its own, which reads as any of these types.
MARKER_AS = {
    "string": lambda last: last == f'["{MARKER}"]',
    "array<string>": lambda last: last == F.array(F.lit(MARKER)),
    "array<variant>": lambda last: F.try_variant_get(F.get(last, F.lit(0)), "$", "string") == MARKER,
}


def _parsed(text: Column, kind: str) -> tuple[Column, Column]:
    """The text's first JSON value, and whether that is all of the text."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{MARKER}"]]')), f"array<{kind}>", STRICT)
    whole = (F.size(values) == 2) & MARKER_AS[kind](F.get(values, F.lit(1)))
    return F.get(values, F.lit(0)), F.coalesce(whole, F.lit(False))


def whole_value(text: Column, kind: str) -> Column:
    """The text's one JSON value as a type of MARKER_AS; NULL if it isn't one value of that type."""
    value, whole = _parsed(text, kind)
    return F.when(whole, value)


def is_json(text: Column) -> Column:
    """True if the whole text is one JSON value."""
    return _parsed(text, "string")[1]


# Up to the next number: anything but digits, minus signs and quotes, or whole strings.
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'


def quote_numbers(text: Column) -> Column:
    """JSON text with every number written as a marked string, which parsers don't round."""
    return F.regexp_replace(text, F.lit(_BEFORE_NUMBER + "(-?[0-9][0-9.eE+-]*+)"), F.lit(f'$1"{MARKER}$2"'))


def unquote_numbers(text: Column) -> Column:
    """Numbers as they were before quote_numbers."""
    return F.regexp_replace(text, F.lit(f'"{MARKER}([^"]*+)"'), F.lit("$1"))


def opens_with(text: Column, sign: str) -> Column:
    """True if the first character that isn't JSON white space is ``sign``."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(sign)


def kind_of(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'.

    NULL when the variant itself is NULL (nothing parsed).
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def response_outcome(body: Column | str) -> Column:
    """Route a lookup body: object -> scraped, unparseable -> invalid,
    any other JSON value -> dropped.  The HTTP status is not consulted."""
    text = F.col(body) if isinstance(body, str) else body
    return (F.when(~is_json(text), INVALID)
            .when(opens_with(text, "{"), SCRAPED)
            .otherwise(DROPPED))


def string_field(value: Column, key: str) -> Column:
    """The element's string value at a top-level key, else NULL."""
    return F.when(
        F.schema_of_variant(F.try_variant_get(value, f"$.{key}", "variant")) == "STRING",
        F.try_variant_get(value, f"$.{key}", "string"),
    )


def string_in_object(text: Column, key: str) -> Column:
    """The string at a top-level key of a JSON object's text, else NULL; other keys aren't parsed."""
    value = F.from_json(text, f"`{key}` variant", STRICT)[key]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
