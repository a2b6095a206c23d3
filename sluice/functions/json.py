"""JSON expressions: strict parsing of reply bodies and lines, and payload text.

Spark's ``try_parse_json`` stops after the first complete value and ignores what
follows, while a browser's ``JSON.parse`` rejects trailing text.  ``is_single_json_value``
adds that check on the JVM side: strings are blanked, then the remaining structure
must close exactly once, at its end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.patterns import JSON_SCALAR, JSON_STRING_TOKEN, JSON_WHITESPACE
from sluice.functions.text import col_of

# Control characters whose escape the JVM writes with upper-case hex digits; the
# browser's JSON.stringify writes the same escapes in lower case.
_UPPER_HEX_CONTROLS = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def parse_json_value(c: Column | str) -> Column:
    """Parse text into a VARIANT, or null when the text does not start with a JSON value."""
    return F.try_parse_json(col_of(c))


def blank_strings(c: Column | str) -> Column:
    """The text with every JSON string token replaced by ``""`` and outer white space removed."""
    return F.btrim(F.regexp_replace(col_of(c), JSON_STRING_TOKEN, '""'), F.lit(JSON_WHITESPACE))


def single_value_of_blanked(blanked: Column) -> Column:
    """Given ``blank_strings`` of a text that starts with a JSON value, is that all it holds?

    A container must close exactly once, at the very end.  Flat containers (no
    inner brackets) are settled by one regular expression; only nested ones walk
    their brackets.
    """
    brackets = F.regexp_extract_all(blanked, F.lit(r"([\[\]{}])"), 1)

    def step(acc, x):
        depth = acc["d"] + F.when(x.isin("{", "["), 1).otherwise(-1)
        return F.struct(depth.alias("d"), (acc["z"] + F.when(depth == 0, 1).otherwise(0)).alias("z"))

    walk = F.aggregate(brackets, F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")), step)
    first = F.substring(blanked, 1, 1)
    last = F.substring(blanked, -1, 1)
    nested = first.isin("{", "[") & last.isin("}", "]") & (walk["d"] == 0) & (walk["z"] == 1)
    return (
        F.when(blanked.rlike(r"\A(?:\{[^\[\]{}]*+\}|\[[^\[\]{}]*+\])\z"), F.lit(True))
        .when(first.isin("{", "["), nested)
        .otherwise(blanked.rlike(JSON_SCALAR))
    )


def is_single_json_value(c: Column | str) -> Column:
    """True when the text is exactly one JSON value with optional surrounding white space.

    Must be combined with a successful parse; this only rules out trailing text.
    """
    return single_value_of_blanked(blank_strings(c))


def strict_json(c: Column | str) -> Column:
    """VARIANT of text that is exactly one JSON value, else null (JSON null stays a variant)."""
    c = col_of(c)
    parsed = parse_json_value(c)
    return F.when(parsed.isNotNull() & is_single_json_value(c), parsed)


def first_json_char(c: Column | str) -> Column:
    """The first character after JSON white space: ``{`` for an object, ``[`` for an array."""
    return F.substring(F.ltrim(col_of(c), F.lit(JSON_WHITESPACE)), 1, 1)


# A browser's JSON.parse knows neither single quotes nor NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_members(c: Column | str, members: list[str], kind: str = "string") -> Column:
    """Members of a JSON object text, plus ``_corrupt`` (non-null when malformed).

    As ``string`` a member is its text, a JSON string without its quotes; ``variant``
    keeps its type, but is malformed when an object inside it repeats a key.  Of repeated
    keys the last one counts, as in a browser's ``JSON.parse``; unknown members are
    skipped without being materialized.
    """
    schema = ", ".join(f"`{m}` {kind}" for m in members) + ", _corrupt string"
    return F.from_json(col_of(c), schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", **_STRICT})


def array_elements(c: Column | str) -> Column:
    """Elements of a JSON array text, each as its JSON text; null when the text is malformed."""
    return F.from_json(col_of(c), "array<string>", _STRICT)


def variant_type(v: Column) -> Column:
    """Top-level type name of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def member(v: Column, name: str) -> Column:
    """A member of a VARIANT object as a VARIANT, null when absent or not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def js_json_object(fields: list[str]) -> Column:
    """``JSON.stringify`` of an object of string fields, keys in the given order.

    No white space between tokens; quote, backslash and the short escapes as usual;
    other control characters as ``\\u00xx`` in lower case; everything else as itself.
    Null values must be blanked first, since nulls would be omitted.
    """
    text = F.to_json(F.struct(*[F.col(f) for f in fields]))
    fixed = text
    for hx in _UPPER_HEX_CONTROLS:
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*+)\\u00" + hx, "$1\\\\u00" + hx.lower())
    return F.when(text.contains("\\u00"), fixed).otherwise(text)
