"""Column expressions over semi-structured (variant) JSON values.

Feed documents and landed lines are decoded once with ``try_parse_json`` into
Spark's ``VARIANT`` type; everything else here is a JVM-side expression over
that value, so parsing, validation and coercion stay inside whole-stage
codegen with no Python on the executors.

Conventions for a value ``x`` taken with :func:`field`:

* SQL ``NULL``  - the key is absent (or the parent is not an object);
* variant null  - the key is present with JSON ``null``;
* anything else - a JSON value of some kind (see :func:`kind`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A string holding an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# JSON kind of each type name that schema_of_variant reports for a scalar.
# 'WIDE' stands for a scale-0 decimal of 19 or more digits: an integer literal
# too large for a long. Shorter scale-0 decimals come from literals such as
# 5.0, which the variant encoder stores with trailing zeros stripped.
_KIND_OF_TYPE = {
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "WIDE": "integer",
    "DECIMAL": "fraction",
    "DOUBLE": "fraction",
    "FLOAT": "fraction",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


# Bytes from which on Spark cannot hold a value as a variant.
VARIANT_LIMIT = 128 * 1024 * 1024

# The parts of JSON text that matter for its numbers: whole strings, numbers, and all that lies between.
_JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|-'

# Where compact JSON text may hold a number with an exponent or a closing .0. A few strings match too, such as "a,1.0,b".
_REWRITABLE_NUMBER = r"(?:^|[:,\[])-?[0-9][0-9.]*+(?:[eE]|(?<=\.0)(?:[,}\]]|$))"


def one_object(text: Column) -> Column:
    """``text`` as a variant when it is exactly one JSON object, else null.

    A parser stops after the first value, so the text is read as the first
    element of an array: anything after the object shows as a syntax error or
    a further element. Text too large for a variant fails the query, since a
    null would pass for text that is not JSON.
    """
    small = F.when(F.octet_length(text) >= VARIANT_LIMIT, F.raise_error(F.lit("a JSON text exceeds 128 MiB"))).otherwise(text)
    pair = F.try_parse_json(F.concat(F.lit("["), small, F.lit(',"end"]')))

    def first(value: Column) -> Column:
        alone = F.try_variant_get(value, "$[1]", "string").eqNullSafe("end") & F.try_variant_get(value, "$[2]", "variant").isNull()
        return F.when(alone & is_object(F.try_variant_get(value, "$[0]", "variant")), F.try_variant_get(value, "$[0]", "variant"))

    return F.get(F.transform(F.array(pair), first), F.lit(0))


def canonical_json(value: Column) -> Column:
    """JSON text of a variant in which numbers of equal value are written alike.

    The variant encoder keeps 1e2 as a double and 100 as an integer. Numbers
    with an exponent or a closing ``.0`` are rewritten as plain decimals, at any
    depth; strings are left alone. Numbers beyond 38 digits keep their form.
    """

    def plain(part: Column) -> Column:
        short = [F.regexp_replace(part.try_cast(f"decimal(38,{scale})").cast("string"), r"(\.[0-9]*?)0+$", "$1") for scale in (20, 0)]
        size = F.abs(part.try_cast("double"))
        small = (size > 0) & (size < 1e-9)
        number = part.rlike("^-?[0-9]") & part.rlike(r"[eE]|\.0$") & ~small
        return F.when(number, F.coalesce(*[F.regexp_replace(x, r"\.$", "") for x in short], part)).otherwise(part)

    def rewritten(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0))
        return F.when(text.rlike(_REWRITABLE_NUMBER), F.array_join(F.transform(parts, plain), "")).otherwise(text)

    return F.get(F.transform(F.array(F.to_json(value)), rewritten), F.lit(0))


def _kind_map() -> Column:
    return F.create_map(*[F.lit(v) for pair in _KIND_OF_TYPE.items() for v in pair])


def _path(name: str) -> str:
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    escaped = name.replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, name: str) -> Column:
    """The value under key ``name`` of object ``v``; SQL null when absent."""
    return F.try_variant_get(v, _path(name), "variant")


def is_object(x: Column) -> Column:
    """True when ``x`` is a JSON object (constant-time check)."""
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def as_array(x: Column) -> Column:
    """``x`` as ``ARRAY<VARIANT>`` when it is a JSON array, else null."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_array(x: Column) -> Column:
    return as_array(x).isNotNull()




def is_absent_or_null(x: Column) -> Column:
    """True when ``x`` is absent (SQL null) or JSON null."""
    return x.isNull() | F.is_variant_null(x)


def _type_kind(type_name: Column) -> Column:
    wide = F.regexp_replace(type_name, r"^DECIMAL\((19|2[0-9]|3[0-8]),0\)$", "WIDE")
    family = F.regexp_replace(wide, r"^(DECIMAL|ARRAY|OBJECT)\b.*$", "$1")
    return F.try_element_at(_kind_map(), family)


def kind(x: Column) -> Column:
    """JSON kind of ``x``: 'integer' (no fraction or exponent), 'fraction',
    'string', 'boolean', 'null', 'object' or 'array'; SQL null when absent.

    Objects are recognised first in constant time, so ``schema_of_variant``
    only ever walks scalars and arrays; every sub-expression refers to ``x``
    once, which keeps nested uses linear in size.
    """
    return F.when(is_object(x), F.lit("object")).otherwise(_type_kind(F.schema_of_variant(x)))


def is_number(x: Column) -> Column:
    return F.coalesce(kind(x).isin("integer", "fraction"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(kind(x) == "string", F.lit(False))


def is_string_or_number(x: Column) -> Column:
    return F.coalesce(kind(x).isin("integer", "fraction", "string"), F.lit(False))


def is_decimal_text(x: Column) -> Column:
    """True when ``x`` is a JSON string holding a decimal number."""
    text = F.when(is_string(x), F.try_variant_get(x, "$", "string"))
    return F.coalesce(F.regexp_like(text, F.lit(DECIMAL_TEXT)), F.lit(False))


def is_number_or_decimal_text(x: Column) -> Column:
    return is_number(x) | is_decimal_text(x)


def lax_long(x: Column) -> Column:
    """Integer reading of ``x``: integers as they are, fractional numbers cut
    toward zero, strings of an integer read as that integer; else null."""
    return F.when(kind(x).isin("integer", "fraction", "string"), F.try_variant_get(x, "$", "bigint"))


def is_lax_integer(x: Column) -> Column:
    """True when ``x`` is an integer, a fractional number or a string of an
    integer, of any size: :func:`lax_long` is null for those beyond 64 bits."""
    text = F.when(is_string(x), F.try_variant_get(x, "$", "string"))
    digits = F.coalesce(F.regexp_like(text, F.lit(INTEGER_TEXT)), F.lit(False))
    return is_number(x) | digits | lax_long(x).isNotNull()


def lax_text(x: Column) -> Column:
    """Text reading of a string or number ``x``; null for other kinds."""
    return F.when(is_string_or_number(x), F.try_variant_get(x, "$", "string"))




def number_text(x: Column) -> Column:
    """Text reading of ``x`` that keeps how a number was written: an integer
    gives its digits, any other number the shortest decimal of its double with
    one fraction digit at least (``5.0``, ``100.0``)."""
    shortest = F.try_variant_get(x, "$", "double").cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    size = F.abs(shortest.cast("double"))
    written = F.when(F.contains(shortest, F.lit("E")) & (size >= 1e-4) & (size < 1e16), plain).otherwise(shortest)
    return F.when(kind(x) == "fraction", written).otherwise(lax_text(x))


def lax_double_array(x: Column) -> Column:
    """Array ``x`` read as doubles, order kept: numbers by value, numeric
    strings by their decimal reading. One native cast of the whole array; use
    it on arrays already checked with :func:`all_numeric` (or known numeric),
    since the cast would also read a boolean as 1.0."""
    return F.try_variant_get(x, "$", "array<double>")


def all_numeric(x: Column) -> Column:
    """True when ``x`` is an array whose elements are all numbers or decimal strings."""
    arr = as_array(x)
    return F.coalesce(arr.isNotNull() & F.forall(arr, is_number_or_decimal_text), F.lit(False))
