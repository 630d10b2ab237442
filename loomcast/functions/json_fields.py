"""Column expressions for reading JSON message bodies.

Bodies are parsed once into a VARIANT (``try_parse_json``), which keeps the JSON
type of every field: a missing field is SQL NULL, a JSON null is a variant null,
and strings, numbers, booleans, objects and arrays stay distinguishable. With
``spark.sql.variant.allowDuplicateKeys`` on (see ``loomcast.session``) a field
given twice keeps its last value. Everything here is a built-in expression, so
it runs inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, and nothing else.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# UTC ISO-8601 date-time text, with an optional Z or +00:00 suffix.
ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?\z"

END_MARK = "end of message body"

# Outcomes of reading a body, in the order they are checked.
NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """The body bytes as text (no validation)."""
    return _col(value).cast("string")


def _framed_body(value: Column | str) -> Column:
    """One-element array with the VARIANT of a body; the element is NULL when the body
    is null, not UTF-8 or not exactly one JSON value.

    The parser stops after the first value and ignores what follows. Parsed as the
    first element of an array with a closing mark, a body with further text loses
    the mark or moves it.
    """
    text = body_text(value)
    framed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))))
    whole = lambda v: F.when((F.try_variant_get(v, "$[1]", "string") == END_MARK)
                             & F.variant_get(v, "$[2]", "variant").isNull(), F.variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(framed), whole)


def parse_body(value: Column | str) -> Column:
    """VARIANT of a UTF-8 JSON body; NULL when null, not UTF-8 or not one JSON value."""
    return _framed_body(value)[0]


def parse_body_once(value: Column | str) -> Column:
    """``parse_body`` as a one-row generator.

    Use it as the only generator of a ``select``. Filters on fields read from
    the result cannot be pushed below a generator, so the body is parsed once
    per row instead of once in the filter and again in the projection.
    """
    return F.explode(_framed_body(value))


def body_problem(value: Column | str, doc: Column | str) -> Column:
    """First failing body rule, or NULL when the body is a JSON object.

    ``doc`` is the parsed VARIANT of ``value`` (``parse_body``).
    """
    value, doc = _col(value), _col(doc)
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~F.is_valid_utf8(body_text(value)), F.lit(NOT_UTF8))
            .when(doc.isNull(), F.lit(NOT_JSON))
            .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit(NOT_OBJECT)))


def is_object(doc: Column | str) -> Column:
    """True when the parsed body is a JSON object (false for NULL)."""
    doc = _col(doc)
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column | str, name: str) -> Column:
    """Top-level field of a parsed object as VARIANT; SQL NULL when missing."""
    return F.variant_get(_col(doc), f"$.{name}", "variant")


def kind(fv: Column, schema: Column | None = None) -> Column:
    """JSON kind of a field: missing, null, string, number, boolean, object or
    array. ``schema`` may pass an already computed ``schema_of_variant(fv)``."""
    schema = F.schema_of_variant(fv) if schema is None else schema
    return (F.when(fv.isNull(), F.lit("missing"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def string_value(fv: Column) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(fv) == "STRING", F.try_variant_get(fv, "$", "string"))


def number_text(value: Column | str, name: str) -> Column:
    """A top-level number as it is written in the body (``12.0`` stays ``12.0``)."""
    return F.from_json(body_text(value), f"`{name}` string")[name]


def lenient_text(fv: Column, number: Column | None = None) -> Column:
    """Text of any present field: a string as is, null as 'null', a number or
    boolean as its JSON text, an object or array as ''. NULL when missing.
    ``number`` gives a number's text as written (``number_text``)."""
    k = kind(fv)
    return (F.when(k == "string", F.try_variant_get(fv, "$", "string"))
            .when(k == "null", F.lit("null"))
            .when(k == "number", F.to_json(fv) if number is None else number)
            .when(k == "boolean", F.to_json(fv))
            .when(k.isin("object", "array"), F.lit("")))


def lenient_double(fv: Column) -> Column:
    """Number of any field: a number or numeric string gives its value, true
    gives 1.0, anything else 0.0."""
    k = kind(fv)
    text = F.try_variant_get(fv, "$", "string")
    return (F.when(k == "number", F.try_variant_get(fv, "$", "double"))
            .when((k == "string") & text.rlike(NUMERIC_TEXT), text.try_cast("double"))
            .when((k == "boolean") & F.try_variant_get(fv, "$", "boolean"), F.lit(1.0))
            .otherwise(F.lit(0.0)))


def strict_number(fv: Column, schema: Column | None = None) -> Column:
    """Value of a finite JSON number or numeric string; NULL for anything else."""
    k = kind(fv, schema)
    text = F.try_variant_get(fv, "$", "string")
    raw = (F.when(k == "number", F.try_variant_get(fv, "$", "double"))
           .when((k == "string") & text.rlike(NUMERIC_TEXT), text.try_cast("double")))
    return F.when(~F.isnan(raw) & (F.abs(raw) < F.lit(float("inf"))), raw)


def finite_json_number(fv: Column) -> Column:
    """Value of a finite JSON number (strings not accepted); NULL otherwise."""
    raw = F.when(kind(fv) == "number", F.try_variant_get(fv, "$", "double"))
    return F.when(~F.isnan(raw) & (F.abs(raw) < F.lit(float("inf"))), raw)


def parse_utc_iso(text: Column | str) -> Column:
    """Timestamp of UTC ISO-8601 text (optional Z or +00:00), else NULL."""
    text = _col(text)
    bare = F.regexp_replace(text, r"(Z|\+00:00)\z", "")
    return F.when(text.rlike(ISO_UTC_TEXT), F.concat(bare, F.lit("Z")).try_cast("timestamp"))
