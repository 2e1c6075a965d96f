"""Typed access to JSON message fields, evaluated in the JVM.

Scalars keep their JSON text exactly (``12.50`` gives ``'12.50'``, ``1e3``
gives ``'1e3'``).  Spark's parsers rewrite numbers, so numbers are put in
quotes before the fields are read.  Of a repeated key, the last value wins.
"""

from pyspark.sql import Column, functions as F

from .binary import utf8_text

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OBJECT_START = r"^[ \t\r\n]*\{"

# Everything up to the next number outside strings, then that number.  Text
# that is not JSON stays not JSON, as only whole values gain quotes.
_NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,\]}])")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    The parser stops at the end of the first value, so the text is read inside a
    wrapper that further text would break.  Text can be made to close one wrapper
    and open it again, but not both an array and an object.
    """
    return _only_element(text) & _only_member(text, "string").isNotNull()


def _only_element(text: Column) -> Column:
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"value":['), text, F.lit('],"mark":"'), mark, F.lit('"}'))
    parsed = F.from_json(wrapped, "value array<string>, mark string", _STRICT)
    whole = (F.size(parsed["value"]) == 1) & (parsed["mark"] == mark) & text.rlike(_OBJECT_START)
    return F.coalesce(whole, F.lit(False))


def _only_member(text: Column, kind: str) -> Column:
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value {kind}", _STRICT)["value"]


def parse_object(value: Column, text_fields: list[str], array_fields: list[str],
                 map_fields: list[str]) -> tuple[Column, Column]:
    """``(fields, is_object)`` for message bytes.

    ``is_object`` is true only for valid UTF-8 text holding one JSON
    object.  ``fields`` is a struct to read with :func:`text_field` and
    :func:`map_field`; array fields are arrays of text, null when the value
    has another shape.  Numbers inside objects nested in an array or a map
    come back in quotes.
    """
    text = utf8_text(value)
    schema = ", ".join([f"{name}: variant" for name in text_fields]
                       + [f"{name}: array<string>" for name in array_fields]
                       + [f"{name}: map<string,string>" for name in map_fields])
    quoted = F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))
    fields = _only_member(quoted, f"struct<{schema}>")
    return fields, _only_element(text) & fields.isNotNull()


def text_field(fields: Column, name: str) -> Column:
    """A field as text: scalars as their JSON text, objects and arrays null."""
    shape = F.schema_of_variant(fields[name])
    nested = shape.startswith("OBJECT") | shape.startswith("ARRAY")
    return F.when(~nested, F.variant_get(fields[name], "$", "string"))


def map_field(fields: Column, name: str) -> Column:
    """A field as a map of text, null when the value is not an object."""
    entries = F.map_entries(fields[name])
    keys = F.array_distinct(F.map_keys(fields[name]))
    last = F.transform(keys, lambda key: F.element_at(F.filter(entries, lambda e: e["key"] == key), -1))
    return F.when(F.size(keys) == F.size(entries), fields[name]).otherwise(F.map_from_entries(last))
