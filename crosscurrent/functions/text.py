"""Column functions for text and JSON."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of ``terms``, using case-sensitive literal matching."""
    return reduce(operator.or_, map(text.contains, terms))


def fill_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if field_name:
            parts.append(values.get(field_name, field_name))
    return concat(*parts)


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON document.

    Fields with mismatched types become null. ``from_json`` ignores trailing content after the first
    document, so the text is validated both as an object field value and as a single array element.
    Trailing content that passes one check fails the other.
    """
    as_element = concat(lit("["), text, lit(",null]"))
    as_field = concat(lit('[{"document":'), text, lit("},null]"))
    envelope = when(json_array_length(as_element) == 2, as_field)
    parsed = from_json(
        envelope, f"array<struct<document: {data_type}>>", _STRICT_JSON_OPTIONS
    )
    return try_element_at(parsed, lit(-2))["document"]


def struct_of(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def json_record(**fields: Column) -> Column:
    """Serialize the keyword arguments as a JSON object, including null fields."""
    return to_json(struct_of(**fields), {"ignoreNullFields": "false"})
