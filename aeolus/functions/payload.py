"""Strict, field-by-field parsing of JSON payloads held as bytes.

``from_json`` is too forgiving for broker payloads: it reads single-quoted
text and turns numbers into strings.  Parsing to a VARIANT first keeps each
field's JSON type, so a field of the wrong type becomes NULL on its own while
the rest of the record survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def utf8_text(payload) -> Column:
    """The payload as text when it is valid UTF-8, else NULL."""
    text = (F.col(payload) if isinstance(payload, str) else payload).cast("string")
    return F.when(F.is_valid_utf8(text), text)


_END = "end of document 6d0f2b1c"


def marked_json(text: Column) -> Column:
    """VARIANT of the text's JSON value and an end mark, for ``marked_value``.

    The parser stops after the first value.  Set between brackets with a mark behind it, text
    that holds exactly one value must therefore give an array of just the value and the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _is_whole(pair: Column) -> Column:
    return F.try_variant_get(pair, "$[1]", "string") == _END


def marked_value(pair: Column) -> Column:
    """The value of ``marked_json``; NULL unless the text held just that.

    It reads ``pair`` twice, so a job over many records makes that a column first.
    """
    return F.when(_is_whole(pair), F.try_variant_get(pair, "$[0]", "variant"))


def whole_json(text: Column) -> Column:
    """VARIANT of text that holds exactly one JSON value and nothing after it; NULL otherwise."""
    return marked_value(marked_json(text))


def is_object_text(text: Column) -> Column:
    """True for text that holds exactly one JSON object and nothing after it, which is parsed once."""
    return F.coalesce(_is_whole(marked_json(text)) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def json_document(payload) -> Column:
    """VARIANT of a UTF-8 payload holding exactly one JSON value; NULL otherwise."""
    return whole_json(utf8_text(payload))


def is_json_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """JSON type name of a VARIANT value ('STRING', 'BIGINT', 'DECIMAL(4,1)', ...)."""
    return F.schema_of_variant(value)


def string_of_kind(value: Column, kind: Column) -> Column:
    """The value as text when its JSON type is string, else NULL."""
    return F.when(kind == "STRING", F.variant_get(value, "$", "string"))


def number_of_kind(value: Column, kind: Column) -> Column:
    """The value as DOUBLE when its JSON type is a number, else NULL."""
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(value, "$", "double"))


def string_field(doc: Column, name: str) -> Column:
    """A JSON string field verbatim; NULL if absent, null or of another JSON type."""
    v = _field(doc, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
