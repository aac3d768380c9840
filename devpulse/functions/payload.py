"""Typed reads of fields inside the archive's JSON payload text.

The payload is parsed once into a VARIANT with ``try_parse_json``. Invalid
JSON, and JSON with a key repeated in any object, parses to NULL, so every
field of such a payload is NULL. A field is returned only when the JSON value
at its path has the expected kind; an object, array, null or value of another
kind gives NULL instead of being stringified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A string counts as a whole number only when it is an optional minus sign and digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Follows the payload while it is parsed, to show where its value ended.
_MARK = "end of payload 5b1f"


def parse_payload(payload: Column | str) -> Column:
    """VARIANT of the payload text; NULL when empty, invalid or with a repeated key.

    The parser stops after the first value and ignores what follows. Parsed as
    the first of two array elements, a payload with more text behind its value
    either breaks the array or moves the second element.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _MARK, F.try_variant_get(pair, "$[0]", "variant"))


def kind_at(doc: Column, path: str) -> Column:
    """Variant type name (STRING, BIGINT, BOOLEAN, OBJECT<...>, ...) of the value at ``path``."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def text_at(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind_at(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def whole_number_at(doc: Column, path: str) -> Column:
    """A JSON integer, or a string holding only an integer, as BIGINT; else NULL."""
    kind = kind_at(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    return (F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(doc, path, "bigint"))
            .when((kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))


def boolean_at(doc: Column, path: str) -> Column:
    """JSON true or false as BOOLEAN; any other kind gives NULL."""
    return F.when(kind_at(doc, path) == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))
