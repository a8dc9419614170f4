"""JSON field access on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_level_text(json_text: Column | str, key: str) -> Column:
    """A top-level key of a JSON object as text.

    Null when the text is null, not a valid JSON object, lacks the key or holds
    JSON null. Nested keys of the same name do not count. Of a repeated key
    the first value counts.
    """
    col = F.col(json_text) if isinstance(json_text, str) else json_text
    # Read as the only element of an array, text after the object makes the
    # document invalid; the strict parser also rejects single-quoted strings.
    wrapped = F.concat(F.lit("["), col, F.lit("]"))
    alone = F.json_array_length(wrapped) == 1
    # The strict parser takes repeated keys for an error too. The lenient one
    # differs from it in single quotes only, so text without any is checked by that.
    unquoted = F.regexp_replace(col, r'"(?:[^"\\]|\\.)*+"', "")
    valid = alone & (F.try_parse_json(col).isNotNull() | F.json_object_keys(col).isNotNull() & ~unquoted.contains("'"))
    return F.when(valid, F.get_json_object(wrapped, f"$[0].{key}"))
