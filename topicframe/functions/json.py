"""Column expressions that check JSON text as a whole, before it is read with a fixed schema.

Spark's schema-based reader stops at the end of the first value and turns members of other types
into text or null. These checks tell such text apart from sound JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(text: Column | str) -> Column:
    """The text's one JSON value as a variant; null if there is none, or more text, or a repeated key.

    The value is parsed as a member of an object whose other member is named after the text's own
    checksum. No text can hold its checksum, so that member is only found if nothing in the text
    closes the object early.
    """
    text = _col(text)
    last = F.md5(text.cast("binary"))
    whole = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"'), last, F.lit('":0}')))
    members = F.map_keys(F.try_variant_get(whole, "$", "map<string,variant>"))
    return F.when(F.array_contains(members, last), F.try_variant_get(whole, "$.value", "variant"))


def kind(value: Column | str, path: str = "$") -> Column:
    """The type of the member at `path`, such as ``STRING``; ``VOID`` for JSON null, null if missing."""
    return F.schema_of_variant(F.try_variant_get(_col(value), path, "variant"))


def elements(value: Column | str, path: str) -> Column:
    """The elements of the array at `path` as variants; null if there is no array."""
    return F.when(kind(value, path).startswith("ARRAY<"), F.try_variant_get(_col(value), path, "array<variant>"))


def is_text(value: Column | str, path: str = "$") -> Column:
    """Whether the member at `path` is a string, null or missing."""
    return F.coalesce(kind(value, path).isin("STRING", "VOID"), F.lit(True))


def is_number(value: Column | str, path: str = "$") -> Column:
    """Whether the member at `path` is a number, null or missing."""
    return F.coalesce(kind(value, path).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*|VOID)$"), F.lit(True))
