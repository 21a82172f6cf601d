"""Text cleaning and hashing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    sha2,
    try_element_at,
)

_KEY_SEPARATOR = "\u0001"
_NULL_MARKER = "\u0000"


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def replace_aliases(text: Column, aliases: Mapping[str, str]) -> Column:
    """Replace aliases with their canonical values, leaving other values unchanged."""
    lookup = create_map(*(lit(value) for pair in aliases.items() for value in pair))
    return coalesce(try_element_at(lookup, text), text)


def key_hash(*columns: Column) -> Column:
    """Return the SHA-256 hex digest of a composite key. Null and empty values hash differently."""
    parts = (coalesce(column.cast("string"), lit(_NULL_MARKER)) for column in columns)
    return sha2(concat_ws(_KEY_SEPARATOR, *parts), 256)
