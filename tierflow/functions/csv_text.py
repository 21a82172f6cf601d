"""Strict parsing of single CSV lines.

Spark's CSV parser repairs stray quotes and accepts ``1e3``, ``NaN`` or ``1d`` as numbers. Bronze
must quarantine such lines instead, so fields are matched against explicit patterns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_NUMBER_PATTERNS = {
    "bigint": r"\A *[+-]?\d+ *\z",
    "double": r"\A *[+-]?\d+(?:\.\d+)? *\z",
}


def split_csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first malformed field."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Return true if ``split_csv_fields`` consumed the entire line."""
    return array_join(fields, ",") == line


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def cast_csv_field(text: Column, data_type: str) -> Column:
    """Cast a CSV field to ``data_type``, returning null if its format is invalid."""
    value = text.try_cast(data_type)
    pattern = _NUMBER_PATTERNS.get(data_type)
    return when(text.rlike(pattern), value) if pattern else value
