"""Split CSV text stored in a column into records and cells.

``from_csv`` requires one schema for all rows. Each uploaded file has its own schema, so
records are split into arrays instead, and cells are selected by position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from matchrank.functions.text import BYTE_ORDER_MARK, empty_as_null

_FIRST_RECORD = rf"\A{BYTE_ORDER_MARK}?+(?:[ \t]*+(?:\r?\n|\z))*+([^\n]*?)(?:\r?\n|\z)"
_CELL_AND_COMMA = r'\G((?:"(?:[^"]++|"")*+")?+[^,]*+),'


def records(file_text: Column) -> Column:
    """Split a file into lines, dropping the byte order mark and lines containing only spaces and tabs."""
    has_bom = file_text.startswith(BYTE_ORDER_MARK)
    lines = split(
        when(has_bom, substr(file_text, lit(2))).otherwise(file_text), r"\r?\n"
    )
    return F.filter(lines, lambda line: btrim(line, lit(" \t")) != "")


def first_record(file_text: Column) -> Column:
    """Return the first of :func:`records`, or null, without splitting the rest of the file."""
    return empty_as_null(regexp_extract(file_text, _FIRST_RECORD, 1))


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def cell_text(raw_cell: Column) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty."""
    unquoted = replace(
        substr(raw_cell, lit(2), length(raw_cell) - 2), lit('""'), lit('"')
    )
    return (
        when(raw_cell.isin("", '""'), None)
        .when(raw_cell.like('"%"'), unquoted)
        .otherwise(raw_cell)
    )
