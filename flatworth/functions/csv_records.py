"""Strict RFC 4180 parsing of CSV records stored in a column.

Spark's `from_csv` silently repairs stray quotes, so it cannot identify the records to
quarantine. These patterns accept exactly the standard. All quantifiers are possessive, which
keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
# Also matches malformed fields. Only a leading quote starts a quoted section, which may be unterminated.
LENIENT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+(?>[^,\r\n]++|\r(?!\n))*+'


def split_file(content: Column) -> Column:
    """Split file content into records, including malformed ones. Drop the BOM, line endings and empty lines."""
    record_pattern = rf"(?:\A\uFEFF)?+({LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(record_pattern), 1), "")


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    open_field_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    pattern = rf'\A(?:(?>{open_field_pattern}"|(?!"))[^,]*+,)*+{open_field_pattern}\z'
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(pattern)


def split_record(record: Column, field_count: int) -> Column:
    """Split a record into fields without unquoting. Return null if it is malformed or has the wrong field count."""
    is_valid = record.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{field_count - 1}}}+\z"
    )
    return F.when(
        is_valid,
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
        ),
    )


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a well-formed field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
