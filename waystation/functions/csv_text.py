"""Expressions for parsing CSV text stored in a column, where each file has its own header.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting, so it
can neither load such files nor identify their malformed records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(content: str) -> Column:
    """Split file content into lines, removing LF or CRLF line endings."""
    return expr(rf"split(replace({content}, '\r\n', '\n'), '\n')")


def extract_header_line(content: str) -> Column:
    """Extract a file's first line, without the byte-order mark or line ending."""
    return expr(
        rf"regexp_extract({content}, r'\A\x{{FEFF}}?+([^\n]*?)(?:\r?\n|\z)', 1)"
    )


def count_records(content: str) -> Column:
    """Count the non-empty lines after the header."""
    return expr(rf"bigint(regexp_count({content}, r'\n(?!\r?\n|\z)'))")


def split_raw_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return expr(rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                  WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                  THEN regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})', 1)
             END""")


def unquote_field_sql(raw: str) -> str:
    """Return a SQL expression that unquotes a raw field and converts an empty field to null."""
    unquoted = f"""replace(substring({raw}, 2, length({raw}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({raw}, '"'), {unquoted}, {raw}), '')"""
