"""CSV parsing of single text lines with built-in regular expressions.

Fields are comma-separated. A field that starts with a double quote is quoted:
it runs to the next lone quote, ``""`` inside stands for one quote, and the
closing quote must be followed by a comma or the end of the line. Any other
field is unquoted and kept exactly as written, spaces and inner quotes
included. The patterns use possessive quantifiers, so long fields cannot
exhaust the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = '(?:[^",][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"

# A whole line made of well-formed fields.
LINE_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field with the comma in front of it (the line gets a leading comma).
FIELD_PATTERN = f",({_QUOTED}|{_UNQUOTED})"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.when(F.startswith(line, F.lit("\ufeff")),
                  F.substring(line, F.lit(2), F.length(line))).otherwise(line)


def well_quoted(text: Column) -> Column:
    """True when every field of the line is well formed."""
    return text.rlike(LINE_PATTERN)


def raw_fields(text: Column) -> Column:
    """Fields of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields(text: Column) -> Column:
    """Unquoted field values of a well-formed line."""
    return F.transform(raw_fields(text), unquote)


def null_if_token(value: Column, tokens: Sequence[str]) -> Column:
    return F.when(value.isin(list(tokens)), F.lit(None).cast("string")).otherwise(value)
