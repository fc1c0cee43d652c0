"""Parse CSV records whose schema varies from row to row.

Spark's CSV reader and ``from_csv`` require a single schema and do not report a record's actual
field count, so records are split with regular expressions instead. The groups use possessive
quantifiers, so matching takes linear time and does not grow the stack, regardless of field length.

A quote is special only at the start of a field. Backslashes are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
NULL_VALUES = ("", "NA")

_WHITESPACE = r"[ \t]*+"

# Unquoted and quoted field content, up to the last non-blank character.
_PLAIN_TEXT = r"[^,]*[^, \t]"
_QUOTED_TEXT = r'(?:[^"]*+"")*+(?:[^"]*[^" \t])?+'

# Matches a comma and the following field. The two empty groups record whether the field is quoted, and
# group 3 captures its content. Any text after a closing quote is preserved, along with that quote.
_FIELD = (
    rf',{_WHITESPACE}(?:"{_WHITESPACE}()|())'
    rf'(\1{_QUOTED_TEXT}(?:{_WHITESPACE}"{_PLAIN_TEXT})?+|\2(?:{_PLAIN_TEXT})?+)[^,]*+'
)

_CLOSED_FIELD = rf'{_WHITESPACE}(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_OPEN_FIELD = rf'{_WHITESPACE}"(?:[^"]++|"")*+\z'


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes, spaces and tabs, and append an empty sentinel.

    An unterminated quoted field consumes the sentinel; see :func:`is_unclosed`.
    """
    padded = F.concat(F.lit(","), record, F.lit(","))
    needs_regex = (
        record.contains('"')
        | record.contains("\t")
        | padded.contains(", ")
        | padded.contains(" ,")
    )
    simple_split = F.split(F.concat(record, F.lit(",")), ",")
    return F.when(
        needs_regex, F.regexp_extract_all(padded, F.lit(_FIELD), 3)
    ).otherwise(simple_split)


def is_unclosed(fields: Column) -> Column:
    return F.element_at(fields, -1) != ""


def count_fields(fields: Column) -> Column:
    return F.size(fields) - 1


def unescaped(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*NULL_VALUES), text)


def parse_header(header: Column) -> Column:
    """Split a header line into fields, ignoring any leading byte-order mark."""
    return F.regexp_extract_all(
        F.regexp_replace(header, "^\N{BYTE ORDER MARK}?", ","), F.lit(_FIELD), 3
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted field. It must start at a field boundary."""
    return text.contains('"') & text.rlike(rf"\A(?:{_CLOSED_FIELD},)*+{_OPEN_FIELD}")


def can_continue_quotes(line: Column) -> Column:
    """Check whether a line can continue a multiline field: its first unescaped quote, if any, must end a field."""
    return ~line.contains('"') | line.rlike(
        rf'\A(?:[^"]++|"")*+(?:\z|"{_WHITESPACE}(?:,|\r?\z))'
    )


def count_separators(text: Column) -> Column:
    """Count the unquoted commas in ``text``, which must start at a field boundary."""
    return F.regexp_count(F.concat(F.lit(","), text), F.lit(_FIELD)) - 1
