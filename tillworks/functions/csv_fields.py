"""Parse CSV lines whose field count is only known from the file header.

`from_csv` requires a fixed schema and reports neither a line's field count nor an unclosed final
quote, so lines are split with a regex instead. All quantifiers are possessive, so lines of any
length are matched without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from tillworks.functions.columns import ColumnOrName

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote extends to the end of the line."""
    pattern = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
    return regexp_extract_all(concat(lit(","), line), lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def field_value(fields: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is null or out of range."""
    return unquote(get(fields, index))


def has_unclosed_quote(fields: ColumnOrName) -> Column:
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_TEXT}\z')
