"""String formatting and parsing expressions."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, when

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,9}(\.[0-9]+)? *\z"
_ONE_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9])?"


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` from ``values``, falling back to the column of that name. Nulls render as empty strings."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(lit(text))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat_ws("", *parts)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is significant and is preserved."""
    return when(text != "", text)


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date as a midnight timestamp. Return null for invalid input."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date")).cast("timestamp_ntz")


def parse_whole_number(text: Column) -> Column:
    """Parse a plain decimal string as an integer, rounding half away from zero. Return null for invalid input."""
    # Truncate to one decimal place to avoid double rounding: the cast could otherwise round 0.49 up to 0.5 first.
    truncated = regexp_extract(text, _ONE_DECIMAL_PATTERN, 0).try_cast("decimal(10,1)")
    return when(text.rlike(_NUMBER_PATTERN), F.round(truncated).cast("int"))
