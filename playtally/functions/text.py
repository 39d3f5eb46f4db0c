"""Unicode-aware, locale-independent trimming and case conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def lower(text: Column) -> Column:
    """Convert to lowercase using the root locale, so an executor with a Turkish locale still maps I to i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper(text: Column) -> Column:
    """Convert to uppercase using the root locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")
