"""Words of a text: runs of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SEPARATOR = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text in order; NULL stays NULL."""
    return F.array_remove(F.split(text, SEPARATOR), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; a NULL text has none."""
    return F.coalesce(F.size(word_array(F.coalesce(text, F.lit("")))), F.lit(0)).cast("long")
