"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from shelfmark.functions.paths import file_ext, file_stem, parent_of, last_segment
from shelfmark.functions.text import (
    first_value,
    url_quote,
    year_of,
    join_sorted,
    ascii_ilike,
)

__all__ = [
    "file_ext",
    "file_stem",
    "parent_of",
    "last_segment",
    "first_value",
    "url_quote",
    "year_of",
    "join_sorted",
    "ascii_ilike",
]
