"""Path and file-name expressions on '/'-separated path strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_ext(name: Column) -> Column:
    """Extension from the last '.' to the end of a file name.

    '' when the name has no '.', when the only '.' is the first character
    (as in '.DS_Store'), or when the name ends in '.'.
    """
    return F.regexp_extract(name, r"(?s)^.+(\.[^.]+)$", 1)


def file_stem(name: Column, ext: Column) -> Column:
    """The name without its extension."""
    return name.substr(F.lit(1), F.length(name) - F.length(ext))


def last_segment(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_of(path: Column) -> Column:
    """Path without its last '/'-segment."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)
