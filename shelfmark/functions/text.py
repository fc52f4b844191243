"""Text, tag-value and URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_value(tags: Column, key: str) -> Column:
    """First value of a tag; NULL when the key is absent or its list empty."""
    return F.try_element_at(F.try_element_at(tags, F.lit(key)), F.lit(1))


def url_quote(text: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``text`` with uppercase hex.

    Only A-Z a-z 0-9 '_' '.' '-' '~' '/' stay as they are, so a space
    becomes '%20'. ``url_encode`` is form encoding; four replacements turn
    it into path quoting: its '+' can only come from a space (a literal '+'
    is already '%2B'), and it differs on '/', '~' and '*'.
    """
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("*"), F.lit("%2A"))


def year_of(text: Column) -> Column:
    """First four characters as an integer when they are four ASCII digits."""
    return F.when(
        text.rlike("^[0-9]{4}"), F.substring(text, 1, 4).cast("int")
    )


def join_sorted(values: Column, sep: str) -> Column:
    """Sort an array of strings by byte order and join it; NULL when empty."""
    joined = F.array_join(F.array_sort(values), sep)
    return F.when(F.size(values) > 0, joined)


def ascii_ilike(text: Column, pattern: str) -> Column:
    """SQL LIKE that ignores ASCII case only, as SQLite's LIKE does."""
    lowered = F.translate(
        text,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    return lowered.like(pattern.lower())
