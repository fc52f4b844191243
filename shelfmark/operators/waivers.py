"""The waiver ledger (exceptions): excluding waived albums, pruning,
hygiene reports and recording new waivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import ascii_ilike

# Waiver types the audits write, in their canonical spelling.
KNOWN_TYPES = (
    "Artist DirChar",
    "Artist Info-AKA",
    "Artist Mix",
    "Album DirChars",
    "Album ExtraInfo",
    "Temp MultiDisc",
)
MULTIDISC = "Temp MultiDisc"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col):
    return F.translate(col, _UPPER, _LOWER)


def exclude_waived(findings: DataFrame, exceptions: DataFrame, family: str,
                   key: str = "album_path") -> DataFrame:
    """Drop findings whose album path has a waiver of type ``family`` + ' %'
    (ASCII case ignored, so 'artist mix' counts). A NULL waiver path waives
    nothing; an anti join, unlike NOT IN, is not emptied by it."""
    waived = exceptions.filter(
        F.col("path").isNotNull() & ascii_ilike(F.col("type"), f"{family} %")
    ).select(F.col("path").alias(key))
    return findings.join(waived, key, "left_anti")


def exclude_multidisc(df: DataFrame, exceptions: DataFrame,
                      artist: str = "artist", album: str = "album") -> DataFrame:
    """Drop rows whose (artist, album name) has a waiver of type exactly
    'Temp MultiDisc'."""
    waived = exceptions.filter(F.col("type") == MULTIDISC).select(
        F.col("artist").alias(artist), F.col("album").alias(album))
    return df.join(waived, [artist, album], "left_anti")


def prune_waivers(exceptions: DataFrame, albums: DataFrame) -> DataFrame:
    """Keep waivers whose path is an album path; repeats are kept."""
    return exceptions.join(
        albums.select("path").distinct(), "path", "left_semi"
    ).select("artist", "album", "type", "path")


def waiver_hygiene(exceptions: DataFrame, albums: DataFrame) -> DataFrame:
    """Copies of each distinct waiver, whether its type is known (ASCII case
    ignored) or exactly spelled, and whether its album exists."""
    groups = exceptions.groupBy("artist", "album", "type", "path").agg(
        F.count("*").alias("copies"))
    known_lower = [t.lower() for t in KNOWN_TYPES]
    album_paths = albums.select(F.col("path").alias("album_path"),
                                F.lit(True).alias("album_exists"))
    joined = groups.join(album_paths, groups["path"] == album_paths["album_path"], "left")
    return joined.select(
        "artist", "album", "type", "path", "copies",
        F.coalesce(ascii_lower(F.col("type")).isin(*known_lower), F.lit(False)).alias("known_type"),
        F.coalesce(F.col("type").isin(*KNOWN_TYPES), F.lit(False)).alias("exact_case"),
        F.coalesce(F.col("album_exists"), F.lit(False)).alias("album_exists"),
    )


# Waiver type prefix written for an 'except' answer of each audit.
_EXCEPT_PREFIX = {
    "artist_tag": "Artist ",
    "artist_no_albumartist": "Artist ",
    "album_tag": "Album ",
}


def record_waivers(exceptions: DataFrame, routed: DataFrame,
                   albums: DataFrame) -> DataFrame:
    """Upsert routed 'except' answers into the ledger.

    Result: every distinct existing row (new = false) plus one row per
    applied 'except' answer for an existing album, unless a row with the
    same path and the same type ignoring ASCII case is already there.
    Running it again on its own output adds nothing.
    """
    old = exceptions.distinct().withColumn("new", F.lit(False))
    prefix = F.coalesce(*[
        F.when(F.col("audit") == a, F.lit(p)) for a, p in _EXCEPT_PREFIX.items()
    ])
    wtype = F.when(F.col("audit") == "disc_number", F.lit(MULTIDISC)).otherwise(
        F.concat(prefix, F.col("value")))
    asked = routed.filter(
        (F.col("status") == "apply") & (F.col("action") == "except")
    ).select("album_path", wtype.alias("type")).filter(F.col("type").isNotNull())
    fresh = asked.join(
        albums.select(F.col("path").alias("album_path"), "artist",
                      F.col("album_name").alias("album")),
        "album_path",
    ).select("artist", "album", "type", F.col("album_path").alias("path"))
    fresh = fresh.withColumn("type_key", ascii_lower(F.col("type")))
    fresh = fresh.dropDuplicates(["path", "type_key"])
    existing = exceptions.select(
        "path", ascii_lower(F.col("type")).alias("type_key")).distinct()
    fresh = fresh.join(existing, ["path", "type_key"], "left_anti").drop("type_key")
    return old.unionByName(fresh.withColumn("new", F.lit(True)))
