"""Audits: findings where a track's tags disagree with its folder layout.

Each audit is a filter over the tracks table followed by a distinct
projection to albums, so it aggregates map-side before any shuffle, and
waiver exclusion is an anti join keyed on the album path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.waivers import exclude_multidisc, exclude_waived

ALBUM_COLS = ("album_path", "artist", "album")


def album_tag_mismatch(tracks: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One row per unwaived album and distinct album tag that differs,
    byte for byte, from the album's name. NULL tags never differ."""
    found = tracks.filter(
        F.col("tagalbum").isNotNull() & (F.col("tagalbum") != F.col("album"))
    ).select(*ALBUM_COLS, "tagalbum").distinct()
    return exclude_waived(found, exceptions, "Album")


def artist_mismatch(tracks: DataFrame, exceptions: DataFrame,
                    mode: str = "any") -> DataFrame:
    """Unwaived albums with a track whose artist tags differ from the folder.

    mode 'any': tag artist or album artist differs; 'both': both differ;
    'no_albumartist': tag artist differs and the album artist is NULL.
    Comparison is byte for byte and a NULL tag never differs.
    """
    art = F.col("tagartist") != F.col("artist")
    alb = F.col("tagalbumartist") != F.col("artist")
    cond = {
        "any": F.coalesce(art, F.lit(False)) | F.coalesce(alb, F.lit(False)),
        "both": F.coalesce(art & alb, F.lit(False)),
        "no_albumartist": F.coalesce(art, F.lit(False)) & F.col("tagalbumartist").isNull(),
    }[mode]
    found = tracks.filter(cond).select(*ALBUM_COLS).distinct()
    return exclude_waived(found, exceptions, "Artist")


def album_tag_variants(tracks: DataFrame, albums: DataFrame | None = None) -> DataFrame:
    """Distinct tag artists and album artists per album, NULL included,
    with the number of tracks carrying each and whether it equals the
    folder artist."""
    pairs = tracks.select(
        "album_path", "artist",
        F.explode(F.array(
            F.struct(F.lit("artist").alias("tag"), F.col("tagartist").alias("value")),
            F.struct(F.lit("albumartist").alias("tag"), F.col("tagalbumartist").alias("value")),
        )).alias("tv"),
    ).select("album_path", "artist", "tv.tag", "tv.value")
    grouped = pairs.groupBy("album_path", "artist", "tag", "value").agg(
        F.count("*").alias("n_tracks"))
    return grouped.select(
        "album_path", "tag", "value", "n_tracks",
        F.coalesce(F.col("value") == F.col("artist"), F.lit(False)).alias("matches_folder"),
    )


def mixed_disc_albums(tracks: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Unwaived albums whose tracks carry more than one distinct disc
    value, NULL counting as a value of its own, with at least one
    non-NULL value. Values compare as text."""
    grouped = tracks.groupBy(*ALBUM_COLS).agg(
        F.collect_set(F.struct("discnum")).alias("vals"),
        F.count("discnum").alias("n_set"),
    ).filter((F.col("n_set") > 0) & (F.size("vals") > 1))
    grouped = exclude_multidisc(grouped, exceptions)
    shown = F.transform("vals", lambda v: F.coalesce(v["discnum"], F.lit("NULL")))
    return grouped.select(
        *ALBUM_COLS,
        F.size("vals").cast("long").alias("n_values"),
        F.array_join(F.array_sort(shown), ",").alias("discs"),
    )


def disc_tracklist(tracks: DataFrame, mixed: DataFrame) -> DataFrame:
    """Numbered track lists of the mixed-disc albums; position follows the
    byte order of paths from 1, and a NULL or '0' disc is bogus."""
    rows = tracks.join(mixed.select("album_path"), "album_path", "left_semi")
    w = Window.partitionBy("album_path").orderBy("path")
    return rows.select(
        "album_path",
        F.row_number().over(w).cast("long").alias("position"),
        "path", "discnum", "tracknum", "tagname",
        (F.col("discnum").isNull() | (F.col("discnum") == "0")).alias("bogus"),
    )


def long_year_tracks(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks whose date tag is longer than four characters, with their
    album's folder year."""
    years = albums.select(F.col("path").alias("album_path"), "year")
    return tracks.filter(F.length("tagyear") > 4).join(years, "album_path").select(
        "path", "album_path", "artist", "album", "year", "tagyear", "ext")


def year_conflicts(long_years: DataFrame) -> DataFrame:
    """One row per album whose long dates disagree with the folder year in
    their first four characters, with the sorted distinct values."""
    bad = long_years.filter(F.substring("tagyear", 1, 4) != F.col("year"))
    return bad.groupBy("album_path", "artist", "album", "year").agg(
        F.array_join(F.array_sort(F.collect_set("tagyear")), ", ").alias("tagged"),
        F.count("*").alias("n_tracks"),
    ).select("album_path", "artist", "album", "year", "tagged", "n_tracks")


def embedded_picture_albums(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Albums with tracks embedding a picture, and whether the folder
    already holds a visible image."""
    per = tracks.filter(F.col("tagpicture") == 1).groupBy("album_path").agg(
        F.count("*").alias("n_tracks"))
    return per.join(
        albums.select(F.col("path").alias("album_path"), "artist",
                      F.col("album_name").alias("album"), "images"),
        "album_path",
    ).select("album_path", "artist", "album", "n_tracks",
             F.col("images").isNotNull().alias("has_folder_image"))


def tracks_albums_by_name(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks joined to albums by (artist, album name), exposing the row
    multiplication when an artist has two albums named alike."""
    a = albums.select(F.col("path").alias("matched_album_path"),
                      F.col("artist").alias("a_artist"),
                      F.col("album_name").alias("a_album"))
    j = tracks.join(a, (tracks["artist"] == a["a_artist"]) & (tracks["album"] == a["a_album"]))
    return j.select("path", "matched_album_path", "artist", "album",
                    (F.col("matched_album_path") == F.col("album_path")).alias("same_path"))


def repeated_album_names(albums: DataFrame) -> DataFrame:
    """(artist, album name) pairs held by two or more album folders."""
    return albums.groupBy("artist", "album_name").agg(
        F.count("*").alias("n_paths"),
        F.array_join(F.array_sort(F.collect_list("path")), ", ").alias("paths"),
    ).filter(F.col("n_paths") >= 2)
