"""Artist and album name plans: placeholder album artists, tag edits from
reviewer answers, and artist and album folder renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import parent_of
from shelfmark.operators.decisions import applied, latest_per
from shelfmark.plans import tag_edit

# Album-artist values that stand for "no real album artist".
PLACEHOLDER_ALBUMARTISTS = ("Various Artists", "Various", "VA", "Unknown Album")

# Tags each 'set' answer writes, with the track column holding the old
# value and the album column holding the new one.
SET_TARGETS = {
    "set_artist": (("artist", "tagartist", "artist"),),
    "set_albumartist": (("albumartist", "tagalbumartist", "artist"),),
    "set_both": (("artist", "tagartist", "artist"),
                 ("albumartist", "tagalbumartist", "artist")),
    "set_album": (("album", "tagalbum", "album"),),
}


def replace_various_albumartist(tracks: DataFrame,
                                placeholders: tuple[str, ...] = PLACEHOLDER_ALBUMARTISTS
                                ) -> DataFrame:
    """Replace a placeholder album artist with the folder artist, whatever
    the waivers say. Already-equal values give no row."""
    rows = tracks.filter(F.col("tagalbumartist").isin(*placeholders)
                         & (F.col("tagalbumartist") != F.col("artist")))
    return tag_edit(rows, "albumartist", "set", F.col("tagalbumartist"), F.col("artist"),
                    "albumartist_from_folder")


def plan_set_tags(routed: DataFrame, tracks: DataFrame) -> DataFrame:
    """Set artist, album artist, both or album to the folder's value on
    every track of the answered album; unchanged values give no row. When
    several answers touch one (path, tag), the latest answer's rule wins."""
    answers = applied(routed, *SET_TARGETS).select(
        "album_path", "action", "decided_at", "seq", "decision_id")
    targets = []
    for action, items in SET_TARGETS.items():
        for tag, old_col, new_col in items:
            targets.append(F.when(
                F.col("action") == action,
                F.struct(F.lit(tag).alias("tag"), F.col(old_col).alias("old_value"),
                         F.col(new_col).alias("new_value"))))
    rows = answers.join(tracks, "album_path").select(
        "path", "action", "decided_at", "seq", "decision_id",
        F.explode(F.filter(F.array(*targets), lambda x: x.isNotNull())).alias("t"),
    ).select("path", "action", "decided_at", "seq", "decision_id", "t.tag",
             "t.old_value", "t.new_value")
    rows = rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    order = F.struct("decided_at", "seq", "decision_id")
    best = rows.groupBy("path", "tag").agg(
        F.max_by(F.struct("old_value", "new_value", "action"), order).alias("w"))
    return best.select("path", "tag", F.lit("set").alias("op"), "w.old_value",
                       "w.new_value", F.col("w.action").alias("rule"))


def plan_delete_albumartist(routed: DataFrame, tracks: DataFrame) -> DataFrame:
    """Delete the album artist from every track of the answered album that
    carries one."""
    albums = applied(routed, "delete_albumartist").select("album_path").distinct()
    rows = tracks.join(albums, "album_path", "left_semi").filter(
        F.col("tagalbumartist").isNotNull())
    return tag_edit(rows, "albumartist", "delete", F.col("tagalbumartist"), None,
                    "delete_albumartist")


def _first_tag(tracks: DataFrame, column: str) -> DataFrame:
    """Per album, the value of ``column`` on its first track by path among
    tracks where it is not NULL."""
    return tracks.filter(F.col(column).isNotNull()).groupBy("album_path").agg(
        F.min_by(column, "path").alias(f"first_{column}"))


def _valid_name(name) -> F.Column:
    return name.isNotNull() & (name != "") & ~name.contains("/")


def plan_artist_rename(routed: DataFrame, tracks: DataFrame,
                       album_keys: DataFrame) -> DataFrame:
    """Rename the artist folder of an answered album to the answer's value,
    or to the first track's tag artist. The latest answer per folder wins.
    The new folder stays beside the old one."""
    answers = applied(routed, "rename_artist").select(
        "album_path", "value", "decided_at", "seq", "decision_id")
    answers = answers.join(_first_tag(tracks, "tagartist"), "album_path", "left").join(
        album_keys.select(F.col("path").alias("album_path"), F.col("artist_path").alias("src")),
        "album_path")
    target = F.when(F.coalesce(F.col("value"), F.lit("")) != "", F.col("value")).otherwise(
        F.col("first_tagartist"))
    answers = answers.withColumn("target", target)
    best = latest_per(answers, "src", "target")
    dst = F.concat(parent_of(F.col("src")), F.lit("/"), F.col("target"))
    return best.filter(_valid_name(F.col("target"))).select(
        F.lit("rename").alias("op"), "src", dst.alias("dst"),
        F.lit("rename_artist").alias("rule")).filter(F.col("dst") != F.col("src"))


def plan_album_rename(routed: DataFrame, tracks: DataFrame,
                      album_keys: DataFrame) -> DataFrame:
    """Rename an answered album's folder (for a sub-album, its parent) to
    the answer's value or the first track's album tag, keeping year and
    format. The latest answer per folder wins."""
    answers = applied(routed, "rename_album").select(
        "album_path", "value", "decided_at", "seq", "decision_id")
    answers = answers.join(_first_tag(tracks, "tagalbum"), "album_path", "left").join(
        album_keys.select(F.col("path").alias("album_path"), F.col("folder_path").alias("src"),
                          "year", "format"),
        "album_path")
    new = F.when(F.coalesce(F.col("value"), F.lit("")) != "", F.col("value")).otherwise(
        F.col("first_tagalbum"))
    answers = answers.withColumn("new", new)
    best = latest_per(answers, "src", "new", "year", "format")
    dst = F.concat(parent_of(F.col("src")), F.lit("/"), F.col("new"), F.lit(" ("),
                   F.col("year"), F.lit(") ["), F.col("format"), F.lit("]"))
    return best.filter(_valid_name(F.col("new"))).select(
        F.lit("rename").alias("op"), "src", dst.alias("dst"),
        F.lit("rename_album").alias("rule")).filter(F.col("dst") != F.col("src"))
