"""Plans over any tag: undoing changes, filling in what is missing, one spelling for each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.names import name_forms
from shelfmark.plans import tag_edit
from shelfmark.plans.names import PLACEHOLDER_ALBUMARTISTS

# '03 - Echo': a number, something between, and the title.
NUMBERED_FILE = r"(?s)^([0-9]{1,3})[\s._-]+(.*[^\s._-].*)$"
_EDGES = r"^\s+|\s+$"


def undo_tag_changes(raw_tags: DataFrame, since: str) -> DataFrame:
    """Edits that put each file's tags back to what its last good read up to ``since`` said.

    Files without such a read, or without a good read since then, are left alone. Whole lists of
    values are compared; a missing tag, a NULL and an empty list are alike. Each file's two reads
    come from one partial aggregation, so repeated deliveries change nothing.
    """
    cutoff = F.lit(since).cast("timestamp_ntz")
    order = F.struct("read_at", "read_id")
    tags = F.coalesce("tags", F.create_map().cast(raw_tags.schema["tags"].dataType))
    states = raw_tags.withColumn("tags", tags).groupBy("path").agg(
        F.max_by("tags", F.when(F.col("error").isNull() & (F.col("read_at") <= cutoff), order)).alias("before"),
        F.max_by(F.struct("read_at", "error", "tags"), order).alias("now"))
    changed = states.filter(F.col("before").isNotNull() & F.col("now.error").isNull() & (F.col("now.read_at") > cutoff))
    names = F.array_union(F.map_keys("before"), F.map_keys("now.tags"))

    def values(tags: str):
        found = F.try_element_at(tags, F.col("tag"))
        return F.when(F.size(found) > 0, found)

    edits = changed.select("path", "before", F.col("now.tags").alias("now"), F.explode(names).alias("tag")).select(
        "path", "tag", values(F.col("now")).alias("old_values"), values(F.col("before")).alias("new_values"))
    return edits.filter(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(
        "path", "tag", F.when(F.col("new_values").isNull(), "delete").otherwise("set").alias("op"),
        "old_values", "new_values", F.lit("undo").alias("rule"))


def unify_genres(tracks: DataFrame, reads: DataFrame) -> DataFrame:
    """Retag genres to the spelling that most tracks use, ties to the lowest.

    Spellings of one genre have the same letters and numbers. Tracks with several genres count,
    but are not edited, since an edit would drop the others.
    """
    counts = tracks.filter("genre is not null").groupBy("genre").agg(F.count("*").alias("n"))
    spelled = counts.withColumn("key", name_forms("genre")["letters"]).filter("key <> ''")
    preferred = spelled.groupBy("key").agg(F.min(F.struct(-F.col("n"), "genre"))["genre"].alias("preferred"))
    changes = spelled.join(preferred, "key").filter("genre <> preferred").select("genre", "preferred")
    single = reads.filter(F.size(F.try_element_at("tags", F.lit("genre"))) == 1).select("path")
    found = tracks.select("path", "genre").join(changes, "genre").join(single, "path", "left_semi")
    return tag_edit(found, "genre", "set", F.col("genre"), F.col("preferred"), "genre_spelling")


def fill_missing_tags(tracks: DataFrame) -> DataFrame:
    """Titles, track numbers, artists and albums for tracks that lack them.

    Artist and album are what the album's other tracks agree on, or else the folder's; a folder
    named after a placeholder gives no artist. Title and number come from the file name.
    """
    def agreed(column: str):
        one = F.when(F.min(column) == F.max(column), F.min(column))
        return F.when(F.regexp_replace(one, _EDGES, "") != "", one).alias(f"agreed_{column}")

    shared = tracks.groupBy("album_path").agg(agreed("tagartist"), agreed("tagalbum"))
    number = F.regexp_extract("filename", NUMBERED_FILE, 1)
    title = F.when(number == "", F.col("filename")).otherwise(F.regexp_extract("filename", NUMBERED_FILE, 2))
    artist = F.when(~F.col("artist").isin(*PLACEHOLDER_ALBUMARTISTS), F.coalesce("agreed_tagartist", "artist"))
    new = F.array(*[F.struct(F.lit(tag).alias("tag"), F.when(F.col(column).isNull(), value).alias("value"))
                    for tag, column, value in (
                        ("title", "tagname", F.regexp_replace(title, _EDGES, "")),
                        ("tracknumber", "tracknum", F.when(number != "", number.cast("int").cast("string"))),
                        ("artist", "tagartist", artist),
                        ("album", "tagalbum", F.coalesce("agreed_tagalbum", "album")))])
    lacking = tracks.filter("tagname is null or tracknum is null or tagartist is null or tagalbum is null")
    found = lacking.join(shared, "album_path").select("path", F.explode(new).alias("new")).filter("new.value <> ''")
    return tag_edit(found, F.col("new.tag"), "set", None, F.col("new.value"), "missing_tag")
