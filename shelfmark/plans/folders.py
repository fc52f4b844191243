"""Names for album folders that are off the naming pattern."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import first_value, last_segment, parent_of
from shelfmark.operators.completeness import folder_at
from shelfmark.plans import file_op

LAST_ROUND = r"(?s)^.*\(([^()]*)\)"
LAST_SQUARE = r"(?s)^.*\[([^\[\]]*)\]"


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """Each folder's most frequent value, ties to the lowest; NULL and '' never count."""
    counts = rows.filter(F.col(column) != "").groupBy("src", column).agg(F.count("*").alias("n"))
    return counts.groupBy("src").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column))


def repair_folder_names(classified: DataFrame, folders: DataFrame, reads: DataFrame) -> DataFrame:
    """One row for every album folder whose name does not follow '<album> (<year>) [<format>]'.

    Album and year come from the tags of the readable audio files below it, year and format rather
    from the name where it has them. ``status`` is 'planned', 'clash' when the new name is taken in
    the listing or wanted by another folder, or 'incomplete' when a part is missing or cannot
    stand in a folder name. ``dst`` is set for planned renames alone.
    """
    odd = folders.filter(~F.col("parsed")).select(F.col("path").alias("src"))
    audio = classified.filter("kind = 'audio'").select("path", "ext", folder_at(2).alias("src")).join(
        odd, "src", "left_semi")
    tagged = audio.join(reads.filter("error is null").select("path", "tags"), "path").select(
        "src", F.upper(F.substring("ext", 2, 10)).alias("extension"),
        F.regexp_replace(first_value(F.col("tags"), "album"), r"^\s+|\s+$", "").alias("album"),
        F.regexp_extract(first_value(F.col("tags"), "date"), "^[0-9]{4}", 0).alias("date"))
    parts = [tagged.groupBy("src").agg(F.count("*").alias("n_tracks")),
             *[_most_frequent(tagged, c) for c in ("album", "date", "extension")]]
    found = reduce(lambda a, b: a.join(b, "src", "left"), parts, odd)

    def given(pattern: str) -> Column:
        return F.regexp_extract(last_segment(F.col("src")), pattern, 1)

    year = F.when(given(LAST_ROUND).rlike("^[0-9]{4}"), given(LAST_ROUND)).otherwise(F.col("date"))
    name = F.concat("album", F.lit(" ("), year, F.lit(") ["), F.coalesce(F.nullif(given(LAST_SQUARE), F.lit("")), "extension"),
                    F.lit("]"))
    named = found.withColumn("target", F.when(~name.rlike(r"[/\n\r]"), F.concat(parent_of(F.col("src")), F.lit("/"), name)))
    wanted = named.filter("target is not null").groupBy("target").agg(F.count("*").alias("n_wanting"))
    taken = classified.select(F.col("path").alias("target"), F.lit(True).alias("taken"))
    status = (F.when(F.col("target").isNull(), "incomplete").when(F.col("taken") | (F.col("n_wanting") > 1), "clash")
              .otherwise("planned"))
    return named.join(wanted, "target", "left").join(taken, "target", "left").select(
        "src", F.coalesce("n_tracks", F.lit(0)).cast("long").alias("n_tracks"), status.alias("status"),
        F.when(status == "planned", F.col("target")).alias("dst"))


def folder_renames(repaired: DataFrame) -> DataFrame:
    """The planned renames as file operations."""
    return file_op(repaired.filter("status = 'planned'"), "rename", F.col("src"), F.col("dst"), "folder_name")
