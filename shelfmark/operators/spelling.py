"""Names that differ only in how they are written, or by a letter or two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.names import name_forms
from shelfmark.sources.store import cut_lineage

MAX_EDITS = 2
EDITS_PER_LETTERS = 5  # a name needs five letters for each edit


def group_name_mismatches(tracks: DataFrame, artist_findings: DataFrame, album_findings: DataFrame) -> DataFrame:
    """Findings of the artist and album audits by folder name and tag value.

    ``difference`` names the first step that makes the two equal: 'unicode' (composing), 'case',
    'space' or 'characters' (leaving letters and numbers). If none does, it is 'extra' where one
    then contains the other, else 'other'. Only distinct pairs are compared.
    """
    def rows(tag: str, column: str, folder: str, findings: DataFrame) -> DataFrame:
        return tracks.filter(F.col(column) != F.col(folder)).join(findings.select("album_path"), "album_path", "left_semi").select(
            F.lit(tag).alias("tag"), F.col(folder).alias("folder_name"), F.col(column).alias("tag_value"), "album_path")

    found = rows("artist", "tagartist", "artist", artist_findings).unionByName(
        rows("albumartist", "tagalbumartist", "artist", artist_findings)).unionByName(
        rows("album", "tagalbum", "album", album_findings))
    pairs = found.groupBy("tag", "folder_name", "tag_value", "album_path").agg(F.count("*").alias("n")).groupBy(
        "tag", "folder_name", "tag_value").agg(F.count("*").alias("n_albums"), F.sum("n").alias("n_tracks"))
    both = pairs.withColumn("a", name_forms("folder_name")).withColumn("b", name_forms("tag_value"))
    a, b = F.col("a.letters"), F.col("b.letters")
    difference = (F.when(F.col("a.composed") == F.col("b.composed"), "unicode")
                  .when(F.col("a.lower") == F.col("b.lower"), "case")
                  .when(F.col("a.unspaced") == F.col("b.unspaced"), "space")
                  .when((a == "") | (b == ""), "other").when(a == b, "characters")
                  .when(a.contains(b) | b.contains(a), "extra").otherwise("other"))
    return both.select("tag", "folder_name", "tag_value", difference.alias("difference"), "n_albums", "n_tracks")


def similar_artist_names(tracks: DataFrame) -> DataFrame:
    """Pairs of artist names, in folders or tags, that are at most two edits apart and at
    most one edit for every five letters of the longer one.

    Names are compared composed and lower-cased. A name cut into ``k + 1`` parts keeps one of them
    through ``k`` edits, moved by at most ``k`` places: names that share such a part are joined
    on it, and the edit distance is then worked out for these alone. No pair is missed.

    Names are written once, as every later step reads them. They are joined by sorting: packed,
    a million of them look small enough to broadcast, and would fill the driver's memory.
    """
    carried = tracks.select("path", F.explode(F.array_distinct(F.array(
        "artist", "tagartist", "tagalbumartist"))).alias("name")).filter("name is not null")
    names = cut_lineage(carried.groupBy("name").agg(F.count("*").alias("n")).withColumn(
        "text", name_forms("name")["lower"]), "artist-names")
    texts = names.select("text", F.length("text").alias("size")).distinct()
    edits = F.least(F.lit(MAX_EDITS), F.floor(F.col("size") / EDITS_PER_LETTERS)).cast("int")

    def part(size, n, k):  # where part k of n begins
        return F.floor(size * k / n).cast("int")

    # Longer names are cut; names that are as long or shorter offer every place where a part may lie.
    cut = texts.withColumn("edits", edits).filter("edits > 0").withColumn("k", F.explode(F.expr("sequence(0, edits)")))
    begin, end = (part(F.col("size"), F.col("edits") + 1, F.col("k") + i) for i in (0, 1))
    cut = cut.select(F.col("text").alias("long"), F.col("size").alias("long_size"), "edits", "k",
                     F.substring("text", begin + 1, end - begin).alias("part"))
    offers = texts.withColumn("more", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS)))).withColumn(
        "long_size", F.col("size") + F.col("more")).withColumn(
        "edits", F.least(F.lit(MAX_EDITS), F.floor(F.col("long_size") / EDITS_PER_LETTERS)).cast("int")).filter(
        "edits > 0 and more <= edits").withColumn("k", F.explode(F.expr("sequence(0, edits)"))).withColumn(
        "moved", F.explode(F.expr("sequence(-edits, edits)")))
    begin, end = (part(F.col("long_size"), F.col("edits") + 1, F.col("k") + i) for i in (0, 1))
    offers = offers.withColumn("at", begin + F.col("moved")).withColumn("length", end - begin).filter(
        "at >= 0 and at + length <= size").select(
        F.col("text").alias("short"), "long_size", "k", F.substring("text", F.col("at") + 1, F.col("length")).alias("part"))
    close = cut.join(offers.hint("merge"), ["long_size", "k", "part"]).filter("long <> short")
    distance = F.levenshtein("long", "short", MAX_EDITS)  # -1 where it is greater
    close = close.withColumn("distance", distance).filter("distance between 0 and edits").select(
        F.least("long", "short").alias("text"), F.greatest("long", "short").alias("other"), "distance").distinct()
    alike = close.unionByName(texts.select("text", F.col("text").alias("other"), F.lit(0).alias("distance")))
    left = names.select("text", F.col("name").alias("x"), F.col("n").alias("n_x"))
    right = names.select(F.col("text").alias("other"), F.col("name").alias("y"), F.col("n").alias("n_y"))
    pairs = alike.join(left.hint("merge"), "text").join(right.hint("merge"), "other").filter("distance > 0 or x < y")
    first = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"), "distance",
        F.when(first, F.col("n_x")).otherwise(F.col("n_y")).alias("tracks_a"),
        F.when(first, F.col("n_y")).otherwise(F.col("n_x")).alias("tracks_b"))
