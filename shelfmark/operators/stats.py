"""Collection statistics and tag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import year_of

# Histogram measures: (name, bin width).
FORMAT_MEASURES = (("size_mib", 1.0), ("mib_per_minute", 0.25), ("duration_min", 0.5))


def mp4_key_rows(tracks: DataFrame, reads: DataFrame) -> DataFrame:
    """(album_path, path, frame) for MP4 tracks without a comment flag."""
    m4a = tracks.filter((F.col("ext") == ".m4a") & F.col("tagcomment").isNull()).select(
        "album_path", "path")
    return m4a.join(reads.select("path", "frames"), "path").select(
        "album_path", "path", F.explode(F.array_distinct("frames")).alias("key"))


def mp4_tag_key_frequency(tracks: DataFrame, reads: DataFrame) -> DataFrame:
    """Number of MP4 files without a comment flag carrying each raw key."""
    return mp4_key_rows(tracks, reads).groupBy("key").agg(
        F.count("*").alias("occurrences"))


def profile_mp4_tags(tracks: DataFrame, reads: DataFrame) -> DataFrame:
    """Per album among tracks without a comment flag: the union of raw keys
    of its MP4 files, their number, and whether other formats were caught."""
    scope = tracks.filter(F.col("tagcomment").isNull())
    counts = scope.groupBy("album_path").agg(
        F.count_if(F.col("ext") == ".m4a").alias("n_mp4"),
        F.bool_or(F.col("ext") != ".m4a").alias("has_non_mp4"))
    keys = mp4_key_rows(tracks, reads).groupBy("album_path").agg(
        F.collect_set("key").alias("keys"))
    return counts.join(keys, "album_path", "left").select(
        "album_path",
        F.when(F.size(F.coalesce("keys", F.array())) > 0,
               F.array_join(F.array_sort("keys"), ", ")).alias("keys"),
        "n_mp4", "has_non_mp4")


def year_distribution(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks by tag year and albums by folder year (first four characters
    when they are four digits)."""
    t = tracks.select(year_of(F.col("tagyear")).alias("year")).filter(
        F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("n_tracks"))
    a = albums.select(year_of(F.col("year")).alias("year")).filter(
        F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("n_albums"))
    return t.join(a, "year", "full").select(
        F.col("year").cast("int"),
        F.coalesce("n_tracks", F.lit(0)).alias("n_tracks"),
        F.coalesce("n_albums", F.lit(0)).alias("n_albums"))


def format_distribution(tracks: DataFrame, min_size_mib: float = 1.0) -> DataFrame:
    """Histograms per format of size, size per minute and duration, over
    tracks of at least ``min_size_mib``."""
    size = F.col("filesize").cast("double")
    minutes = F.col("duration_s").cast("double") / 60.0
    values = F.array(
        F.struct(F.lit("size_mib").alias("measure"), size.alias("value"),
                 F.lit(1.0).alias("width")),
        F.struct(F.lit("mib_per_minute").alias("measure"),
                 F.when(F.col("duration_s") > 0, size / minutes).alias("value"),
                 F.lit(0.25).alias("width")),
        F.struct(F.lit("duration_min").alias("measure"), minutes.alias("value"),
                 F.lit(0.5).alias("width")),
    )
    rows = tracks.filter(F.col("filesize") >= F.lit(min_size_mib)).select(
        "ext", F.explode(values).alias("m")).filter(F.col("m.value").isNotNull())
    binned = rows.select("ext", F.col("m.measure").alias("measure"),
                         F.floor(F.col("m.value") / F.col("m.width")).cast("long").alias("bin"),
                         F.col("m.width").alias("width"))
    return binned.groupBy("measure", "ext", "bin", "width").agg(F.count("*").alias("n")).select(
        "measure", "ext", "bin", (F.col("bin") * F.col("width")).cast("double").alias("lower"), "n")


def approx_distinct_tag_values(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tag key: files carrying it (exact) and an estimate of distinct
    first values (HyperLogLog++, relative standard deviation ``rsd``)."""
    pairs = reads.filter(F.col("error").isNull()).select(
        F.explode("tags").alias("key", "values"))
    return pairs.groupBy("key").agg(
        F.count("*").alias("n_files"),
        F.approx_count_distinct(F.try_element_at("values", F.lit(1)), rsd).cast("double")
        .alias("distinct_values"))


def approx_duration_quantiles(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per format
    (rank error about 1/``accuracy``)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return tracks.filter(F.col("duration_s").isNotNull()).groupBy("ext").agg(
        F.count("*").alias("n_tracks"), q.alias("q")).select(
        "ext", "n_tracks", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def collection_totals(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Albums, tracks, size and play time by decade, format and artist, with subtotals.

    ``level`` names what a row is for: 'all', 'decade', 'format' (within a decade) or 'artist'
    (within a decade and format). The decade is that of the folder's year; folders without one
    form a group of their own. Tracks are first added up by album and format, which leaves
    little to count for the subtotals.
    """
    decade = F.when(F.col("year").rlike("^[0-9]{4}"), F.floor(F.substring("year", 1, 4).cast("int") / 10).cast("int") * 10)
    years = albums.select(F.col("path").alias("album_path"), decade.alias("decade"))
    by_album = tracks.groupBy("album_path", "ext", "artist").agg(
        F.count("*").alias("n_tracks"), F.sum("filesize").alias("size"), F.sum("duration_s").alias("seconds"))
    sums = [F.sum(c).alias(c) for c in ("n_tracks", "size", "seconds")]
    levels = by_album.join(years, "album_path").rollup("decade", "ext", "artist").agg(
        F.grouping_id().alias("id"), F.count_distinct("album_path").alias("n_albums"), *sums)
    named = levels.filter("id < 7").withColumn("level", F.when(F.col("id") == 3, "decade").when(
        F.col("id") == 1, "format").otherwise("artist"))
    # An album has one decade. Without any album there is still a row for the whole.
    whole = named.filter("level = 'decade'").agg(F.sum("n_albums").alias("n_albums"), *sums).select(
        F.lit("all").alias("level"), F.lit(None).cast("int").alias("decade"),
        *[F.lit(None).cast("string").alias(c) for c in ("ext", "artist")], "n_albums", "n_tracks", "size", "seconds")
    columns = whole.columns
    numbers = {"n_albums": "long", "n_tracks": "long", "size": "decimal(18,2)", "seconds": "long"}
    return named.select(columns).unionByName(whole).select(*columns[:4], *[
        F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in numbers.items()])


def player_albums(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Albums as a player shows them that goes by tags alone.

    It lists a track under its album artist, or its artist where that is NULL, and its album tag.
    ``n_folders`` counts the folders that such an album is spread over (the discs of a box set share
    one), and ``n_elsewhere`` the tracks of these folders that the player lists under other albums.
    """
    folders = albums.select(F.col("path").alias("album_path"), "folder_path")
    shown = tracks.join(folders, "album_path").groupBy(
        F.coalesce("tagalbumartist", "tagartist").alias("player_artist"), F.col("tagalbum").alias("player_album"),
        F.col("folder_path").alias("folder")).agg(F.count("*").alias("n"))
    in_folder = shown.groupBy("folder").agg(F.sum("n").alias("in_folder"))
    return shown.join(in_folder, "folder").groupBy("player_artist", "player_album").agg(
        F.sum("n").alias("n_tracks"), F.count("*").alias("n_folders"),
        (F.sum("in_folder") - F.sum("n")).alias("n_elsewhere"))
