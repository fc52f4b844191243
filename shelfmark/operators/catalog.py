"""Building the catalogue: current tag reads, classified entries, album
folders, and the albums, tracks, artists and errors tables.

Every function takes and returns DataFrames. Work is keyed on paths
(album path, file path), never on artist names, because one catch-all
artist folder may hold a large share of the library; per-key aggregations
are partial (map-side) so a hot key is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import file_ext, file_stem, first_value, parent_of

# Top-level folders that are not artists.
EXCLUDED_TOP_FOLDERS = (".stfolder", "Playlists")
# Audio file extensions, matched case-sensitively.
AUDIO_EXTS = (".mp3", ".ogg", ".m4a")
# Image file extensions, matched ignoring case.
IMAGE_EXTS = (".jpg", ".jpeg", ".gif", ".png", ".tif", ".tiff", ".webp", ".bmp")
# Album folder naming pattern: '<ALBUM> (<YEAR>) [<FORMAT>]', unanchored.
ALBUM_FOLDER_PATTERN = r"(.+) \((.+)\) \[(.+)\]"
# Tag keys whose first value becomes a tracks column.
TRACK_TAG_COLUMNS = (
    ("tagname", "title"),
    ("tracknum", "tracknumber"),
    ("discnum", "discnumber"),
    ("tagartist", "artist"),
    ("tagalbum", "album"),
    ("tagyear", "date"),
    ("tagalbumartist", "albumartist"),
    ("composer", "composer"),
    ("genre", "genre"),
)

MIB = 1048576.0


# ---- tag reads --------------------------------------------------------------

# Columns of a read carried along with the current read. Embedded
# pictures are left out: they are large and only one job needs them
# (see ``current_pictures``).
READ_PAYLOAD = ("tags", "frames", "duration_s")


def current_reads(raw_tags: DataFrame, payload: tuple[str, ...] = READ_PAYLOAD) -> DataFrame:
    """One current read per path: the greatest read_at, then read_id.

    Repeated deliveries of a read are identical rows, so they count once in
    ``n_reads``. Aggregating (rather than ranking in a window) lets Spark
    combine each path's reads map-side before the shuffle, so a file read
    very many times does not land whole in one task. Reads are counted apart
    from the payload, which a distinct count would shuffle twice.

    Columns: path, read_id, read_at, n_reads, failed, had_failure, the
    ``payload`` columns, error.
    """
    counts = raw_tags.groupBy("path").agg(
        F.count_distinct("read_id").alias("n_reads"),
        F.max(F.col("error").isNotNull()).alias("had_failure"),
    )
    return _latest_reads(raw_tags, payload).join(counts, "path", "left").select(
        "path", "read_id", "read_at", "n_reads", F.col("error").isNotNull().alias("failed"),
        "had_failure", *payload, "error")


def _latest_reads(raw_tags: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    columns = ("read_id", "read_at", *payload, "error")
    keys = [c for c in ("album_path", "path") if c in raw_tags.columns]
    return raw_tags.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.struct("read_at", "read_id")).alias("cur")
    ).select(*keys, *[F.col(f"cur.{c}").alias(c) for c in columns])


def track_reads(raw_tags: DataFrame) -> DataFrame:
    """Current read of each file with only what :func:`build_tracks` needs of it.

    Lyrics and the like are large, and are left out before reads are shuffled."""
    needed = _shown_tags(raw_tags, "read_id", "read_at")
    return _latest_reads(needed, tuple(c for c in needed.columns if c not in ("path", "read_id", "read_at", "error")))


def reads_by_album(raw_tags: DataFrame, tags: tuple[str, ...], frames: Callable[[Column], Column],
                   picture: str) -> DataFrame:
    """Current readable read of each file, beside its folder, with only the given
    ``tags``, the ``frames`` that a condition picks and, of the pictures under the key
    ``picture``, their size and first byte.

    Columns: album_path, path, tags, frames, pictures, duration_s (NULL), error (NULL).
    """
    kept = F.transform(F.filter("pictures", lambda p: p["key"] == picture), lambda p: F.struct(
        p["key"].alias("key"), p["mime"].alias("mime"), F.substring(p["data"], 1, 1).alias("data"),
        F.length(p["data"]).cast("long").alias("size_bytes")))
    slim = raw_tags.select(
        parent_of(F.col("path")).alias("album_path"), "path", "read_id", "read_at",
        F.map_filter("tags", lambda k, v: k.isin(*tags)).alias("tags"), F.filter("frames", frames).alias("frames"),
        kept.alias("pictures"), "error")
    n = int(raw_tags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = _latest_reads(slim.repartition(n, "album_path"), ("tags", "frames", "pictures"))
    return latest.filter(F.col("error").isNull()).select(
        "album_path", "path", "tags", "frames", "pictures", F.lit(None).cast("long").alias("duration_s"), "error")


def _shown_tags(reads: DataFrame, *others: str) -> DataFrame:
    picture = F.when(F.coalesce(F.array_contains("frames", "APIC:"), F.lit(False)), 1).otherwise(0)
    return reads.select(
        "path", *others, *[first_value(F.col("tags"), key).alias(col) for col, key in TRACK_TAG_COLUMNS],
        F.coalesce(F.exists("frames", lambda f: f.startswith("COMM")), F.lit(False)).alias("comment_frame"),
        F.map_contains_key("tags", "comment").alias("comment_tag"),
        picture.alias("tagpicture"), "duration_s", "error")


def current_pictures(raw_tags: DataFrame, reads: DataFrame) -> DataFrame:
    """Embedded pictures of each file's current read: (path, pictures).

    Only reads that carry pictures are shuffled, once: the latest of each file,
    which is then matched to the current read's id."""
    latest = raw_tags.filter(F.size("pictures") > 0).groupBy("path").agg(
        F.max_by(F.struct("read_id", "pictures"), F.struct("read_at", "read_id")).alias("last"))
    current = reads.filter(F.col("error").isNull()).select("path", F.col("read_id").alias("current_id"))
    # As a list, the ids are no join key, which would shuffle the pictures again.
    return latest.join(current, "path").filter(
        F.array_contains(F.array("current_id"), F.col("last.read_id"))).select("path", "last.pictures")


def current_tag_state(raw_tags: DataFrame) -> DataFrame:
    """The current-read summary per file, without the tag payload."""
    return current_reads(raw_tags, payload=()).select(
        "path", "read_id", "read_at", "n_reads", "failed", "had_failure"
    )


# ---- listing --------------------------------------------------------------

def classify_entries(entries: DataFrame) -> DataFrame:
    """Add ext, stem and kind to every entry.

    kind, first match wins: 'subfolder' for folders; 'audio' for the audio
    extensions exactly; 'hidden_image' / 'image' for image extensions in
    any case, by the hidden flag; else 'other'.
    """
    ext = file_ext(F.col("name"))
    kind = (
        F.when(F.col("is_dir"), "subfolder")
        .when(ext.isin(*AUDIO_EXTS), "audio")
        .when(F.lower(ext).isin(*IMAGE_EXTS) & F.col("is_hidden"), "hidden_image")
        .when(F.lower(ext).isin(*IMAGE_EXTS), "image")
        .otherwise("other")
    )
    return (
        entries.withColumn("ext", ext)
        .withColumn("stem", file_stem(F.col("name"), F.col("ext")))
        .withColumn("kind", kind)
    )


def artist_folders(entries: DataFrame,
                   excluded: tuple[str, ...] = EXCLUDED_TOP_FOLDERS) -> DataFrame:
    """Depth-1 folders that are artists: (artist_path, artist)."""
    return entries.filter(
        (F.col("depth") == 1) & F.col("is_dir") & ~F.col("name").isin(*excluded)
    ).select(F.col("path").alias("artist_path"), F.col("name").alias("artist"),
             F.col("modified").alias("artist_modified"))


def parse_album_folders(entries: DataFrame,
                        excluded: tuple[str, ...] = EXCLUDED_TOP_FOLDERS) -> DataFrame:
    """Depth-2 folders inside artist folders, split into name, year, format.

    The pattern is searched unanchored with greedy groups, so
    'X (1999) [MP3] [Bonus]' gives the format 'MP3] [Bonus'. A name that
    does not match has ``parsed`` false and NULL parts.

    Columns: path, artist, parsed, album_name, year, format, artist_path.
    """
    folders = entries.filter((F.col("depth") == 2) & F.col("is_dir")).select(
        "path", "parent", "name")
    artists = artist_folders(entries, excluded)
    joined = folders.join(artists, folders["parent"] == artists["artist_path"])
    parsed = F.col("name").rlike(ALBUM_FOLDER_PATTERN)

    def part(i: int) -> Column:
        return F.when(parsed, F.regexp_extract("name", ALBUM_FOLDER_PATTERN, i))

    return joined.select(
        "path", "artist", parsed.alias("parsed"),
        part(1).alias("album_name"), part(2).alias("year"), part(3).alias("format"),
        "artist_path",
    )


def album_list(classified: DataFrame, folders: DataFrame) -> DataFrame:
    """Albums and sub-albums from parsed album folders.

    A parsed folder directly holding an audio file is one album. Otherwise
    each child folder is a sub-album '<album_name> <child name>' with the
    parent's artist, year and format. A folder with neither gives nothing.

    Columns: path, album_name, artist, year, format, artist_path, folder_path
    (the depth-2 folder the album's name was parsed from).
    """
    parsed = folders.filter("parsed")
    audio_parents = classified.filter(F.col("kind") == "audio").select(
        F.col("parent").alias("path"))
    direct = parsed.join(audio_parents, "path", "left_semi").select(
        "path", "album_name", "artist", "year", "format", "artist_path",
        F.col("path").alias("folder_path"))
    boxes = parsed.join(audio_parents, "path", "left_anti")
    children = classified.filter(F.col("is_dir")).select(
        F.col("parent").alias("folder_path"), F.col("path").alias("child_path"),
        F.col("name").alias("child_name"))
    sub = boxes.withColumnRenamed("path", "folder_path").join(
        children, "folder_path"
    ).select(
        F.col("child_path").alias("path"),
        F.concat_ws(" ", "album_name", "child_name").alias("album_name"),
        "artist", "year", "format", "artist_path", "folder_path",
    )
    return direct.unionByName(sub)


def album_contents(classified: DataFrame, albums: DataFrame) -> DataFrame:
    """Per album, counts and lists over its direct children.

    Only children of albums are aggregated (semi-join first), so no
    unbounded list, such as the children of the library root, is built.
    Zero counts and empty lists become NULL.
    """
    children = classified.join(
        albums.select(F.col("path").alias("parent")), "parent", "left_semi")
    other_ext = F.when((F.col("kind") == "other") & (F.col("ext") != ""), F.col("ext"))
    sub_name = F.when(F.col("kind") == "subfolder", F.col("name"))
    agg = children.groupBy("parent").agg(
        F.count_if(F.col("kind") == "audio").alias("tracks"),
        F.count_if(F.col("kind") == "image").alias("images"),
        F.count_if(F.col("kind") == "hidden_image").alias("hidden"),
        F.collect_list(sub_name).alias("subs"),
        F.collect_list(other_ext).alias("others"),
    )
    return agg.select(
        F.col("parent").alias("path"),
        F.nullif(F.col("tracks"), F.lit(0)).alias("tracks"),
        F.nullif(F.col("images"), F.lit(0)).alias("images"),
        F.nullif(F.col("hidden"), F.lit(0)).alias("hidden"),
        _joined(F.col("subs")).alias("subfolders"),
        _joined(F.col("others")).alias("other"),
    )


def _joined(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ","))


def build_tracks(classified: DataFrame, albums: DataFrame,
                 reads: DataFrame) -> DataFrame:
    """One row per readable audio file directly inside an album.

    ``reads`` is the output of :func:`track_reads` or :func:`current_reads`; a file counts as
    readable when its current read has no error. Reads that name their album's folder are
    joined on it too, which spares a shuffle where both tables are stored by it.
    """
    audio = classified.filter(F.col("kind") == "audio").select(
        "path", F.col("parent").alias("album_path"),
        F.col("stem").alias("filename"), "ext", "size_bytes")
    album_keys = albums.select(
        F.col("path").alias("album_path"), "artist",
        F.col("album_name").alias("album"))
    keys = [c for c in ("album_path", "path") if c in reads.columns]
    ok = (_shown_tags(reads, *keys[:-1]) if "tags" in reads.columns else reads).filter(F.col("error").isNull())
    t = audio.join(album_keys, "album_path").join(ok, keys)
    is_mp3 = F.col("ext") == ".mp3"
    comment = F.when(is_mp3, F.when(F.col("comment_frame"), 1).otherwise(0)).when(F.col("comment_tag"), 1)
    return t.select(
        "path", "artist", "album", "filename", *[col for col, _ in TRACK_TAG_COLUMNS],
        comment.cast("int").alias("tagcomment"),
        F.bround(F.col("size_bytes") / F.lit(MIB), 2).cast("decimal(18,2)").alias("filesize"),
        "album_path", "ext",
        F.col("tagpicture").cast("int").alias("tagpicture"),
        "duration_s",
    )


def build_albums(albums: DataFrame, contents: DataFrame,
                 tracks: DataFrame) -> DataFrame:
    """The albums table: parsed parts, contents and total track size."""
    sizes = tracks.groupBy("album_path").agg(
        F.sum("filesize").cast("decimal(18,2)").alias("size"))
    return (
        albums.join(contents, "path", "left")
        .join(sizes.withColumnRenamed("album_path", "path"), "path", "left")
        .select("path", "album_name", "artist", "tracks", "year", "format",
                "images", "hidden", "subfolders", "other", "size")
    )


def build_artists(entries: DataFrame, classified: DataFrame, albums: DataFrame,
                  tracks: DataFrame,
                  excluded: tuple[str, ...] = EXCLUDED_TOP_FOLDERS) -> DataFrame:
    """The artists table: one row per artist folder."""
    artists = artist_folders(entries, excluded)
    album_counts = albums.groupBy("artist").agg(F.count("*").alias("albums"))
    track_counts = tracks.groupBy("artist").agg(
        F.count("*").alias("tracks"),
        F.sum("filesize").cast("decimal(18,2)").alias("size"))
    loose = classified.filter(~F.col("is_dir") & (F.col("ext") != "")).join(
        artists.select(F.col("artist_path").alias("parent")), "parent", "left_semi"
    ).groupBy("parent").agg(F.collect_list("ext").alias("exts"))
    return (
        artists.join(album_counts, "artist", "left")
        .join(track_counts, "artist", "left")
        .join(loose.withColumnRenamed("parent", "artist_path"), "artist_path", "left")
        .select(
            F.col("artist").alias("name"),
            F.col("artist_path").alias("path"),
            "albums", "tracks", "size",
            _joined(F.col("exts")).alias("other"),
            F.date_format("artist_modified", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("modified"),
        )
    )


def scan_errors(classified: DataFrame, albums: DataFrame,
                reads: DataFrame) -> DataFrame:
    """Albums holding audio files that have no current read or whose
    current read failed, with the failure and audio-file counts."""
    audio = classified.filter(F.col("kind") == "audio").select(
        "path", F.col("parent").alias("album_path"))
    audio = audio.join(
        albums.select(F.col("path").alias("album_path")), "album_path", "left_semi")
    status = reads.select("path", F.col("error").isNull().alias("ok"))
    per_album = audio.join(status, "path", "left").groupBy("album_path").agg(
        F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("errors"),
        F.count("*").alias("tracks"),
    ).filter(F.col("errors") > 0)
    return per_album.join(
        albums.select(F.col("path").alias("album_path"), "artist",
                      F.col("album_name").alias("album")),
        "album_path",
    ).select("album_path", "artist", "album", "errors", "tracks")
