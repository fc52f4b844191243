"""Cover-art plans: embedded pictures, hidden images, cover names and
covers fetched from album lookups.

Picture bytes stay out of shuffles until one row per album is chosen:
choices are made on paths and sizes, and only then joined to the bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import url_quote
from shelfmark.plans import tag_edit

# Image stems a player already recognises as the album cover (any case).
COVER_STEMS = ("cover", "folder", "front")
# Raw frame key of an embedded ID3 picture.
PICTURE_FRAME = "APIC:"
# Search link for albums no lookup could serve.
SEARCH_URL = "https://encyclopedia.example.org/w/index.php?search="


def plan_extract_picture(embedded: DataFrame, tracks: DataFrame,
                         pictures: DataFrame) -> DataFrame:
    """For albums with embedded pictures but no visible folder image, plan
    saving the first picture-bearing track's 'APIC:' picture as
    'folder.<subtype>' ('jpeg' written 'jpg'). No row for empty bytes.

    ``pictures`` holds (path, pictures) of current reads.

    Columns: op, src, dst, mime, data_length, data_sha256, rule, data.
    """
    albums = embedded.filter(~F.col("has_folder_image")).select("album_path")
    first = tracks.filter(F.col("tagpicture") == 1).join(
        albums, "album_path", "left_semi"
    ).groupBy("album_path").agg(F.min("path").alias("path"))
    pics = pictures.select(
        "path",
        F.try_element_at(
            F.filter("pictures", lambda p: p["key"] == PICTURE_FRAME), F.lit(1)
        ).alias("pic"),
    ).filter(F.col("pic").isNotNull())
    chosen = first.join(pics, "path")
    subtype = F.substring_index(F.col("pic.mime"), "/", -1)
    has_slash = F.col("pic.mime").contains("/")
    after_first_slash = F.when(
        has_slash, F.expr("substr(pic.mime, instr(pic.mime, '/') + 1)")).otherwise(subtype)
    ext = F.when(after_first_slash == "jpeg", F.lit("jpg")).otherwise(after_first_slash)
    return chosen.filter(F.length("pic.data") > 0).select(
        F.lit("create").alias("op"),
        F.col("path").alias("src"),
        F.concat(F.col("album_path"), F.lit("/folder."), ext).alias("dst"),
        F.col("pic.mime").alias("mime"),
        F.length("pic.data").cast("long").alias("data_length"),
        F.sha2(F.col("pic.data"), 256).alias("data_sha256"),
        F.lit("extract_picture").alias("rule"),
        F.col("pic.data").alias("data"),
    )


def plan_strip_pictures(embedded: DataFrame, tracks: DataFrame) -> DataFrame:
    """For albums that already have a visible folder image, delete the
    'APIC:' frame from every track carrying one."""
    albums = embedded.filter(F.col("has_folder_image")).select("album_path")
    rows = tracks.filter(F.col("tagpicture") == 1).join(albums, "album_path", "left_semi")
    return tag_edit(rows, PICTURE_FRAME, "delete", None, None, "strip_picture")


def _album_images(classified: DataFrame, albums: DataFrame) -> DataFrame:
    images = classified.filter(F.col("kind").isin("image", "hidden_image")).select(
        "path", F.col("parent").alias("album_path"), "ext", "stem", "is_hidden",
        "size_bytes", "kind")
    return images.join(albums.select(F.col("path").alias("album_path")), "album_path",
                       "left_semi")


def _cover_dst(album_path, ext):
    return F.concat(album_path, F.lit("/folder"), ext)


def clean_hidden_images(albums: DataFrame, classified: DataFrame) -> DataFrame:
    """In albums holding hidden images keep only the largest image (NULL
    size as 0, ties to the lowest path): delete the others, unhide the
    survivor if hidden, and rename it to 'folder<ext>' unless its stem is
    already a cover name.

    Columns: op, src, dst, rule.
    """
    scope = albums.filter(F.col("hidden").isNotNull())
    images = _album_images(classified, scope)
    survivor = images.groupBy("album_path").agg(
        F.min_by(
            F.struct("path", "ext", "stem", "is_hidden"),
            F.struct((-F.coalesce(F.col("size_bytes"), F.lit(0))).alias("neg"), F.col("path")),
        ).alias("s"))
    keep = survivor.select("album_path", "s.path", "s.ext", "s.stem", "s.is_hidden")
    deletes = images.join(keep.select("album_path", F.col("path").alias("keep_path")),
                          "album_path").filter(F.col("path") != F.col("keep_path")).select(
        F.lit("delete").alias("op"), F.col("path").alias("src"),
        F.lit(None).cast("string").alias("dst"))
    unhides = keep.filter(F.col("is_hidden")).select(
        F.lit("unhide").alias("op"), F.col("path").alias("src"),
        F.lit(None).cast("string").alias("dst"))
    renames = keep.filter(~F.lower("stem").isin(*COVER_STEMS)).select(
        F.lit("rename").alias("op"), F.col("path").alias("src"),
        _cover_dst(F.col("album_path"), F.col("ext")).alias("dst"))
    return deletes.unionByName(unhides).unionByName(renames).withColumn(
        "rule", F.lit("keep_largest_image"))


def rename_single_cover(albums: DataFrame, classified: DataFrame) -> DataFrame:
    """In albums with exactly one visible image, rename it to 'folder<ext>'
    unless its stem is already a cover name (any case)."""
    scope = albums.filter(F.col("images") == 1)
    images = _album_images(classified, scope).filter(F.col("kind") == "image")
    return images.filter(~F.lower("stem").isin(*COVER_STEMS)).select(
        F.lit("rename").alias("op"), F.col("path").alias("src"),
        _cover_dst(F.col("album_path"), F.col("ext")).alias("dst"),
        F.lit("cover_rename").alias("rule"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest fetched reply per (artist, album)."""
    return responses.groupBy("artist", "album").agg(
        F.max_by("json", "fetched_at").alias("json"))


def fetch_missing_covers(albums: DataFrame, responses: DataFrame,
                         cover_images: DataFrame) -> DataFrame:
    """For albums without a visible image, plan 'folder.webp' from the third
    image of the latest lookup reply when its bytes were fetched and are
    not empty; otherwise report the album with a search link.

    Columns: album_path, artist, album, image_url, outcome, dst,
    search_url, data.
    """
    missing = albums.filter(F.col("images").isNull()).select(
        F.col("path").alias("album_path"), "artist", F.col("album_name").alias("album"))
    replies = latest_responses(responses).select(
        "artist", "album",
        F.when(F.try_parse_json("json").isNotNull(),
               F.get_json_object("json", "$.album.image[2]['#text']")).alias("image_url"))
    with_url = missing.join(replies, ["artist", "album"], "left")
    fetched = cover_images.filter(F.length("data") > 0).select(
        F.col("url").alias("image_url"), "data")
    joined = with_url.join(fetched, "image_url", "left")
    planned = (F.coalesce(F.col("image_url"), F.lit("")) != "") & F.col("data").isNotNull()
    return joined.select(
        "album_path", "artist", "album", "image_url",
        F.when(planned, "planned").otherwise("failed").alias("outcome"),
        F.when(planned, F.concat(F.col("album_path"), F.lit("/folder.webp"))).alias("dst"),
        F.when(~planned, F.concat(F.lit(SEARCH_URL), url_quote(F.col("album")))).alias("search_url"),
        F.when(planned, F.col("data")).alias("data"),
    )
