"""Album lookups: request URLs for an outside fetcher, release dates read
from fetched pages, and verdicts on year conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import url_quote
from shelfmark.plans.images import latest_responses

# Album lookup endpoint; artist and album are appended percent-encoded.
LOOKUP_URL = "https://api.example.org/2.0/?method=album.getinfo&artist="
# The release date follows this heading on an album page, in a <dd>.
RELEASE_DATE_PATTERN = (
    r"""(?s)<dt[^>]*\sclass\s*=\s*["'](?:[^"']*\s)?catalogue-metadata-heading(?:\s[^"']*)?["'][^>]*>"""
    r"\s*Release Date\s*</dt>"
    r".*?<dd[^>]*>(.*?)</dd>"
)
FAILED = "<>"


def lookup_requests(conflicts: DataFrame, albums: DataFrame) -> DataFrame:
    """One lookup URL per distinct (artist, album) among year conflicts and
    albums without a visible image."""
    names = conflicts.select("artist", "album").unionByName(
        albums.filter(F.col("images").isNull()).select(
            "artist", F.col("album_name").alias("album"))
    ).distinct()
    url = F.concat(F.lit(LOOKUP_URL), url_quote(F.col("artist")), F.lit("&album="),
                   url_quote(F.col("album")), F.lit("&format=json"))
    return names.select("artist", "album", url.alias("url"))


def _plain_text(html: Column) -> Column:
    """Text of an HTML fragment: no tags, common entities decoded, trimmed."""
    text = F.regexp_replace(html, "<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&#160;", " "), ("&lt;", "<"), ("&gt;", ">"),
                         ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def release_dates(conflicts: DataFrame, responses: DataFrame,
                  release_pages: DataFrame) -> DataFrame:
    """Attach the release date from the album page the latest reply links.

    '<>' when there is no reply, it does not parse, it has no album.url, or
    no page has that url; NULL when the page lacks the heading.
    """
    replies = latest_responses(responses).select(
        "artist", "album",
        F.when(F.try_parse_json("json").isNotNull(),
               F.get_json_object("json", "$.album.url")).alias("page_url"))
    pages = release_pages.select(
        F.col("url").alias("page_url"),
        F.when(F.col("html").rlike(RELEASE_DATE_PATTERN),
               _plain_text(F.regexp_extract("html", RELEASE_DATE_PATTERN, 1))).alias("found"),
        F.lit(True).alias("has_page"))
    joined = conflicts.join(replies, ["artist", "album"], "left").join(pages, "page_url", "left")
    date = F.when(F.col("has_page").isNull(), F.lit(FAILED)).otherwise(F.col("found"))
    return joined.select("album_path", "artist", "album", "year", "tagged",
                         date.alias("release_date"))


def year_verdicts(dates: DataFrame) -> DataFrame:
    """Which side the looked-up release date confirms.

    lookup_year is the first run of exactly four digits in the date (0 when
    none). result: '<>' for a failed lookup; 'Folder' when it equals the
    folder year; 'Tag' when it equals the first four characters of any
    disagreeing tag value; else 'failed lookup'.
    """
    digits = F.regexp_extract(F.coalesce(F.col("release_date"), F.lit("")),
                              r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    tagged_years = F.transform(F.split(F.col("tagged"), ", "), lambda v: F.substring(v, 1, 4))
    lookup = F.when((digits != "") & (F.col("release_date") != FAILED),
                    digits.cast("int")).otherwise(F.lit(0))
    found = (lookup > 0) & (digits != "")
    result = (
        F.when(F.col("release_date") == FAILED, F.lit(FAILED))
        .when(found & (digits == F.col("year")), F.lit("Folder"))
        .when(found & F.array_contains(tagged_years, digits), F.lit("Tag"))
        .otherwise(F.lit("failed lookup"))
    )
    return dates.select("album_path", "artist", "album", "year", "tagged",
                        lookup.cast("int").alias("lookup_year"), result.alias("result"))


def outstanding_downloads(requests: DataFrame, conflicts: DataFrame, albums: DataFrame, responses: DataFrame,
                          release_pages: DataFrame, cover_images: DataFrame) -> DataFrame:
    """What the fetcher still has to download: (kind, url, reason).

    'lookup': requests without a reply ('new') or whose latest reply is not an album ('failed').
    'page': album pages that replies to year conflicts link and that were never fetched.
    'image': covers for albums without a visible image, never fetched or fetched empty.
    """
    latest = responses.groupBy("artist", "album").agg(F.max(F.struct("fetched_at", "json"))["json"].alias("json"))
    valid = F.try_parse_json("json").isNotNull()
    replies = latest.select(
        "artist", "album", F.coalesce(valid & F.get_json_object("json", "$.album").startswith("{"), F.lit(False)).alias("usable"),
        F.get_json_object("json", "$.album.url").alias("page"),
        F.get_json_object("json", "$.album.image[2]['#text']").alias("image"))
    asked = requests.join(replies, ["artist", "album"], "left")
    lookups = asked.filter(~F.coalesce("usable", F.lit(False))).select(
        F.lit("lookup").alias("kind"), "url", F.when(F.col("usable").isNull(), "new").otherwise("failed").alias("reason"))
    answered = asked.filter("usable")
    pages = answered.join(conflicts.select("artist", "album"), ["artist", "album"], "left_semi").select(
        F.col("page").alias("url")).join(release_pages.select("url"), "url", "left_anti").select(
        F.lit("page").alias("kind"), "url", F.lit("new").alias("reason"))
    bare = albums.filter("images is null").select("artist", F.col("album_name").alias("album"))
    fetched = cover_images.groupBy("url").agg(F.max(F.length("data")).alias("size"))
    images = answered.join(bare, ["artist", "album"], "left_semi").select(F.col("image").alias("url")).join(
        fetched, "url", "left").filter("size is null or size = 0").select(
        F.lit("image").alias("kind"), "url", F.when(F.col("size").isNull(), "new").otherwise("failed").alias("reason"))
    return lookups.unionByName(pages).unionByName(images).filter("url <> ''").distinct()
