"""When findings appeared and when they were solved, worked out from the log of tag reads.

A read holds from its time until the file's next one. What is wrong with a file
therefore comes and goes at known instants. Adding up these changes tells when
an album had its first affected file, and when it had none left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import first_value
from shelfmark.operators.waivers import exclude_multidisc, exclude_waived
from shelfmark.plans import EDITABLE_FORMATS

MIXED_DISCS = "mixed_disc_albums"  # open from the second disc value on; all others from the first file on


def _problems() -> Column:
    """(audit, item) for every audit that a read of a file counts for. The item is a
    disc value where the number of different ones matters."""
    def tag(name: str) -> Column:
        return first_value(F.col("tags"), name)

    def when(audit: str, holds: Column, item: Column = F.lit("")) -> Column:
        return F.when(holds, F.struct(F.lit(audit).alias("audit"), item.alias("item")))

    date = tag("date")
    return F.array_compact(F.array(
        when("long_year_tracks", F.length(date) > 4),
        when("fill_missing_years", date.isNull() & F.col("ext").isin(*EDITABLE_FORMATS) & (F.length("year") < 5)),
        when("artist_mismatch_any", (tag("artist") != F.col("artist")) | (tag("albumartist") != F.col("artist"))),
        when("album_tag_mismatch", tag("album") != F.col("album")),
        when(MIXED_DISCS, F.lit(True), F.coalesce(F.concat(F.lit("="), tag("discnumber")), F.lit("")))))


def _changes(events: DataFrame, keys: list[str], more_than: Column) -> DataFrame:
    """Instants at which the sum of ``delta`` per ``keys`` rises above ``more_than`` (1) or falls back (-1)."""
    steps = events.groupBy(*keys, "at").agg(F.sum("delta").alias("delta")).filter("delta <> 0")
    now = F.sum("delta").over(Window.partitionBy(*keys).orderBy("at"))
    after, before = (now > more_than).cast("int"), (now - F.col("delta") > more_than).cast("int")
    return steps.select(*keys, "at", (after - before).alias("delta")).filter("delta <> 0")


def finding_lifetimes(classified: DataFrame, album_keys: DataFrame, raw_tags: DataFrame,
                      exceptions: DataFrame) -> DataFrame:
    """One row per audit, album and unbroken time of being open: audit, album_path, opened_at, closed_at.

    ``closed_at`` is NULL for albums that the audit reports today. Reads of one instant count
    together, under the greatest read_id; the order and number of deliveries do not matter. A
    failed read takes its file out of the tracks table, and out of every audit. The listing and
    the waivers are those of today.
    """
    files = classified.filter("kind = 'audio'").select("path", F.col("parent").alias("album_path"), "ext").join(
        album_keys.select(F.col("path").alias("album_path"), "artist", F.col("album_name").alias("album"), "year"), "album_path")
    reads = raw_tags.groupBy("path", F.col("read_at").alias("at")).agg(
        F.max_by(F.struct("error", "tags"), "read_id").alias("read")).select("path", "at", "read.*")
    states = reads.join(files, "path").select(
        "path", "album_path", "at", F.when(F.col("error").isNull(), _problems()).alias("problems"),
        F.lead("at").over(Window.partitionBy("path").orderBy("at")).alias("until"))
    events = states.select("album_path", "at", "until", F.explode("problems").alias("problem")).select(
        "album_path", "problem.*", F.explode(F.array(
            F.struct("at", F.lit(1).alias("delta")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("delta")))).alias("event"),
    ).select("audit", "album_path", "item", "event.*").filter("at is not null")
    items = _changes(events, ["audit", "album_path", "item"], F.lit(0))
    turns = _changes(items, ["audit", "album_path"], (F.col("audit") == MIXED_DISCS).cast("int"))
    following = F.lead("at").over(Window.partitionBy("audit", "album_path").orderBy("at"))
    periods = turns.withColumn("closed_at", following).filter("delta > 0").select(
        "audit", "album_path", F.col("at").alias("opened_at"), "closed_at")

    def of(*audits: str) -> DataFrame:
        return periods.filter(F.col("audit").isin(*audits))

    names = album_keys.select(F.col("path").alias("album_path"), "artist", F.col("album_name").alias("album"))
    discs = exclude_multidisc(of(MIXED_DISCS).join(names, "album_path"), exceptions)
    return of("long_year_tracks", "fill_missing_years").unionByName(
        exclude_waived(of("artist_mismatch_any"), exceptions, "Artist")).unionByName(
        exclude_waived(of("album_tag_mismatch"), exceptions, "Album")).unionByName(discs.select(periods.columns))
