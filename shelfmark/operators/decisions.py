"""Routing reviewer decisions to audit findings.

A reviewer answers a finding with an ordered list of actions. Routing
pairs each finding with its answers, orders them, and marks each action
'apply', 'invalid' or 'cancelled' (after a valid 'skip'); a finding with
no answer gets one 'pending' row. Everything is joins and aggregations
keyed on (audit, album_path); no per-finding Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid actions per audit, exact text.
VALID_ACTIONS = {
    "artist_no_albumartist": ("set_artist", "set_albumartist", "skip", "flag", "except",
                              "rename_artist"),
    "artist_tag": ("set_artist", "set_albumartist", "skip", "flag", "except",
                   "rename_artist", "delete_albumartist", "set_both"),
    "album_tag": ("set_album", "except", "rename_album", "flag", "skip"),
    "disc_number": ("set_disc", "set_disc_selected", "except", "flag", "skip"),
}
# Waiver suffixes an 'except' answer may name, per audit.
EXCEPT_VALUES = {
    "artist_no_albumartist": ("DirChar", "Info-AKA"),
    "artist_tag": ("DirChar", "Info-AKA", "Mix"),
    "album_tag": ("DirChars", "ExtraInfo"),
    "disc_number": ("MultiDisc",),
}

ROUTED_COLUMNS = ("audit", "album_path", "decision_id", "seq", "decided_at", "action",
                  "value", "selection", "note", "status")


def _lookup(table: dict[str, tuple[str, ...]], key: Column) -> Column:
    pairs = []
    for k, values in table.items():
        pairs += [F.lit(k), F.array(*[F.lit(v) for v in values])]
    return F.element_at(F.create_map(*pairs), key)


def valid_action(audit: Column, action: Column, value: Column) -> Column:
    """True when the action is allowed for the audit (and, for 'except',
    names an allowed waiver)."""
    allowed = F.coalesce(F.array_contains(_lookup(VALID_ACTIONS, audit), action), F.lit(False))
    except_ok = F.coalesce(F.array_contains(_lookup(EXCEPT_VALUES, audit), value), F.lit(False))
    return allowed & F.when(action == "except", except_ok).otherwise(F.lit(True))


def findings(artist_no_albumartist: DataFrame, artist_tag: DataFrame,
             album_tag: DataFrame, disc_number: DataFrame) -> DataFrame:
    """(audit, album_path) of every finding of the four interactive audits."""
    parts = [
        artist_no_albumartist.select(F.lit("artist_no_albumartist").alias("audit"), "album_path"),
        artist_tag.select(F.lit("artist_tag").alias("audit"), "album_path"),
        album_tag.select(F.lit("album_tag").alias("audit"), "album_path"),
        disc_number.select(F.lit("disc_number").alias("audit"), "album_path"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unique_decisions(decisions: DataFrame) -> DataFrame:
    """Each answer once: repeated deliveries share a decision_id."""
    return decisions.dropDuplicates(["decision_id"])


def route_decisions(found: DataFrame, decisions: DataFrame) -> DataFrame:
    """Pair findings with their ordered actions and mark each one."""
    keys = ["audit", "album_path"]
    answers = unique_decisions(decisions).join(found, keys, "left_semi")
    answers = answers.withColumn(
        "valid", valid_action(F.col("audit"), F.col("action"), F.col("value")))
    order = F.struct("decided_at", "seq", "decision_id")
    first_skip = answers.filter(F.col("valid") & (F.col("action") == "skip")).groupBy(
        *keys).agg(F.min(order).alias("skip_at"))
    marked = answers.join(first_skip, keys, "left").withColumn(
        "status",
        F.when(~F.col("valid"), "invalid")
        .when(F.col("skip_at").isNotNull() & (order > F.col("skip_at")), "cancelled")
        .otherwise("apply"),
    ).select(*ROUTED_COLUMNS)
    pending = found.join(answers.select(*keys), keys, "left_anti").select(
        "audit", "album_path",
        F.lit(None).cast("long").alias("decision_id"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("decided_at"),
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("selection"),
        F.lit(None).cast("string").alias("note"),
        F.lit("pending").alias("status"),
    )
    return marked.unionByName(pending)


def applied(routed: DataFrame, *actions: str, audit: str | None = None) -> DataFrame:
    """Routed rows to apply with one of ``actions``."""
    cond = (F.col("status") == "apply") & F.col("action").isin(*actions)
    if audit is not None:
        cond = cond & (F.col("audit") == audit)
    return routed.filter(cond)


def latest_per(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """The latest answer per ``key``: greatest decided_at, then seq, then
    decision_id."""
    order = F.struct("decided_at", "seq", "decision_id")
    payload = F.struct(*cols)
    return df.groupBy(key).agg(F.max_by(payload, order).alias("w")).select(
        key, *[F.col(f"w.{c}").alias(c) for c in cols])


def flagged_for_review(routed: DataFrame, albums: DataFrame,
                       variants: DataFrame) -> DataFrame:
    """Review rows for flagged findings, with the album's distinct tag
    artists and album artists and the reviewer's note."""
    flagged = applied(routed, "flag")
    names = variants.filter(F.col("value").isNotNull()).groupBy("album_path").agg(
        F.collect_list(F.when(F.col("tag") == "artist", F.col("value"))).alias("arts"),
        F.collect_list(F.when(F.col("tag") == "albumartist", F.col("value"))).alias("albarts"),
    )
    info = albums.select(F.col("path").alias("album_path"), "artist",
                         F.col("album_name").alias("album"))
    joined = flagged.join(info, "album_path", "left").join(names, "album_path", "left")

    def listing(c: str) -> Column:
        return F.when(F.size(F.coalesce(F.col(c), F.array())) > 0,
                      F.array_join(F.array_sort(F.col(c)), ", "))

    return joined.select("audit", "album_path", "decision_id", "artist", "album",
                         listing("arts").alias("tagartists"),
                         listing("albarts").alias("tagalbumartists"), "note")
