"""Suggesting reviewer actions for pending findings.

A naive Bayes model over categorical album features, trained entirely with
DataFrame aggregations: counts per (audit, feature, value, label) and per
(audit, label), then log-likelihood sums per finding and label. On a fixed
fifth of the labelled findings (chosen by a hash of the path) a trial model is
compared with always suggesting the audit's most common label, and the better
of the two is used for that audit. Another fifth stays out of all of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.plans.names import PLACEHOLDER_ALBUMARTISTS


def album_features(tracks: DataFrame) -> DataFrame:
    """(album_path, feature, value) rows describing each album's tags."""
    art_diff = F.coalesce(F.col("tagartist") != F.col("artist"), F.lit(False))
    per = tracks.groupBy("album_path", "artist", "album").agg(
        F.avg(art_diff.cast("double")).alias("art_share"),
        F.bool_or(F.col("tagalbumartist").isNull()).alias("aa_null"),
        F.bool_or(F.col("tagalbumartist").isin(*PLACEHOLDER_ALBUMARTISTS)).alias("aa_placeholder"),
        F.bool_or(F.coalesce(F.col("tagartist").contains("feat."), F.lit(False))).alias("feat"),
        F.bool_or(F.coalesce(art_diff & (F.lower("tagartist") == F.lower("artist")), F.lit(False)))
        .alias("case_only"),
        F.bool_or(F.coalesce(F.col("tagalbum").contains("("), F.lit(False))).alias("alb_paren"),
        F.bool_or(F.coalesce((F.col("tagalbum") != F.col("album"))
                             & (F.lower("tagalbum") == F.lower("album")), F.lit(False)))
        .alias("alb_case"),
        F.bool_or(F.coalesce((F.col("tagalbum") != F.col("album"))
                             & (F.trim("tagalbum") == F.col("album")), F.lit(False)))
        .alias("alb_space"),
        F.bool_or(F.col("discnum").isNull()).alias("disc_null"),
        F.bool_or(F.coalesce(F.col("discnum").contains("/"), F.lit(False))).alias("disc_slash"),
        F.bool_or(F.coalesce(F.col("discnum") == "0", F.lit(False))).alias("disc_zero"),
    )
    share = (F.when(F.col("art_share") == 0, "none").when(F.col("art_share") <= 0.5, "some")
             .otherwise("most"))
    feats = {
        "art_share": share,
        "aa_null": F.col("aa_null").cast("string"),
        "aa_placeholder": F.col("aa_placeholder").cast("string"),
        "feat": F.col("feat").cast("string"),
        "case_only": F.col("case_only").cast("string"),
        "alb_paren": F.col("alb_paren").cast("string"),
        "alb_case": F.col("alb_case").cast("string"),
        "alb_space": F.col("alb_space").cast("string"),
        "disc_null": F.col("disc_null").cast("string"),
        "disc_slash": F.col("disc_slash").cast("string"),
        "disc_zero": F.col("disc_zero").cast("string"),
        "sub_album": F.col("album").rlike(r" CD[0-9]+$").cast("string"),
        "compilation": (F.col("artist") == "Various Artists").cast("string"),
    }
    return per.select("album_path", F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.coalesce(v, F.lit("null")).alias("value"))
        for k, v in feats.items()])).alias("f")).select("album_path", "f.feature", "f.value")


def first_applied_actions(routed: DataFrame) -> DataFrame:
    """Labels: the first applied action of each decided finding."""
    order = F.struct("decided_at", "seq", "decision_id")
    return routed.filter(F.col("status") == "apply").groupBy("audit", "album_path").agg(
        F.min_by("action", order).alias("label"))


def _part(album_path) -> F.Column:
    """A fifth of the albums. Fifth 0 is never learned from, so that suggestions can be tried on it;
    fifth 1 decides between the model and the most common action."""
    return F.abs(F.xxhash64(album_path)) % 5


def _fit(features: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of each feature by label, counts of the labels, and each audit's most common label."""
    counts = features.join(rows, ["audit", "album_path"]).groupBy("audit", "feature", "value", "label").agg(
        F.count("*").alias("n"))
    priors = rows.groupBy("audit", "label").agg(F.count("*").alias("n_label"))
    priors = priors.withColumn("n_audit", F.sum("n_label").over(Window.partitionBy("audit")))
    majority = priors.groupBy("audit").agg(
        F.max_by("label", F.struct("n_label", "label")).alias("majority"),
        F.max("n_label").alias("n_major"), F.first("n_audit").alias("n_audit"))
    return counts, priors, majority


def _score(model_counts, priors, features, vocab):
    """Log posterior per (audit, album_path, label)."""
    cand = features.join(priors.select("audit", "label", "n_label", "n_audit"), "audit")
    joined = cand.join(model_counts, ["audit", "feature", "value", "label"], "left").join(
        vocab, ["audit", "feature"], "left")
    loglik = F.log((F.coalesce(F.col("n"), F.lit(0)) + 1.0)
                   / (F.col("n_label") + F.coalesce(F.col("n_values"), F.lit(1))))
    per = joined.groupBy("audit", "album_path", "label", "n_label", "n_audit").agg(
        F.sum(loglik).alias("ll"))
    return per.select("audit", "album_path", "label",
                      (F.col("ll") + F.log(F.col("n_label") / F.col("n_audit"))).alias("score"))


def _best(scores: DataFrame) -> DataFrame:
    w = Window.partitionBy("audit", "album_path")
    probs = scores.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
    probs = probs.withColumn("p", F.col("p") / F.sum("p").over(w))
    return probs.groupBy("audit", "album_path").agg(
        F.max_by(F.struct("label", "p"), F.struct("p", "label")).alias("b")).select(
        "audit", "album_path", F.col("b.label").alias("suggested_action"),
        F.col("b.p").alias("confidence"))


def suggest_review_actions(routed: DataFrame, tracks: DataFrame) -> DataFrame:
    """One suggestion per pending finding: (audit, album_path,
    suggested_action, confidence)."""
    feats = album_features(tracks)
    labels = first_applied_actions(routed)
    finding_feats = routed.select("audit", "album_path").distinct().join(feats, "album_path")
    vocab = finding_feats.groupBy("audit", "feature").agg(
        F.count_distinct("value").alias("n_values"))

    judged = labels.filter(_part("album_path") == 1)
    counts, priors, majority = _fit(finding_feats, labels.filter(_part("album_path") > 1))
    test_pred = _best(_score(counts, priors, finding_feats.join(
        judged.select("audit", "album_path"), ["audit", "album_path"], "left_semi"), vocab))
    evaluated = judged.join(test_pred, ["audit", "album_path"], "left").join(
        majority.select("audit", "majority"), "audit", "left")
    quality = evaluated.groupBy("audit").agg(
        F.avg((F.col("suggested_action") == F.col("label")).cast("double")).alias("acc_model"),
        F.avg((F.col("majority") == F.col("label")).cast("double")).alias("acc_major"))
    use_model = quality.select(
        "audit", (F.coalesce(F.col("acc_model"), F.lit(0.0))
                  >= F.coalesce(F.col("acc_major"), F.lit(1.0)) + 1e-9).alias("use_model"))

    counts, priors, majority = _fit(finding_feats, labels.filter(_part("album_path") > 0))
    pending = routed.filter(F.col("status") == "pending").select("audit", "album_path")
    model_pred = _best(_score(counts, priors, finding_feats.join(
        pending, ["audit", "album_path"], "left_semi"), vocab))
    out = pending.join(model_pred, ["audit", "album_path"], "left").join(
        use_model, "audit", "left").join(majority, "audit", "left")
    pick_model = F.coalesce(F.col("use_model"), F.lit(False)) & F.col("suggested_action").isNotNull()
    from shelfmark.operators.decisions import VALID_ACTIONS
    fallback = F.coalesce(F.col("majority"), F.element_at(F.create_map(*[
        x for a, acts in VALID_ACTIONS.items() for x in (F.lit(a), F.lit(acts[0]))]), F.col("audit")))
    return out.select(
        "audit", "album_path",
        F.when(pick_model, F.col("suggested_action")).otherwise(fallback).alias("suggested_action"),
        F.when(pick_model, F.col("confidence"))
        .otherwise(F.coalesce(F.try_divide(F.col("n_major"), F.col("n_audit")), F.lit(0.0)))
        .cast("double").alias("confidence"))
