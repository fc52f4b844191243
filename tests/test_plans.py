"""Plans and their application, on small libraries made for the tests."""

from __future__ import annotations

import base64
import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest

from shelfmark import schemas
from shelfmark.plans import names
from shelfmark.sources import listing, tags

ROOT = "/lib/music"
DAY = dt.datetime(2024, 1, 1)


def _entries(spark, paths, modified=DAY):
    rows = [(p, *p.rsplit("/", 1), p.count("/") - 2, "." not in p, None if "." not in p else 10,
             modified, False) for p in paths]
    return spark.createDataFrame(rows, schemas.ENTRIES)


def _routed(spark, *answers):
    """Answers (album_path, action, value), each given a day after the one before."""
    rows = [(album, "artist_tag", action, value, DAY + dt.timedelta(days=i), 1, i, "apply")
            for i, (album, action, value) in enumerate(answers)]
    return spark.createDataFrame(rows, "album_path string, audit string, action string, value string, "
                                       "decided_at timestamp_ntz, seq long, decision_id long, status string")


@pytest.fixture(scope="module")
def tracks(spark):
    return spark.createDataFrame(
        [("a/1.mp3", "a", "X", "One", "x", "VA", "one", "1"), ("a/2.mp3", "a", "X", "One", "X", None, "One", None),
         ("b/1.mp3", "b", "X", "Two", None, "X", None, "2")],
        "path string, album_path string, artist string, album string, tagartist string, "
        "tagalbumartist string, tagalbum string, discnum string")


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame(
        [("a", f"{ROOT}/X", f"{ROOT}/X/One (1999) [MP3]", "1999", "MP3"),
         ("b", f"{ROOT}/X", f"{ROOT}/X/Two (2000) [V0]", "2000", "V0")],
        "path string, artist_path string, folder_path string, year string, format string")


def test_set_answers_write_the_folder_names(spark, tracks):
    routed = _routed(spark, ("a", "set_both", None), ("a", "set_album", None), ("b", "set_albumartist", None))
    got = {(r.path, r.tag): (r.op, r.old_value, r.new_value, r.rule)
           for r in names.plan_set_tags(routed, tracks).collect()}
    assert got == {("a/1.mp3", "artist"): ("set", "x", "X", "set_both"),
                   ("a/1.mp3", "albumartist"): ("set", "VA", "X", "set_both"),
                   ("a/2.mp3", "albumartist"): ("set", None, "X", "set_both"),
                   ("a/1.mp3", "album"): ("set", "one", "One", "set_album")}


def test_album_artists_are_deleted_where_there_are_any(spark, tracks):
    got = names.plan_delete_albumartist(_routed(spark, ("a", "delete_albumartist", None)), tracks).collect()
    assert [(r.path, r.op, r.old_value, r.new_value) for r in got] == [("a/1.mp3", "delete", "VA", None)]


def test_latest_answer_names_the_artist_folder(spark, tracks, keys):
    def plan(*answers):
        return [(r.src, r.dst) for r in names.plan_artist_rename(_routed(spark, *answers), tracks, keys).collect()]

    assert plan(("a", "rename_artist", "Y"), ("b", "rename_artist", "Z")) == [(f"{ROOT}/X", f"{ROOT}/Z")]
    assert plan(("a", "rename_artist", None)) == [(f"{ROOT}/X", f"{ROOT}/x")]
    assert plan(("a", "rename_artist", "Y/Z")) == plan(("a", "rename_artist", "X")) == []


def test_album_renames_keep_year_and_format(spark, tracks, keys):
    routed = _routed(spark, ("a", "rename_album", None), ("b", "rename_album", "Zwei"))
    got = {r.src: r.dst for r in names.plan_album_rename(routed, tracks, keys).collect()}
    assert got == {f"{ROOT}/X/One (1999) [MP3]": f"{ROOT}/X/one (1999) [MP3]",
                   f"{ROOT}/X/Two (2000) [V0]": f"{ROOT}/X/Zwei (2000) [V0]"}


def test_rows_with_large_pictures_are_handed_over_early(monkeypatch):
    monkeypatch.setattr(tags, "PICTURE_BYTES", 5)

    def reader(path):
        if path == "bad":
            raise ValueError("no audio")
        return {"pictures": [{"key": "APIC:", "mime": "image/png", "data": b"abc"}]}

    frames = list(tags._read_batches(reader)([pd.DataFrame({"path": ["1", "2", "bad", "3"]})]))
    assert [f["path"].tolist() for f in frames] == [["1", "2"], ["bad", "3"]]
    assert frames[1]["error"].tolist() == ["ValueError: no audio", None]


def test_pictures_of_every_format():
    class Cover(bytes):
        imageformat = 14

    def sized(data):
        return len(data).to_bytes(4, "big") + data

    block = (3).to_bytes(4, "big") + sized(b"image/jpeg") + sized("Hülle".encode()) + bytes(16) + sized(b"abc")
    frame = SimpleNamespace(mime="image/png", data=b"xyz")
    assert tags.embedded_pictures("APIC:cover", frame) == [{"key": "APIC:cover", "mime": "image/png", "data": b"xyz"}]
    assert tags.embedded_pictures("covr", [Cover(b"one"), Cover(b"two")]) == [
        {"key": "covr", "mime": "image/png", "data": b"one"}, {"key": "covr", "mime": "image/png", "data": b"two"}]
    assert tags.embedded_pictures("metadata_block_picture", [base64.b64encode(block).decode()]) == [
        {"key": "metadata_block_picture", "mime": "image/jpeg", "data": b"abc"}]
    assert tags.embedded_pictures("TIT2", "a title") == []


def test_a_failed_stat_is_not_taken_for_a_file(monkeypatch, tmp_path):
    (tmp_path / "a.mp3").write_bytes(b"abc")
    assert listing._row(str(tmp_path / "a.mp3"), str(tmp_path), "a.mp3", 3)["size_bytes"] == 3
    assert listing._row(str(tmp_path / "gone"), str(tmp_path), "gone", 3) is None

    def broken(path):
        raise PermissionError(path)

    monkeypatch.setattr(listing.os, "lstat", broken)
    with pytest.raises(PermissionError):
        listing._row(str(tmp_path / "a.mp3"), str(tmp_path), "a.mp3", 3)
