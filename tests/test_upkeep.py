"""Upkeep jobs on small libraries with stated answers, and against plain all-pairs or as-of calculations."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from itertools import combinations

import pytest

from shelfmark import schemas
from shelfmark.functions.names import forms
from shelfmark.library import Library
from shelfmark.operators import catalog, completeness, duplicates, lifetimes, lookups, spelling, stats
from shelfmark.plans import folders, tags
from tests.conftest import tables_dir

ROOT = "/lib/music"
DAY = dt.datetime(2026, 1, 1)


def _entries(spark, *paths):
    rows = [(p, *p.rsplit("/", 1), p.count("/") - 2, "." not in p.rsplit("/", 1)[1], None if "." not in p else 1 << 20, DAY, False)
            for p in paths]
    return spark.createDataFrame(rows, schemas.ENTRIES)


def _reads(spark, *reads):
    """Reads (path, day, tags or None for a failure)."""
    rows = [(path, i, DAY + dt.timedelta(days=day), {k: v if isinstance(v, list) or v is None else [v] for k, v in found.items()}
             if found is not None else None, [], [], 200, None if found is not None else "unreadable")
            for i, (path, day, found) in enumerate(reads)]
    return spark.createDataFrame(rows, schemas.RAW_TAGS)


def _tracks(spark, *rows, **defaults):
    """Tracks from the given columns; the others are NULL."""
    full = [[{**defaults, **row}.get(f.name) for f in schemas.TRACKS] for row in rows]
    return spark.createDataFrame(full, schemas.TRACKS)


def test_copies_of_copies_are_one_group(spark):
    def song(n, seconds, size, **more):
        return {"path": f"/a/{n}", "album_path": "/a", "duration_s": seconds, "filesize": size, "tagartist": "Abba", "tagname": "SOS", **more}

    from decimal import Decimal as D
    tracks = _tracks(spark, song(1, 200, D(3)), song(2, 202, D(5), tagname=" sos\t"), song(3, 204, D(5), tagartist="ABBA"), song(4, 207, D(9)),
                     song(5, 300, None), song(6, 300, None), song(7, None, D(1)), song(8, 200, D(1), tagname=" "))
    found = {r.path: (r.group_path, r.n_copies, r.keep) for r in duplicates.duplicate_tracks(tracks).collect()}
    assert found == {"/a/1": ("/a/1", 3, False), "/a/2": ("/a/1", 3, True), "/a/3": ("/a/1", 3, False),
                     "/a/5": ("/a/5", 2, True), "/a/6": ("/a/5", 2, False)}


def test_undoing_brings_back_whole_lists(spark):
    old = {"title": ["A", "B"], "album": "X", "genre": None, "date": [], "bpm": "9"}
    reads = _reads(spark, ("1", 0, old), ("1", 1, None), ("1", 9, {"title": ["A"], "genre": [], "date": "1999", "bpm": "9"}),
                   ("late", 9, {"title": "new"}), ("failed", 0, old), ("failed", 9, None), ("same", 0, old))
    twice = reads.unionByName(reads.filter("read_id = 2"))
    got = {r.tag: (r.op, r.old_values, r.new_values) for r in tags.undo_tag_changes(twice, "2026-01-05").collect()}
    assert got == {"title": ("set", ["A"], ["A", "B"]), "album": ("set", None, ["X"]), "date": ("delete", ["1999"], None)}


def test_one_spelling_for_each_genre(spark):
    genres = ["Hip-Hop", "Hip-Hop", "hip hop", "HipHop", "Café", unicodedata.normalize("NFD", "café"), "--", "!!"]
    tracks = _tracks(spark, *[{"path": str(i), "genre": g} for i, g in enumerate(genres)])
    reads = spark.createDataFrame([(str(i), {"genre": [g] if i != 3 else [g, "Rap"]}) for i, g in enumerate(genres)],
                                  "path string, tags map<string, array<string>>")
    got = {r.path: r.new_value for r in tags.unify_genres(tracks, reads).collect()}
    assert got == {"2": "Hip-Hop", "5": "Café"} and tags.unify_genres(tracks.filter("path in ('0', '4')"), reads).isEmpty()


def test_missing_tags_come_from_the_album_and_the_file_name(spark):
    tracks = _tracks(
        spark, {"path": "1", "filename": "03 - Echo ", "album_path": "a", "tagartist": "Y", "tagalbum": "One"},
        {"path": "2", "filename": "1999", "album_path": "a", "tagartist": "Y", "tracknum": "1"},
        {"path": "3", "filename": "007_._x", "album_path": "b", "artist": "VA", "tagname": "", "tagalbum": " "},
        {"path": "4", "filename": "12 - ", "album_path": "b", "tagname": "t", "tracknum": "", "tagartist": "Z"}, artist="X", album="Folder")
    got = {(r.path, r.tag): r.new_value for r in tags.fill_missing_tags(tracks).collect()}
    assert got == {("1", "title"): "Echo", ("1", "tracknumber"): "3", ("2", "title"): "1999", ("2", "album"): "One",
                   ("3", "tracknumber"): "7", ("4", "album"): "Folder"}


def test_kinds_of_difference_between_names(spark):
    nfd = unicodedata.normalize("NFD", "Björk")
    cases = {(nfd, "Björk"): "unicode", (nfd, "BJÖRK"): "case", ("Ab Ba", "a bba"): "space", ("AC/DC", "ac-dc"): "characters",
             ("Queen", "Queen feat. X"): "extra", ("Abba", "Cher"): "other", ("!!", "--"): "other", ("!!!", "! !!"): "space"}
    rows = [{"path": f"{i}-{k}", "album_path": str(i), "artist": a, "tagartist": b, "album": "x", "tagalbum": "x"}
            for i, (a, b) in enumerate(cases) for k in range(2)]
    tracks = _tracks(spark, *rows, {"path": "waived", "album_path": "w", "artist": "a", "tagartist": "b"})
    findings = spark.createDataFrame([(str(i),) for i in range(len(cases))], "album_path string")
    got = spelling.group_name_mismatches(tracks, findings, findings).collect()
    assert {(r.folder_name, r.tag_value): r.difference for r in got} == cases
    assert {(r.tag, r.n_albums, r.n_tracks) for r in got} == {("artist", 1, 2)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    real = [r.artist for r in Library.load(spark, tables_dir("sf0.01")).tracks.select("artist").distinct().collect()]
    made = ["Metallica", "Metalica", "Mettalica", "metallica", "Metalicca!", "Queen", "Quen", "Qu", "Que", "", "Björk", unicodedata.normalize("NFD", "Björk"),
            "Bjork", "aaaaaaaaaa", "aaaaaaaa", "aaaaaaaaaaaa", "Sigur Rós", "Rós Sigur", "abcdefghij", "bcdefghijk", "xbcdefghiy", "😀bcde", "bcde😀"]
    # Real names with a letter dropped, doubled or swapped.
    names = sorted({*real, *made, *(n[:3] + n[4:] for n in real[::3]), *(n[:2] + n[1:] for n in real[::4]), *(n[1::-1] + n[2:] for n in real[::5])})
    rows = [{"path": str(i), "artist": n, "tagartist": n, "tagalbumartist": None if i % 2 else "Abba"} for i, n in enumerate(names)]
    want = {}
    for a, b in combinations(sorted({*names, "Abba"}, key=str.encode), 2):
        x, y = forms(a)["lower"], forms(b)["lower"]
        d = _edits(x, y) if abs(len(x) - len(y)) < 3 else 9
        if d <= 2 and 5 * d <= max(len(x), len(y)):
            want[a, b] = d
    found = spelling.similar_artist_names(_tracks(spark, *rows)).collect()
    assert len(found) == len(want) and {(r.name_a, r.name_b): r.distance for r in found} == want and len(want) > 20
    assert all(r.tracks_a == 1 for r in found if r.name_a not in ("Abba",))


def test_albums_that_lack_tracks(spark):
    numbers = {"a": ["1", "03", "3/12"], "b": ["1", "2"], "c": ["1", "4", None], "d": ["x", "0"], "e": ["1/1", "2"], "f": ["1", "4", "1000"]}
    tracks = _tracks(spark, *[{"path": f"{a}{i}", "album_path": a, "tracknum": n} for a, ns in numbers.items() for i, n in enumerate(ns)])
    albums = spark.createDataFrame([(a, "X", a, len(ns) + (a == "c")) for a, ns in numbers.items()],
                                   "path string, artist string, album_name string, tracks long")  # c: one unreadable file
    got = {r.album_path: (r.expected, r.missing, r.n_missing, r.unnumbered) for r in completeness.incomplete_albums(tracks, albums).collect()}
    assert got == {"a": (12, "2,4,5,6,7,8,9,10,11,12", 10, 0), "f": (4, "2,3", 2, 1)}


def test_names_for_folders_off_the_pattern(spark):
    x = f"{ROOT}/X"
    names = ["Unsorted", "Live (1999) x", "Live 2", "Bare", "Slash [V0]", "Good (1999) [MP3]", "Taken", "New (2001) [MP3]"]
    entries = _entries(spark, x, *[f"{x}/{n}" for n in names], *[f"{x}/{n}/{k}.mp3" for n in names for k in range(3)], f"{x}/Unsorted/CD1/9.ogg")
    found = {"Unsorted": ["One ", "One", "Two"], "Live (1999) x": ["Live"] * 3, "Live 2": ["Live"] * 3, "Slash [V0]": ["A/B"] * 3, "Taken": ["New"] * 3}
    reads = _reads(spark, *[(f"{x}/{n}/{k}.mp3", 0, {"album": a, "date": "2001-02-03" if n == "Taken" else "1999"}) for n, albums in found.items()
                            for k, a in enumerate(albums)], (f"{x}/Unsorted/CD1/9.ogg", 0, {"album": "", "date": "99"}), (f"{x}/Bare/0.mp3", 0, None))
    got = folders.repair_folder_names(catalog.classify_entries(entries), catalog.parse_album_folders(entries), catalog.current_reads(reads))
    assert {r.src[len(x) + 1:]: (r.n_tracks, r.status, r.dst and r.dst[len(x) + 1:]) for r in got.collect()} == {
        "Unsorted": (4, "planned", "One (1999) [MP3]"), "Live (1999) x": (3, "clash", None), "Live 2": (3, "clash", None),
        "Bare": (0, "incomplete", None), "Slash [V0]": (3, "incomplete", None), "Taken": (3, "clash", None)}
    assert [r.op for r in folders.folder_renames(got).collect()] == ["rename"]


def test_similar_names_are_joined_without_the_driver(spark):
    found = spelling.similar_artist_names(_tracks(
        spark, {"path": "1", "artist": "Tordov Elmmor"}, {"path": "2", "artist": "Tordov Elmmar"}))
    assert [r.distance for r in found.collect()] == [1]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_totals_of_no_tracks_are_zeros(spark):
    albums = spark.createDataFrame([], "path string, year string")
    assert [tuple(r) for r in stats.collection_totals(_tracks(spark), albums).collect()] == [("all", None, None, None, 0, 0, 0, 0)]


def test_downloads_are_listed_until_they_are_there(spark):
    def reply(url, image):
        return json.dumps({"album": {"url": url, "image": [{"#text": "s"}, {"#text": "m"}, {"#text": image}]}})

    requests = spark.createDataFrame([("A", n, f"ask-{n}") for n in "abcdef"], "artist string, album string, url string")
    names = [("A", n, None) for n in "cdef"]
    albums = spark.createDataFrame(names, "artist string, album_name string, images long")
    conflicts = spark.createDataFrame([("A", n) for n in "bcd"], "artist string, album string")
    responses = spark.createDataFrame([
        ("A", "b", DAY, '{"error": 6}'), ("A", "c", DAY, "{"), ("A", "c", DAY + dt.timedelta(1), reply("page-c", "image-c")),
        ("A", "d", DAY, reply("page-d", "")), ("A", "e", DAY, reply("page-e", "image-e")), ("A", "f", DAY, reply("page-f", "image-f")[:-1])],
        schemas.RESPONSES)
    pages = spark.createDataFrame([("page-d", "x")], schemas.RELEASE_PAGES)
    images = spark.createDataFrame([("image-e", b"")], schemas.COVER_IMAGES)
    got = lookups.outstanding_downloads(requests, conflicts, albums, responses, pages, images)
    assert sorted(map(tuple, got.collect())) == [
        ("image", "image-c", "new"), ("image", "image-e", "failed"), ("lookup", "ask-a", "new"), ("lookup", "ask-b", "failed"),
        ("lookup", "ask-f", "failed"), ("page", "page-c", "new")]


def test_findings_open_and_close_with_the_reads(spark):
    album = f"{ROOT}/X/One (1999) [MP3]"
    entries = _entries(spark, f"{ROOT}/X", album, f"{album}/1.mp3", f"{album}/2.mp3")
    good, bad = {"artist": "X", "album": "One", "date": "1999", "discnumber": "1"}, {"artist": "X", "album": "one", "date": "1999", "discnumber": "2"}
    reads = _reads(spark, (f"{album}/1.mp3", 9, good), (f"{album}/1.mp3", 1, bad), (f"{album}/2.mp3", 1, good), (f"{album}/2.mp3", 3, bad),
                   (f"{album}/2.mp3", 12, None), (f"{album}/2.mp3", 15, bad), (f"{album}/2.mp3", 15, good), (f"{album}/1.mp3", 20, bad))
    classified = catalog.classify_entries(entries)
    keys = catalog.album_list(classified, catalog.parse_album_folders(entries))
    got = lifetimes.finding_lifetimes(classified, keys, reads.unionByName(reads), spark.createDataFrame([], schemas.EXCEPTIONS))
    assert sorted((r.audit, (r.opened_at - DAY).days, r.closed_at and (r.closed_at - DAY).days) for r in got.collect()) == [
        ("album_tag_mismatch", 1, 12), ("album_tag_mismatch", 20, None), ("mixed_disc_albums", 1, 3), ("mixed_disc_albums", 9, 12),
        ("mixed_disc_albums", 20, None)]
