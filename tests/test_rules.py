"""Edge cases of the catalogue rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.functions import file_ext, url_quote
from shelfmark.operators import audits, catalog, decisions, lookups, waivers


def _entries(spark, rows):
    full = []
    for path, is_dir, size, hidden in rows:
        parent, name = path.rsplit("/", 1)
        depth = path.count("/") - 2
        full.append((path, parent, name, depth, is_dir, size, dt.datetime(2020, 1, 1), hidden))
    return spark.createDataFrame(full, schemas.ENTRIES)


def test_extension_rules(spark):
    names = ["a.MP3", "b.JPG", ".DS_Store", "a.", "x.tar.gz", "noext", "..jpg"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = dict(df.select("name", file_ext(F.col("name"))).collect())
    assert got == {"a.MP3": ".MP3", "b.JPG": ".JPG", ".DS_Store": "", "a.": "",
                   "x.tar.gz": ".gz", "noext": "", "..jpg": ".jpg"}


def test_url_quote_example(spark):
    df = spark.createDataFrame([("Sigur Rós/AC&DC ~*+",)], "t string")
    assert df.select(url_quote(F.col("t"))).first()[0] == "Sigur%20R%C3%B3s/AC%26DC%20~%2A%2B"


def test_album_folder_parsing(spark):
    root = "/lib/music"
    e = _entries(spark, [
        (f"{root}/A", True, None, False),
        (f"{root}/A/Live (Deluxe) (1999) [MP3]", True, None, False),
        (f"{root}/A/Box (1990-1995) [V0] extra", True, None, False),
        (f"{root}/A/X (1999) [MP3] [Bonus]", True, None, False),
        (f"{root}/A/No Year [MP3]", True, None, False),
        (f"{root}/.stfolder", True, None, True),
        (f"{root}/Playlists", True, None, False),
        (f"{root}/Playlists/Mix (2000) [MP3]", True, None, False),
    ])
    rows = {r.path.rsplit("/", 1)[1]: r for r in catalog.parse_album_folders(e).collect()}
    assert set(rows) == {"Live (Deluxe) (1999) [MP3]", "Box (1990-1995) [V0] extra",
                         "X (1999) [MP3] [Bonus]", "No Year [MP3]"}
    live = rows["Live (Deluxe) (1999) [MP3]"]
    assert (live.album_name, live.year, live.format) == ("Live (Deluxe)", "1999", "MP3")
    box = rows["Box (1990-1995) [V0] extra"]
    assert (box.album_name, box.year, box.format) == ("Box", "1990-1995", "V0")
    assert rows["X (1999) [MP3] [Bonus]"].format == "MP3] [Bonus"
    assert rows["No Year [MP3]"].parsed is False and rows["No Year [MP3]"].album_name is None


def test_box_set_becomes_sub_albums_and_sizes_round_half_even(spark):
    root = "/lib/music"
    album = f"{root}/A/Box (1999) [MP3]"
    e = _entries(spark, [
        (f"{root}/A", True, None, False),
        (album, True, None, False),
        (f"{album}/CD1", True, None, False),
        (f"{album}/CD2", True, None, False),
        (f"{album}/box.jpg", False, 10, False),
        (f"{album}/CD1/01 Track.mp3", False, 131072, False),
        (f"{album}/CD2/01 Track.mp3", False, 1048576, False),
        (f"{album}/CD2/cover.JPG", False, 5, True),
    ])
    reads = spark.createDataFrame([
        (f"{album}/CD1/01 Track.mp3", 1, dt.datetime(2021, 1, 1), {"title": ["A", "B"], "album": []},
         ["TIT2", "COMM::eng"], [], 100, None),
        (f"{album}/CD2/01 Track.mp3", 2, dt.datetime(2021, 1, 1), {"title": ["C"]}, ["APIC:"], [],
         100, None),
    ], schemas.RAW_TAGS)
    classified = catalog.classify_entries(e)
    keys = catalog.album_list(classified, catalog.parse_album_folders(e))
    cur = catalog.current_reads(reads)
    tracks = catalog.build_tracks(classified, keys, cur)
    albums = catalog.build_albums(keys, catalog.album_contents(classified, keys), tracks)
    got = {r.album_name: r for r in albums.collect()}
    assert set(got) == {"Box CD1", "Box CD2"}
    assert got["Box CD2"].hidden == 1 and got["Box CD2"].images is None
    t = {r.path.split("/")[-2]: r for r in tracks.collect()}
    assert float(t["CD1"].filesize) == 0.12
    assert t["CD1"].tagname == "A" and t["CD1"].tagalbum is None
    assert t["CD1"].tagcomment == 1 and t["CD2"].tagcomment == 0
    assert t["CD2"].tagpicture == 1


def test_mixed_discs_count_null_as_value(spark):
    rows = []
    for album, values in {"a": ["1", None], "b": ["1", "1/2"], "c": [None], "d": ["0"]}.items():
        for i, v in enumerate(values):
            rows.append((f"/m/{album}/{i}.mp3", f"/m/{album}", "X", album, v))
    tracks = spark.createDataFrame(rows, "path string, album_path string, artist string, "
                                         "album string, discnum string")
    exc = spark.createDataFrame([], schemas.EXCEPTIONS)
    got = {r.album: r.discs for r in audits.mixed_disc_albums(tracks, exc).collect()}
    assert got == {"a": "1,NULL", "b": "1,1/2"}


def test_waivers_ignore_ascii_case_and_null_paths(spark):
    found = spark.createDataFrame([("/m/a",), ("/m/b",)], "album_path string")
    exc = spark.createDataFrame([("X", "a", "artist mix", "/m/a"), ("X", "b", "Artist Mix", None)],
                                schemas.EXCEPTIONS)
    got = [r.album_path for r in waivers.exclude_waived(found, exc, "Artist").collect()]
    assert got == ["/m/b"]


def test_routing_skip_cancels_later_actions(spark):
    found = spark.createDataFrame([("artist_tag", "/m/a"), ("artist_tag", "/m/b")],
                                  "audit string, album_path string")
    t0 = dt.datetime(2026, 1, 1)
    dec = spark.createDataFrame([
        (1, "artist_tag", "/m/a", 1, "set_artist", None, None, None, t0),
        (2, "artist_tag", "/m/a", 2, "skip", None, None, None, t0),
        (3, "artist_tag", "/m/a", 3, "flag", None, None, "n", t0),
        (3, "artist_tag", "/m/a", 3, "flag", None, None, "n", t0),
        (4, "artist_tag", "/m/a", 4, "Set_Artist", None, None, None, t0),
        (5, "artist_tag", "/m/a", 5, "except", "Nope", None, None, t0),
    ], schemas.DECISIONS)
    got = {(r.album_path, r.decision_id): r.status
           for r in decisions.route_decisions(found, dec).collect()}
    assert got == {("/m/a", 1): "apply", ("/m/a", 2): "apply", ("/m/a", 3): "cancelled",
                   ("/m/a", 4): "invalid", ("/m/a", 5): "invalid", ("/m/b", None): "pending"}


def test_year_verdicts(spark):
    rows = [(f"/m/{d}", "A", "B", "1969", "1970-05-01", d) for d in
            ["1969", "15 March 1970", "1971", "<>"]] + [("/m/none", "A", "B", "1969", "1970-05-01", None)]
    df = spark.createDataFrame(rows, "album_path string, artist string, album string, year string, "
                                     "tagged string, release_date string")
    got = {r.album_path: (r.lookup_year, r.result) for r in lookups.year_verdicts(df).collect()}
    assert got == {"/m/1969": (1969, "Folder"), "/m/15 March 1970": (1970, "Tag"),
                   "/m/1971": (1971, "failed lookup"), "/m/<>": (0, "<>"),
                   "/m/none": (0, "failed lookup")}


def test_record_waivers_is_idempotent(spark):
    exc = spark.createDataFrame([("X", "a", "Album DirChars", "/m/a"),
                                 ("X", "a", "Album DirChars", "/m/a")], schemas.EXCEPTIONS)
    routed = spark.createDataFrame([
        ("album_tag", "/m/a", "except", "dirchars", "apply"),
        ("album_tag", "/m/b", "except", "ExtraInfo", "apply"),
        ("album_tag", "/m/b", "except", "ExtraInfo", "apply"),
    ], "audit string, album_path string, action string, value string, status string")
    albums = spark.createDataFrame([("/m/a", "X", "a"), ("/m/b", "X", "b")],
                                   "path string, artist string, album_name string")
    once = waivers.record_waivers(exc, routed, albums)
    assert once.filter("new").count() == 1
    twice = waivers.record_waivers(once.drop("new"), routed, albums)
    assert twice.filter("new").count() == 0
