"""Declared schemas of every input and output table.

Nothing in the library infers a schema: inputs are read with these
StructTypes so that a malformed file fails loudly instead of silently
changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
SIZE = T.DecimalType(18, 2)

TAG_MAP = T.MapType(S, T.ArrayType(S))
PICTURE = T.StructType([
    T.StructField("key", S),
    T.StructField("mime", S),
    T.StructField("data", T.BinaryType()),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw inputs -----------------------------------------------------------

ENTRIES = _struct(
    ("path", S), ("parent", S), ("name", S), ("depth", I), ("is_dir", B),
    ("size_bytes", L), ("modified", TS), ("is_hidden", B),
)

RAW_TAGS = _struct(
    ("path", S), ("read_id", L), ("read_at", TS), ("tags", TAG_MAP),
    ("frames", T.ArrayType(S)), ("pictures", T.ArrayType(PICTURE)),
    ("duration_s", L), ("error", S),
)

EXCEPTIONS = _struct(("artist", S), ("album", S), ("type", S), ("path", S))

DECISIONS = _struct(
    ("decision_id", L), ("audit", S), ("album_path", S), ("seq", L),
    ("action", S), ("value", S), ("selection", S), ("note", S),
    ("decided_at", TS),
)

RESPONSES = _struct(("artist", S), ("album", S), ("fetched_at", TS), ("json", S))

RELEASE_PAGES = _struct(("url", S), ("html", S))

COVER_IMAGES = _struct(("url", S), ("data", T.BinaryType()))

INPUTS: dict[str, T.StructType] = {
    "entries": ENTRIES,
    "raw_tags": RAW_TAGS,
    "exceptions": EXCEPTIONS,
    "decisions": DECISIONS,
    "responses": RESPONSES,
    "release_pages": RELEASE_PAGES,
    "cover_images": COVER_IMAGES,
}

# ---- catalogue tables -----------------------------------------------------

ARTISTS = _struct(
    ("name", S), ("path", S), ("albums", L), ("tracks", L), ("size", SIZE),
    ("other", S), ("modified", S),
)

ALBUMS = _struct(
    ("path", S), ("album_name", S), ("artist", S), ("tracks", L), ("year", S),
    ("format", S), ("images", L), ("hidden", L), ("subfolders", S),
    ("other", S), ("size", SIZE),
)

TRACKS = _struct(
    ("path", S), ("artist", S), ("album", S), ("filename", S), ("tagname", S),
    ("tracknum", S), ("discnum", S), ("tagartist", S), ("tagalbum", S),
    ("tagyear", S), ("tagalbumartist", S), ("composer", S), ("genre", S),
    ("tagcomment", I), ("filesize", SIZE), ("album_path", S), ("ext", S),
    ("tagpicture", I), ("duration_s", L),
)

ERRORS = _struct(
    ("album_path", S), ("artist", S), ("album", S), ("errors", L), ("tracks", L),
)

# ---- change plans ---------------------------------------------------------

TAG_EDITS = _struct(
    ("path", S), ("tag", S), ("op", S), ("old_value", S), ("new_value", S),
    ("rule", S),
)

FILE_OPS = _struct(
    ("op", S), ("src", S), ("dst", S), ("data", T.BinaryType()), ("rule", S),
)

VERDICTS = _struct(
    ("album_path", S), ("artist", S), ("album", S), ("year", S), ("tagged", S),
    ("lookup_year", I), ("result", S),
)

TAG_EDIT_COLUMNS = [f.name for f in TAG_EDITS.fields]
