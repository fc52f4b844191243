"""Forms of a name that leave out, step by step, how it is written."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = ("composed", "lower", "unspaced", "letters")


def forms(name: str) -> dict[str, str]:
    """``name`` composed (Unicode NFC), then lower-cased, then without white
    space, then without anything but letters and numbers."""
    composed = unicodedata.normalize("NFC", name)
    lower = composed.lower()
    unspaced = "".join(lower.split())
    return {"composed": composed, "lower": lower, "unspaced": unspaced,
            "letters": "".join(c for c in unspaced if unicodedata.category(c)[0] in "LN")}


def name_forms(name: Column | str) -> Column:
    """:func:`forms` as a struct; NULL stays NULL. Spark has no function that
    composes Unicode text, so apply this to distinct names."""
    kind = pa.struct([(step, pa.string()) for step in STEPS])

    def of_names(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else forms(n) for n in names.to_pylist()], kind)

    return F.arrow_udf(of_names, ", ".join(f"{step} string" for step in STEPS))(name)
