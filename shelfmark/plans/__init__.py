"""Change plans: tag edits and file operations as DataFrames.

A plan never touches a media file. Tag edits have the columns path, tag,
op ('set' or 'delete'), old_value, new_value and rule; file operations
have op ('create', 'delete', 'rename', 'unhide'), src, dst and rule, plus
the bytes of created files. Every plan leaves out rows that would change
nothing, so planning again after applying a plan yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File formats whose tags the year plans edit by default; OGG is skipped.
EDITABLE_FORMATS = (".mp3", ".m4a")


def tag_edit(df: DataFrame, tag: Column | str, op: str, old_value: Column | None,
             new_value: Column | None, rule: str) -> DataFrame:
    """Project rows of ``df`` (which has ``path``) to the tag-edit columns."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    return df.select(
        "path",
        tag_col.cast("string").alias("tag"),
        F.lit(op).alias("op"),
        (old_value if old_value is not None else F.lit(None)).cast("string").alias("old_value"),
        (new_value if new_value is not None else F.lit(None)).cast("string").alias("new_value"),
        F.lit(rule).alias("rule"),
    )


def file_op(df: DataFrame, op: str, src: Column, dst: Column | None, rule: str,
            data: Column | None = None) -> DataFrame:
    """Project rows of ``df`` to the file-operation columns."""
    return df.select(
        F.lit(op).alias("op"),
        src.cast("string").alias("src"),
        (dst if dst is not None else F.lit(None)).cast("string").alias("dst"),
        (data if data is not None else F.lit(None)).cast("binary").alias("data"),
        F.lit(rule).alias("rule"),
    )
