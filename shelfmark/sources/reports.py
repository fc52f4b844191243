"""Review reports for people: CSV or HTML table rows, and reading a
hand-reviewed year report back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Blanks at the ends of names and line breaks inside them survive a round trip.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def _escape(col):
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def html_rows(df: DataFrame, link_columns: tuple[str, ...] = ()) -> DataFrame:
    """One '<tr>' line per row, values escaped; URL columns as links."""
    cells = []
    for name in df.columns:
        text = _escape(F.coalesce(F.col(name).cast("string"), F.lit("")))
        if name in link_columns:
            text = F.when(F.col(name).isNotNull(), F.concat(
                F.lit('<a href="'), text, F.lit('">'), text, F.lit("</a>"))).otherwise(F.lit(""))
        cells.append(F.concat(F.lit("<td>"), text, F.lit("</td>")))
    return df.select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value"))


def write_review_report(df: DataFrame, path: str, fmt: str = "csv",
                        link_columns: tuple[str, ...] = ()) -> str:
    """Write a review table to a new folder ``path``, as CSV with a header
    or as HTML table rows (a header row first). Binary columns are left
    out. Returns ``path``."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.BinaryType)]
    df = df.select(*keep)
    if fmt == "csv":
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    elif fmt == "html":
        header = "<tr>" + "".join(f"<th>{c}</th>" for c in keep) + "</tr>"
        spark = df.sparkSession
        # A union keeps the order of its parts, so the header leads the first file.
        head = spark.createDataFrame([(header,)], "value string").coalesce(1)
        head.unionByName(html_rows(df, link_columns)).write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return path


YEAR_REVIEW_SCHEMA = T.StructType([
    T.StructField("album_path", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("tagged", T.StringType()),
    T.StructField("lookup_year", T.StringType()),
    T.StructField("result", T.StringType()),
])


def read_year_review(spark: SparkSession, path: str) -> DataFrame:
    """Reload a hand-reviewed year report written as CSV: a missing or
    non-numeric lookup year becomes 0 and a missing result 'failed lookup'."""
    raw = spark.read.schema(YEAR_REVIEW_SCHEMA).options(multiLine=True, **CSV_OPTIONS).csv(path)
    return raw.select(
        "album_path", "artist", "album", "year", "tagged",
        F.coalesce(F.col("lookup_year").try_cast("int"), F.lit(0)).alias("lookup_year"),
        F.coalesce(F.nullif(F.trim(F.col("result")), F.lit("")), F.lit("failed lookup"))
        .alias("result"),
    )
