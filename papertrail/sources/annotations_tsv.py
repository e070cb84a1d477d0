"""The scanner's headerless tab-separated annotation output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.schemas import ANNOTATION_SCHEMA


def read_annotations(spark: SparkSession, path: str, null_text: str | None = None) -> DataFrame:
    """Read TSV annotation files with the 15 named, typed columns.

    A line ends at a line feed, with or without a carriage return before it,
    and fields end at tabs and nowhere else: a ``"`` is ordinary text, blanks
    stay, and an empty field is empty text. Short lines get null trailing
    columns; a field equal to ``null_text``, if given, is null too. Lines
    without any text are skipped. Files are split across tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    text = F.regexp_replace("value", r"\r\z", "")
    rows = lines.filter(text != "").select(F.split(text, "\t", -1).alias("fields"))

    def field(i: int) -> Column:
        value = F.get("fields", F.lit(i))
        return value if null_text is None else F.nullif(value, F.lit(null_text))

    return rows.select(*[field(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(ANNOTATION_SCHEMA.fields)])
