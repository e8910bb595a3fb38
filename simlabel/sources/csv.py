"""Header CSV exports of labelled reports.

Report text holds commas, double quotes, tabs and newlines, so the writer quotes every
field and doubles inner quotes, and the reader allows quoted fields to span lines.  All
columns read back as strings, bound by header name rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lossless text form for timestamps: microseconds and an explicit UTC offset.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A multi-line file is read by one task, so files are kept small.
FILE_ROWS = 50_000

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "maxRecordsPerFile": str(FILE_ROWS),
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_corpus(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder; NULL becomes an empty unquoted field.

    The path must not exist yet.  Since multi-line CSV files are read whole, a partition of more
    than ``FILE_ROWS`` rows becomes several files, which keeps the later read parallel.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv_corpus(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Scan a header CSV export into string columns named by the header.

    Defaults round-trip quoted commas, doubled quotes and embedded newlines; extra
    keyword options are passed through to the CSV reader.
    """
    return spark.read.options(**{**READ_OPTIONS, **options}).csv(path)


def load_labelled_csv(
    spark: SparkSession, path: str, text_col: str = "descript", category_col: str = "category", **options: str
) -> DataFrame:
    """Read a labelled CSV export: ``sentence`` = lower-cased text, ``category`` unchanged.

    Columns are found by header name; all others are ignored.
    """
    from pyspark.sql import functions as F

    df = read_csv_corpus(spark, path, **options)
    return df.select(F.lower(F.col(text_col)).alias("sentence"), F.col(category_col).alias("category"))
