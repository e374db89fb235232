"""Lossless reading and writing of CSV files with a header row.

Spark's defaults trim whitespace, read empty strings as null and alter line breaks inside quotes.
Here a null is an empty field, an empty string is ``""``, and embedded quotes are doubled, as in
spreadsheet exports. Multiline values make the files non-splittable, so each is read by a single
task: large datasets should be split across many files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new folder, capping rows per file to allow parallel reads."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files, failing if the header or any row does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        # Empty fields are always null; a unique sentinel stops "" from being read as null too.
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path)
