"""File sources and sinks.

Readers are lazy; writers are the only actions in the library besides the
stream starters. Parquet keeps column pruning and filter pushdown; CSV and JSON
are row formats for interchange with systems that produce or expect text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Quotes inside quoted text are doubled, and a backslash is a character like any other.
QUOTES = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Besides, only a line feed ends a row, and blanks around a text belong to it.
EXACT_TEXT = {**QUOTES, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# How an exact copy writes NULL, to keep it apart from empty text. Text of that form gets one more backslash.
NULL_TEXT, LIKE_NULL = "\\N", r"^\\+N$"
# Rows of such CSV in one file, as a file with line breaks in its texts cannot be split.
ROWS_PER_FILE = 1_000_000
# Writers keep microseconds so that timestamps read back unchanged.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet; the schema comes from the file footers."""
    return spark.read.parquet(path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Scan CSV with a header line; every column is text, nothing is inferred.

    With ``multi_line``, quoted text may hold line breaks. Each file is then
    read by one task, so leave it off for large files without such text.
    """
    return spark.read.options(**QUOTES, header=True, inferSchema=False, multiLine=multi_line).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan one or many CSV files (a folder or a glob) with a fixed schema.

    Columns bind by position; the header line is skipped, and a cell that does
    not fit its type becomes NULL while the row stays.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet; ``overwrite`` replaces the target folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Write CSV, by default without a header line, timestamps to the microsecond.

    Text is written exactly: leading and trailing blanks are kept (Spark's CSV
    writer trims them by default).
    """
    (
        df.write.mode(mode)
        .options(**QUOTES)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_csv_exact(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV with a header line that :func:`read_csv_exact` reads back without any change to a text.

    NULL is written as ``\\N``; line breaks, quotes, blanks and backslashes
    stay as they are. The folder is replaced.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    marked = df.withColumns({c: F.when(F.col(c).rlike(LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    writer = marked.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    writer.options(**EXACT_TEXT, header=True, quoteAll=True, nullValue=NULL_TEXT, emptyValue="").csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_csv_exact` wrote, with the columns and types of ``schema``."""
    reader = spark.read.schema(schema).options(**EXACT_TEXT, header=True, multiLine=True, nullValue=NULL_TEXT, emptyValue="")
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return reader.csv(path).withColumns({c: F.when(F.col(c).rlike(LIKE_NULL), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in texts})


def write_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write JSON lines, timestamps to the microsecond."""
    (
        df.write.mode(mode)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
