"""Read and write feed files: one header line, `;`-delimited fields, no quoting, empty fields as null."""

from __future__ import annotations

import codecs
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import create_literal_df
from starmart.operators.screening import REASON_COLUMN
from starmart.sources.feeds import Feed
from starmart.sources.files import Folder

SEPARATOR = ";"
BAD_LINE_COLUMN = "bad_line"

# Spark cannot disable quoting: an empty `quote` just makes NUL the quote character. A line never contains a line
# feed, so using that as the quote, escape and comment character ensures all data is treated literally.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
}
_SPLIT_SIZE_EXPONENTS = range(21, 28)


def read_feed(
    spark: SparkSession, feed: Feed, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read a feed's file or directory in a single pass, mapping fields to string columns by position.

    `encoding` must be UTF-8 or a single-byte ASCII superset, such as `windows-1252`. A byte order mark and both LF and
    CRLF line endings are accepted. Only each file's header and empty lines are skipped. A line with the wrong field
    count, or with bytes that are invalid in the encoding, is returned intact in `bad_line` with a `reason`.
    Undecodable lines are decoded as Latin-1, so re-encoding them as Latin-1 recovers the original bytes.
    """
    lines_df = _read_raw_lines(spark, f"{folder}/{feed.file_name}")
    decoded_df = lines_df.select(
        "value", _decode_line(F.col("value"), encoding).alias("line")
    )
    split_df = decoded_df.selectExpr("*", f"split(line, '{SEPARATOR}') AS fields")
    validated_df = split_df.selectExpr(
        "*",
        f"""CASE WHEN line IS NULL THEN 'not {codecs.lookup(encoding).name}'
                 WHEN size(fields) != {len(feed.columns)} THEN 'wrong field count' END AS {REASON_COLUMN}""",
    )
    return validated_df.selectExpr(
        *(
            f"if({REASON_COLUMN} IS NULL AND fields[{i}] != '', fields[{i}], NULL) AS {column}"
            for i, column in enumerate(feed.columns)
        ),
        f"if({REASON_COLUMN} IS NULL, NULL, coalesce(line, decode(binary(value), 'ISO-8859-1'))) AS {BAD_LINE_COLUMN}",
        REASON_COLUMN,
    )


def format_line_sql(fields: Iterable[str]) -> str:
    """Return a SQL expression that formats `fields` as a delimited feed line."""
    return f"array_join(array({', '.join(fields)}), '{SEPARATOR}', '')"


def write_feed(
    df: DataFrame, feed: Feed, folder: str, compression: str = "none"
) -> None:
    """Write `df` to a new directory of feed files, replacing delimiters and line breaks in values with spaces."""
    sanitized_exprs = (
        rf"regexp_replace({column}, '[{SEPARATOR}\r\n]', ' ') AS {column}"
        for column in feed.columns
    )
    verbatim_options = {
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.selectExpr(*sanitized_exprs).write.options(
        **_CSV_OPTIONS, **verbatim_options, compression=compression
    )
    writer.csv(f"{folder}/{feed.file_name}")


def count_lines(spark: SparkSession, feed: Feed, folder: str) -> int:
    """Count the rows that `read_feed` returns. File size is not a reliable proxy, since files may be compressed."""
    return _read_raw_lines(spark, f"{folder}/{feed.file_name}").count()


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty data lines, undecoded. Spark's CSV reader would replace invalid bytes and skip blank lines."""
    bytes_per_core = Folder(spark, path).size() // spark.sparkContext.defaultParallelism
    reader = _create_read_session(
        spark,
        1
        << min(
            max(bytes_per_core.bit_length(), _SPLIT_SIZE_EXPONENTS[0]),
            _SPLIT_SIZE_EXPONENTS[-1],
        ),
    ).read
    is_first_row_sql = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    flagged_df = reader.text(path).selectExpr(
        "value", f"{is_first_row_sql} AND _metadata.file_block_start = 0 AS header"
    )
    lines_df = flagged_df.filter("NOT header AND value != ''").select("value")
    # A union uses the session of its first DataFrame, while the scan keeps the split settings of its own session.
    return create_literal_df(spark, {"value": "string"}, []).union(lines_df)


@lru_cache(maxsize=32)
def _create_read_session(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Create a session in which each task reads at most one split, so a file's header is always a task's first row."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark."):
            session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{key}", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    return session


def _decode_line(line: Column, encoding: str) -> Column:
    """Decode a line's bytes using `encoding`, returning null if they are invalid."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return F.try_validate_utf8(line)
    latin1_chars = bytes(range(256)).decode("latin-1")
    target_chars = "".join(
        bytes([code]).decode(encoding, "replace") for code in range(256)
    )
    if target_chars[:128] != latin1_chars[:128] or target_chars != bytes(
        range(256)
    ).decode(encoding, "replace"):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character"
        )
    text = F.translate(
        F.decode(line.cast("binary"), "ISO-8859-1"),
        latin1_chars[128:],
        target_chars[128:],
    )
    return F.when(~text.contains("\N{REPLACEMENT CHARACTER}"), text)
