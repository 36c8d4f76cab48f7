"""Parse transaction file drops, stored as one file per table row, into feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.text import to_sql_list
from starmart.operators.screening import REASON_COLUMN
from starmart.sources.delimited import BAD_LINE_COLUMN, SEPARATOR
from starmart.sources.feeds import POSITIONAL_COLUMNS, TRANSACTION_FEEDS, Feed

STATUS_OK = "ok"
LINEAGE_COLUMNS = ("id_remessa", "line_no")


def deduplicate_transaction_files(drops_df: DataFrame) -> DataFrame:
    """Return the order, order line and delivery files, dropping resent duplicates."""
    transaction_files_df = drops_df.filter(
        f"arquivo IN ({to_sql_list(feed.file_name for feed in TRANSACTION_FEEDS)})"
    )
    # Duplicates are identical in every column. Including the file name in the key enables predicate pushdown on it.
    return transaction_files_df.dropDuplicates(["id_remessa", "arquivo"])


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per data line, with a `status` of `ok`, `field_count` or `too_long`.

    Valid lines are split into `c1` to `c5`; invalid lines are kept intact in `bad_line`. Headers and empty lines
    are skipped, but still count toward `line_no`.
    """
    lines_df = files_df.selectExpr(
        "id_remessa",
        "arquivo",
        r"posexplode(split(conteudo, r'\r?\n|\r\z')) AS (place, line)",
    )
    split_df = lines_df.filter("place > 0 AND line != ''").selectExpr(
        "*", f"split(line, '{SEPARATOR}') AS fields"
    )
    too_long_sql = " OR ".join(map(_exceeds_width_sql, TRANSACTION_FEEDS))
    validated_df = split_df.selectExpr(
        "*",
        f"""CASE WHEN size(fields) != {len(POSITIONAL_COLUMNS)} THEN 'field_count'
                 WHEN {too_long_sql} THEN 'too_long' ELSE '{STATUS_OK}' END AS status""",
    )
    return validated_df.selectExpr(
        "id_remessa",
        "place + 1 AS line_no",
        "arquivo",
        "status",
        *(
            f"if(status = '{STATUS_OK}', nullif(fields[{i}], ''), NULL) AS {column}"
            for i, column in enumerate(POSITIONAL_COLUMNS)
        ),
        f"if(status = '{STATUS_OK}', NULL, line) AS {BAD_LINE_COLUMN}",
    )


def select_valid_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid lines, with the lineage columns followed by the feed's named columns."""
    return lines_df.filter(
        f"status = '{STATUS_OK}' AND arquivo = '{feed.file_name}'"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *(
            f"{position} AS {column}"
            for position, column in zip(POSITIONAL_COLUMNS, feed.columns)
        ),
    )


def select_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be staged, with their lineage and rejection reason."""
    return lines_df.filter(f"status != '{STATUS_OK}'").selectExpr(
        *LINEAGE_COLUMNS, "arquivo", BAD_LINE_COLUMN, f"status AS {REASON_COLUMN}"
    )


def _exceeds_width_sql(feed: Feed) -> str:
    exceeds_width = " OR ".join(
        f"length(fields[{i}]) > {field.width}" for i, field in enumerate(feed.fields)
    )
    return f"(arquivo = '{feed.file_name}' AND ({exceeds_width}))"
