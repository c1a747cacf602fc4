"""Parse, validate and ingest delivered sales files.

Every file has its own header, so lines are read as text and joined to their file's header. Large
files are split across tasks like any text file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.csv_lines import (
    clean_line,
    is_missing,
    split_fields,
    to_double,
    to_integer,
)
from shelfcast.functions.dates import parse_day
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.schema import CELL_KEYS, SALES
from shelfcast.sources.folders import qualify_path
from shelfcast.sources.store import Commit, Store

AMOUNT_COLUMNS = ["item_price", "item_cnt_day"]
# Each of these columns must appear exactly once in a file's header.
REQUIRED_COLUMNS = ["date", *CELL_KEYS, *AMOUNT_COLUMNS]
TYPED_COLUMNS = ["sale_day", *CELL_KEYS, *AMOUNT_COLUMNS]
STATUSES = ["ok", "bad_header", "bad_width", "bad_date", "bad_number"]
_COPY_CHUNK_SIZE = 10_000


class Delivery(NamedTuple):
    """Files split into ``headers`` (file, file_name, header) and ``lines`` (file, line_text)."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_numbered_lines(cls, lines: DataFrame) -> "Delivery":
        """Build from ``file_name``, ``line_no`` and ``line_text``, skipping files with no line 1."""
        lines = lines.withColumn("file", F.col("file_name"))
        headers = lines.where("line_no = 1").selectExpr(
            "file", "file_name", "line_text as header"
        )
        return cls(
            broadcast_if_small(headers),
            lines.where("line_no != 1").select("file", "line_text"),
        )

    @classmethod
    def from_text(cls, text_df: DataFrame, folder: str) -> "Delivery":
        """Build from the output of ``read_text``. File names are paths relative to ``folder``.

        Text rows have no line number, so the header is the first row read from a file's first
        split. The header text can also appear as a data line, so only one occurrence is removed.
        """
        headers = broadcast_if_small(
            text_df.where("is_first_split")
            .withColumn("read", F.monotonically_increasing_id())
            .groupBy("file")
            .agg(F.min_by("line_text", "read").alias("header"))
            .withColumn("file_name", relative_path(text_df.sparkSession, folder))
        )
        lines = text_df.join(headers, "file")
        is_header = F.expr("is_first_split and line_text = header")
        repeated_headers = (
            lines.where(is_header)
            .groupBy("file", "line_text")
            .count()
            .where("count > 1")
            .selectExpr(
                "*", f"explode(sequence(1, count - 1, {_COPY_CHUNK_SIZE})) as done"
            )
            .selectExpr(
                "*", f"explode(sequence(1, least(count - done, {_COPY_CHUNK_SIZE})))"
            )
            .select("file", "line_text")
        )
        return cls(
            headers,
            lines.where(~is_header).select("file", "line_text").union(repeated_headers),
        )

    def names(self) -> DataFrame:
        """Parse each file's header into ``names``; null if it is empty or incorrectly quoted."""
        cleaned = self.headers.withColumn(
            "header", F.nullif(clean_line("header"), F.lit(""))
        )
        return cleaned.select(
            "file", "file_name", split_fields("header").alias("names")
        )

    def fields(self) -> DataFrame:
        """Parse each non-empty data line into ``fields``; null if it is incorrectly quoted."""
        cleaned = self.lines.withColumn("line_text", clean_line("line_text"))
        return cleaned.where("line_text != ''").withColumn(
            "fields", split_fields("line_text")
        )


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read the lines of the files in a folder, in batch or streaming mode."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path as file",
        "_metadata.file_block_start = 0 as is_first_split",
        "value as line_text",
    )


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Convert the URL in the ``file`` column to a decoded path relative to ``folder``."""
    prefix = qualify_path(spark, folder).partition(":")[2].strip("/") + "/"
    without_scheme = (
        "regexp_replace(url_decode(replace(file, '+', '%2B')), '^[^:]*:/*', '')"
    )
    return F.expr(f"substring({without_scheme}, {len(prefix) + 1})")


def validate_lines(delivery: Delivery) -> DataFrame:
    """Return each data line's ``status``, with typed values if ``ok`` and its text otherwise."""
    header_check = " and ".join(
        f"size(filter(names, name -> name = '{c}')) = 1" for c in REQUIRED_COLUMNS
    )
    layouts = delivery.names().selectExpr(
        "file",
        "file_name",
        f"coalesce({header_check}, false) as header_ok",
        "size(names) as width",
        *(f"int(array_position(names, '{c}')) - 1 as {c}_at" for c in REQUIRED_COLUMNS),
    )
    raw_df = (
        delivery.fields()
        .join(layouts, "file")
        .selectExpr(
            "*", *(f"get(fields, {c}_at) as {c}_text" for c in REQUIRED_COLUMNS)
        )
    )
    typed_cols = {"sale_day": parse_day("date_text")}
    typed_cols |= {
        c: to_integer(F.col(f"{c}_text"), SALES.columns[c]) for c in CELL_KEYS
    }
    typed_cols |= {c: to_double(F.col(f"{c}_text")) for c in AMOUNT_COLUMNS}
    return (
        raw_df.withColumns(typed_cols)
        .withColumn("status", _line_status())
        .selectExpr(
            "file_name",
            "if(status = 'ok', null, line_text) as line_text",
            "status",
            *(
                f"if(status = 'ok', {column}, null) as {column}"
                for column in TYPED_COLUMNS
            ),
        )
    )


def _line_status() -> Column:
    bad_number = F.expr(" or ".join(f"{column} is null" for column in CELL_KEYS))
    for column in AMOUNT_COLUMNS:
        bad_number |= F.isnull(column) & ~is_missing(F.col(f"{column}_text"))
    return (
        F.when(F.expr("not header_ok"), "bad_header")
        .when(F.expr("fields is null or size(fields) != width"), "bad_width")
        .when(F.isnull("sale_day"), "bad_date")
        .when(bad_number, "bad_number")
        .otherwise("ok")
    )


def record_delivery(commit: Commit, delivery: Delivery, files: DataFrame) -> None:
    """Write a delivery's ``sales``, ``quarantine`` and ``ledger`` rows in a single commit.

    Each ``file_name`` in ``files`` gets a ledger row, even if the file is empty.
    """
    validated = validate_lines(delivery).persist()
    try:
        commit.write(
            "sales",
            validated.where("status = 'ok'").select("file_name", *TYPED_COLUMNS),
        )
        rejected = validated.where("status != 'ok'").select(
            "file_name", "line_text", "status"
        )
        commit.write("quarantine", rejected)
        commit.write("ledger", _build_ledger(files, validated))
    finally:
        validated.unpersist()


def _build_ledger(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Aggregate per-file statistics. Null-status placeholder rows keep files with no data lines."""
    return (
        validated.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') as n_{status}")
                for status in STATUSES
            ),
            F.expr("coalesce(sum(item_cnt_day), 0) as units"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
    )


def read_loaded_lines(store: Store) -> DataFrame:
    """Return the union of accepted and quarantined lines; the latter have null typed columns."""
    accepted = store.rows("sales").selectExpr(
        "file_name", "'ok' as status", *TYPED_COLUMNS
    )
    rejected = store.rows("quarantine").drop("line_text")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def infer_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type for each column of each file, using only well-formed lines."""
    headers = delivery.names()
    value = F.col("value")
    type_rank = (
        F.when(is_missing(value), None)
        .when(F.isnotnull(to_integer(value)), 0)
        .when(F.isnotnull(to_double(value)), 1)
        .otherwise(2)
    )
    column_stats = (
        delivery.fields()
        .join(headers.selectExpr("file", "size(names) as width"), "file")
        .selectExpr(
            "file",
            "posexplode(if(size(fields) = width, fields, null)) as (position, value)",
        )
        .select("file", "position", type_rank.alias("kind"))
        .groupBy("file", "position")
        .agg(
            F.expr("max(kind) as kind"),
            F.expr("count(kind) as n_present"),
            F.expr("count(*) as n"),
        )
    )
    return (
        headers.selectExpr(
            "file", "file_name", "posexplode(names) as (position, column_name)"
        )
        .join(column_stats, ["file", "position"], "left")
        .selectExpr(
            "file_name",
            "position",
            "column_name",
            "case kind when 0 then 'bigint' when 1 then 'double'"
            " else 'string' end as inferred_type",
            "coalesce(n_present, 0) as n_present",
            "coalesce(n - n_present, 0) as n_missing",
        )
    )
