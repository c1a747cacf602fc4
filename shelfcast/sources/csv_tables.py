"""Read and write CSV tables with headers, resolving declared types by column name."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import FILE_COLUMN_ALIASES, TableSpec
from shelfcast.sources.folders import published

# Standard CSV: a quote is escaped by doubling it, and spaces are part of the value.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Without this option, the reader drops a NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BLANK_TO_NULL_EXPRESSIONS = {"double": "nanvl({}, null)", "string": "nullif({}, '')"}


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV file or folder with columns in any order, ignoring extra columns.

    Spark applies a CSV schema by position, so the schema is built in header order. A missing
    column, a mismatched header or a malformed value raises an error. ``NaN`` and empty strings
    become null.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=spec.has_free_text)
    header = reader.csv(path).columns
    column_mapping = spec.bind(header)
    types = {field: spec.columns[column] for field, column in column_mapping.items()}
    ddl = ", ".join(
        f"`{name.replace('`', '``')}` {types.get(name, 'string')}" for name in header
    )
    exprs = (
        f"{_BLANK_TO_NULL_EXPRESSIONS.get(types[field], '{}').format(field)} as {column}"
        for field, column in column_mapping.items()
    )
    return (
        reader.schema(ddl)
        .csv(path, mode="FAILFAST", enforceSchema=False)
        .selectExpr(*exprs)
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, escaped so that any text round-trips unchanged."""
    with published(df.sparkSession, path) as staging_path:
        df.withColumnsRenamed(FILE_COLUMN_ALIASES).write.csv(
            staging_path, **CSV_DIALECT
        )
