"""Load tables from a run's input folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.operators.lookups import create_local_df
from shelfcast.sources.csv_tables import read_csv_table
from shelfcast.sources.folders import list_visible_names
from shelfcast.sources.positions import with_file_position
from shelfcast.sources.scratch import materialize


class InputTables:
    """The tables in a folder. Each is a file or folder named ``NAME.parquet`` or ``NAME.csv``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._entries = set(list_visible_names(spark, folder))

    def read(self, spec: schema.TableSpec) -> DataFrame:
        """Read a table with its declared schema. Raise if a required column is missing."""
        entry = self._entry(spec)
        if entry is None:
            raise FileNotFoundError(
                f"{self.folder} has no {spec.name}.parquet or {spec.name}.csv"
            )
        path = f"{self.folder}/{entry}"
        if entry.endswith(".csv"):
            return read_csv_table(self.spark, path, spec)
        df = self.spark.read.parquet(path)
        column_mapping = spec.bind(df.columns).items()
        return df.selectExpr(
            *(f"cast({f} as {spec.columns[c]}) as {c}" for f, c in column_mapping)
        )

    def _entry(self, spec: schema.TableSpec) -> str | None:
        candidates = (
            f"{name}.{ext}" for name in spec.names for ext in ("parquet", "csv")
        )
        return next((entry for entry in candidates if entry in self._entries), None)

    @cached_property
    def sales(self) -> DataFrame:
        """The daily sales. Jobs scan them several times, so CSV is parsed once and materialized.

        If absent, ``row_id`` is generated from the row's position and ``loaded_at`` is null.
        """
        sales = self.read(schema.SALES)
        if "loaded_at" not in sales.columns:
            sales = sales.selectExpr("*", "cast(null as timestamp_ntz) as loaded_at")
        if "row_id" not in sales.columns:
            return with_file_position(sales, "row_id")
        is_csv = self._entry(schema.SALES).endswith(".csv")
        return materialize(sales, "sales") if is_csv else sales

    @cached_property
    def flags(self) -> DataFrame:
        """The cells flagged for repair, or an empty DataFrame if the table is missing."""
        if self._entry(schema.FLAGS) is None:
            return create_local_df(self.spark, [], schema.FLAGS.ddl)
        return self.read(schema.FLAGS)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(schema.ITEMS)

    @cached_property
    def categories(self) -> DataFrame:
        return self.read(schema.CATEGORIES)

    @cached_property
    def shops(self) -> DataFrame:
        return self.read(schema.SHOPS)

    @cached_property
    def targets(self) -> DataFrame:
        return self.read(schema.TARGETS)

    @cached_property
    def template(self) -> DataFrame:
        return self.read(schema.TEMPLATE)
