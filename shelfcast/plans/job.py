"""Shared job context: input tables, the output directory and helpers for writing results."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.catalog import item_groups
from shelfcast.operators.quality import invalid_dates
from shelfcast.operators.repair import impute_flagged_cells
from shelfcast.schema import LABEL
from shelfcast.sources.csv_tables import write_csv_table
from shelfcast.sources.folders import published
from shelfcast.sources.forecast_files import read_forecast, write_forecast
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.scratch import (
    get_application_folder,
    materialize,
    make_scratch_path,
    write_parquet,
)

log = logging.getLogger(__name__)


class Job(InputTables):
    """A run's inputs and outputs. Without ``output_dir``, outputs go to the scratch directory."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir)
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        return self._output_dir or make_scratch_path(self.spark, "output")

    @property
    def work_dir(self) -> str:
        """Directory for results that later jobs can reuse, application-scoped by default."""
        return self._output_dir or get_application_folder(self.spark)

    @cached_property
    def repaired_sales(self) -> DataFrame:
        return impute_flagged_cells(self.sales, self.flags)

    @cached_property
    def item_groups(self) -> DataFrame:
        return item_groups(self.items, self.categories)

    def check_dates(self) -> None:
        """Write invalid sale dates to the ``invalid_dates`` report and warn if there are any."""
        path = self.report("invalid_dates", invalid_dates(self.sales))
        invalid_dates_df = self.spark.read.csv(path, "sale_date string", header=True)
        if not invalid_dates_df.isEmpty():
            log.warning("some sales rows have an invalid date; see %s", path)

    def report(self, name: str, df: DataFrame) -> str:
        """Write a human-readable report as CSV with a header and return its path."""
        path = f"{self.output_dir}/{name}"
        write_csv_table(df, path)
        return path

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``<name>.parquet`` and return a DataFrame that reads it back."""
        path = f"{self.output_dir}/{name}.parquet"
        with published(self.spark, path) as staging_path:
            write_parquet(df, staging_path, "zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def deliver(self, name: str, forecast_df: DataFrame) -> DataFrame:
        """Write a forecast as CSV under ``name`` and return it without recomputing it."""
        path = f"{self.output_dir}/{name}"
        if forecast_df.columns == ["id", LABEL]:
            write_forecast(forecast_df, path)
            return read_forecast(self.spark, path)
        forecast_df = materialize(forecast_df, name)
        write_forecast(forecast_df, path)
        return forecast_df
