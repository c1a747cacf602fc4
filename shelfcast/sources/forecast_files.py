"""Forecasts as CSV files with the header ``ID,item_cnt_month``."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.units import clip, coalesce_zero
from shelfcast.schema import LABEL
from shelfcast.sources.csv_tables import write_csv_table
from shelfcast.sources.folders import published, list_visible_names, write_bytes
from shelfcast.sources.positions import with_file_position
from shelfcast.sources.scratch import materialize, make_scratch_path

log = logging.getLogger(__name__)

HEADER = "ID,item_cnt_month"
DEFAULT_VERSION = 6
_FORECAST_DDL = "id bigint, item_cnt_month double"


def write_forecast(forecast: DataFrame, path: str, column: str = LABEL) -> None:
    """Write ``id`` and ``column`` in parallel, as a folder of CSV files, each with the header."""
    with published(forecast.sparkSession, path) as staging_path:
        forecast.select("id", column).toDF(*HEADER.split(",")).write.csv(
            staging_path, header=True
        )


def write_forecast_file(forecast: DataFrame, path: str, column: str = LABEL) -> None:
    """Write a single CSV file, sorted by id.

    Sorting and formatting run in parallel. Only the last step is serial, as a single file
    requires: the sorted part files are concatenated after the header.
    """
    spark = forecast.sparkSession
    tmp_dir = make_scratch_path(spark, "sorted-forecast")
    sorted_df = forecast.select("id", column).orderBy("id")
    sorted_df.write.option("maxRecordsPerFile", 0).csv(tmp_dir, compression="none")
    parts = sorted(
        list_visible_names(spark, tmp_dir), key=lambda name: int(name.split("-")[1])
    )
    with published(spark, path) as staging_path:
        write_bytes(
            spark,
            staging_path,
            f"{HEADER}\n".encode(),
            [f"{tmp_dir}/{part}" for part in parts],
        )


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id`` and ``item_cnt_month`` from a forecast file or folder."""
    return spark.read.csv(path, schema=_FORECAST_DDL, header=True, mode="FAILFAST")


def read_forecast_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single forecast file, adding each row's 1-based line number as ``line_no``."""
    lines = with_file_position(spark.read.text(path), "position")
    return lines.where("position > 0").selectExpr(
        "bigint(substring_index(value, ',', 1)) as id",
        "position + 1 as line_no",
        "double(substring_index(value, ',', -1)) as item_cnt_month",
    )


def publish_version(
    forecasts: DataFrame,
    methods: Sequence[str],
    template: DataFrame,
    folder: str,
    version: int,
) -> DataFrame:
    """Fill the template with each method's forecast and write it to ``version=N/METHOD``.

    ``forecasts`` has ``id`` and one column per method. Values are clipped; template ids without a
    forecast default to 0. Also writes ``unmatched_ids`` (ids present on only one side of the join)
    and ``summary`` (unmatched counts and each method's mean). Each output is written atomically,
    so an interrupted run is safe to retry. Other versions are not modified. Returns the rows read
    back from the files: ``method``, ``id``, ``version`` and ``item_cnt_month``.
    """
    spark = forecasts.sparkSession
    folder = f"{folder}/version={version}"
    joined = materialize(
        _fill_template(template, forecasts, methods), "filled-template"
    )
    in_template = "problem is distinct from 'not_in_template'"
    for method in methods:
        write_forecast(joined.where(in_template), f"{folder}/{method}", method)
    write_csv_table(joined.select("id", "problem").dropna(), f"{folder}/unmatched_ids")

    summary = joined.selectExpr(
        "count_if(problem = 'not_in_template') as not_in_template",
        "count_if(problem = 'not_a_target') as not_a_target",
        *(
            f"avg({method}) filter (where {in_template}) as mean_{method}"
            for method in methods
        ),
    ).toArrow()
    write_csv_table(spark.createDataFrame(summary), f"{folder}/summary")
    log.info("published version %d: %s", version, summary.to_pylist()[0])

    published_dfs = (
        read_forecast(spark, f"{folder}/{method}").selectExpr(
            f"'{method}' as method", "id", f"{version} as version", LABEL
        )
        for method in methods
    )
    return reduce(DataFrame.unionByName, published_dfs)


def _fill_template(
    template: DataFrame, forecasts: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Full outer join the template to the forecasts, flagging unmatched ids in ``problem``."""
    template_df = template.selectExpr("id", "true as in_template")
    forecast_df = forecasts.selectExpr("id", *methods, "true as is_target")
    mismatch_reason = F.expr(
        "case when in_template is null then 'not_in_template'"
        " when is_target is null then 'not_a_target' end as problem"
    )
    clipped_cols = (clip(coalesce_zero(method)).alias(method) for method in methods)
    return template_df.join(forecast_df, "id", "full").select(
        "id", mismatch_reason, *clipped_cols
    )
