"""Jobs that validate, profile and clean the input data before forecasting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.operators import quality, repair, sketches
from shelfcast.operators.lookups import create_local_df
from shelfcast.operators.medians import group_medians
from shelfcast.plans.job import Job
from shelfcast.schema import CELL_KEYS
from shelfcast.sources.csv_tables import read_csv_table, write_csv_table
from shelfcast.sources.deliveries import Delivery, infer_types
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline


def input_quality_report(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count the input rows that fail each data quality check, returning one row per check."""
    job = Job(spark, input_dir)
    return (
        quality.check_sales(job.sales, job.shops, job.items, timeline)
        .unionByName(quality.check_items(job.items, job.categories))
        .unionByName(quality.check_targets(job.targets, job.template))
    )


def parse_sale_dates(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each sales row's parsed date, date parts and load delay in days."""
    return quality.extract_date_parts(Job(spark, input_dir).sales, timeline)


def invalid_sale_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each unparseable date string with its row count, so it can be fixed upstream."""
    return quality.invalid_dates(Job(spark, input_dir).sales)


def repeated_sales_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate sales records, which inflate downstream totals."""
    return quality.find_duplicate_records(Job(spark, input_dir).sales)


def narrow_column_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales downcast to the narrowest safe types and return the column profiles used."""
    job = Job(spark, input_dir, output_dir)
    profiles = quality.profile_numeric_columns(job.sales)
    job.store("narrow_sales", quality.downcast_columns(job.sales, profiles))
    return create_local_df(spark, profiles, quality.COLUMN_PROFILE_DDL)


def item_price_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each item's five lowest- and five highest-priced sales rows to help spot bad prices."""
    return repair.find_price_extremes(Job(spark, input_dir).sales)


def approx_price_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each item's low, median and high price percentiles as inexpensive outlier bounds."""
    return sketches.estimate_price_bands(Job(spark, input_dir).sales)


def monthly_pair_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median price and daily count per shop, item and month."""
    medians = group_medians(
        Job(spark, input_dir).sales, CELL_KEYS, ["item_price", "item_cnt_day"]
    )
    return medians.toDF(*CELL_KEYS, "n_rows", "median_price", "median_count")


def flag_outlier_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag prices and counts far from their item's median as candidates for imputation."""
    return repair.find_outlier_cells(Job(spark, input_dir).sales)


def unmatched_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the flags that imputation would ignore because their row or field is unknown."""
    job = Job(spark, input_dir)
    return repair.unmatched_flags(repair.named_rows(job.sales, job.flags), job.flags)


def repair_flagged_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute flagged prices and counts with the median for their shop, item and month.

    Writes all sales, including the imputed values, to ``repaired_sales.parquet``. Flags with an
    unknown row or field are listed in the ``unmatched_flags`` report.
    """
    job = Job(spark, input_dir, output_dir)
    referenced_rows = repair.named_rows(job.sales, job.flags)
    job.report("unmatched_flags", repair.unmatched_flags(referenced_rows, job.flags))
    repaired_sales = job.store(
        "repaired_sales", repair.impute_from_flagged_rows(job.sales, referenced_rows)
    )
    return repaired_sales.drop("sale_date", "loaded_at")


def infer_sales_file_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each incoming file to detect schema drift before loading."""
    return infer_types(
        Delivery.from_numbered_lines(Job(spark, input_dir).read(schema.FILE_LINES))
    )


def load_dimension_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the item, category and shop tables to CSV, read them back and return their union."""
    job = Job(spark, input_dir, output_dir)
    dimension_dfs = []
    for table in (schema.ITEMS, schema.CATEGORIES, schema.SHOPS):
        path = f"{job.output_dir}/{table.name}.csv"
        write_csv_table(job.read(table), path)
        key_col, name_col, *category_cols = table.columns
        dimension_dfs.append(
            read_csv_table(spark, path, table).selectExpr(
                f"'{table.name}' as table_name",
                f"{key_col} as id",
                f"{name_col} as name",
                f"{category_cols[0] if category_cols else 'bigint(null)'} as item_category_id",
            )
        )
    return reduce(DataFrame.unionByName, dimension_dfs)
