"""Jobs that build the training grid, target encodings and scaled features from daily sales."""

import logging
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.examples import Examples
from shelfcast.models.moments import (
    Moments,
    compute_moments_and_keep_group,
    compute_grouped_moments,
    total,
)
from shelfcast.models.scaling import Scaler
from shelfcast.operators import accuracy, encodings, sketches
from shelfcast.operators.calendar import trading_calendar
from shelfcast.operators.encodings import (
    ENCODING_SCORE_DDL,
    NUM_FOLDS,
    ENCODING_KEYS,
    EncodingScore,
)
from shelfcast.operators.features import FEATURES, FIRST_FEATURE_PERIOD, build_features
from shelfcast.operators.grid import Grid, filter_to_target_shops
from shelfcast.operators.lags import with_lags
from shelfcast.operators.lookups import create_local_df
from shelfcast.operators.ordering import contiguous_fold
from shelfcast.plans.job import Job
from shelfcast.schema import CELL_KEYS, LABEL, PAIR_KEYS, PERIOD
from shelfcast.sources.scratch import short_lived_tables
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

log = logging.getLogger(__name__)

_ENCODING_OUTPUT_COLUMNS = [*CELL_KEYS, *(f"{key}_enc" for key in ENCODING_KEYS)]


def approx_grid_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each month's grid size and density without the cost of building the grid."""
    job = Job(spark, input_dir)
    return sketches.estimate_grid_size(filter_to_target_shops(job.sales, job.targets))


def monthly_sales_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the labelled training grid: the cross join of each month's active shops and items."""
    return _build_grid_with_groups(Job(spark, input_dir)).rows


def grid_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index the grid rows in time order and split them into five contiguous folds."""
    grid = _build_grid(Job(spark, input_dir))
    fold = contiguous_fold("row_index", grid.n_rows, NUM_FOLDS)
    return grid.numbered_rows.select(*CELL_KEYS, "row_index", fold.alias("fold"))


def key_label_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the label count, sum and mean per shop, item, category and group, and overall."""
    return encodings.compute_label_stats(
        monthly_sales_grid(spark, input_dir), ENCODING_KEYS | {"all": "null"}
    )


def attach_key_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean label of each forecast target's shop, item, category and group."""
    job = Job(spark, input_dir)
    means_df = encodings.with_key_means(job.targets, _build_grid_with_groups(job))
    return means_df.select("id", *(f"{key}_mean" for key in ENCODING_KEYS))


def target_encode_kfold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode shop, item, category and group with the out-of-fold mean label."""
    return _encode_all_keys(Job(spark, input_dir), "kfold")


def target_encode_loo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode the four keys with the leave-one-out mean label."""
    return _encode_all_keys(Job(spark, input_dir), "loo")


def target_encode_smooth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode the four keys, shrinking rare values' mean labels toward the global mean."""
    return _encode_all_keys(Job(spark, input_dir), "smooth")


def target_encode_expanding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode the four keys with the expanding mean label of their preceding rows."""
    return _encode_all_keys(Job(spark, input_dir), "expanding")


def target_encode_past_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode the four keys with smoothed means of earlier months only, to avoid leakage."""
    return encodings.encode_past_only(
        _build_grid_with_groups(Job(spark, input_dir))
    ).select(_ENCODING_OUTPUT_COLUMNS)


def select_best_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the four encodings of each key by their correlation with the label."""
    scores = encodings.score_encodings(_build_grid_with_groups(Job(spark, input_dir)))
    return create_local_df(spark, scores, ENCODING_SCORE_DDL)


def lag_features(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Add 1, 2, 3, 4 and 12-month label lags to the grid and next month's forecast targets."""
    return with_lags(_build_grid_with_targets(Job(spark, input_dir), timeline), [LABEL])


def calendar_features(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each period's month, year and trading day counts by weekday."""
    job = Job(spark, input_dir)
    return trading_calendar(filter_to_target_shops(job.sales, job.targets), timeline)


def walk_forward_splits(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Summarise the monthly walk-forward training and scoring splits, with their baseline RMSE."""
    grid_df = _build_grid_with_targets(Job(spark, input_dir), timeline)
    scoring_periods = range(timeline.backtest.start, timeline.next + 1)
    return accuracy.summarise_splits(
        grid_df, FIRST_FEATURE_PERIOD, scoring_periods, timeline.history
    )


def feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Build the model-ready table from repaired sales and store it as ``features.parquet``."""
    return build_and_store_features(
        Job(spark, input_dir, output_dir), timeline, wide=True
    )


def feature_statistics(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute each feature's mean, scale and label correlation over the historical months."""
    features = build_feature_moments(Job(spark, input_dir), timeline)
    scaler, moments = features.scaler, features.known
    rows = (
        (
            (name, mean, scale, moments.correlation(name, LABEL))
            if moments
            else (name, None, None, None)
        )
        for name, mean, scale in zip(FEATURES, scaler.means, scaler.scales)
    )
    ddl = "feature string, mean_value double, scale_value double, correlation double"
    return create_local_df(spark, rows, ddl)


def scaled_features(
    spark: SparkSession, input_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Standardise the features using statistics from the historical months."""
    return ScaledFeatures(
        build_and_store_features(Job(spark, input_dir), timeline), timeline.next
    ).rows


def build_and_store_features(
    job: Job, timeline: Timeline, past_only: bool = False, wide: bool = False
) -> DataFrame:
    """Build and store the features, and report the encoding selected for each key.

    By default they are stored as ``feature_histories`` and the lags are derived on each read. With
    ``wide``, they are stored as the flat table ``features``, which external tools can also read.
    """
    inputs = job.sales, job.flags, job.targets, job.item_groups
    store = None if wide else partial(job.store, "feature_histories")
    with short_lived_tables(job.spark):
        features_df, scores = build_features(*inputs, timeline, past_only, store)
        stored_df = job.store("features", features_df) if wide else features_df
    _report_encodings(job, scores)
    return stored_df


def build_feature_moments(
    job: Job, timeline: Timeline, with_targets: bool = False
) -> "ScaledFeatures":
    """Build the features and keep only their moments, which are sufficient to fit a linear model.

    The result includes next month's rows if ``with_targets`` is set, but never historical rows.
    """
    inputs = job.sales, job.flags, job.targets, job.item_groups
    retained_period = timeline.next if with_targets else None
    with short_lived_tables(job.spark):
        features_df, scores = build_features(
            *inputs, timeline, store=lambda histories: histories
        )
        moments, retained_df = compute_moments_and_keep_group(
            features_df, PERIOD, [*FEATURES, LABEL], retained_period, PAIR_KEYS
        )
    _report_encodings(job, scores)
    return ScaledFeatures(retained_df, timeline.next, moments)


def _report_encodings(job: Job, scores: list[EncodingScore]) -> None:
    log.info(
        "chosen encodings: %s", {s.key_name: s.method for s in scores if s.is_best}
    )
    job.report(
        "encodings", create_local_df(job.spark, scores, ENCODING_SCORE_DDL).coalesce(1)
    )


class ScaledFeatures:
    """A stored feature table, standardised using statistics from periods before ``fit_before``.

    If ``moments`` is provided for all periods, the table only needs to contain the rows to score.
    """

    def __init__(
        self,
        table: DataFrame,
        fit_before: int,
        moments: Mapping[int, Moments] | None = None,
    ) -> None:
        self.table = table
        self._fit_before = fit_before
        if moments is not None:
            self._moments = moments

    @cached_property
    def _moments(self) -> Mapping[int, Moments]:
        return compute_grouped_moments(self.table, PERIOD, [*FEATURES, LABEL])

    @cached_property
    def known(self) -> Moments | None:
        return total(
            moments
            for period, moments in self._moments.items()
            if period < self._fit_before
        )

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.known, FEATURES)

    @cached_property
    def rows(self) -> DataFrame:
        return self.scaler.transform(self.table, keep=[*CELL_KEYS, LABEL])

    def examples(self) -> Examples:
        """Return the scaled rows as training examples, with moments for each period."""
        moments = {
            p: self.scaler.transform_moments(m, LABEL) for p, m in self._moments.items()
        }
        return Examples(
            self.rows, CELL_KEYS, self.scaler.outputs, LABEL, PERIOD, moments
        )


def _build_grid(job: Job, item_groups_df: DataFrame | None = None) -> Grid:
    return Grid.from_sales(
        filter_to_target_shops(job.sales, job.targets), item_groups_df
    )


def _build_grid_with_groups(job: Job) -> Grid:
    return _build_grid(job, job.item_groups)


def _build_grid_with_targets(job: Job, timeline: Timeline) -> DataFrame:
    grid = _build_grid(job).before(timeline.next)
    return grid.rows.unionByName(grid.scoring_rows(job.targets, timeline.next))


def _encode_all_keys(job: Job, method: str) -> DataFrame:
    encoded_df = encodings.encode(_build_grid_with_groups(job), [method])
    return encodings.select_encodings(
        encoded_df, dict.fromkeys(ENCODING_KEYS, method)
    ).select(_ENCODING_OUTPUT_COLUMNS)
