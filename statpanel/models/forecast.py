"""Forecast next year's uninsured rate for every county.

A county's published rate is a noisy sample, so its latest value is a poor forecast. The model is
fitted on log rates, because rates change multiplicatively, and has two learned components:

* a national *index* of year-over-year change across counties, extrapolated by its median step;
* an exponential *decay* that down-weights older years in a county's average level relative to that
  index. It is chosen to minimise the forecast error on the last training year.
"""

import statistics
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    sort_array,
    transform,
    try_divide,
    zip_with,
)

from statpanel.domain import SNAPSHOT_YEAR
from statpanel.functions.cells import round_float_error
from statpanel.functions.columns import array_sum, clip, typed_literal
from statpanel.models.parameters import write_mae_report, write_parameters
from statpanel.plans.current import county_rates
from statpanel.sources.tables import COUNTY_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint, resolve_output_folder

# Candidate decay factors, and the fallback when no county has two years to validate on.
DECAYS = (0.1, 0.25, 0.4, 0.55, 0.7, 0.9)
DEFAULT_DECAY = 0.5

_MODEL_SCHEMA = "index map<int, double>, step double, decay double"


@dataclass(frozen=True)
class RateModel:
    """Fitted parameters: national log ``index`` by year, median yearly ``step`` and ``decay``."""

    index: dict[int, float]
    step: float
    decay: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row table."""
        write_parameters(
            spark, [(self.index, self.step, self.decay)], _MODEL_SCHEMA, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        """Read a saved model."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def forecast(self, counties: DataFrame, year: int) -> DataFrame:
        """Add each county's ``forecast`` from its ``history`` in the index's years, if any."""
        last_year = max(self.index, default=year)
        projected_index = self.index.get(last_year, 0.0) + self.step * (
            year - last_year
        )
        return _with_levels(counties, self.index).withColumn(
            "forecast", exp(_average_level(lit(self.decay)) + projected_index)
        )


def _with_levels(counties: DataFrame, index: dict[int, float]) -> DataFrame:
    """Add ``levels`` (log rates minus the index) and ``ages`` (years before the latest rate)."""
    index_map = typed_literal(index, "map<int, double>")
    levels = transform("history", lambda p: log(p["rate"]) - index_map[p["data_year"]])
    ages = expr(
        "transform(history, p -> element_at(history, -1).data_year - p.data_year)"
    )
    return counties.withColumns({"levels": levels, "ages": ages})


def _average_level(decay: Column) -> Column:
    weighted = zip_with("levels", "ages", lambda level, age: level * F.pow(decay, age))
    weights = transform("ages", lambda age: F.pow(decay, age))
    return try_divide(array_sum(weighted), array_sum(weights))


def _mean_log_changes_by_year(counties: DataFrame) -> dict[int, float | None]:
    """Return each year's mean log change from the prior year, or None if no county has both."""
    pairs = (
        "inline(arrays_zip(history, array_prepend(history, NULL))) AS (point, earlier)"
    )
    is_consecutive = "point.data_year - 1 = earlier.data_year"
    change = expr(f"avg(ln(point.rate / earlier.rate)) FILTER (WHERE {is_consecutive})")
    points = counties.selectExpr(pairs).filter("point IS NOT NULL")
    return dict(
        sorted(
            points.groupBy("point.data_year").agg(round_float_error(change)).collect()
        )
    )


def _select_best_decay(counties: DataFrame, index: dict[int, float]) -> float:
    """Return the decay with the lowest MAE when backtesting on the index's last year."""
    last_year = max(index, default=0)
    holdout = counties.filter(
        f"try_element_at(history, -1).data_year = {last_year}"
    ).selectExpr(
        "element_at(history, -1).rate AS actual",
        "slice(history, 1, size(history) - 1) AS history",
    )
    forecast = exp(_average_level(col("decay")) + index.get(last_year, 0.0))
    mae_by_decay = dict(
        _with_levels(holdout, index)
        .withColumn("decay", explode(typed_literal(list(DECAYS), "array<double>")))
        .groupBy("decay")
        .agg(round_float_error(avg(F.abs(forecast - col("actual")))).alias("error"))
        .filter("error IS NOT NULL")
        .collect()
    )
    return min(sorted(mae_by_decay), key=mae_by_decay.get, default=DEFAULT_DECAY)


def fit_rate_model(counties: DataFrame) -> RateModel:
    """Fit the model to each county's ``history`` of years and rates, in two aggregation passes."""
    changes = _mean_log_changes_by_year(counties)
    index = dict(
        zip(
            changes, accumulate(delta or 0.0 for delta in changes.values()), strict=True
        )
    )
    step = statistics.median(
        [delta for delta in changes.values() if delta is not None] or [0.0]
    )
    return RateModel(index, step, _select_best_decay(counties, index))


def forecast_county_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Forecast county rates for ``year`` (default 2018) from earlier years, alongside the actuals.

    The model is saved to ``model`` and reloaded for scoring. The mean absolute errors of the
    forecast and of a naive baseline that repeats the last rate are written to ``errors``.
    """
    output = resolve_output_folder(spark, output)
    rates = county_rates(read_table(spark, source, COUNTY_ROWS))
    is_prior_year = f"data_year < {year:d}"
    train_filter = f"{is_prior_year} AND rate > 0 AND rate <= 100"
    counties = checkpoint(
        rates.groupBy("geoid")
        .agg(
            expr(
                f"max_by(rate, data_year) FILTER (WHERE {is_prior_year}) AS last_rate"
            ),
            expr(f"max(rate) FILTER (WHERE data_year = {year:d}) AS actual"),
            sort_array(
                expr(
                    f"collect_list(struct(data_year, rate)) FILTER (WHERE {train_filter})"
                )
            ).alias("history"),
        )
        .filter("last_rate IS NOT NULL")
    )
    fit_rate_model(counties.select("history")).save(spark, files.join(output, "model"))

    model = RateModel.load(spark, files.join(output, "model"))
    clipped = clip(coalesce("forecast", "last_rate"), 0, 100).alias("forecast")
    scored = model.forecast(counties, year).select(
        "geoid", "last_rate", "actual", clipped
    )
    prediction_cols = {"forecast_error": "forecast", "last_rate_error": "last_rate"}
    write_mae_report(scored, prediction_cols, files.join(output, "errors"))
    return scored
