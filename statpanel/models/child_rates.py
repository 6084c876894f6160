"""Impute children's uninsured rates that are suppressed in the reports.

Within a state, the ratio of the children's rate to the all-ages rate is roughly constant. The model
estimates this ratio per state and shrinks it towards the national ratio, using a prior weighted as
one average year. This keeps estimates stable for states with few or no published years.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when, zeroifnull

from statpanel.domain import COVERAGE_YEARS, UNINSURED_RATE_REPORT
from statpanel.functions.cells import round_float_error
from statpanel.functions.columns import all_not_null, clip
from statpanel.models.parameters import write_mae_report
from statpanel.operators import filter_equals
from statpanel.plans.current import filter_state_rows, get_yearly_age_metrics
from statpanel.sources.tables import AGE_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint, resolve_output_folder


def estimate_child_rates(age_metrics: DataFrame, observed_rate: Column) -> DataFrame:
    """Add an ``estimate`` for each state and year, fitted on the observed children's rates.

    Also adds ``mean_guess``, the unweighted mean of ``observed_rate``, as a baseline.
    """
    is_training_row = observed_rate.between(0, 1) & col("total").between(0, 1)
    training_rates = {
        "children": when(is_training_row, observed_rate),
        "total": when(is_training_row, col("total")),
    }
    state_window = Window.partitionBy("location")
    state_sums = {
        f"state_{name}": zeroifnull(F.sum(rate).over(state_window))
        for name, rate in training_rates.items()
    }
    with_sums_df = checkpoint(age_metrics.withColumns(state_sums))

    mean_exprs = (
        zeroifnull(round_float_error(avg(rate), 12))
        for rate in (*training_rates.values(), observed_rate)
    )
    mean_children, mean_total, baseline = with_sums_df.agg(*mean_exprs).first()
    ratio = try_divide(
        col("state_children") + mean_children, col("state_total") + mean_total
    )
    estimate = clip(col("total") * coalesce(ratio, lit(1.0)), 0, 1)
    return with_sums_df.withColumns({"estimate": estimate, "mean_guess": lit(baseline)})


def impute_child_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_year: int = COVERAGE_YEARS[-1],
) -> DataFrame:
    """Impute suppressed children's uninsured rates from each state's other metrics.

    Children's rates for ``test_year`` are held out from training and also predicted. The holdout
    mean absolute errors of the model and of the mean baseline are written to ``errors``.
    """
    report = filter_equals(
        read_table(spark, source, AGE_ROWS), "report", UNINSURED_RATE_REPORT
    )
    training_rate = when(col("year") != test_year, col("children"))
    scored_df = (
        estimate_child_rates(
            get_yearly_age_metrics(filter_state_rows(report)), training_rate
        )
        .filter(all_not_null(["adults", "total"]) & training_rate.isNull())
        .withColumnRenamed("children", "actual")
    )
    prediction_cols = {"estimate_error": "estimate", "mean_guess_error": "mean_guess"}
    write_mae_report(
        scored_df,
        prediction_cols,
        files.join(resolve_output_folder(spark, output), "errors"),
    )
    return scored_df.select("location", "year", "actual", "estimate")
