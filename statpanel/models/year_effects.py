"""Model county rates with two-way (county and year) fixed effects."""

from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    count,
    expr,
    lit,
    map_from_arrays,
    size,
    zip_with,
)

from statpanel.functions.columns import array_sum, typed_literal
from statpanel.plans.current import build_county_histories, county_rates
from statpanel.sources.tables import COUNTY_ROWS, read_table
from statpanel.storage.workspace import checkpoint

Effects = dict[str, dict[int, float]]


def fit_year_effects(histories: DataFrame) -> Effects:
    """Fit exact least-squares year effects for each ``series`` in a single pass.

    Each row of ``histories`` holds one location's ``years`` and ``rates``. Demeaning by location
    removes the location effects, leaving one normal equation per year. Locations observed in the
    same years contribute the same coefficients, so Spark aggregates first by that set of years and
    then into a year-by-year matrix. Only that matrix is collected to the driver.
    """
    terms = (
        histories.withColumn("mean_rate", array_sum("rates") / size("rates"))
        .selectExpr("*", "inline(arrays_zip(years, rates)) AS (year, rate)")
        .groupBy("series", "years", "year")
        .agg(count("*").alias("n"), expr("sum(rate - mean_rate) AS excess"))
        .selectExpr("*", "size(years) AS n_years", "explode(years) AS other")
        .groupBy("series", "year", "other")
        .agg(
            expr("sum(if(other = year, n, 0) - n / n_years) AS coefficient"),
            expr("sum(if(other = year, excess, 0)) AS excess"),
        )
        .collect()
    )
    by_series = groupby(sorted(terms), key=lambda term: term.series)
    return {
        series: _solve_year_effects(list(series_terms))
        for series, series_terms in by_series
    }


def _solve_year_effects(terms: list[Row]) -> dict[int, float]:
    year_index = {
        year: i for i, year in enumerate(sorted({term.year for term in terms}))
    }
    coefficients = np.zeros((len(year_index), len(year_index)))
    rhs = np.zeros(len(year_index))
    for term in terms:
        coefficients[year_index[term.year], year_index[term.other]] = term.coefficient
        rhs[year_index[term.year]] += term.excess
    # Effects are identified only up to a constant. Scaling keeps sparse years above the rcond cutoff.
    scale = np.sqrt(np.maximum(coefficients.diagonal(), 1.0))
    scaled = np.linalg.lstsq(
        coefficients / np.outer(scale, scale), rhs / scale, rcond=1e-13
    )[0]
    return dict(zip(year_index, (scaled / scale).tolist(), strict=True))


def with_residuals(
    histories: DataFrame, rates_col: str, effects: Effects, series: Column, out: str
) -> DataFrame:
    """Add the array ``out``: residuals of ``rates_col`` after removing year and location effects."""
    effect_maps = [
        typed_literal(yearly, "map<int, double>") for yearly in effects.values() or [{}]
    ]
    year_effects = map_from_arrays(lit(list(effects) or [""]), array(*effect_maps))[
        series
    ]
    adjusted_rates = zip_with(
        rates_col, "years", lambda rate, year: rate - year_effects[year]
    )
    return (
        histories.withColumn(out, adjusted_rates)
        .withColumn("level", array_sum(out) / size(out))
        .withColumn(
            out, zip_with(out, array_repeat("level", size(out)), lambda x, y: x - y)
        )
        .drop("level")
    )


def county_year_effects(spark: SparkSession, source: str) -> DataFrame:
    """Return each county rate with its fitted value from county and year effects, to find outliers.

    Unlike simple yearly means, this fit is not biased by which counties have missing years.
    """
    histories = checkpoint(
        build_county_histories(county_rates(read_table(spark, source, COUNTY_ROWS)))
    )
    series = lit("uninsured")
    effects = fit_year_effects(histories.withColumn("series", series))
    return (
        with_residuals(histories, "rates", effects, series, "rests")
        .selectExpr(
            "geoid",
            "inline(arrays_zip(years, rates, rests)) AS (data_year, rate, rest)",
        )
        .selectExpr("geoid", "data_year", "rate", "rate - rest AS expected_rate")
    )
