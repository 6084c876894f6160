from random import Random

import numpy as np
import pandas as pd
import pytest

from statpanel.domain import ESTIMATE_YEARS
from statpanel.models import clusters, propensity
from statpanel.models.child_rates import impute_child_rates
from statpanel.models.clusters import cluster_county_trends
from statpanel.models.forecast import RateModel, forecast_county_rates
from statpanel.models.limit_effects import limit_coverage_regression
from statpanel.models.propensity import expansion_propensity
from statpanel.models.year_effects import county_year_effects
from tests.awkward import generate_edge_case_rows
from tests.building import make_county_row, append_source_rows
from tests.comparing import assert_rows, load_complete_profiles, query

# Rate levels whose large gaps fall within the pairs formed by a quintile split.
UNEVENLY_SPACED_VALUES = [1, 1.2, 1.21, 1.5, 1.51, 1.8, 1.81, 2.1, 2.11, 3]


class TestYearEffects:
    def test_residuals_have_zero_mean_per_county_and_year(self, spark, any_source):
        fitted = county_year_effects(spark, any_source).toPandas()
        assert len(fitted) == len(query(any_source, "SELECT * FROM rated_counties"))
        for key in ("geoid", "data_year"):
            residuals = (fitted.rate - fitted.expected_rate).groupby(fitted[key])
            assert residuals.mean().abs().max() < 1e-9

    def test_disconnected_panel_matches_least_squares_fit(self, spark, source):
        rng = Random(7)
        spans = [
            [2008, 2009],
            [2009, 2010],
            [2008, 2009, 2010],
            [2015, 2016],
            [2015, 2016],
            [2018],
        ]
        rows = [
            make_county_row(f"01{i}", y, rng.randrange(30))
            for i, span in enumerate(spans)
            for y in span
        ]
        fitted = county_year_effects(
            spark, append_source_rows(source, county_rows=rows)
        ).toPandas()

        dummies = pd.get_dummies(fitted[["geoid", "data_year"]].astype(str)).to_numpy(
            float
        )
        expected = dummies @ np.linalg.lstsq(dummies, fitted.rate, rcond=None)[0]
        assert fitted.expected_rate.to_numpy() == pytest.approx(expected, abs=1e-9)


class TestClusters:
    @staticmethod
    def check(spark, source, output):
        profiles, _ = load_complete_profiles(source)
        assignments = cluster_county_trends(spark, source, output).toPandas()
        assignments = assignments.set_index("geoid").sort_index()
        assert list(assignments.index) == list(profiles.index)
        assert set(assignments.cluster) <= {1, 2, 3, 4, 5}
        assert assignments.cluster.nunique() == min(5, len(profiles.drop_duplicates()))

        centroids = profiles.groupby(assignments.cluster).mean()
        saved_rows = sorted(spark.read.parquet(str(output / "centres")).collect())
        assert np.array([row.centre for row in saved_rows]) == pytest.approx(
            centroids.to_numpy()
        )
        assigned_dists = np.linalg.norm(
            profiles - centroids.loc[assignments.cluster].to_numpy(), axis=1
        )
        all_dists = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert assignments.distance.to_numpy() == pytest.approx(
            assigned_dists, abs=1e-9
        )
        assert np.mean(assigned_dists <= all_dists.min(axis=1) + 1e-9) >= 0.95

        sorted_by_mean = profiles.to_numpy()[
            np.argsort(profiles.mean(axis=1).to_numpy(), kind="stable")
        ]
        quintiles = [group for group in np.array_split(sorted_by_mean, 5) if len(group)]
        baseline_sse = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles
        )
        assert (assigned_dists**2).sum() <= baseline_sse + 1e-9

    def test_converges_and_is_no_worse_than_quintile_baseline(
        self, spark, any_source, output
    ):
        self.check(spark, any_source, output)

    @pytest.mark.parametrize(
        "profiles",
        [
            [[10.1] * 11] * 60
            + [[10.1 + offset] * 11 for offset in (0.1, 0.2, 0.3, 900)],
            [[9 if year == peak else 5 for year in range(11)] for peak in range(7)] * 3,
            [[3.3] * 11, [3.3] * 11, [8] * 11],
            [
                [base + 9 * (year == i // 2) for year in range(11)]
                for i, base in enumerate(UNEVENLY_SPACED_VALUES)
            ],
        ],
        ids=["mostly copies", "all of one level", "too few", "shapes in pairs"],
    )
    def test_uses_maximum_possible_number_of_clusters(
        self, spark, source, output, profiles
    ):
        rows = [
            make_county_row(f"01{index:03d}", year, rate)
            for index, profile in enumerate(profiles)
            for year, rate in zip(ESTIMATE_YEARS, profile, strict=True)
        ]
        self.check(spark, append_source_rows(source, county_rows=rows), output)


class TestForecast:
    def test_outperforms_last_rate_baseline(self, spark, sample_source, output):
        scored = forecast_county_rates(spark, sample_source, output).toPandas()
        errors = [
            (scored[name] - scored.actual).abs().mean()
            for name in ("forecast", "last_rate")
        ]

        assert errors[0] <= 0.95 * errors[1]
        assert_rows(
            spark.read.parquet(str(output / "errors")),
            [(scored.actual.count(), *errors)],
        )
        assert max(RateModel.load(spark, str(output / "model")).index) == 2017

    def test_forecasts_every_county_without_test_year_leakage(
        self, spark, awkward_source, source
    ):
        scored_df = forecast_county_rates(spark, awkward_source)
        expected = query(awkward_source, "FROM last_training_rates")
        assert_rows(scored_df.select("geoid", "last_rate"), expected.values)
        assert scored_df.toPandas().forecast.between(0, 100).all()

        rows = generate_edge_case_rows()["county_rows"]
        modified_rows = [
            row | {"pctui_pt": "99"} if row["data_year"] >= 2018 else row
            for row in rows
        ]
        rescored_df = forecast_county_rates(
            spark, append_source_rows(source, county_rows=modified_rows)
        )
        assert_rows(rescored_df.drop("actual"), scored_df.drop("actual").collect())

    def test_falls_back_to_clamped_last_rate_without_usable_history(
        self, spark, source
    ):
        rows = [
            make_county_row("01001", 2010, 12),
            make_county_row("01002", 2017, -1),
            make_county_row("01003", 2017, 250),
        ]
        scored_df = forecast_county_rates(
            spark, append_source_rows(source, county_rows=rows)
        )
        assert_rows(
            scored_df.select("last_rate", "forecast"),
            [(12.0, 12.0), (-1.0, 0.0), (250.0, 100.0)],
        )


class TestChildRates:
    def test_outperforms_mean_baseline(self, spark, sample_source, output):
        scored = impute_child_rates(spark, sample_source, output).toPandas()
        rates = query(sample_source, "FROM state_uninsured_by_age")
        train_mean = rates.children[rates.year < 2019].mean()
        errors = [
            (pred - scored.actual).abs().mean()
            for pred in (scored.estimate, train_mean)
        ]

        assert errors[0] <= 0.7 * errors[1]
        assert_rows(
            spark.read.parquet(str(output / "errors")),
            [(scored.actual.count(), *errors)],
        )

    def test_imputes_missing_rates_without_test_year_leakage(
        self, spark, awkward_source, source
    ):
        scored_df = impute_child_rates(spark, awkward_source)
        rates = query(awkward_source, "FROM state_uninsured_by_age")
        eligible = rates.dropna(subset=["adults", "total"])
        expected = eligible[eligible.children.isna() | (eligible.year == 2019)]
        assert_rows(
            scored_df.select("location", "year"), expected[["location", "year"]].values
        )
        assert scored_df.toPandas().estimate.between(0, 1).all()

        modified_rows = [
            row | {"y2019__children": "0.9"}
            for row in generate_edge_case_rows()["age_rows"]
        ]
        rescored_df = impute_child_rates(
            spark, append_source_rows(source, age_rows=modified_rows)
        )
        assert_rows(rescored_df.drop("actual"), scored_df.drop("actual").collect())


class TestPropensity:
    def check(self, spark, source, output):
        """Assert that the scores and weights match a reference gradient descent fit."""
        scored = expansion_propensity(spark, source, output).toPandas()
        scored = scored.set_index("location").sort_index()
        features = (
            query(source, "FROM expansion_features").set_index("location").sort_index()
        )
        assert list(scored.index) == list(features.index)

        train_mask = scored.label.notna().to_numpy()
        scaled = (features - features[train_mask].mean()) / features[
            train_mask
        ].std().replace(0, np.inf)
        x = np.c_[np.ones(len(scaled)), scaled]
        y = scored.label[train_mask].to_numpy()
        weights = np.zeros(4)
        for _ in range(50_000):
            residuals = 1 / (1 + np.exp(-x[train_mask] @ weights)) - y
            weights -= x[train_mask].T @ residuals / len(y) + 0.01 * weights * [
                0,
                1,
                1,
                1,
            ]

        expected = 1 / (1 + np.exp(-x @ weights))
        assert scored.propensity.to_numpy() == pytest.approx(expected, abs=1e-10)
        assert_rows(
            spark.read.parquet(str(output / "model")).select("weight"), weights[:, None]
        )

    @staticmethod
    def states(source, expansion_flags):
        """Append one state per flag, with increasing uninsured shares and a constant limit."""
        rows = [
            {"location": f"State {i}", "data_year": 2013, "expanded_medicaid": flag}
            | {
                "uninsured": f"0.{i + 1}",
                "medicaid": f"0.{i % 2 + 1}",
                "january_2013": "0.5",
            }
            for i, flag in enumerate(expansion_flags)
        ]
        return append_source_rows(
            source, coverage_rows=rows, limit_rows=rows, policy_rows=rows[:-1]
        )

    def test_fit_matches_reference_gradient_descent(self, spark, sample_source, output):
        self.check(spark, sample_source, output)

    def test_handles_separable_classes_and_constant_feature(
        self, spark, source, output
    ):
        self.check(
            spark, self.states(source, ["Yes", "Yes", "yes", "No", "No", "No"]), output
        )

    def test_single_class_returns_null_scores(self, spark, source):
        scored_df = expansion_propensity(
            spark, self.states(source, ["Yes", "Yes", "No"])
        )
        assert_rows(scored_df.drop("location"), [(1, None), (1, None), (None, None)])


def test_fit_raises_if_not_converged_within_max_iterations(
    spark, sample_source, monkeypatch
):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    monkeypatch.setattr(clusters, "SETTLED_SHARE", 0)
    monkeypatch.setattr(propensity, "MAX_STEPS", 1)
    for job in (cluster_county_trends, expansion_propensity):
        with pytest.raises(RuntimeError, match="did not"):
            job(spark, sample_source)


def test_limit_regression_matches_ols_with_state_and_year_dummies(spark, any_source):
    observed = query(
        any_source,
        """
        SELECT location, data_year, source, plain_decimal(share) AS y, plain_decimal(cell) AS x
        FROM (SELECT * FROM current_coverage)
        UNPIVOT (share FOR source IN (employer, medicaid, uninsured))
        JOIN (
            SELECT location, cell, right(period, 4)::INT + (period LIKE 'dec%')::INT AS data_year
            FROM (
                FROM limit_rows
                QUALIFY row_number() OVER (
                    PARTITION BY location ORDER BY fetched_at DESC, row_id DESC
                ) = 1
            ) UNPIVOT (cell FOR period IN (COLUMNS('_20')))
        ) USING (location, data_year)
        WHERE location != 'United States'
        """,
    ).dropna()
    expected = []
    for source, rows in observed.groupby("source"):
        dummies = pd.get_dummies(rows[["location", "data_year"]].astype(str)).to_numpy(
            float
        )
        design = np.column_stack([rows.x, dummies])
        coefficients = np.linalg.lstsq(design, rows.y, rcond=1e-10)[0]
        x_resid = rows.x - dummies @ np.linalg.lstsq(dummies, rows.x, rcond=1e-10)[0]
        state_scores = (
            (x_resid * (rows.y - design @ coefficients)).groupby(rows.location).sum()
        )
        std_error = np.linalg.norm(state_scores) / (x_resid @ x_resid)
        expected.append(
            (source, len(rows), len(state_scores), coefficients[0], std_error)
        )
    assert len(expected) == 3
    assert_rows(limit_coverage_regression(spark, any_source), expected)
