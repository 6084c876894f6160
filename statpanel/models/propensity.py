"""Estimate each state's propensity to expand Medicaid from pre-expansion features."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, negative, stddev_samp

from statpanel.domain import EXPANDED, NOT_EXPANDED
from statpanel.functions.columns import all_not_null
from statpanel.models.parameters import write_parameters
from statpanel.operators import case_map, cast_numeric, current_rows, filter_equals
from statpanel.plans.current import get_expansion_flags, filter_state_rows
from statpanel.sources.tables import COVERAGE_ROWS, LIMIT_ROWS, POLICY_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint, resolve_output_folder

YEAR_BEFORE_EXPANSION = 2013
SHARE_FEATURES = ("uninsured", "medicaid")
LIMIT_FEATURE = f"january_{YEAR_BEFORE_EXPANSION}"
FEATURES = (*SHARE_FEATURES, LIMIT_FEATURE)

# The objective is the mean log loss plus L2_PENALTY times the sum of squared weights.
L2_PENALTY = 0.005
MAX_STEPS = 100


def _weighted_sum(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"x[{i}] * double('{w!r}')" for i, w in enumerate(weights.tolist()))
    )


def _logistic(score: Column | str) -> Column:
    return 1 / (1 + exp(negative(score)))


def fit_logistic(
    train_df: DataFrame, n_terms: int, penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit an L2-regularised logistic regression of ``label`` on the feature array ``x``.

    The first term (the intercept) is not penalised. Newton's method reaches full precision in about
    six iterations, each a single aggregation of the loss, gradient and Hessian. A step that
    increases the loss is halved.
    """
    indices = range(n_terms)
    agg_exprs = [
        "greatest(z, 0) + log1p(exp(-abs(z))) - label * z",
        *(f"(p - label) * x[{i}]" for i in indices),
        *(f"p * (1 - p) * x[{i}] * x[{j}]" for i in indices for j in indices),
    ]
    ridge = np.diag([0.0] + [2 * penalty] * (n_terms - 1))
    weights = np.zeros(n_terms)
    step = np.zeros(n_terms)
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        candidate = weights - step
        scored = train_df.withColumn("z", _weighted_sum(candidate)).withColumn(
            "p", _logistic("z")
        )
        loss, *derivatives = scored.selectExpr(
            *(f"avg({expr})" for expr in agg_exprs)
        ).first()
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        gradient = derivatives[:n_terms] + ridge @ candidate
        hessian = np.reshape(derivatives[n_terms:], (n_terms, n_terms)) + ridge
        weights = candidate
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.abs(step).max() < 1e-7:
            return weights - step
    raise RuntimeError(f"the regression did not converge in {MAX_STEPS} steps")


def _load_state_features(spark: SparkSession, source: str) -> DataFrame:
    """Load the states with no missing features, with a ``label`` of 1, 0 or null."""
    coverage = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    pre_expansion = filter_equals(coverage, "data_year", YEAR_BEFORE_EXPANSION)
    limits = current_rows(
        read_table(spark, source, LIMIT_ROWS), "location", LIMIT_FEATURE
    )
    joined = (
        current_rows(pre_expansion, "location", SHARE_FEATURES)
        .join(limits, "location")
        .join(
            get_expansion_flags(read_table(spark, source, POLICY_ROWS)),
            "location",
            "left",
        )
    )
    typed = cast_numeric(joined, dict.fromkeys(FEATURES, "double")).filter(
        all_not_null(FEATURES)
    )
    return case_map(
        typed, "expanded_medicaid", {EXPANDED: 1, NOT_EXPANDED: 0}, None, "label"
    )


def expansion_propensity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute Medicaid expansion propensity scores, so that similar states can be compared.

    The features are the standardised 2013 uninsured share, Medicaid share and income limit.
    Unlabelled states are scored but excluded from training. Unless both classes are present, no
    model is fitted and ``propensity`` is null. The weights and scaling are written to ``model``.
    """
    states = checkpoint(_load_state_features(spark, source))
    is_labelled = F.expr("label IS NOT NULL")
    has_both_classes, means, stddevs = (
        states.filter(is_labelled)
        .agg(
            F.expr("min(label) < max(label)"),
            array(*map(avg, FEATURES)),
            array(*map(stddev_samp, FEATURES)),
        )
        .first()
    )

    model, propensity = [], lit(None).cast("double")
    if has_both_classes:
        scaling = list(zip(FEATURES, means, stddevs, strict=True))
        scaled = (
            (col(name) - mean) / sd if sd else lit(0.0) for name, mean, sd in scaling
        )
        states = states.withColumn("x", array(lit(1.0), *scaled))
        weights = fit_logistic(states.filter(is_labelled), 1 + len(FEATURES))
        terms = [("intercept", None, None), *scaling]
        model = [
            (*term, weight)
            for term, weight in zip(terms, weights.tolist(), strict=True)
        ]
        propensity = _logistic(_weighted_sum(weights))

    schema = "term string, mean double, deviation double, weight double"
    write_parameters(
        spark, model, schema, files.join(resolve_output_folder(spark, output), "model")
    )
    return states.select("location", "label", propensity.alias("propensity"))
