"""Filter texts with a short-circuiting rule cascade, using built-in Spark functions and no shuffle.

Each rule's cost and rejection rate are measured on a bounded sample. The rules are then combined
into one ``CASE`` expression, ordered by rejection rate per unit cost, so evaluation stops at the
first rule that rejects a text. The sample affects only the rule order, never which texts are kept.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode, reflect, struct, when

from statpanel.llm.corpus import bounded_sample
from statpanel.llm.expressions import bind, text_or_empty, with_struct_fields
from statpanel.llm.text_measures import MEASURES, extract_words

log = logging.getLogger(__name__)

Measures = Mapping[str, Column]


class Rule(NamedTuple):
    """A named rejection predicate over the measures defined in ``text_measures``."""

    name: str
    rejects: Callable[[Measures], Column]


class RuleEstimate(NamedTuple):
    """A rule's estimated cost per text and rejection rate."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)

# Thresholds follow Rae et al., "Scaling Language Models" (2021), relaxed for other languages.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 70 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_capital_words"] > 50 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("bullet_list", lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"]),
)

SAMPLE_SIZE = 1000


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add the measures named in ``report``, followed by ``failed_rule`` and ``kept``.

    ``failed_rule`` is the first rule in the cascade that rejects the text. If several rules match,
    it depends on the measured order; ``kept`` does not. Null text is treated as empty. Texts are
    never truncated, and a value exactly at a threshold passes. Each input row produces one output
    row, so duplicate rows get the same result and empty input gives empty output. Existing columns
    are preserved unless an added column has the same name.
    """
    estimates = estimate_rules(docs, rules, report=report, sample_size=sample_size)
    ordered_rules = order_rules_by_efficiency(estimates)
    log.info(
        "order of the quality rules: %s", ", ".join(rule.name for rule in ordered_rules)
    )
    return run_cascade(docs, ordered_rules, report)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleEstimate]:
    """Estimate each rule's cost and rejection rate on a sample, timing it on the executors.

    The cost is the median duration, which is robust to JVM pauses. Reported measures are always
    computed, so they do not count toward a rule's cost.
    """

    def time_rules(measures: Measures) -> Column:
        return array(
            *(
                struct(
                    _nano_time("began"),
                    rule.rejects(measures).alias("rejected"),
                    _nano_time("ended"),
                )
                for rule in rules
            )
        )

    sample = bounded_sample(
        docs.select("doc_id", "text"), "doc_id", sample_size, docs.count()
    )
    trials = sample.select(
        posexplode(_bind_measures(report, time_rules)).alias("number", "trial")
    )
    summary = trials.groupBy("number").agg(
        expr("median(trial.ended - trial.began)"),
        expr("(count_if(trial.rejected) + 0.5D) / (count(*) + 1)"),
    )
    stats_by_rule = {index: stats for index, *stats in summary.collect()}
    return [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, which is optimal for independent rules."""
    ranked = sorted(
        estimates, key=lambda x: -x.rejected_share / max(x.nanoseconds, 1.0)
    )
    return [estimate.rule for estimate in ranked]


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as ``apply_quality_rules``."""

    def evaluate_rules(measures: Measures) -> Column:
        first_failure = when(lit(False), lit(None).cast("string"))
        for rule in rules:
            first_failure = first_failure.when(rule.rejects(measures), rule.name)
        reported = [measures[name] for name in report]
        return bind(first_failure, lambda name: struct(*reported, name, name.isNull()))

    return with_struct_fields(
        docs, [*report, "failed_rule", "kept"], _bind_measures(report, evaluate_rules)
    )


def _bind_measures(report: Sequence[str], body: Callable[[Measures], Column]) -> Column:
    """Apply ``body`` to a text's measures, computing reported ones once and the rest lazily."""

    def apply_body(text: Column, words: Column) -> Column:
        lazy_measures = {
            name: measure(text, words).cast("long")
            for name, measure in MEASURES.items()
        }
        return bind(
            array(*(lazy_measures[name] for name in report)),
            lambda computed: body(
                lazy_measures | {name: computed[i] for i, name in enumerate(report)}
            ),
        )

    return bind(
        text_or_empty(),
        lambda text: bind(extract_words(text), lambda x: apply_body(text, x)),
    )


def _nano_time(name: str) -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long").alias(name)
