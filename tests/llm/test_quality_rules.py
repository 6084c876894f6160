import random
import re

import pytest
from pyspark.sql.functions import assert_true, expr
from statpanel.llm.quality_rules import (
    REPEATED_PHRASES,
    RULES,
    TOO_SHORT,
    Rule,
    RuleEstimate,
    order_rules_by_efficiency,
    estimate_rules,
    run_cascade,
)
from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
)

WORDS = generate_text(1, 60).split()

# Each text is built to fail exactly one rule, except the None entry, which passes them all.
TEXT_BY_FAILED_RULE = {
    None: " ".join(WORDS),
    "too_short": " ".join(WORDS[:19]),
    "repeated_phrases": " ".join(WORDS + WORDS[:12]),
    "word_length": " ".join(word * 8 for word in WORDS),
    "symbols": "### ".join(WORDS),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "repeated_lines": " ".join(WORDS) + "\nagain" * 5,
    "bullet_list": "\n".join(
        "- " + " ".join(WORDS[i : i + 6]) for i in range(0, 60, 6)
    ),
}


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]], ids=["forwards", "backwards"])
def test_each_rule_rejects_expected_text_regardless_of_order(spark, rules):
    result = run_cascade(
        make_documents(spark, list(TEXT_BY_FAILED_RULE.values())), rules
    )
    expected = [
        (doc_id, name, name is None) for doc_id, name in enumerate(TEXT_BY_FAILED_RULE)
    ]
    assert_rows(result.select("doc_id", "failed_rule", "kept"), expected)


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raising_rule = Rule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 20).isNotNull()
    )
    docs = make_documents(spark, ["short", TEXT_BY_FAILED_RULE[None]])
    assert collect_ordered_by_id(
        run_cascade(docs, [TOO_SHORT, raising_rule]), "kept"
    ) == [False, True]


def test_rules_are_ordered_by_rejections_per_cost():
    costs_and_rates = [(100.0, 0.5), (1.0, 0.01), (10.0, 0.2), (0.0, 0.0)]
    estimates = [
        RuleEstimate(rule, *pair)
        for rule, pair in zip(RULES, costs_and_rates, strict=False)
    ]
    assert order_rules_by_efficiency(estimates) == [
        RULES[2],
        RULES[1],
        RULES[0],
        RULES[3],
    ]


def test_estimates_rule_cost_and_selectivity_from_sample(spark):
    docs = make_documents(
        spark, [generate_text(seed, 2000 if seed % 4 else 5) for seed in range(200)]
    )
    expensive, cheap = estimate_rules(
        docs, [REPEATED_PHRASES, TOO_SHORT], sample_size=100
    )
    assert expensive.nanoseconds > 5 * cheap.nanoseconds
    assert expensive.rejected_share < 0.01 and cheap.rejected_share == pytest.approx(
        0.25, abs=0.1
    )


def test_rules_match_labels_without_python_udfs_or_shuffle(spark, sample_source):
    result = run_cascade(
        spark.read.parquet(f"{sample_source}/documents.parquet"), RULES
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    labelled = result.join(
        spark.read.parquet(f"{sample_source}/labels.parquet"), "doc_id"
    )
    length_filtered = labelled.filter("failed_rule IS DISTINCT FROM 'too_short'")
    pass_rates = dict(
        length_filtered.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05
