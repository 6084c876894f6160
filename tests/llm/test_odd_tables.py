"""Test every operator with nulls, duplicate rows, conflicting column names and empty input."""

import pytest

from statpanel.llm import bpe
from statpanel.llm.line_dedup import remove_boilerplate
from statpanel.llm.near_dedup import drop_near_duplicates
from statpanel.llm.packing import pack_documents
from statpanel.llm.quality_classifier import score_quality, train_quality_model
from statpanel.llm.quality_rules import apply_quality_rules
from statpanel.llm.secret_scan import find_secrets, redact_secrets
from statpanel.llm.token_rollup import count_tokens
from statpanel.llm.toxicity import score_toxicity, train_toxicity_model
from statpanel.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, with_conflicting_columns

ROWS = [
    (1, "a b", "en", "site", 3),
    (1, "a b", "en", "site", 3),
    (None, "a b", None, None, None),
    (2, None, None, None, None),
]


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(text IS NOT NULL) AS quality", "0 AS toxic", "label"
    )


def toxicity(docs, _):
    scored = score_toxicity(docs, train_toxicity_model(docs, make_labels(docs)))
    return scored.withColumn("score", scored.score < 0.3)


# Maps name -> (operator, {output column: (expected for text "a b", expected for null text)}).
OPERATORS = {
    "find_secrets": (lambda docs, _: find_secrets(docs), {"secrets": ([], [])}),
    "redact_secrets": (lambda docs, _: redact_secrets(docs), {}),
    "count_tokens": (
        lambda docs, tokenizer: count_tokens(docs, tokenizer).replace(
            tokenizer.version, "version", "tokenizer"
        ),
        {"n_tokens": (2, 0), "tokenizer": ("version", "version")},
    ),
    "remove_boilerplate": (
        lambda docs, _: remove_boilerplate(docs, min_sites=1),
        {"text": ("", None), "n_removed_lines": (1, 0)},
    ),
    "apply_quality_rules": (
        lambda docs, _: apply_quality_rules(docs, report=["n_words"]),
        {
            "n_words": (2, 0),
            "failed_rule": ("too_short", "too_short"),
            "kept": (False, False),
        },
    ),
    "encode_and_decode": (
        lambda docs, tokenizer: bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        {"token_ids": ([320, 321], []), "decoded": ("a</w> b</w>", "")},
    ),
    "score_toxicity": (toxicity, {"score": (True, True)}),
    "score_quality": (
        lambda docs, _: score_quality(
            docs, train_quality_model(docs, make_labels(docs))
        ),
        {"score": (1.0, 0.0)},
    ),
}


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    return with_conflicting_columns(
        create_small_df(spark, request.param, DOCUMENTS_SCHEMA)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(docs, tokenizer, name):
    operator, expected_outputs = OPERATORS[name]
    result = operator(docs, tokenizer)
    assert sorted(result.columns) == sorted(docs.columns)
    expected = [
        row.asDict()
        | {
            column: values[row.text is None]
            for column, values in expected_outputs.items()
        }
        for row in docs.collect()
    ]
    assert_rows(
        result, [[row[column] for column in result.columns] for row in expected]
    )


def test_packing_includes_every_row(docs, tokenizer):
    expected = [(row.doc_id, 3 if row.text else 1) for row in docs.collect()]
    assert_rows(pack_documents(docs, tokenizer).select("doc_id", "length"), expected)


def test_deduplication_keeps_one_copy_of_duplicate_rows(docs):
    assert_rows(drop_near_duplicates(docs), docs.distinct().collect())
