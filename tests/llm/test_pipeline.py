"""Test the corpus pipeline. All data, including the corrupted texts and password, is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from statpanel.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write_source,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(spark, source, output, library_ids):
    clean_texts = [generate_text(seed, 80) for seed in range(30)]
    boilerplate = generate_text(99, 12)
    texts = [
        *clean_texts[:20],
        *(f"{boilerplate}\n{text}" for text in clean_texts[20:28]),
        f"{clean_texts[28]} password=hunter22",
        *[clean_texts[29]] * 7,
        f"{clean_texts[0]} reprinted",
        *(generate_text(seed, 80).replace(" ", "### ") for seed in range(200, 220)),
    ]
    docs = make_documents(spark, texts, sources=map(str, range(len(texts))))
    labels = docs.selectExpr("doc_id", "int(text NOT LIKE '%###%') AS quality")
    chunks = corpus_pipeline.run(
        spark, write_source(source, documents=docs, labels=labels), output
    )

    stages = [
        spark.read.parquet(str(output / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [stage.count() for stage in stages] == [37, 31, 30, 30]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    expected = dict(enumerate(clean_texts)) | {
        20: texts[20],
        28: f"{clean_texts[28]} password=[SECRET]",
    }
    cleaned = stages[-1].collect()
    assert {row.doc_id: row.text for row in cleaned} == expected
    assert all(row.n_chars == len(row.text) for row in cleaned)
    tokens_by_doc = {
        row.doc_id: np.frombuffer(row.tokens, "<u4").tolist()
        for row in chunks.collect()
    }
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input_without_labels(spark, source, texts):
    docs = make_documents(spark, texts, sources=[None] * len(texts))
    tables = {
        "documents": with_conflicting_columns(docs),
        "labels": create_small_df(spark, [], LABELS_SCHEMA),
    }
    chunks = corpus_pipeline.run(spark, write_source(source, **tables))
    non_blank_ids = {
        doc_id for doc_id, text in enumerate(texts) if text and text.strip()
    }
    assert {row.doc_id for row in chunks.collect()} == non_blank_ids
