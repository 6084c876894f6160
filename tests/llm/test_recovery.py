"""Test that results are unchanged when tasks fail partway through and are retried.

The corpus, its password and the task failures are synthetic.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from typing import NamedTuple

import pytest
from pyspark import TaskContext

from statpanel.llm import bpe, vector_search
from statpanel.llm.line_dedup import remove_boilerplate
from statpanel.llm.near_dedup import find_near_duplicates
from statpanel.llm.packing import pack_documents
from statpanel.llm.quality_classifier import score_quality, train_quality_model
from statpanel.llm.quality_rules import apply_quality_rules
from statpanel.llm.secret_scan import redact_secrets
from statpanel.llm.token_rollup import TokenRollup, count_tokens
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.llm.toxicity import score_toxicity, train_toxicity_model
from statpanel.session import build_session
from statpanel.storage.workspace import temporary_workspace, new_work_folder
from tests.llm.texts import make_documents, generate_text

BOILERPLATE = generate_text(99, 8)
TEXTS = [
    *(f"{BOILERPLATE}\n{generate_text(seed, 80)}" for seed in range(12)),
    *(f"{generate_text(12, 80)} edition {seed // 2}" for seed in range(6)),
    *(generate_text(seed, 10) for seed in range(20, 25)),
    f"{generate_text(13, 40)} password=hunter22",
]


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(n_chars > 200) AS quality", "int(doc_id < 12) AS toxic"
    )


def token_totals(docs):
    rollup = TokenRollup(docs.sparkSession, new_work_folder(docs.sparkSession))
    rollup.commit(0, count_tokens(docs, TokenizerFile.read()))
    return rollup.totals()


def nearest_vectors(docs):
    embedding_expr = "transform(sequence(1, 8), i -> hash(text, i) % 100) AS embedding"
    vectors = docs.selectExpr("doc_id AS vec_id", embedding_expr)
    return vector_search.search(vector_search.build_index(vectors), vectors, k=3)


OPERATORS = {
    "secret_scan": redact_secrets,
    "token_totals": token_totals,
    "packing": lambda docs: pack_documents(
        docs, TokenizerFile.read(), sequence_length=128, open_windows=2
    ),
    "line_dedup": remove_boilerplate,
    "quality_rules": lambda docs: apply_quality_rules(docs).select("doc_id", "kept"),
    "encoding": lambda docs: bpe.encode(docs, TokenizerFile.read()),
    "vector_search": nearest_vectors,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, make_labels(docs))
    ),
    "near_dedup": find_near_duplicates,
}


class Outcome(NamedTuple):
    undisturbed: list[str]
    recovered: list[str]
    n_retries: int
    n_cached_tables: int


def inject_task_failure(docs, retry_counter):
    """Pass rows through unchanged, but fail each task's first attempt after half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("the task is lost")
            retry_counter.add(1)
            yield batch

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def run_with_and_without_failures(name: str) -> Outcome:
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[2,2]", conf)
    sc = spark.sparkContext
    sc.setLogLevel("OFF")
    docs = make_documents(spark, TEXTS, sources=map(str, range(len(TEXTS))))
    retry_counter = sc.accumulator(0)
    with temporary_workspace(spark):
        baseline, recovered = (
            sorted(map(repr, OPERATORS[name](input_df).collect()))
            for input_df in (docs, inject_task_failure(docs, retry_counter))
        )
    return Outcome(
        baseline, recovered, retry_counter.value, len(sc._jsc.getPersistentRDDs())
    )


@pytest.fixture(scope="module")
def own_process():
    """Use a subprocess: the shared session never retries tasks, and each process allows only one."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_recovers_from_task_failures_and_leaves_nothing_cached(
    own_process, name
):
    outcome = own_process.submit(run_with_and_without_failures, name).result()
    assert outcome.undisturbed and outcome.recovered == outcome.undisturbed
    assert outcome.n_retries > 0
    assert outcome.n_cached_tables == 0
