import os
from pathlib import Path

import pytest
from statpanel.llm.token_rollup import COUNTS_SCHEMA, TokenRollup, count_tokens
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.session import create_small_df
from statpanel.storage.increments import AppendTable
from tests.building import snapshot_files
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_ordered_by_id, make_documents


@pytest.fixture
def rollup(spark, output):
    return TokenRollup(spark, str(output))


@pytest.fixture
def commit(spark, rollup):
    def commit_batch(batch_id, *counts, deleted=()):
        deleted_ids = create_small_df(
            spark, [(doc_id,) for doc_id in deleted], "doc_id bigint"
        )
        return rollup.commit(
            batch_id, create_small_df(spark, counts, COUNTS_SCHEMA), deleted_ids
        )

    return commit_batch


def test_token_counts_match_tokenizer_library(spark, tokenizer, library_ids):
    result = count_tokens(make_documents(spark, EDGE_CASE_TEXTS), tokenizer)
    assert collect_ordered_by_id(result, "n_tokens") == [
        len(library_ids(text)) for text in EDGE_CASE_TEXTS
    ]


def test_tokenizer_version_changes_with_definition(tokenizer):
    other = TokenizerFile.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert TokenizerFile(tokenizer.name, other.definition).version != tokenizer.version


def test_totals_reflect_inserts_updates_and_deletes(rollup, commit):
    assert_rows(rollup.totals(), [])
    initial_rows = [
        (1, "v1", "a", "en", 10),
        (2, "v1", "a", "en", 5),
        (3, "v1", None, None, 0),
    ]
    commit(
        0,
        *initial_rows,
        *initial_rows,
        (1, "v2", "a", "en", 7),
        (None, "v1", "a", "en", 99)
    )
    assert_rows(
        rollup.totals(),
        [("a", "en", "v1", 2, 15), ("a", "en", "v2", 1, 7), (None, None, "v1", 1, 0)],
    )

    conflicting_updates = [(2, "v1", "b", "fr", 4), (2, "v1", "b", "fr", 6)]
    commit(4, *conflicting_updates, (1, "v1", "a", "en", 3), deleted=[1, 8])
    assert_rows(rollup.totals(), [("b", "fr", "v1", 1, 6), (None, None, "v1", 1, 0)])

    commit(5, (1, "v1", "b", "fr", 2), deleted=[3, 3, None])
    commit(6)
    assert_rows(rollup.totals(), [("b", "fr", "v1", 2, 8)])
    assert rollup.totals(before=4).count() == 3


def test_commit_is_idempotent_and_rejects_out_of_order_batches(commit, output):
    assert commit(1, (1, "v1", "a", "en", 10)) and commit(3, deleted=[1])
    files_before = snapshot_files(output)
    assert not commit(1, (1, "v1", "a", "en", 10))
    with pytest.raises(ValueError, match="out of order"):
        commit(2, (2, "v1", "a", "en", 1))
    assert snapshot_files(output) == files_before


@pytest.mark.parametrize(("stopped_at", "n_tokens"), [("counts", 11), ("totals", 21)])
def test_interrupted_commit_is_atomic(
    rollup, commit, monkeypatch, stopped_at, n_tokens
):
    original_write = AppendTable.write

    def failing_write(table, df, increment):
        if table.path.endswith(stopped_at):
            raise InterruptedError
        original_write(table, df, increment)

    commit(0, (1, "v1", "a", "en", 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", failing_write)
        commit(1, (1, "v1", "a", "en", 20))
    commit(2, (2, "v1", "a", "en", 1))
    assert_rows(rollup.totals(), [("a", "en", "v1", 2, n_tokens)])
