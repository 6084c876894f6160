import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from statpanel.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from statpanel.llm.sketching import (
    EMPTY_SLOT,
    build_shingle_sets,
    compute_similarity_sketches,
)
from statpanel.llm.tiles import MEMBER_SHINGLES, find_member_edges
from statpanel.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    tokenized = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_MAP))
        for text in texts
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a shuffled corpus for near-duplicate detection.

    Includes exact duplicates, variants near the similarity threshold, a transitive chain of
    matches, documents with a shared passage, and edge cases.
    """
    rng = random.Random(1)
    original = generate_text(1, 100).split()

    def make_variant(n_edits: int) -> str:
        edit_positions = rng.sample(range(100), n_edits)
        return " ".join(
            "other" if i in edit_positions else word for i, word in enumerate(original)
        )

    texts = [
        *[generate_text(2, 50)] * 100,
        *(make_variant(rng.randint(1, 4)) for _ in range(80)),
        *(make_numbered_words(8 * step, 8 * step + 100, "chain") for step in range(25)),
        *(
            f"{generate_text(3, 70)} {generate_text(100 + seed // 2, 30)} {seed}"
            for seed in range(0, 90, 2)
        ),
        *(
            f"{generate_text(3, 70)} {generate_text(100 + seed // 2, 30)} {seed}"
            for seed in range(1, 20, 2)
        ),
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 79),
            make_numbered_words(0, 104, "v"),
            make_numbered_words(0, 78, "v"),
        ),
        *(
            "A b",
            "a\n\tB ",
            "a b c",
            "É",
            "é",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:3],
            EDGE_CASE_TEXTS[-1] + " end",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "bounds",
    [{}, {"block_shingles": 12_000, "links_per_task": 40}],
    ids=["roomy", "tight"],
)
def test_groups_match_brute_force_regardless_of_partitioning(spark, bounds):
    texts = make_near_duplicate_corpus()
    assert_rows(
        find_near_duplicates(make_documents(spark, texts), **bounds),
        brute_force_dedup(texts),
    )


def test_keeps_one_document_per_duplicate_group(spark):
    original = make_numbered_words(0, 100)
    texts = [original, make_numbered_words(1, 100), original, "other", "", "", original]
    docs_df = make_documents(spark, texts, ids=[7, -3, 5, 1, 2, 4, None])
    assert_rows(
        drop_near_duplicates(docs_df).select("doc_id"),
        [(-3,), (1,), (2,), (4,), (None,)],
    )


def test_tiles_cover_all_pairs_for_skewed_pivot(spark):
    members_df = spark.range(60).selectExpr(
        "-1L AS pivot", "id AS doc_id", "1L AS n_shingles"
    )
    shingles_df = spark.range(60).selectExpr(
        "id AS doc_id", "array(id % 30) AS shingles"
    )
    components_df = create_small_df(
        spark, [(n, 0) for n in range(20)], "node long, component long"
    )
    edges_df = find_member_edges(
        members_df, shingles_df, components_df, 75, 8 * MEMBER_SHINGLES
    )
    assert_rows(edges_df.distinct(), [(30 + n, n if n >= 20 else 0) for n in range(30)])


@pytest.mark.parametrize("size", [1, 8, 400])
def test_sketches_have_no_empty_slots_and_estimate_jaccard_similarity(size):
    pairs = [
        (
            make_numbered_words(0, 4 * size, f"s{n}."),
            make_numbered_words(0, 3 * size, f"s{n}."),
        )
        for n in range(200)
    ]
    sketches = compute_similarity_sketches(
        build_shingle_sets(pa.array(sum(pairs, ())), 1), 128
    )
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_SLOT).all()
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() <= 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_shuffles_texts_once_when_duplicates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("statpanel.operators.combine.MAX_BROADCAST_IDS", 3)
    texts = [*[generate_text(0, 30)] * 8, *[generate_text(1, 30)] * 2]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, ids=[*range(9), 8])
    )
    assert get_physical_plan(deduplicated_df).count("ShuffledHashJoin") == 1
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 8]
