import re

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when
from statpanel.llm.line_dedup import find_boilerplate, remove_boilerplate
from statpanel.operators import combine
from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    settings,
)

PAGES = [
    ("a", "Menu\nfirst story\n\nown footer\nMenu"),
    ("a", "second story\n\nown footer\ntwo sites"),
    ("a", "own footer"),
    ("b", "  Menu\r\nthird story\r\n\ntwo sites"),
    ("c", "Menu"),
    ("c", "menu\n\n"),
    (None, "two sites\nMenu\n"),
    ("d", None),
]


@pytest.fixture
def pages(spark):
    sites, texts = zip(*PAGES, strict=True)
    return make_documents(spark, texts, sources=sites)


def test_removes_only_lines_meeting_min_sites_threshold(pages):
    assert_rows(
        remove_boilerplate(pages, min_sites=3).select(
            "doc_id", "n_removed_lines", "text"
        ),
        [
            (0, 2, "first story\n\nown footer"),
            (1, 0, "second story\n\nown footer\ntwo sites"),
            (2, 0, "own footer"),
            (3, 1, "third story\r\n\ntwo sites"),
            (4, 1, ""),
            (5, 0, "menu\n\n"),
            (6, 1, "two sites\n"),
            (7, 0, None),
        ],
    )


def test_spare_first_preserves_line_in_first_document(pages):
    cleaned_df = remove_boilerplate(pages, min_sites=3, spare_first=True)
    assert collect_ordered_by_id(cleaned_df, "n_removed_lines") == [
        0,
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [3, *range(280, 320), 900]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(900)
    ]
    docs_df = make_documents(spark, texts, sources=map(str, range(900)))
    first_text, *_ = collect_ordered_by_id(
        remove_boilerplate(docs_df, min_sites=300, sketch_bits=6), "text"
    )
    assert first_text.split("\n") == [f"on {n} sites" for n in site_counts if n < 300]


@pytest.mark.parametrize(
    ("min_sites", "n_joins"), [(3, 1), (7, 2)], ids=["certain", "doubtful"]
)
def test_frequent_line_uses_skew_join_without_python_udfs(spark, min_sites, n_joins):
    text = concat_ws("\n", lit("Menu"), when(col("id") < 2000, col("id") % 100))
    docs_df = spark.range(40_000, numPartitions=8).select(
        col("id").alias("doc_id"), text.alias("text"), (col("id") % 7).alias("source")
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_settings):
        cleaned_df = remove_boilerplate(docs_df, min_sites=min_sites)
        assert {row.text for row in cleaned_df.collect()} == {""}
        boilerplate_df = find_boilerplate(docs_df, min_sites=min_sites)
        assert len(boilerplate_df.collect()) == 40_000
    assert (
        get_physical_plan(boilerplate_df).count("Join(skew=true) [line_hash") == n_joins
    )
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(boilerplate_df) + get_physical_plan(cleaned_df),
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_join_avoids_sort_and_broadcasts_removals_only_within_limit(
    spark, pages, monkeypatch, bound, join
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_IDS", bound)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_boilerplate(pages, min_sites=3)
        removed_counts = {
            row.doc_id: row.n_removed_lines for row in cleaned_df.collect()
        }
    assert removed_counts == dict(enumerate([2, 0, 0, 1, 1, 0, 1, 0]))
    assert join in get_physical_plan(cleaned_df)
    assert "Sort" not in get_physical_plan(cleaned_df)
