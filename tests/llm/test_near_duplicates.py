"""Tests for near-duplicate detection against a brute-force, all-pairs comparison."""

import random

import pytest

from dialscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dialscope.llm.queries import near_duplicates
from dialscope.llm.statements import read_sql_statement
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    run_sql,
    with_clashing_columns,
)

BRUTE_FORCE_SQL = read_sql_statement("near_duplicates")


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, data_root):
    expected = run_sql(
        BRUTE_FORCE_SQL, documents=data_root / "sf0.01/documents.parquet"
    )
    assert_same_rows(
        collect_tuples(near_duplicates(spark, str(data_root / "sf0.01"))), expected
    )


def test_similarity_threshold_short_texts_and_case_folding(spark):
    texts = [
        "a b c d e f g",
        "A  b\tc\nd e f g h",
        "a b c d e f g x y",
        "x y",
        "X\ry",
        "y x",
        "É",
        "é",
    ]
    assert sorted(
        collect_tuples(find_near_duplicate_groups(make_documents_df(spark, texts)))
    ) == [
        (0, 3, 0, True),
        (1, 4, 0, False),
        (2, 5, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 1, 5, True),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_spanning_multiple_blocks_stay_connected(spark):
    words = make_prose(3, 700).split()
    edited_texts = [
        apply_random_edits(make_prose(1), seed, edits=1 + seed % 4)
        for seed in range(60)
    ]
    shared_prefix_texts = [
        f"{make_prose(2, 90)} {make_prose(100 + seed // 2, 30)} {seed}"
        for seed in range(40)
    ]
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 600, 12)
    ]
    docs_df = make_documents_df(
        spark,
        edited_texts + shared_prefix_texts + sliding_windows + [edited_texts[7]] * 70,
    )
    actual = collect_tuples(
        find_near_duplicate_groups(docs_df, SimilarityConfig(block_weight=5000))
    )
    assert_same_rows(actual, run_sql(BRUTE_FORCE_SQL, documents=docs_df))
    assert len({row[2] for row in actual if 100 <= row[0] < 150}) == 1


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (9, make_prose(6)),
        (None, make_prose(7)),
        (0, LONG_TEXT + " more"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
    )
    assert_same_rows(
        collect_tuples(
            find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
        ),
        [
            (0, 0, True),
            (1, 1, True),
            (2, 2, True),
            (3, 3, True),
            (4, 0, False),
            (None, None, True),
            *[(6, 6, True)] * 3,
            (9, 6, False),
            (None, 6, False),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.filter("length(text) < 9999 OR text IS NULL")
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [
            *EDGE_CASE_ROWS[:3],
            (None, make_prose(5)),
            (6, make_prose(6)),
            (6, make_prose(7)),
        ],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_default_config_has_low_false_negative_probability():
    assert SimilarityConfig().miss_chance() < 1e-6
