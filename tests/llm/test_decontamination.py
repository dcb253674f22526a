"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import pytest

from dialscope.llm import decontamination
from dialscope.llm.corpus import SCHEMAS, read_table
from dialscope.llm.decontamination import drop_contaminated, find_leaks
from dialscope.llm.queries import benchmark_leaks
from tests.builders import table, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{} walks {} on Monday and {} cycles {} more. If {} then walks {} again, how far is {} ahead of {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 miles", "Bob", "12 miles", "Alice", "3 miles", "Bob", "Alice"
)
SUBSTITUTED_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Ann",
    "twenty five km",
    "Li",
    "4.5km",
    "Mary Ann",
    "twenty-five km",
    "Li",
    "Mary Ann",
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", "1 km", "Li", "2 km", "Omar", "7 km", "Eve", "Kim"
)
SINGLE_NAME_QUESTION = QUESTION_TEMPLATE.format(
    "Li", "1 km", "Li", "2 km", "Li", "1 km", "Li", "Li"
)
PASSAGE = make_prose(50, 40)


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, PASSAGE),
        (3, None),
        (4, ""),
        (5, "Too short to count"),
        (None, make_prose(51, 20)),
    ]
    return table(spark, SCHEMAS["benchmark"], items)


def test_reparameterised_leaks_require_consistent_substitutions(spark, benchmark):
    cases = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (1, False),
        SUBSTITUTED_QUESTION: (1, True),
        INCONSISTENT_QUESTION: None,
        " ".join(PASSAGE.split()[5:18]): (2, False),
        " ".join(PASSAGE.split()[5:17]): None,
        make_prose(51, 20): (None, False),
        "Too short to count": None,
    }
    docs_df = make_documents_df(
        spark,
        [
            f"{make_prose(n)} {text} {make_prose(n + 20)}"
            for n, text in enumerate([*cases, SINGLE_NAME_QUESTION])
        ],
    )
    report = sorted(find_leaks(docs_df, benchmark).collect())
    actual = [
        [(leak.item_id, leak.reparameterised) for leak in row.leaks] for row in report
    ]
    assert actual == [[leak] if leak else [] for leak in [*cases.values(), None]]


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows_with_saturated_bloom_filter(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 8)
    contaminated_rows = [
        (6, ORIGINAL_QUESTION),
        (None, PASSAGE),
        (8, f"{LONG_TEXT} {SUBSTITUTED_QUESTION}"),
        *[(9, ORIGINAL_QUESTION)] * 20,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    clean_df = drop_contaminated(docs_df, with_clashing_columns(benchmark))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), EDGE_CASE_ROWS)


def test_common_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    phrase = make_prose(60, 9)
    questions = [make_prose(100 + n, 25) for n in range(40)]
    items_df = table(
        spark,
        SCHEMAS["benchmark"],
        [(n, f"{phrase} {question}") for n, question in enumerate(questions)],
    )
    # The phrase plus four words just meets the leak threshold; the phrase plus three does not.
    prefixes = [" ".join(questions[7].split()[:count]) for count in (4, 3, *[0] * 60)]
    docs_df = make_documents_df(
        spark,
        [
            f"{make_prose(n)} {phrase} {prefix} {make_prose(200 + n)}"
            for n, prefix in enumerate(prefixes)
        ],
    )
    pair_counts = []
    original_alignments = decontamination._alignments

    def record_pair_count(matched_df, config):
        pair_counts.append(
            matched_df.select("row_key", "item.item_id").distinct().count()
        )
        return original_alignments(matched_df, config)

    monkeypatch.setattr(decontamination, "_alignments", record_pair_count)
    report = sorted(find_leaks(docs_df, items_df).collect())
    assert [
        (row.doc_id, leak.item_id, leak.verbatim_tokens)
        for row in report
        for leak in row.leaks
    ] == [(0, 7, 13)]

    monkeypatch.setattr(
        decontamination,
        "_anchors",
        lambda windows_df, _: windows_df.select("item", "shape"),
    )
    assert sorted(find_leaks(docs_df, items_df).collect()) == report
    assert pair_counts == [1, len(prefixes) * len(questions)]


def test_handles_empty_inputs(spark, benchmark):
    assert find_leaks(make_documents_df(spark, []), benchmark).isEmpty()
    assert collect_tuples(
        find_leaks(
            make_documents_df(spark, [ORIGINAL_QUESTION]), benchmark.filter("false")
        )
    ) == [(0, False, [])]


def test_sample_corpus_matches_substring_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [
        text.casefold()
        for (text,) in collect_tuples(read_table(spark, data_dir, "benchmark"), "text")
    ]
    docs = [
        (row.doc_id, row.text.casefold())
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        collect_tuples(benchmark_leaks(spark, data_dir), "doc_id", "contaminated"),
        expected,
    )
