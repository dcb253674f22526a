"""Tests for line-level quality filtering. The navigation, boilerplate and spam samples are synthetic."""

from pyspark.sql.functions import col

from dialscope.llm.corpus import read_table
from dialscope.llm.quality_rules import (
    clean_lines,
    first_failed_rule,
    keep_clean_documents,
)
from dialscope.llm.queries import line_quality
from dialscope.llm.statements import read_sql_statement
from tests.builders import evaluate_column_function, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_documents_df,
    has_python_udf,
    make_prose,
    run_sql,
    with_clashing_columns,
)

TEXT_MEASURES_SQL = read_sql_statement("text_measures")

LINE_CLASSIFICATION_CASES = {
    "Home | News | Sport | Weather": "navigation",
    "Shop » Shoes » Boots.": "navigation",
    "Read more...": "navigation",
    "a heading without any stop": "punctuation",
    "Yes. but then it just trails off": "punctuation",
    "BUY!! NOW!! WHILE!! STOCKS!! LAST!!": "punctuation",
    "cheap$$$ pills### here.": "punctuation",
    "This site uses cookies to improve it.": "boilerplate",
    "Prices rose by 5% in May, to $3 a pound!": None,
    'She said, "Nobody would ever read more than that."': None,
    "A long sentence ends here as it should. stray": None,
    "これは文です。": None,
    " \t": None,
}


def test_first_failed_rule_classifies_lines(spark):
    assert (
        dict(
            zip(
                LINE_CLASSIFICATION_CASES,
                evaluate_column_function(
                    spark,
                    lambda name: first_failed_rule(col(name)),
                    list(LINE_CLASSIFICATION_CASES),
                ),
            )
        )
        == LINE_CLASSIFICATION_CASES
    )


def test_removes_only_failing_and_duplicate_lines(spark):
    body = f"{make_prose(1)}\n\nYes.\nYes."
    noisy_text = (
        f"Home | News | Sport\n{body}\n{body.splitlines()[0]}\nAll rights reserved."
    )
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [noisy_text, make_prose(2, 60) + "\n" + make_prose(3, 60).replace(".", "")],
        )
    )
    clean_df = keep_clean_documents(docs)
    assert clean_df.columns == docs.columns and not has_python_udf(clean_df)
    assert collect_tuples(clean_df, "doc_id", "text", "n_chars", "kept") == [
        (0, body, len(body), "mine")
    ]


def test_thresholds_are_inclusive(spark):
    body = make_prose(1, 90, per_line=90)[:699] + "."
    half_repeated = (
        make_prose(2, 20, 99)
        + " "
        + make_prose(3, 40, 99)
        + " "
        + make_prose(2, 20, 99)
    )
    texts = [
        make_prose(1, 49),
        make_prose(1, 50),
        half_repeated,
        f"{body}\n{'x' * 299}",
        f"{body}\n{'x' * 301}",
    ]
    assert [
        kept
        for _, kept in sorted(
            collect_tuples(
                clean_lines(make_documents_df(spark, texts)), "doc_id", "kept"
            )
        )
    ] == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_edge_case_metrics_match_reference_sql(spark):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(EDGE_CASE_ROWS)]
    rows += [
        (20, "a a a a"),
        (21, "a b c 1 a b c\x01 a b c 10"),
        (22, "📞 <b>\n\n \n \n📞 <b>\n📞 <b>\r"),
    ]
    docs = make_documents_df(spark, [*rows, (23, "x y z " * 50_000)])
    report = collect_tuples(clean_lines(with_clashing_columns(docs)))
    assert_same_rows(
        [row[:7] for row in report], run_sql(TEXT_MEASURES_SQL, documents=docs)
    )
    assert_same_rows(
        collect_tuples(
            keep_clean_documents(make_documents_df(spark, EDGE_CASE_ROWS)),
            "doc_id",
            "text",
        ),
        EDGE_CASE_ROWS[3:],
    )
    assert clean_lines(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_filtering_matches_quality_labels(spark, data_root):
    report = line_quality(spark, str(data_root / "sf0.01")).collect()
    assert_same_rows(
        [row[:7] for row in report],
        run_sql(TEXT_MEASURES_SQL, documents=data_root / "sf0.01/documents.parquet"),
    )
    labels = dict(
        collect_tuples(
            read_table(spark, str(data_root / "sf0.01"), "labels"), "doc_id", "quality"
        )
    )
    matches = [
        row.kept == labels[row.doc_id]
        for row in report
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) > 0.99 * len(matches)
