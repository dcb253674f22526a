"""Tests for the toxicity and quality classifiers on held-out labels. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from dialscope.llm.corpus import SCHEMAS, read_table
from dialscope.llm.labelled import SampleLimits, is_held_out, sample_labelled_texts
from dialscope.llm.quality_model import (
    FtrlConfig,
    fit_ftrl,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from dialscope.llm.queries import quality_scores, toxicity_scores
from dialscope.llm.toxicity import (
    fit_dictionaries,
    score_toxicity,
    train_toxicity_model,
    compute_compression_savings,
)
from tests.builders import table, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)

QUERIES = [(toxicity_scores, "toxic"), (quality_scores, "quality")]
MODELS = [(train_toxicity_model, score_toxicity), (train_quality_model, score_quality)]


@pytest.mark.parametrize(("query", "label"), QUERIES)
def test_held_out_accuracy(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    scores, y_pred, y_true = map(
        np.array, zip(*collect_tuples(held_out_df, "score", "predicted", label))
    )
    # About 1 in 16 texts labelled toxic is junk with no insult left in it, which limits the achievable AUC.
    assert (scores[y_true == 1, None] > scores[y_true == 0]).mean() > 0.96
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.05


@pytest.mark.parametrize(("query", "label"), QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_root, tmp_path, query, label
):
    data_dir = str(data_root / "sf0.001")
    flipped = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    read_table(spark, data_dir, "labels").withColumn(label, flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_tuples(query(spark, str(tmp_path))),
        collect_tuples(query(spark, data_dir)),
    )


@pytest.mark.parametrize(("train", "score"), MODELS)
def test_handles_edge_case_rows_and_labels(spark, train, score):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    labels_df = table(
        spark, SCHEMAS["labels"], [(1, 0, 0), (3, None, None), (6, 1, 1), (None, 1, 1)]
    )
    model = train(docs_df, with_clashing_columns(labels_df))
    scores = collect_tuples(score(docs_df, model))
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert (
        all(0 <= value <= 1 for _, value in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert score(make_documents_df(spark, []), model).isEmpty()
    assert collect_tuples(
        score(
            make_documents_df(spark, ["any text"]),
            train(make_documents_df(spark, []), labels_df),
        )
    ) == [(0, 0.5)]


def test_sampling_respects_limits_and_skips_conflicting_labels(spark):
    docs_df = make_documents_df(
        spark, ["same", "same", *(f"text {n}" for n in range(10))]
    )
    labels_df = table(spark, SCHEMAS["labels"], [(n, n % 2, 0) for n in range(12)])
    sizes = {
        SampleLimits(): 10,
        SampleLimits(rows=3): 3,
        SampleLimits(text_bytes=24): 4,
    }
    assert {
        limits: len(sample_labelled_texts(docs_df, labels_df, "quality", limits)[0])
        for limits in sizes
    } == sizes


def test_only_toxic_window_has_compression_savings():
    texts = [
        make_prose(n).replace(". ", ", you grobbler! " if n % 4 == 0 else ". ", 3)
        for n in range(80)
    ]
    model = fit_dictionaries(pa.array(texts), np.arange(80) % 4 == 0)
    savings, _ = compute_compression_savings(
        pa.array([f"{LONG_TEXT} GROBBLER."]), model.dictionaries
    )
    assert savings[-1] > 3 and not savings[:-1].any()
    toxic_score, clean_score = model.scores(
        pa.array([make_prose(100).replace(". ", " you Grobbler ", 3), make_prose(100)])
    )
    assert toxic_score > 0.5 > clean_score


def test_single_ftrl_update_matches_published_formula():
    text = pa.array(["word"])
    config = FtrlConfig(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    model = fit_ftrl(text, np.array([True]), config)
    _, columns, values = extract_ngram_features(text)
    assert sorted(model.columns) == sorted(columns[values != 0])
    assert model.weights == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))
    assert not len(
        fit_ftrl(text, np.array([True]), FtrlConfig(l1=0.5, epochs=1)).columns
    )
