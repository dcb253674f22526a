"""End-to-end pipeline tests on a corpus with one test case per stage. The credential is fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dialscope.llm.corpus import SCHEMAS
from dialscope.llm.queries import default_tokenizer
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.builders import make_documents_df, make_prose


def decode_packed_texts(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, SCHEMAS["benchmark"], [(1, make_prose(50, 30))]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = corpus_pipeline.run(spark, str(data_dir)).collect()
    return [
        (piece.doc_id, tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist()))
        for piece in pieces
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    unchanged = [(1, make_prose(1)), (None, make_prose(2))]
    dropped = [
        (1, make_prose(1)),
        (3, make_prose(1) + " More."),
        (4, None),
        (5, "Too short."),
        (6, make_prose(50)),
    ]
    changed = [
        (7, f"Home | News | Sport\n{make_prose(7)}"),
        (8, f"{make_prose(8)} token = 3fa9c07e3fa9c07e here."),
    ]
    assert_same_rows(
        decode_packed_texts(spark, tmp_path, unchanged + dropped + changed),
        [
            *unchanged,
            (7, make_prose(7)),
            (8, f"{make_prose(8)} token = [REDACTED] here."),
        ],
    )


def test_empty_corpus_produces_no_output(spark, tmp_path):
    assert decode_packed_texts(spark, tmp_path, []) == []
