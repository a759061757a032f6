"""Test the pipeline on a synthetic corpus with cases for every stage, and the queries on the sample tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import prose
from tickloom.llm import queries
from tickloom.llm.blocks import materialize
from tickloom.sources.tables import read_table

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = prose("passage", 60)


def ids_of(df):
    return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]


def test_each_stage_drops_only_expected_documents(spark, tokenizer_dir):
    texts = {n: prose(n, 120, "aa" if n % 2 else "bb") for n in range(140)}
    texts |= {
        140: f"{prose(140, 90)} {PASSAGE}",
        141: f"{prose(141, 90)}!{PASSAGE}",
        142: LONG_TEXT,
        143: prose(143, 50),
    }
    rejected_by_stage = {
        "language_id": {
            200: None,
            201: "1 2 3 " * 30,
            202: "Ζαφείρι δέξου πάγκαλο βαθών ψυχής το σήμα",
        },
        "quality_rules": {
            300: prose(300, 5),
            301: prose(301, 90).upper(),
            302: f"{prose(302, 20)} " * 5,
        },
        "jaccard_join": {400: texts[1], 401: f"{texts[3]} Kalo mita."},
        "suffix_array_dedup": {500: texts[5][:400]},
    }
    rows = [
        (n, text, "bb" if n < 140 and n % 2 == 0 else "aa" if n < 143 else None, "web")
        for n, text in texts.items()
    ]
    rows += [
        (n, text, None, None)
        for rejected in rejected_by_stage.values()
        for n, text in rejected.items()
    ]
    docs_df = input_df = with_conflicting_columns(make_labelled_documents(spark, rows))
    for name, rejected in rejected_by_stage.items():
        ids_before, docs_df = ids_of(docs_df), materialize(
            STAGES[name](spark, docs_df, "")
        )
        assert ids_of(docs_df) == [
            doc_id for doc_id in ids_before if doc_id not in rejected
        ]
        assert docs_df.dtypes == input_df.dtypes

    texts[141] = f"{prose(141, 90)}!"
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        n: (t, len(t)) for n, t in texts.items()
    }
    assert docs_df.filter("doc_id = 143").first().lang == "aa"
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    token_counts = dict(
        STAGES["packing"](spark, docs_df, "").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        n: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for n, text in texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [5, 6, 6, 7]),
        ("quality_rules", [None, 5, 6, 6, 7]),
        ("jaccard_join", [None, 0, 1, 2, 3, 4, 5, 6, 6, 8]),
        ("suffix_array_dedup", [None, 3, 4, 5, 6, 6]),
        ("packing", [None, 0, 1, 2, 3, 4, 5, 6, 6, 7, 8]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tokenizer_dir, name, kept):
    extra_df = make_labelled_documents(
        spark,
        [(6, EDGE_CASE_TEXTS[6], "aa", None), (None, prose("no id", 40), None, None)],
    )
    result = STAGES[name](
        spark,
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_TEXTS).union(extra_df)
        ),
        "",
    )
    assert ids_of(result.filter("start = 0") if name == "packing" else result) == kept


def test_pipeline_handles_empty_corpus(spark, tokenizer_dir, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = (
        predictions_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
        .select("lang", "lang_pred")
        .collect()
    )
    assert np.mean([lang == lang_pred for lang, lang_pred in rows]) >= 0.98


def test_quality_filter_keeps_clean_and_drops_low_quality_or_toxic_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    graded_df = (
        queries.quality_grades(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    keep_rates = {
        (quality, toxic): rate
        for quality, toxic, rate in graded_df.groupBy("quality", "toxic")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    }
    assert keep_rates.pop((1, 0)) >= 0.98 and max(keep_rates.values()) <= 0.05
