"""Test base counts against a brute-force reference and robust estimates against synthetic outliers."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import base_counts, prose
from tickloom.llm.outliers import (
    chi_square_quantile,
    evaluate_quality,
    fit_robust_estimates,
)
from tickloom.llm.text_statistics import compute_text_statistics


def make_symbol_heavy_text(seed):
    return " ".join(f"{word}#*" for word in prose(seed, 80).split())


def test_base_counts_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b\t", "a\n", "\r\n", "é<\x0b"], k=rng.randrange(300))
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        "a b\x1cc #*$%&|<>",
        "x\n \n \nx\nx \n",
        f"{EDGE_CASE_TEXTS[5]} {EDGE_CASE_TEXTS[5][:999]}",
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(make_documents(spark, texts)), "doc_id"
    )
    assert [tuple(row)[1:6] for row in stats_df.orderBy("doc_id").collect()] == list(
        map(base_counts, texts)
    )
    assert not re.search(
        "EvalPython|Arrow|Pandas",
        stats_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.975, 6),
        chi_square_quantile(0.5, 1),
    ] == pytest.approx([14.4494, 0.4549], abs=1e-4)


def test_robust_estimates_tolerate_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    cholesky_factor = np.tril(rng.uniform(50, 150, (7, 7))) + 300 * np.eye(7)
    points = np.vstack(
        [
            rng.normal(size=(4_000, 7)) @ cholesky_factor.T,
            rng.normal(3_000, 50, (1_000, 7)),
        ]
    ).round()
    rows = [("all", *map(int, point)) for point in points] + [("few", *range(7))]
    (estimate,) = fit_robust_estimates(
        spark.createDataFrame(rows, ["scope", *(f"x{i}" for i in range(7))]), 0.75, 50
    ).collect()
    whitening = np.array(
        [[estimate[f"w{i}{j}"] if j <= i else 0 for j in range(7)] for i in range(7)]
    )
    assert np.abs([estimate[f"m{i}"] for i in range(7)]).max() < 40
    assert np.linalg.svd(
        whitening @ cholesky_factor, compute_uv=False
    ) == pytest.approx(np.full(7, 0.92), abs=0.07)
    assert estimate.log_det == pytest.approx(-2 * np.log(np.diag(whitening)).sum())


def test_quality_is_evaluated_per_language_and_source(spark):
    clean = [(prose(n, 25 + 3 * n), "aa", "web") for n in range(200)] + [
        (prose(n, 60), "aa", None) for n in range(5)
    ]
    clean += [(make_symbol_heavy_text(n), "aa", "markup") for n in range(50)] + [
        (make_symbol_heavy_text(0), None, "lone")
    ]
    outlier_texts = [
        make_symbol_heavy_text(1),
        prose(1, 80).upper(),
        " | ".join(prose(2, 80).split()),
        " ".join(map(str, range(999, 1099))),
    ]
    outlier_texts.append(
        " ".join(word for word in prose(5, 16).split() for _ in range(5))
    )
    outliers = [
        (text, "aa", source) for text in outlier_texts for source in ("web", None)
    ]
    base_failures = [
        (text, "aa", "web") for text in (None, "", prose(3, 19), f"{prose(4, 30)} " * 2)
    ]
    rows = [(n, *row) for n, row in enumerate(clean + outliers + base_failures)]
    result = (
        evaluate_quality(
            with_conflicting_columns(
                make_labelled_documents(spark, [*rows, rows[0], (None, *clean[1])])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = (
        [(False, True)] * (len(clean) + 2)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert [(row.base_failed, row.kept) for row in result] == expected
    assert sum(row.distance is None for row in result) == len(base_failures) + 1


def test_quality_evaluation_handles_identical_texts_and_empty_input(spark):
    result = evaluate_quality(make_documents(spark, [prose(0, 40)] * 60)).collect()
    assert all(
        row.kept and row.distance == pytest.approx(0, abs=1e-9) for row in result
    )
    assert evaluate_quality(make_documents(spark, [])).collect() == []
