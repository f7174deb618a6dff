import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barloom.llm import queries, robust
from barloom.llm.quality import BASE_COUNTS, drop_low_quality, score_quality
from tests.compare import assert_same_rows
from tests.llm import corpora

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
POINT_SCHEMA = "cohort bigint, spread bigint, point array<double>"


def evaluate_base_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 50 or 100 * num_repeated_words > 50 * len(words)


def fit_cohorts(spark, cohorts, **options):
    rows = [
        (cohort, idx, point)
        for cohort, points in enumerate(cohorts)
        for idx, point in enumerate(points.tolist())
    ]
    return dict(
        robust.fit_mcd(
            corpora.create_documents_df(spark, rows, POINT_SCHEMA),
            dims=2,
            min_rows=10,
            **options,
        ).table.collect()
    )


def test_sample_documents_match_base_rules_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    rows = corpora.read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *evaluate_base_rules(text)) for doc_id, text in rows]
    assert_same_rows(quality_df.select("doc_id", *BASE_COUNTS, "base_failed"), expected)

    passed_by_doc = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = corpora.read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    pass_rates = [
        np.mean(
            [
                passed_by_doc[doc_id]
                for doc_id, label in labels
                if label == target_label and doc_id in passed_by_doc
            ]
        )
        for target_label in (0, 1)
    ]
    assert pass_rates[0] < 0.2 and pass_rates[1] > 0.99


EDGE_CASE_TEXTS = [
    "a a a a",
    "a b c x a b c",
    "x\n \n \nx\nx\r\nx",
    "#*$%&|<>! é",
    "a b c " * 5 + corpora.prose(0, 35),
]


@pytest.mark.parametrize(
    "rows",
    [[*corpora.make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS, 20)], []],
    ids=["odd", "empty"],
)
def test_falls_back_to_base_rules_with_too_few_documents_to_fit(spark, rows):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, [(*row, None, None) for row in rows], LABELLED_DOCUMENT_SCHEMA
        )
    )
    expected = [
        (doc_id, *evaluate_base_rules(text), not evaluate_base_rules(text)[-1], None)
        for doc_id, text in rows
    ]
    assert_same_rows(score_quality(docs), expected)


@pytest.mark.parametrize(
    "broadcast_limit", [robust.MAX_BROADCAST_MODELS, 0], ids=["broadcast", "salted"]
)
def test_detects_outliers_per_language_and_source(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(robust, "MAX_BROADCAST_MODELS", broadcast_limit)
    texts = (
        corpora.prose(seed, random.Random(seed).randint(60, 300))
        for seed in range(1000)
    )
    # Deliberately corrupt a fifth of one source with all-caps text and symbol spam.
    inliers = [(next(texts), "en", "news") for _ in range(200)] + [
        (next(texts), "en", "rare")
    ]
    inliers += [(next(texts).upper(), "en", None) for _ in range(50)] + [
        inliers[0]
    ] * 100
    outliers = [(next(texts).upper(), "en", "news") for _ in range(20)] + [
        (next(texts), "en", None)
    ]
    outliers += [
        (next(texts).replace(" ", " | "), lang, "news")
        for lang in ("en", None)
        for _ in range(10)
    ]
    rows = [(doc_id % 300, *row) for doc_id, row in enumerate(inliers + outliers)]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows, LABELLED_DOCUMENT_SCHEMA)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("text", "lang", "source"), inliers)


def test_mcd_is_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 600.0], [600.0, 900.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    models = fit_cohorts(
        spark,
        [
            inliers,
            np.vstack([inliers, rng.normal([200, -200], 5, (1000, 2))]),
            inliers[:9],
        ],
    )
    assert sorted(models) == [0, 1]
    assert np.linalg.inv(np.reshape(models[0].precision, (2, 2))) == pytest.approx(
        covariance, rel=0.15
    )
    assert models[1].center == pytest.approx([50, -20], abs=2)


def test_mcd_selects_subset_with_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(2)
    points = np.rint(
        np.vstack([rng.normal(0, 30, (9, 2)), rng.normal(250, 30, (3, 2))])
    )
    best_subset = min(
        map(np.array, combinations(points, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    assert fit_cohorts(spark, [points], tolerance=1e-9)[0].center == pytest.approx(
        best_subset.mean(axis=0)
    )


@pytest.mark.parametrize(
    ("dims", "quantile"), [(1, 5.024), (2, 7.378), (5, 12.833), (6, 14.449)]
)
def test_chi_square_quantiles_match_reference_values(dims, quantile):
    assert robust.chi_square_quantile(0.975, dims) == pytest.approx(quantile, abs=1e-3)
