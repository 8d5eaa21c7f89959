"""Tests for text statistics, the label model and the quality filter's agreement with held-out labels."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from forecourt.llm.label_model import ABSTAIN, BAD, GOOD, Prior, fit_label_model
from forecourt.llm.quality import RULES, QualityFilter, QualityRule, text_statistics
from forecourt.llm.queries import quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.conftest import read_document_rows
from tests.llm.corpora import make_df, random_words
from tests.plans import executed_plan


def reference_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def clean(seed):
    return " ".join(random_words(seed, 120))


def test_quality_metrics_match_reference(spark, corpus_dir):
    verdicts = quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"] or ""))
        for doc in read_document_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not [row for row in verdicts if row.base_failed and row.kept]


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    verdicts = quality_verdicts(spark, medium_dir).where("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in verdicts if row.doc_id in labels
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    on_good = [0.99, 0.95, 0.92, 0.97]
    on_bad = [0.9, 0.5, 0.7, 0.3]

    def sample_votes(is_good):
        label, accuracies = (GOOD, on_good) if is_good else (BAD, on_bad)
        return tuple(
            ABSTAIN if rng.random() < 0.2 else label if rng.random() < a else -label
            for a in accuracies
        )

    counts = Counter(sample_votes(rng.random() < 0.7) for _ in range(40_000))
    model = fit_label_model(counts, 4, Prior(weight=1e-4))
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *on_good, *on_bad), abs=0.02
    )
    assert (
        fit_label_model(
            {pattern: 100 * count for pattern, count in counts.items()},
            4,
            Prior(weight=1e-4),
        )
        == model
    )


def test_failing_an_unreliable_rule_does_not_drop_document(spark):
    # Synthetic low-quality documents.
    bad_rows = [
        (doc_id, "#*# ".join(random_words(doc_id, 80))) for doc_id in range(200, 240)
    ]
    docs = make_df(spark, [(doc_id, clean(doc_id)) for doc_id in range(200)] + bad_rows)
    assessed = (
        QualityFilter(rules=[*RULES, QualityRule("fickle", "word_chars % 10", 8, 8)])
        .assess(docs)
        .collect()
    )
    assert {row.doc_id for row in assessed if row.kept} == set(range(200))
    assert any(row.kept and row.votes.fickle == BAD for row in assessed)


@pytest.mark.parametrize(("glue", "kept"), [(" ", 20), ("$$$ ", 0)])
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, glue, kept):
    docs = make_df(
        spark,
        [
            (doc_id, glue.join(random_words(doc_id, 60 + doc_id)))
            for doc_id in range(20)
        ],
    )
    assert QualityFilter().keep(docs).count() == kept


def test_filters_rows_by_text_and_preserves_columns(spark):
    rows = [
        (1, clean(1)),
        (1, clean(1)),
        (None, clean(2)),
        (1, "short"),
        (None, None),
        (2, ""),
    ]
    docs = make_df(spark, rows)
    filtered = QualityFilter().keep(docs)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        filtered.select("doc_id", "text", "kept"), [(*row, "kept") for row in rows[:3]]
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark):
    plan = executed_plan(
        text_statistics(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
