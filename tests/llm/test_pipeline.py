"""End-to-end tests for the corpus pipeline and its output."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from forecourt.llm.workspace import store
from tests.llm.corpora import apply_random_edits, make_df, random_words
from tests.llm.test_packing import count_sequences

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_consumes_previous_stage_output(spark):
    footer = "Subscribe to our made-up newsletter"
    words = random_words(0, 300)
    rows = [
        (n, f"{' '.join(random_words(n, 100))}\n{footer}", "ab"[n > 30])
        for n in range(1, 41)
    ]
    rows += [
        (50, " ".join(words), "a"),
        (51, " ".join(apply_random_edits(words, 1, 2)), None),
        (50, " ".join(words), "a"),
    ]
    rows += [
        (60, "### ".join(random_words(60, 100)), "a"),
        (61, None, None),
        (62, "", "b"),
    ]
    rows += [(None, " ".join(random_words(63, 70)), "b"), (52, " ".join(words), "b")]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string").withColumn(
        "n_chars", length("text")
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == results[0][0].__fields__
        docs = store(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = results

    assert {row.doc_id for row in filtered} == {*range(1, 41), 50, 51, 52, None}
    assert Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in line_deduped
    ) == {52: 1}
    assert [row.doc_id for row in line_deduped if footer in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*range(1, 41), 50, None]
    )
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert 1.7 < word_counts["b"] / word_counts["a"] < 2.3
    assert Counter(piece.doc_id for piece in packed if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert count_sequences(packed, 2048) < len(mixed) / 3


def test_pipeline_runs_on_every_corpus(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert bool(count_sequences(pieces, 2048)) != Path(corpus_dir).name.startswith(
        "empty"
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_executors_do_not_need_library_installed(small_dir, tmp_path):
    script = f"""
import sys
from concurrent.futures import ThreadPoolExecutor
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from forecourt.llm import queries
from forecourt.session import build_session
spark = build_session("elsewhere", "local[4]", {{"spark.sql.shuffle.partitions": "2"}})
jobs = [corpus_pipeline.run, queries.repeated_bytes, queries.repeated_passages, queries.secret_findings]
assert all(ThreadPoolExecutor().map(lambda job: job(spark, {small_dir!r}).collect(), jobs))
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
