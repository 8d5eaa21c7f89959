"""Tests for line deduplication and its keep bitmaps."""

from forecourt.llm.lines import (
    decode_bitmap,
    drop_duplicate_lines,
    build_keep_bitmaps,
    line_dedup_stats,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df
from tests.plans import executed_plan


def test_duplicate_line_is_kept_only_in_first_document(spark):
    rows = [
        (
            2,
            " SHARED line here\r\nshort one\nÉCOLE du soir\nshared line here\nééééééééé",
        ),
        (
            1,
            "shared line here\nshort one\nécole du soir\nshared line here\nééééééééé\n",
        ),
        (3, "shared line here"),
        (4, None),
        (5, ""),
    ]
    docs = make_df(spark, rows)
    assert_same_rows(
        line_dedup_stats(docs, build_keep_bitmaps(docs)),
        [
            (1, 6, 0, rows[1][1]),
            (2, 5, 2, "short one\nÉCOLE du soir\nééééééééé"),
            (3, 1, 1, ""),
            (4, 1, 0, ""),
            (5, 1, 0, ""),
        ],
    )


def test_preserves_columns_for_duplicate_rows_and_null_ids(spark):
    line = "a line worth keeping"
    rows = [
        (1, line, 0),
        (1, line, 0),
        (1, f"x\n{line}", 0),
        (2, f"y\n{line}", 0),
        (2, f"y\n{line}", 0),
    ]
    docs = make_df(
        spark,
        [*rows, (None, line, 0), (3, None, 0)],
        "doc_id bigint, text string, n_chars bigint",
    )
    deduped = drop_duplicate_lines(docs)
    assert deduped.dtypes == docs.dtypes
    assert deduped.where("row = 'row' AND keep = 'keep' AND `a.b` = 'a.b'").count() == 7
    assert_same_rows(
        deduped.select("doc_id", "text", "n_chars"),
        [
            (1, line, 20),
            (1, line, 20),
            (1, f"x\n{line}", 22),
            (2, "y", 1),
            (2, "y", 1),
            (None, "", 0),
            (3, None, None),
        ],
    )


def test_common_line_is_deduplicated_across_partitions_and_batches(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = [
        (doc_id, f"the common header\nown line number {doc_id}\nthe common footer")
        for doc_id in range(1, 300)
    ]
    first = (0, "\n".join(["the common header"] * 300))
    expected = [
        (1, "own line number 1\nthe common footer"),
        *((n, f"own line number {n}") for n in range(2, 300)),
    ]
    assert_same_rows(
        drop_duplicate_lines(make_df(spark, [*rows, first])).select("doc_id", "text"),
        [first, *expected],
    )


def test_bitmap_compresses_well_below_one_bit_per_line(spark):
    lines = [f"this is line {i}" for i in range(20_000)]
    (bitmap,) = build_keep_bitmaps(
        make_df(spark, [(1, "\n".join(lines[10_000:19_999])), (2, "\n".join(lines))])
    ).collect()
    assert bitmap.doc == 2 and len(bitmap.keep) < 100
    assert decode_bitmap(bitmap.keep).tolist() == [True] * 10_000 + [False] * 9_999 + [
        True
    ]


def test_blank_documents_can_be_dropped_in_same_pass(spark):
    docs = make_df(
        spark,
        [
            (1, "the only line"),
            (2, "the only line\n \n"),
            (3, "the only line\nx"),
            (4, None),
        ],
    )
    deduped = drop_duplicate_lines(docs, keep_wordless=False)
    assert executed_plan(deduped).count("ArrowEvalPython") == 1
    assert_same_rows(deduped.select("doc_id", "text"), [(1, "the only line"), (3, "x")])
