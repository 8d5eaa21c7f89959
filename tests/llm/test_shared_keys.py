"""Tests for finding keys that occur more than once."""

from collections import Counter

import numpy as np

from forecourt.llm.documents import to_keyed_texts
from forecourt.llm.shared_keys import find_shared_keys
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df
from tests.plans import max_partition_rows


def test_returns_all_shared_key_rows_without_hot_key_skew(spark, configure):
    def extract_keys(batch):
        return np.array([int(text) for text in batch["text"].to_pylist()], np.uint64), {
            "doc": batch["doc"]
        }

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    # Multiples of 2 ** 20 all collide in the same slot of a task's in-memory cache.
    keys = (
        [7] * 4000
        + [*range(100, 200)] * 2
        + [*range(200, 300)]
        + [n << 20 for n in (0, 1, 1, 2, 2, 2, 3)]
    )
    shared = find_shared_keys(
        to_keyed_texts(make_df(spark, list(enumerate(map(str, keys))))),
        extract_keys,
        "doc bigint",
    )
    counts = Counter(keys)
    assert_same_rows(
        shared, [(key, doc) for doc, key in enumerate(keys) if counts[key] > 1]
    )
    assert max_partition_rows(shared) < 800
