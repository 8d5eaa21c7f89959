"""Cutting spans out of documents that keep their other columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from forecourt.llm import arrays
from forecourt.llm.documents import KEY, to_keyed_rows, or_empty, with_new_text

# Maps texts and their spans (row, start, end) to start and end offsets in the texts' byte buffer.
SpanLocator = Callable[
    [pa.Array, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


def remove_spans(docs: DataFrame, spans: DataFrame, locator: SpanLocator) -> DataFrame:
    """Return all rows of ``docs`` with their ``spans``, joined on the document key, removed from ``text``.

    Spans may overlap. Null text stays null, and ``n_chars`` is recomputed if present. Only the text and spans are
    passed to the Python UDF, so the other columns may be of any type.
    """

    def process_chunk(chunk: pa.RecordBatch) -> pa.Array:
        rows, starts, ends = arrays.flatten_spans(chunk["spans"])
        _, byte_starts, byte_ends = arrays.merge_spans(
            rows, *locator(chunk["text"], rows, starts, ends)
        )
        return arrays.remove_byte_spans(
            *arrays.to_byte_buffer(chunk["text"]), byte_starts, byte_ends
        )

    def process_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks(
            [pa.record_batch({"text": texts, "spans": span_lists})]
        )
        return pa.chunked_array(
            [*map(process_chunk, chunks)], pa.binary()
        ).combine_chunks()

    cleaned_text = arrow_udf(process_batch, "binary")(
        or_empty("row.text").cast("binary"), "spans"
    ).cast("string")
    return with_new_text(
        to_keyed_rows(docs).join(spans, KEY, "left"),
        when(isnotnull("row.text"), cleaned_text),
    )
