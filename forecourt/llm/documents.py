"""The document schema and conventions shared by the operators.

A documents table has an integer ``doc_id`` and a string ``text``, plus any additional columns with arbitrary names.

* Null text is treated as an empty string, and text is never truncated.
* Rows with the same ID and text are one document. Each of them receives that document's result.
* Rows with the same ID but different text are distinct documents, ordered by a hash of the text.
* Null IDs sort last.

Operators document any exceptions to these rules in their docstrings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.expressions import ColumnOrName, let

# Composite key that identifies and orders documents. Neither column is ever null.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant bigint"
NULL_ID_SENTINEL = (1 << 63) - 1

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/documents.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the column expressions that compute a document's :data:`KEY`."""
    doc = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [doc.alias("doc"), xxhash64(or_empty("text")).alias("variant")]


def key_to_doc_id(key_col: str = "doc") -> Column:
    """Recover the document ID from a key column, mapping the sentinel back to null."""
    return when(col(key_col) != NULL_ID_SENTINEL, col(key_col)).alias(f"{key_col}_id")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and its ``text`` as UTF-8 bytes."""
    return docs.select(*key_columns(), or_empty("text").cast("binary").alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key and nest the input columns in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def with_new_text(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Unnest the columns from :func:`to_keyed_rows`, replacing ``text`` and recomputing ``n_chars`` if present."""
    row_schema = keyed_rows.schema["row"].dataType
    updated_docs = keyed_rows.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")
    if "n_chars" in row_schema.names:
        return updated_docs.withColumn(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return updated_docs


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts by key. Each task deduplicates map-side first, and a join on the key reuses the shuffle."""
    return texts.dropDuplicates(KEY)


def explode_span_bodies(spans: ColumnOrName) -> Column:
    """Explode a keyed text's (``start``, ``size``) structs into one row per span, adding its bytes as ``body``."""

    def add_bodies(text: Column) -> Column:
        return transform(
            spans,
            lambda span: span.withField(
                "body", substring(text, span["start"] + 1, span["size"])
            ),
        )

    return inline(let("text", add_bodies))
