"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, and every stage accepts empty input. Intermediate results are written as Parquet
to the shared checkpoint directory, so losing an executor never forces an earlier stage to be recomputed.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from forecourt.llm.documents import read_documents
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.lines import drop_duplicate_lines
from forecourt.llm.packing import Packer
from forecourt.llm.quality import QualityFilter
from forecourt.llm.queries import standard_mixture, standard_tokenizer
from forecourt.llm.workspace import store
from forecourt.scratch import release
from forecourt.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality heuristics. Null and empty texts are dropped."""
    return QualityFilter().keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines also found in a document with a lower id. Drop rows left without words, such as exact duplicates."""
    return drop_duplicate_lines(docs, keep_wordless=False)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate repeated rows.

    Documents with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the source mixture. Texts without words are dropped."""
    return standard_mixture().sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack into 2,048-token sequences. Return one row per segment."""
    return (
        Packer(capacity=2048)
        .pack_documents(docs, standard_tokenizer())
        .withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
