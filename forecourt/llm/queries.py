"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to the whole ``documents`` table.

They return counts and digests instead of text, which is useful for auditing a run or comparing two runs. Where a query
can be expressed in plain SQL, it is followed by a DuckDB reference implementation that is not designed to scale. The
reference SQL assumes unique ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    explode,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.llm.chat import (
    format_conversations,
    parse_turns,
    text_parts,
    extract_span_text,
)
from forecourt.llm.documents import read_documents, split_words
from forecourt.llm.jaccard import jaccard_components
from forecourt.llm.lines import build_keep_bitmaps, line_dedup_stats
from forecourt.llm.mixing import Mixture, round_robin_weights
from forecourt.llm.packing import Packer
from forecourt.llm.quality import QualityFilter
from forecourt.llm.secret_scan import BASE_RULES, SecretLedger
from forecourt.llm.substrings import remove_repeats
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.tokenizing import tokenize_into_pieces
from forecourt.scratch import scratch_folder

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def standard_tokenizer(folder: str | None = None) -> str:
    """Return the path of the tokenizer file used for sequence packing. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def standard_mixture() -> Mixture:
    """Return a mixture targeting the corpus word count, with round-robin source weights 1, 2, 3 and up to 3 epochs."""
    return Mixture(round_robin_weights([1, 2, 3]), total_share=1.0, max_epochs=3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    packer = Packer(capacity=2048)
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), standard_tokenizer(), packer.capacity
    )
    return packer.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    scanned = SecretLedger(spark, scratch_folder(spark, "secret-ledger")).scan(
        read_documents(spark, data_dir)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def serialize_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_findings(col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_LOWER_ASCII_SQL.format("text")} AS text FROM documents),
worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
),
reach AS (SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and its probability of being good."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = QualityFilter().assess(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages, returning per-document word counts and a digest of the remainder."""
    deduped = remove_repeats(read_documents(spark, data_dir), min_words=20)
    normalized_text = array_join(split_words("text"), " ")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning per-document byte counts and a digest of the remainder."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=400)
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document, returning per-document line counts and a digest of the remainder."""
    docs = read_documents(spark, data_dir)
    stats = line_dedup_stats(docs, build_keep_bitmaps(docs, min_chars=10))
    return stats.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
places AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
stripped AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core FROM places),
judged AS (
    SELECT *, length(core) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY {_LOWER_ASCII_SQL.format("core")})
        AS dropped
    FROM stripped
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document."""
    return standard_mixture().allot(read_documents(spark, data_dir))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse the output and compute its digests.

    Returns, per conversation: ``n_turns`` and ``turns_sha256`` for the newline-terminated roles and texts;
    ``loss_chars`` and ``loss_sha256`` for the text under the loss mask; and ``formatted_chars``. Comparing these with
    the same digests of the input verifies that the template round-trips without dropping or adding content.
    """
    formatted = format_conversations(turns.withColumn("parts", text_parts("text")))
    parsed = struct(
        "chunk",
        parse_turns("text").alias("turns"),
        extract_span_text("text", "loss_spans").alias("loss"),
        length("text").cast("bigint").alias("chars"),
    )
    # Hash single-chunk conversations before the shuffle, so only multi-chunk conversations shuffle their text.
    is_single_chunk = col("n_chunks") == 1
    chunk = col("read")
    pre_aggregated = formatted.select(
        "conv_id", "n_chunks", explode(array(parsed)).alias("read")
    ).select(
        "conv_id",
        when(is_single_chunk, _aggregate_chunk_digests(array(chunk))).alias("digests"),
        when(~is_single_chunk, chunk).alias("read"),
    )
    aggregated = pre_aggregated.groupBy("conv_id").agg(
        any_value("digests").alias("digests"),
        sort_array(collect_list("read")).alias("chunks"),
    )
    return aggregated.select(
        "conv_id",
        inline(array(coalesce("digests", _aggregate_chunk_digests(col("chunks"))))),
    )


def _aggregate_chunk_digests(chunks: Column) -> Column:
    """Compute a conversation's counts and digests from its ordered, parsed chunks."""
    turns = flatten(chunks["turns"])
    loss_text = array_join(chunks["loss"], "")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return struct(
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        aggregate(chunks["chars"], lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "formatted_chars"
        ),
    )
