"""Incremental secret scanning over the version history of files or documents.

Each version's text is content-addressed by its SHA-256 digest, called its *blob*. A ledger records the rule versions
each blob has been scanned with, and their findings. A run scans only the (blob, rule version) pairs missing from the
ledger, once each regardless of how many paths reference the blob, and joins the findings back to all of those paths.
The ledger stores only offsets, never the secrets themselves.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from forecourt.files import escape_glob
from forecourt.functions.hashing import sha256_digest, hash_key
from forecourt.llm.arrays import iter_chunks
from forecourt.llm.documents import or_empty
from forecourt.llm.workspace import Workspace, store
from forecourt.sinks.journal import Journal
from forecourt.sources.literals import create_empty_df

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping regex matches, skipping those whose ``group`` is shorter than ``min_chars``.

    Patterns use Python syntax, with ASCII-only character classes and case folding. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes with the rule definition, so stale findings are never reused."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_chars
        ]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_chars=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """A single-writer scan ledger stored in ``folder``. Commits are atomic, so an interrupted run changes nothing.

    Input DataFrames have a ``text`` column and identifier columns, such as a path and a revision. Null text is scanned
    as empty. Identifiers may be null or duplicated: every row gets the findings for its own text.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    def scan(self, docs: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger and return each row's ``id_cols`` and ``findings``.

        Each finding has a ``kind``, ``start`` and ``end``. Findings are sorted by start offset, then by rule order.
        """
        self.update(docs, id_cols)
        hashed = docs.select(
            struct(*id_cols).alias("names"),
            sha256_digest(or_empty("text")).alias("blob"),
        )
        # Materialize the findings so the join can split the skewed partition of a blob shared by many paths.
        joined = hashed.join(store(self.findings()), "blob", "left")
        return joined.select("names.*", coalesce("findings", array()).alias("findings"))

    def findings(self) -> DataFrame:
        """Return each ``blob`` matched by the current rule versions, with its ``findings``."""
        rank = array_position(
            lit([rule.version for rule in self.rules]), col("rule")
        ).cast("int")
        ranked = (
            self._entries()
            .select("blob", inline("findings"))
            .withColumn("rank", rank)
            .where("rank > 0")
        )
        kind = element_at(lit([rule.kind for rule in self.rules]), col("rank"))
        finding = struct(kind.alias("kind"), "start", "end").alias("finding")
        sorted_findings = sort_array(collect_set(struct("start", "rank", finding)))[
            "finding"
        ]
        return ranked.groupBy("blob").agg(sorted_findings.alias("findings"))

    def update(self, docs: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> int:
        """Scan and commit the (blob, rule version) pairs missing from the ledger, and return the number of pairs.

        Pending pairs are identified from digests alone. Each pending blob's text is then read from just one source.
        """
        text = or_empty("text")
        hashed = docs.select(
            sha256_digest(text).alias("blob"),
            hash_key(*id_cols).alias("holder"),
            text.alias("text"),
        )
        scanned = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_rules = array_except(
            lit([rule.version for rule in self.rules]), coalesce("seen", array())
        )
        blobs = (
            hashed.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
        )
        with Workspace() as workspace:
            unscanned = blobs.select(
                "blob", "holder", pending_rules.alias("rules")
            ).where("size(rules) > 0")
            pending, n_pairs = workspace.store_and_measure(
                unscanned, F.sum(size("rules"))
            )
            if n_pairs:
                self._commit(
                    self._search(hashed.join(pending, ["blob", "holder"])),
                    after=self._runs(),
                )
        return n_pairs

    def compact(self) -> None:
        """Compact all runs into one with a single entry per blob, so reads do not slow down as updates accumulate.

        All results are retained, including those of rule versions no longer in use. Files from earlier runs are left in
        place for in-flight readers.
        """
        if len(self._runs()) > 1:
            merged = (
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in ("rules", "findings")
            )
            self._commit(self._entries().groupBy("blob").agg(*merged), after=[])

    def _search(self, pending: DataFrame) -> DataFrame:
        rules_by_version = {rule.version: rule for rule in self.rules}

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                findings = [
                    [
                        (version, *span)
                        for version in rule_versions
                        for span in rules_by_version[version].spans(text)
                    ]
                    for text, rule_versions in zip(
                        chunk["text"].to_pylist(), chunk["rules"].to_pylist()
                    )
                ]
                yield chunk.select(["blob", "rules"]).append_column(
                    "findings", pa.array(findings, _FINDINGS_TYPE)
                )

        return pending.mapInArrow(scan_batches, _LEDGER_SCHEMA)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")

    def _runs(self) -> list[str]:
        return (self._journal.last() or {"runs": []})["runs"]

    def _entries(self) -> DataFrame:
        paths = [escape_glob(f"{self.folder}/runs/{run_id}") for run_id in self._runs()]
        return (
            self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, _LEDGER_SCHEMA)
        )

    def _commit(self, entries: DataFrame, after: list[str]) -> None:
        run_id = uuid.uuid4().hex
        entries.write.parquet(f"{self.folder}/runs/{run_id}")
        self._journal.append(runs=[*after, run_id])
