"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, every document gets an
exponential sampling key divided by its quality weight. Documents are selected in key order until their cumulative size
reaches the remaining budget. A long document can end that pass far too early, so two more passes run over the documents
that still fit. This produces a few cutoff keys per source, and the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    log2,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.sampling import keyed_uniform
from forecourt.llm.documents import or_empty, split_words
from forecourt.llm.numbering import with_row_numbers
from forecourt.llm.workspace import Workspace, store
from forecourt.operators.ordered import SlicedOrder
from forecourt.session import get_shuffle_partitions

# Null, negative or smaller quality weights are clamped to this value, so those documents are sampled last.
_MIN_QUALITY = 1e-12
# Fraction of a document that must fit in the remaining budget, per pass. Using 0.5 in the last pass brings the total
# as close to the target as possible.
_FIT_FRACTIONS = (1.0, 1.0, 0.5)
_IS_SAMPLED_SQL = (
    "exists(cuts, cut -> key <= cut.last_key AND size <= cut.largest) IS TRUE"
)


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.size(split_words("text"))


def letter_share() -> Column:
    """Return a simple quality weight: the fraction of characters in ``text`` that are letters or whitespace."""
    return 1 - try_divide(regexp_count("text", lit(r"[^\p{L}\p{M}\s]")), length("text"))


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with null last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


@dataclass(frozen=True, eq=False)
class Mixture:
    """A mixture of documents weighted by ``source``, with a total size of ``total_share`` times the corpus size.

    ``weight`` is an expression evaluated per source over ``source``, ``source_size`` and ``source_no`` (a zero-based
    index in name order), for example :func:`named_weights` or ``F.pow("source_size", 0.7)``. Null, NaN and negative
    weights count as 0. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others by weight. ``size`` and ``quality`` are expressions evaluated per document. No single task processes all
    sources, so ``source`` can have high cardinality, such as the hosts in a web crawl.

    Null is a separate source. A null size counts as 0, and documents of size 0 are never sampled. Duplicate rows each
    count, but share a sampling key and are selected together. Keys depend only on the seed, id and text, so reruns are
    reproducible.
    """

    weight: Column
    total_share: float = 1.0
    max_epochs: float = 3
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=letter_share)
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

        Documents are never split, so a source misses its target by at most half of one document and its duplicates.
        """
        keyed_docs = store(docs.select("doc_id", *self._draw()))
        sampled_size = (col("size") * col("copies")).alias("taken")
        with_copies = _with_copy_counts(keyed_docs, self._plan(keyed_docs))
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled mixture, repeating each row of ``docs`` by its ``copies`` count from :meth:`allot`."""
        with Workspace() as workspace:
            plan = self._plan(workspace.store(docs.select(*self._draw())))
        with_copies = _with_copy_counts(
            docs.select(struct("*").alias("row"), *self._draw()), plan
        )
        return with_copies.select(inline(array_repeat("row", col("copies"))))

    def _draw(self) -> list[Column]:
        exponential = -log1p(
            -keyed_uniform(self.seed, col("doc_id").cast("bigint"), or_empty("text"))
        )
        quality = _clamp_min(self.quality, _MIN_QUALITY)
        size = greatest(self.size.cast("bigint"), lit(0))
        return [col("source"), size.alias("size"), (exponential / quality).alias("key")]

    def _plan(self, keyed_docs: DataFrame) -> DataFrame:
        """Return each source's ``target``, its full ``epochs`` and the cutoffs (``cuts``) that select the remainder."""
        empty_cutoffs_sql = (
            "cast(array() AS array<struct<last_key: double, largest: bigint>>) AS cuts"
        )
        with Workspace() as workspace:
            targets = self._targets(workspace.store(self._sources(keyed_docs)))
            plan = targets.selectExpr(
                "*", "target - epochs * source_size AS rest", empty_cutoffs_sql
            )
            by_key = keyed_docs.where("size > 0").groupBy("source", "key")
            candidates = workspace.store(
                by_key.agg(F.max("size").alias("size"), F.sum("size").alias("amount"))
            )
            for fit_fraction in _FIT_FRACTIONS:
                plan = _take_within_budget(
                    workspace.store(plan), candidates, fit_fraction
                )
            return store(plan)

    def _sources(self, keyed_docs: DataFrame) -> DataFrame:
        """Return one row per source with its ``source_size``, ``weight`` and the ``cap`` on its target."""
        sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        numbered = with_row_numbers(
            sizes, [], [col("source").asc_nulls_last()], "source_no"
        )
        cap = col("source_size") * self.max_epochs
        return numbered.withColumns(
            {"weight": _clamp_min(self.weight, 0.0), "cap": cap}
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling: each source gets ``min(level * weight, cap)``.

        Each iteration divides the budget left by capped sources among the rest, which raises the level and may cap more
        sources. This is Newton's method on a concave piecewise-linear function, so it is exact after a few iterations.
        """
        level, prev_num_uncapped = 0.0, None
        while True:
            is_uncapped = col("weight") * level < col("cap")
            budget = F.sum("source_size") * self.total_share - F.sum(
                when(is_uncapped, 0).otherwise(col("cap"))
            )
            next_level = try_divide(budget, F.sum(when(is_uncapped, col("weight"))))
            num_uncapped, level = sources.agg(
                count_if(is_uncapped), greatest(next_level, lit(level))
            ).first()
            if num_uncapped == prev_num_uncapped:
                break
            prev_num_uncapped = num_uncapped
        targets = sources.select(
            "source", "source_size", least(col("weight") * level, "cap").alias("target")
        )
        return targets.withColumn(
            "epochs", expr("floor(target / greatest(source_size, 1))")
        )


def _clamp_min(weight: Column, minimum: float) -> Column:
    """Return ``weight``, replacing null, NaN and values below ``minimum`` with ``minimum``."""
    return greatest(nanvl(weight.cast("double"), lit(minimum)), lit(minimum))


def _take_within_budget(
    plan: DataFrame, candidates: DataFrame, fit_fraction: float
) -> DataFrame:
    """Extend the plan by selecting eligible documents in key order while their running total fits in ``rest``."""
    eligible = _join_sources(candidates, plan).where(
        f"NOT ({_IS_SAMPLED_SQL}) AND size * {fit_fraction} <= rest"
    )
    # Slice by the key's logarithm, so a large source is summed across many tasks regardless of the weights' scale.
    slices_per_doubling = max(get_shuffle_partitions(candidates.sparkSession) // 16, 1)
    key_order = SlicedOrder(
        ["source"], ["key"], floor(log2("key") * slices_per_doubling)
    )
    running_totals = key_order.with_running_sums(
        eligible.select(*candidates.columns, "rest"), amount="amount"
    )
    selected = running_totals.where(
        f"zeroifnull(amount_before) + amount * {fit_fraction} <= rest"
    ).groupBy("source")
    cutoff = struct(F.max("key").alias("last_key"), F.max("size").alias("largest"))
    with_cutoff = _join_sources(
        plan, selected.agg(cutoff.alias("cut"), F.sum("amount").alias("amount"))
    )
    updates = {
        "cuts": array_append("cuts", col("cut")),
        "rest": col("rest") - zeroifnull("amount"),
    }
    return with_cutoff.withColumns(updates).select(*plan.columns)


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr(f"if(size > 0, epochs + int({_IS_SAMPLED_SQL}), 0)")
    return _join_sources(keyed_docs, plan).withColumn("copies", copies.cast("int"))


def _join_sources(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join on ``source`` with null-safe equality.

    Spark broadcasts ``per_source`` if its runtime size allows, and otherwise splits the skewed partitions.
    """
    renamed = per_source.withColumnRenamed("source", "name")
    return df.join(renamed, col("source").eqNullSafe(col("name")), "left").drop("name")
