"""Cluster spelling variants of model names without a reference catalog.

Each raw value is normalized to a *name* by stripping marketing text and quoted or bracketed suffixes, then folding. A
name is a variant of a much more frequent one if it is one typo away, or is that name followed by extra words. Distinct
models can be just as similar, so the more frequent name must appear under the same make or meet a much higher frequency
ratio. A digit substitution never counts as a typo.

Names are joined on hash keys, keeping only the most frequent name per key, which avoids pairwise comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    lower,
    overlay,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.expressions import evaluate_once, is_true
from forecourt.functions.text import fold, missing_to_null
from forecourt.operators.graph import resolve_roots
from forecourt.operators.joins import lookup
from forecourt.scratch import materialize, stored

# Matches everything from a comma, semicolon, quote, bracket or standalone dash onwards.
_SUFFIX_PATTERN = r'(?s)(?<=[\p{L}\p{Nd}.])\s*+(?:[,;"(]|(?<=\s)-\s).*'
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_LETTER_PATTERN = r"\p{L}"
# Sentinel for all makes. Cannot collide with a normalized make.
_ANY_MAKE = "*"


def cluster_model_spellings(
    raw: DataFrame,
    same_make_ratio: float = 4.0,
    cross_make_ratio: float = 200.0,
    min_typo_length: int = 4,
    min_letters_for_substitution: int = 6,
) -> DataFrame:
    """Return one row per ``model_raw`` value, with its ``row_count`` and assigned cluster.

    ``standard_model`` is the cluster's most frequent base spelling and the candidate for the alias list.
    ``cluster_key`` is its normalized name and ``cluster_rows`` is the cluster size. ``is_make`` flags clusters whose
    name occurs more often as a make, which indicates swapped fields rather than a real model.

    ``same_make_ratio`` and ``cross_make_ratio`` set how many times more frequent a parent must be than its variant.
    Short names and codes that differ by one character are different models, so a typo needs ``min_typo_length``
    characters, and a substitution needs ``min_letters_for_substitution`` letters. There is no maximum name length.
    """
    counts = raw.groupBy("make_raw", "model_raw").count()
    make = coalesce(fold("make_raw"), lit(""))
    name = fold(regexp_replace(missing_to_null("model_raw"), _SUFFIX_PATTERN, ""))
    normalized = counts.select(
        "model_raw", "count", make.alias("make"), name.alias("name")
    )
    model_counts = materialize(
        evaluate_once(normalized, "name").where("name IS NOT NULL")
    )

    edges = _link_variants(
        model_counts,
        float(same_make_ratio),
        float(cross_make_ratio),
        min_typo_length,
        min_letters_for_substitution,
    )
    with stored(edges) as parents:
        roots = resolve_roots(parents)
    spellings = model_counts.groupBy("model_raw", col("name").alias("node")).agg(
        F.sum("count").alias("row_count")
    )
    assigned = lookup(spellings, roots, ["node"]).withColumn(
        "cluster_key", coalesce("root", "node")
    )
    canonical = expr(
        "min(struct(node <> cluster_key, -row_count, length(model_raw), model_raw))"
    )
    clusters = assigned.groupBy("cluster_key").agg(
        canonical.model_raw.alias("standard_model"),
        F.sum("row_count").alias("cluster_rows"),
    )
    make_counts = model_counts.groupBy(col("make").alias("cluster_key")).agg(
        F.sum("count").alias("rows_as_make")
    )
    enriched = lookup(
        assigned, clusters.join(make_counts, "cluster_key", "left"), ["cluster_key"]
    )
    is_make = is_true(col("rows_as_make") > col("cluster_rows")).alias("is_make")
    return enriched.select(
        "model_raw",
        "row_count",
        "cluster_key",
        "standard_model",
        "cluster_rows",
        is_make,
    )


def _link_variants(
    model_counts: DataFrame,
    same_make_ratio: float,
    cross_make_ratio: float,
    min_typo_length: int,
    min_letters: int,
) -> DataFrame:
    """Link each variant (``node``) to its most frequent matching name (``parent``)."""
    min_ratio = min(same_make_ratio, cross_make_ratio)
    per_make = model_counts.groupBy("name", "make").agg(F.sum("count").alias("rows"))
    totals = per_make.groupBy("name").agg(
        F.sum("rows").alias("total"),
        F.max(struct("rows", "make")).make.alias("main_make"),
    )
    names = materialize(
        totals.join(_find_typo_candidates(totals, min_ratio), "name", "left")
    )
    all_makes = names.select(
        "name", lit(_ANY_MAKE).alias("make"), col("total").alias("rows")
    )
    model_keys = when(col("may_slip"), _model_index_keys(min_letters)).otherwise(
        array(xxhash64("name"))
    )
    index = (
        lookup(
            per_make.unionByName(all_makes).where(col("rows") >= min_ratio),
            names,
            ["name"],
        )
        .withColumn("key", explode(model_keys))
        .groupBy("make", "key")
        .agg(F.max(struct("rows", "name")).alias("best"))
    )

    (max_length,) = (
        names.where(col("total") >= min_ratio).agg(F.max(F.length("name"))).first()
    )
    tokenized = model_counts.withColumn(
        "words", regexp_extract_all(lower("model_raw"), lit(_WORD_PATTERN), 0)
    )
    typo_candidates = names.where(
        col("may_slip") & (F.length("name") >= min_typo_length)
    )
    keys = (
        tokenized.select(
            "name",
            explode(_word_prefix_keys(col("words"), max_length or 0)).alias("key"),
        )
        .distinct()
        .union(typo_candidates.select("name", explode(_typo_lookup_keys(min_letters))))
    )
    scopes = stack(
        lit(2), "main_make", lit(same_make_ratio), lit(_ANY_MAKE), lit(cross_make_ratio)
    )
    probes = lookup(keys, names, ["name"]).select(
        "name", "key", "total", scopes.alias("make", "ratio")
    )
    matches = lookup(probes, index, ["make", "key"], "inner").where(
        "best.rows >= ratio * total AND best.rows > total"
    )
    return matches.groupBy(col("name").alias("node")).agg(
        F.max("best")["name"].alias("parent")
    )


def _find_typo_candidates(names: DataFrame, min_ratio: float) -> DataFrame:
    """Return names, flagged ``may_slip``, that may be one edit from a name ``min_ratio`` times more or less frequent.

    Generating all edits is quadratic in name length. A single edit changes the length by at most one and leaves half
    of the name intact, so blocking on length and half prunes nearly all long names without missing any pair.
    """
    halves = names.selectExpr(
        "name", "total", "explode(array(length(name), length(name) + 1)) AS size"
    ).selectExpr(
        "*",
        "posexplode(array(left(name, size DIV 2 - 1), right(name, size DIV 2 - 1))) AS (side, half)",
    )
    blocking_key = ["size", "side", "half"]
    block_stats = halves.groupBy(*blocking_key).agg(
        F.min("total").alias("rarest"), F.max("total").alias("commonest")
    )
    candidate_blocks = block_stats.where(
        f"commonest >= {min_ratio} * rarest AND commonest > rarest"
    )
    return (
        lookup(halves, candidate_blocks, blocking_key, "semi")
        .selectExpr("name", "true AS may_slip")
        .distinct()
    )


def _word_prefix_keys(words: Column, max_words: int) -> Column:
    """Hash each proper prefix of ``words``, up to ``max_words`` words. Longer prefixes cannot match a model."""
    prefix_lengths = sequence(lit(0), least(size(words) - 1, lit(max_words)))
    return transform(
        prefix_lengths,
        lambda length: xxhash64(array_join(F.slice(words, 1, length), "")),
    )


def _model_index_keys(min_letters: int) -> Column:
    """Return a name's index keys: the exact name, its single-character deletions and its single-letter wildcards."""
    return concat(
        array(xxhash64("name")),
        transform(_deletion_keys(), _tag_deletion_key),
        _wildcard_keys(min_letters),
    )


def _typo_lookup_keys(min_letters: int) -> Column:
    """Return the lookup keys that detect one deletion, insertion, transposition or letter substitution."""
    tagged_keys = array(_tag_deletion_key(xxhash64("name")))
    return concat(
        tagged_keys,
        _deletion_keys(),
        _edit_keys(2, reverse),
        _wildcard_keys(min_letters),
    )


def _tag_deletion_key(key: Column) -> Column:
    """Tag a deletion key so that two names cannot match by each dropping a different character."""
    return bitwise_not(key)


def _deletion_keys() -> Column:
    return _edit_keys(1, lambda _: lit(""))


def _wildcard_keys(min_letters: int) -> Column:
    keys = _edit_keys(
        1, lambda character: regexp_replace(character, _LETTER_PATTERN, "?")
    )
    return when(
        regexp_count("name", lit(_LETTER_PATTERN)) >= min_letters, keys
    ).otherwise(array())


def _edit_keys(width: int, edit_fn: Callable[[Column], Column]) -> Column:
    """Hash the name once per position, with ``edit_fn`` applied to the ``width`` characters starting there."""

    def hash_edit_at(pos: Column) -> Column:
        return xxhash64(
            overlay("name", edit_fn(substring("name", pos, width)), pos, width)
        )

    return transform(sequence(lit(1), F.length("name")), hash_edit_at)
