"""Weakly supervised quality filtering, implemented with built-in column functions only.

Each rule is a labeling function that votes or abstains. Spark counts the documents per vote pattern, which is all that
expectation-maximisation needs to estimate rule accuracies. Documents are filtered on their posterior probability of
being good, so they need not pass every rule, and a rule that rejects many otherwise good documents is down-weighted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from forecourt.functions.expressions import let
from forecourt.llm.documents import (
    WHITESPACE_CHARS,
    KEY,
    WORD_PATTERN,
    key_columns,
    to_keyed_rows,
    or_empty,
    split_words,
)
from forecourt.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    Prior,
    fit_label_model,
)
from forecourt.llm.workspace import Workspace, store

# Limits the vote pattern table collected to the driver during fitting to 3 ** 12 rows.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that thresholds ``measure``, a SQL expression over the output of :func:`text_statistics`.

    Votes good up to ``good_up_to`` and bad above ``bad_above``. Abstains in between, or if the measure is null.
    """

    name: str
    measure: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        """Return the rule's vote for a row of statistics."""
        measure = expr(self.measure)
        return (
            when(measure <= self.good_up_to, GOOD)
            .when(measure > self.bad_above, BAD)
            .otherwise(ABSTAIN)
        )


# These rules use no word lists, so they apply to any language with space-delimited words.
RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03, 0.1),
    QualityRule(
        "shouting", "try_divide(n_capitals, word_chars - n_non_letters)", 0.15, 0.4
    ),
    QualityRule(
        "punctuation_runs", "try_divide(n_punctuation_runs, n_words)", 0.02, 0.1
    ),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.12, 0.25),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", 0.1, 0.2
    ),
    QualityRule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3.5, 4.5),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15, 0.5),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.5),
    QualityRule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.25,
    ),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, key and counts over its full text. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any word trigram that occurs more than once in the text, including its first occurrence.
    """
    text = or_empty("text")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_punctuation_runs": count_matches("[!?#*$%&|<>]{2,}"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = zip_with(array(split_words(text)), array(non_blank_lines), build_stats)
    return docs.select("doc_id", *key_columns(), inline(stats))


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents whose probability of being good is at least ``min_probability``.

    Two hard limits apply first: a document needs at least ``min_words`` words, and at most ``max_repeat_percent`` of
    them may be in repeated trigrams. Null and empty texts therefore fail. Every row, including duplicates, is scored on
    its text alone and contributes to the fit. Rules abstain on texts shorter than ``min_words``.
    """

    rules: Sequence[QualityRule] = RULES
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5
    prior: Prior = Prior()

    def __post_init__(self) -> None:
        if not 1 <= len(self.rules) <= MAX_RULES:
            raise ValueError(
                f"A filter takes 1 to {MAX_RULES} rules, got {len(self.rules)}"
            )

    def fit(self, statistics: DataFrame) -> LabelModel:
        """Estimate the rules' accuracies from their votes on all rows of :func:`text_statistics`."""
        pattern_counts = statistics.groupBy(*self._votes()).count().collect()
        return fit_label_model(
            {tuple(votes): count for *votes, count in pattern_counts},
            len(self.rules),
            self.prior,
        )

    def assess(self, docs: DataFrame, model: LabelModel | None = None) -> DataFrame:
        """Return each row's statistics, ``votes``, ``quality`` (the posterior), ``base_failed`` and ``kept``.

        ``base_failed`` flags rows that violate a hard limit. If no model is given, one is fitted on ``docs``.
        """
        return self._judge(store(text_statistics(docs)), model).drop(*KEY)

    def keep(self, docs: DataFrame, model: LabelModel | None = None) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`assess` marks as kept."""
        with Workspace() as workspace:
            scored = self._judge(workspace.store(text_statistics(docs)), model)
            rejected_keys = store(scored.where("NOT kept").select(*KEY).distinct())
        return to_keyed_rows(docs).join(rejected_keys, KEY, "left_anti").select("row.*")

    def _votes(self) -> list[Column]:
        has_min_words = col("n_words") >= self.min_words
        return [
            when(has_min_words, rule.vote()).otherwise(ABSTAIN).alias(rule.name)
            for rule in self.rules
        ]

    def _judge(self, statistics: DataFrame, model: LabelModel | None) -> DataFrame:
        model = model or self.fit(statistics)
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (
            statistics.withColumn("votes", struct(*self._votes()))
            .withColumn(
                "quality",
                model.posterior([col("votes")[rule.name] for rule in self.rules]),
            )
            .withColumn(
                "base_failed", (col("n_words") < self.min_words) | too_repetitive
            )
            .withColumn(
                "kept", ~col("base_failed") & (col("quality") >= self.min_probability)
            )
        )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_trigram(pos: Column) -> Column:
        phrase = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("at"))

    def find_duplicate_positions(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(trigrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        return sort_array(F.filter(trigrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions, lambda pos, i: least(pos - get(positions, i - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return when(
        size(words) > 3,
        let(let(trigrams, find_duplicate_positions), count_covered_words),
    ).otherwise(0)
