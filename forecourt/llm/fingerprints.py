"""Document fingerprints based on polynomial prefix hashes.

A single pass over a text computes the hash of every prefix, modulo two primes. The hash of any span can then be derived
in constant time, so two spans can be compared without reading them, and the longest common extension of two positions
can be found by binary search.

A fingerprint stores a few dozen hashes: one for the full text, plus prefix and suffix hashes at checkpoint lengths that
grow by 25%. Identical texts have identical fingerprints, and two fingerprints are enough to estimate the lengths of the
texts' common prefix and suffix. This detects texts that were truncated, extended or edited in one region. For
scattered edits, see :mod:`forecourt.llm.jaccard`. The hashes are not designed to resist adversarial input.

All functions here operate row by row, so IDs, duplicate rows and other columns have no effect. To compare spans across
rows, see :mod:`forecourt.llm.span_probes`. Offsets are zero-based, and offsets and lengths are in code points. Null
text is treated as an empty string.
"""

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from forecourt.functions.expressions import ColumnOrName
from forecourt.llm.documents import or_empty

# The two largest primes under 2 ** 31, and an arbitrary base for each.
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_583_458_089, 1_226_874_159)
_MODULI = np.array(_PRIMES)[:, None]
# Prefix and suffix lengths whose hashes are stored in a fingerprint.
_CHECKPOINT_LENGTHS = np.array(
    [*accumulate(range(96), lambda length, _: length + max(length // 4, 1), initial=1)]
)
_CHECKPOINT_DIGITS = 8
_COMPARISON_TYPE = pa.struct(
    {"fingerprint": pa.string(), "likeness": pa.float64(), "common_prefix": pa.int64()}
)
_COMPARISONS_SCHEMA = (
    "array<struct<fingerprint: string, likeness: double, common_prefix: bigint>>"
)


class PowerTable:
    """Cached modular powers of the bases and their inverses, grown on demand to cover the longest text seen."""

    def __init__(self) -> None:
        self.of_base = self.of_inverse = np.ones((2, 1), np.int64)

    def grow_past(self, exponent: int) -> None:
        """Double the tables until they include ``exponent``."""
        while (size := self.of_base.shape[1]) <= exponent:
            self.of_base = np.hstack(
                [self.of_base, self.of_base * _modular_powers(size) % _MODULI]
            )
            self.of_inverse = np.hstack(
                [self.of_inverse, self.of_inverse * _modular_powers(-size) % _MODULI]
            )


class PrefixHashes:
    """Modular prefix hashes of a text. Entry ``i`` sums ``(code_point + 1) * base ** pos`` over all ``pos < i``."""

    def __init__(self, text: str, powers: PowerTable) -> None:
        self.length, self._powers = len(text), powers
        powers.grow_past(self.length)
        terms = (np.frombuffer(text.encode("utf-32-le"), "<i4") + 1) * powers.of_base[
            :, : self.length
        ]
        self._sums = np.zeros((2, self.length + 1), np.int64)
        for row, prime in enumerate(_PRIMES):
            np.cumsum(terms[row] - terms[row] // prime * prime, out=self._sums[row, 1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 62-bit hash of each span."""
        sums = (self._sums[:, ends] - self._sums[:, starts]) % _MODULI
        high, low = sums * self._powers.of_inverse[:, starts] % _MODULI
        return high << 31 | low

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether ``length`` characters match at the given offsets. False if either span is out of bounds."""
        if min(start, other_start, length) < 0 or length > min(
            self.length - start, other.length - other_start
        ):
            return False
        return self._span(start, start + length) == other._span(
            other_start, other_start + length
        )

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length of the longest common extension at the given offsets, or 0 if either is out of bounds."""
        max_length = min(self.length - start, other.length - other_start)
        return _bisect_predicate(
            max_length, lambda n: self.span_equals(start, other, other_start, n + 1)
        )

    def fingerprint(self) -> str:
        """Return ``length:full_hash:prefixes:suffixes`` in hex, with prefix and suffix hashes truncated to 32 bits."""
        lengths = _CHECKPOINT_LENGTHS[_CHECKPOINT_LENGTHS <= self.length]
        checkpoint_hashes = self.spans(0 * lengths, lengths), self.spans(
            self.length - lengths, 0 * lengths + self.length
        )
        prefixes, suffixes = (
            hashes.astype(">u4").tobytes().hex() for hashes in checkpoint_hashes
        )
        return (
            f"{self.length:x}:{self._span(0, self.length):016x}:{prefixes}:{suffixes}"
        )

    def _span(self, start: int, end: int) -> int:
        """Hash a single span like :meth:`spans`, without the array overhead."""
        get_sum = self._sums.item
        get_inverse = self._powers.of_inverse.item
        high, low = (
            (get_sum(i, end) - get_sum(i, start)) * get_inverse(i, start) % prime
            for i, prime in enumerate(_PRIMES)
        )
        return high << 31 | low


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare that text with each column in ``version_cols``.

    For example, a column ``draft`` produces ``draft_fingerprint``, ``near_draft`` (the :func:`fingerprint_similarity`)
    and ``draft_common_prefix`` (the exact common prefix length). Existing columns with these names are overwritten.
    Each text is hashed only once.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        powers = PowerTable()
        rows = (
            [PrefixHashes(text.as_py(), powers) for text in texts]
            for texts in zip(*columns)
        )
        return pa.array(map(_compare_to_first, rows), pa.list_(_COMPARISON_TYPE))

    comparisons = arrow_udf(compare_batch, _COMPARISONS_SCHEMA)(
        *map(or_empty, ("text", *version_cols))
    )
    new_cols = {"fingerprint": comparisons[0]["fingerprint"]}
    for index, name in enumerate(version_cols, start=1):
        new_cols[f"{name}_fingerprint"] = comparisons[index]["fingerprint"]
        new_cols[f"near_{name}"] = comparisons[index]["likeness"]
        new_cols[f"{name}_common_prefix"] = comparisons[index]["common_prefix"]
    return docs.withColumns(new_cols)


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the text's fingerprint, a string whose size is logarithmic in the text length."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        powers = PowerTable()
        return pa.array(
            [PrefixHashes(text.as_py(), powers).fingerprint() for text in texts],
            pa.string(),
        )

    return arrow_udf(compute_fingerprints, "string")(or_empty(text))


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    Returns 1 only for identical texts, and may otherwise underestimate by up to 20%. Null if either input is null.
    """

    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return arrow_udf(compute_similarities, "double")(first, second)


def spans_equal(
    text: ColumnOrName, other: ColumnOrName, probes: ColumnOrName
) -> Column:
    """Evaluate :meth:`PrefixHashes.span_equals` for each ``[start, other_start, length]`` array in ``probes``."""
    return _make_probe_udf(PrefixHashes.span_equals, pa.bool_(), "array<boolean>")(
        or_empty(text), or_empty(other), probes
    )


def common_extensions(
    text: ColumnOrName, other: ColumnOrName, probes: ColumnOrName
) -> Column:
    """Evaluate :meth:`PrefixHashes.common_extension` for each ``[start, other_start]`` array in ``probes``."""
    return _make_probe_udf(PrefixHashes.common_extension, pa.int64(), "array<bigint>")(
        or_empty(text), or_empty(other), probes
    )


def _make_probe_udf(
    method: Callable, result_type: pa.DataType, schema: str
) -> Callable[..., Column]:
    """Build a UDF that hashes each text pair once for all probes. A probe that is or contains null yields null."""

    def evaluate_probes(
        texts: pa.Array, other_texts: pa.Array, probe_lists: pa.Array
    ) -> pa.Array:
        powers, results = PowerTable(), []
        for text, other, probes in zip(texts, other_texts, probe_lists.to_pylist()):
            left, right = PrefixHashes(text.as_py(), powers), PrefixHashes(
                other.as_py(), powers
            )
            results.append(
                [
                    method(left, p[0], right, *p[1:]) if p and None not in p else None
                    for p in probes or ()
                ]
            )
        return pa.array(results, pa.list_(result_type))

    return arrow_udf(evaluate_probes, schema)


def _compare_to_first(texts: list[PrefixHashes]) -> list[tuple[str, float, int]]:
    """Return each text's fingerprint, plus its similarity and common prefix length relative to the first text."""
    (first, first_fp), *others = ((text, text.fingerprint()) for text in texts)
    comparisons = [
        (fp, _compute_similarity(first_fp, fp), first.common_extension(0, other, 0))
        for other, fp in others
    ]
    return [(first_fp, 1.0, first.length), *comparisons]


def _compute_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    lengths, _, prefixes, suffixes = zip(first.split(":"), second.split(":"))
    min_length, max_length = sorted(int(length, 16) for length in lengths)
    return (
        min(
            _longest_matching_checkpoint(*prefixes)
            + _longest_matching_checkpoint(*suffixes),
            min_length,
        )
        / max_length
    )


def _longest_matching_checkpoint(first: str, second: str) -> int:
    def checkpoint_matches(index: int) -> bool:
        digits = slice(index * _CHECKPOINT_DIGITS, (index + 1) * _CHECKPOINT_DIGITS)
        return first[digits] == second[digits]

    count = _bisect_predicate(
        min(len(first), len(second)) // _CHECKPOINT_DIGITS, checkpoint_matches
    )
    return int(_CHECKPOINT_LENGTHS[count - 1]) if count else 0


def _bisect_predicate(count: int, predicate: Callable[[int], bool]) -> int:
    """Count values in ``range(count)`` satisfying ``predicate`` by binary search. Once false, it must stay false."""
    return bisect_left(range(count), True, key=lambda index: not predicate(index))


def _modular_powers(exponent: int) -> np.ndarray:
    return np.array(
        [[pow(base, exponent, prime)] for base, prime in zip(_BASES, _PRIMES)]
    )
