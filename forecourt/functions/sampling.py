"""Random sampling expressions that Spark does not provide."""

import json
import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.functions.expressions import ColumnOrName

_DRAW_STEPS = 1 << 53


def keyed_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1). Unlike ``rand``, this is independent of partitioning."""
    return pmod(xxhash64(lit(seed), *keys), _DRAW_STEPS) / _DRAW_STEPS


def binomial_quantile(uniform: Column, trials: int, probability: float) -> Column:
    """Map a uniform value in [0, 1) to a binomial success count using the inverse CDF.

    Binary search over the CDF takes O(log(trials)) steps instead of one step per trial.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"A chance lies between 0 and 1, got {probability}")
    if probability in (0, 1):
        return lit(int(trials * probability))

    def pmf(successes: int) -> float:
        failures = trials - successes
        log_combinations = (
            math.lgamma(trials + 1)
            - math.lgamma(successes + 1)
            - math.lgamma(failures + 1)
        )
        return math.exp(
            log_combinations
            + successes * math.log(probability)
            + failures * math.log1p(-probability)
        )

    # Encode the CDF as a JSON string so the query plan has one literal instead of thousands.
    cdf = from_json(
        lit(json.dumps(list(accumulate(map(pmf, range(trials)))))), "array<double>"
    )

    def advance_search(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(try_element_at(cdf, candidate) <= uniform, candidate).otherwise(
            index
        )

    strides = [1 << bit for bit in reversed(range(trials.bit_length()))]
    return aggregate(lit(strides), lit(0), advance_search)
