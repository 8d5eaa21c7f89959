"""Optional repairs for values that standard cleaning leaves as noise, drops or parses incorrectly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    nullifzero,
    pmod,
    right,
    struct,
    when,
)

from forecourt.columns import FIELDS, VEHICLE_KEY_COLUMNS, NUMERIC_FIELDS, RAW_COLUMNS
from forecourt.functions.expressions import sum_columns, any_of, as_double, is_true
from forecourt.functions.text import missing_to_null, strip_lower
from forecourt.operators.cleaning import (
    clean,
    curate_cleaned,
    filter_usable,
    with_cleaned_columns,
)
from forecourt.operators.joins import lookup
from forecourt.operators.names import (
    NAME_KEYS,
    prepare_catalog,
    standardize_all,
    with_name_keys,
)
from forecourt.operators.quantiles import exact_quantiles
from forecourt.rules import Rules
from forecourt.scratch import materialize

# The miles-to-kilometres factor that sellers use, and the owner counts that they write as words.
KM_PER_MILE = 1.609
NUMBER_WORDS = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine")


def null_missing_tokens(raw: DataFrame) -> DataFrame:
    """Replace placeholders such as ``N/A`` with null in all raw columns, and add a per-row ``missing_count``."""
    nulled = raw.withColumns({name: missing_to_null(name) for name in RAW_COLUMNS})
    return nulled.withColumn(
        "missing_count", sum_columns(isnull(name).cast("int") for name in RAW_COLUMNS)
    )


def repair_numbers(raw: DataFrame, rules: Rules) -> DataFrame:
    """Like :func:`clean`, but also parses two-digit years, ``12k``, miles and number words.

    Negative amounts, and prices in the mileage field, become null instead of plausible numbers. Amounts are returned
    as doubles. ``changed`` flags rows where any number differs from the result of standard cleaning.
    """
    cleaned = with_cleaned_columns(raw).withColumns(
        {field.raw: strip_lower(field.raw) for field in NUMERIC_FIELDS}
    )
    owners_from_word = array_position(lit(list(NUMBER_WORDS)), col("owners_raw"))
    repaired = {
        "year": coalesce("year", _two_digit_year(col("year_raw"), rules)),
        "price_usd": as_double("price_usd") * _amount_factor(col("price_raw")),
        "mileage_km": as_double("mileage_km")
        * _amount_factor(col("mileage_raw"))
        * _km_factor(col("mileage_raw")),
        "num_owners": coalesce("num_owners", nullifzero(owners_from_word).cast("int")),
    }
    changed = any_of(~expr.eqNullSafe(col(name)) for name, expr in repaired.items())
    return cleaned.withColumns({**repaired, "changed": changed}).drop(*RAW_COLUMNS)


def repair_misplaced_values(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correct swapped makes and models and null out prices in the mileage field, flagging both.

    A row is ``swapped`` only if its make and model match the catalog when reversed, but not in their original order.
    """
    catalog_keys = prepare_catalog(catalog).select(*NAME_KEYS)
    swapped_keys = (
        catalog_keys.select(*reversed(NAME_KEYS))
        .toDF(*NAME_KEYS)
        .subtract(catalog_keys)
    )
    keyed = with_name_keys(raw, "make_raw", "model_raw")
    joined = lookup(keyed, swapped_keys.withColumn("swapped", lit(True)), NAME_KEYS)
    swapped = is_true("swapped")
    price_in_mileage = is_true(col("mileage_raw").contains("$"))
    return joined.drop(*NAME_KEYS).withColumns(
        {
            "make_raw": when(swapped, col("model_raw")).otherwise(col("make_raw")),
            "model_raw": when(swapped, col("make_raw")).otherwise(col("model_raw")),
            "mileage_raw": when(~price_in_mileage, col("mileage_raw")),
            "swapped": swapped,
            "price_in_mileage": price_in_mileage,
        }
    )


def fill_missing_mileage(
    raw: DataFrame, rules: Rules, min_samples: int = 5
) -> DataFrame:
    """Return otherwise usable rows with their missing mileage imputed from the median of similar curated vehicles.

    ``basis`` records the group used: the same model and year if it has at least ``min_samples``, else the same year.
    """
    usable = filter_usable(clean(raw), rules, excused="null_mileage")
    vehicles = materialize(
        usable.select("record_id", *VEHICLE_KEY_COLUMNS, "mileage_km")
    )

    to_impute = vehicles.where("mileage_km IS NULL")
    for basis, keys, min_count in (
        ("model_year", VEHICLE_KEY_COLUMNS, min_samples),
        ("year", ["year"], 1),
    ):
        medians = exact_quantiles(vehicles, keys, "mileage_km", median=0.5).where(
            col("value_count") >= min_count
        )
        estimate = struct("median", "value_count", lit(basis).alias("basis"))
        to_impute = lookup(
            to_impute, medians.select(*keys, estimate.alias(f"by_{basis}")), keys
        )
    return to_impute.withColumn(
        "fill", coalesce("by_model_year", "by_year")
    ).selectExpr(
        "record_id",
        *VEHICLE_KEY_COLUMNS,
        "fill.median AS mileage_km",
        "coalesce(fill.basis, 'none') AS basis",
        "coalesce(fill.value_count, 0) AS donor_count",
    )


def curate_repaired(
    raw: DataFrame, aliases: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Build warehouse rows after repairing misplaced values, placeholders, numbers and spellings, without imputation.

    Names with no standard form keep their original spelling. Amounts are doubles, as in :func:`repair_numbers`.
    """
    typed = repair_numbers(
        repair_misplaced_values(raw, catalog).select(*raw.columns), rules
    ).drop("changed")
    text_cols = [field.clean for field in FIELDS if field not in NUMERIC_FIELDS]
    standardized = standardize_all(
        typed.withColumn("written", struct(*text_cols)), aliases, catalog
    )
    repaired = standardized.withColumns(
        {name: coalesce(name, missing_to_null(f"written.{name}")) for name in text_cols}
    )
    return curate_cleaned(repaired.drop("written"), rules)


def _two_digit_year(text: Column, rules: Rules) -> Column:
    """Expand a two-digit year such as ``14`` or ``'14`` to the latest matching year, up to the current year."""
    digits = when(text.rlike(r"\A'?[0-9]{2}\z"), right(text, lit(2)).cast("int"))
    return rules.current_year - pmod(rules.current_year - digits, 100)


def _amount_factor(text: Column) -> Column:
    return when(text.startswith("-"), None).when(text.endswith("k"), 1000).otherwise(1)


def _km_factor(text: Column) -> Column:
    return (
        when(text.contains("$"), None)
        .when(text.endswith("miles"), KM_PER_MILE)
        .otherwise(1)
    )
