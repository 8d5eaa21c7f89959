"""Map spelling variants of makes, models, colours and fuels to standard names.

Spellings are compared after normalization with :func:`~forecourt.functions.text.fold`. The alias table and the
catalog are first reduced to one row per join key, so joins never duplicate listings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    length,
    levenshtein,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from forecourt.columns import COLOR, FUEL, MAKE, Field
from forecourt.functions.expressions import evaluate_once, first_matching_key
from forecourt.functions.text import fold, missing_to_null
from forecourt.operators.joins import lookup

NAME_KEYS = ("make_key", "model_key")


def with_name_keys(
    df: DataFrame, make: str = "car_make", model: str = "model_name"
) -> DataFrame:
    """Add the join keys ``make_key`` and ``model_key``, which ignore case, padding and punctuation."""
    return df.withColumns({"make_key": fold(make), "model_key": fold(model)})


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Add join keys to the catalog and drop editions where either key is null."""
    return with_name_keys(catalog, make="make_name").dropna(subset=NAME_KEYS)


def alias_table(aliases: DataFrame, field: Field) -> DataFrame:
    """Build a field's lookup table from ``spelling`` to ``standard``. The highest ``alias_id`` takes precedence."""
    return (
        aliases.where(col("field_name") == field.label)
        .groupBy(fold("alias_text").alias("spelling"))
        .agg(max_by("standard_text", "alias_id").alias("standard"))
        .where("spelling IS NOT NULL")
    )


def standardize(cleaned: DataFrame, aliases: DataFrame, field: Field) -> DataFrame:
    """Replace the make, colour or fuel with its standard name, or with null if no alias matches."""
    return _apply_aliases(cleaned, field.clean, alias_table(aliases, field))


def standardize_make_and_model(
    cleaned: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Replace the make with its standard name, and the model with its catalog name for that make."""
    models = (
        catalog.groupBy(
            col("make_name").alias("car_make"), fold("model_name").alias("spelling")
        )
        .agg(min_by("model_name", "model_id").alias("standard"))
        .where("spelling IS NOT NULL")
    )
    return _apply_aliases(
        standardize(cleaned, aliases, MAKE), "model_name", models, "car_make"
    )


def standardize_all(
    cleaned: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Replace make, model, colour and fuel with their standard names."""
    standardized = standardize_make_and_model(cleaned, aliases, catalog)
    return standardize(standardize(standardized, aliases, COLOR), aliases, FUEL)


def suggest_make_aliases(
    raw: DataFrame,
    aliases: DataFrame,
    catalog: DataFrame,
    max_distance: int = 2,
    min_length: int = 4,
) -> DataFrame:
    """Suggest the nearest catalog make, within ``max_distance`` edits, for each make spelling that has no alias.

    Each distinct spelling is compared once, and only with makes whose length differs by at most ``max_distance``.
    """
    make_counts = (
        raw.groupBy("make_raw")
        .count()
        .withColumn("spelling", fold(missing_to_null("make_raw")))
    )
    unmatched = (
        evaluate_once(make_counts, "spelling")
        .where(length("spelling") >= min_length)
        .groupBy("spelling")
        .agg(F.sum("count").alias("row_count"))
        .join(alias_table(aliases, MAKE), "spelling", "anti")
    )
    candidate_lengths = sequence(
        length("make_key") - max_distance, length("make_key") + max_distance
    )
    makes = (
        catalog.select("make_name", fold("make_name").alias("make_key"))
        .distinct()
        .withColumn("length", explode(candidate_lengths))
    )
    return (
        unmatched.join(makes, length("spelling") == col("length"))
        .groupBy("spelling", "row_count")
        .agg(
            F.min(
                struct(
                    levenshtein("spelling", "make_key").alias("distance"), "make_name"
                )
            ).alias("nearest")
        )
        .selectExpr(
            "spelling",
            "nearest.make_name AS suggested_make",
            "nearest.distance",
            "row_count",
        )
        .where(col("distance") <= max_distance)
    )


def match_editions(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each listing to a catalog edition and compute its price as a fraction of the list price.

    ``status`` is ``matched``, ``year_outside`` (a known model, not built that year) or ``unknown_model``. If editions
    overlap, the newest is used. Each model's editions are collected into a small array, so listings are joined once.
    """
    sort_key = (-col("first_year").cast("bigint")).alias("oldness")
    details = struct(
        sort_key, "model_id", "first_year", "last_year", "body_style", "list_price_usd"
    )
    models = (
        prepare_catalog(catalog)
        .groupBy(*NAME_KEYS)
        .agg(sort_array(collect_list(details)).alias("editions"))
    )

    year, edition = col("year"), col("edition")
    matches = F.filter(
        "editions",
        lambda entry: year.between(entry.first_year, coalesce(entry.last_year, year)),
    )
    status = first_matching_key(
        {"matched": edition.isNotNull(), "year_outside": isnotnull("editions")}
    )
    return (
        lookup(with_name_keys(listings), models, NAME_KEYS)
        .withColumn("edition", get(matches, 0))
        .select(
            "listing_id",
            status.otherwise("unknown_model").alias("status"),
            "edition.model_id",
            "edition.body_style",
            when(
                edition.list_price_usd > 0, col("price_usd") / edition.list_price_usd
            ).alias("retained_value"),
        )
    )


def _apply_aliases(
    df: DataFrame, column: str, alias_lookup: DataFrame, *extra_keys: str
) -> DataFrame:
    joined = lookup(
        df.withColumn("spelling", fold(column)), alias_lookup, [*extra_keys, "spelling"]
    )
    return joined.withColumn(column, col("standard")).drop("spelling", "standard")
