"""Match related listings: duplicates, relistings, and comparable vehicles."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    flatten,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    ln,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.columns import VEHICLE_KEY_COLUMNS
from forecourt.functions.expressions import as_double, evaluate_once
from forecourt.functions.text import fold
from forecourt.operators.cleaning import curate
from forecourt.operators.graph import connected_components, resolve_roots
from forecourt.operators.joins import (
    ROWS_PER_TILE,
    band_self_join,
    lookup,
    filter_duplicate_keys,
    split_by_key_skew,
)
from forecourt.operators.ordered import SlicedOrder, magnitude_slice
from forecourt.operators.repairs import repair_numbers
from forecourt.operators.versions import latest_versions
from forecourt.rules import Rules
from forecourt.scratch import materialize
from forecourt.session import get_shuffle_partitions

# Two listings are likely duplicates if they match on these keys and their prices differ by at most 5%.
_VEHICLE_MATCH_KEYS = ("year", "mileage_km", "car_make", "model_name", "color")
_PRICE_TOLERANCE_DIVISOR = 20
_LOG_PRICE_TOLERANCE = -math.log1p(-1 / _PRICE_TOLERANCE_DIVISOR)

# Columns needed to compare a listing with others of the same make, model and year.
_CANDIDATE_COLUMNS = ("mileage_km", "listing_id", "price_usd")


def duplicate_pairs(
    listings: DataFrame, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return pairs of likely duplicate listings, allowing for spelling variants and small price differences.

    Prices are bucketed into bands slightly wider than the tolerance, so only equal and adjacent bands are compared.
    """
    banded = _with_price_bands(
        listings.select("listing_id", "seller_id", "price_usd", *_VEHICLE_MATCH_KEYS),
        width=1.001,
    )
    pairs = band_self_join(
        banded, _VEHICLE_MATCH_KEYS, "band", "listing_id", rows_per_tile
    )
    return pairs.where(_prices_match("a.price_usd", "b.price_usd")).selectExpr(
        "least(a.listing_id, b.listing_id) AS listing_a",
        "greatest(a.listing_id, b.listing_id) AS listing_b",
        "abs(double(a.price_usd) - b.price_usd) AS price_gap",
        "coalesce(a.seller_id = b.seller_id, false) AS same_seller",
    )


def duplicate_links(listings: DataFrame) -> DataFrame:
    """Return at most one edge (``a``, ``b``) per listing, with the same connected components as :func:`duplicate_pairs`.

    Bands are slightly narrower than the tolerance here, so all listings in a band match, and two bands are connected
    if their closest prices match. Each listing is linked to the lowest id in its run of connected bands. The windows
    process one row per band, about 120 across the full price range.
    """
    banded = _with_price_bands(
        listings.select("listing_id", "price_usd", *_VEHICLE_MATCH_KEYS), width=0.999
    )
    candidates = filter_duplicate_keys(banded, _VEHICLE_MATCH_KEYS)
    keys = [*_VEHICLE_MATCH_KEYS, "band"]
    bands = candidates.groupBy(*keys).agg(
        F.min("price_usd").alias("low"),
        F.max("price_usd").alias("high"),
        F.min("listing_id").alias("first_id"),
        F.count("*").alias("adverts"),
    )
    band_window = Window.partitionBy(*_VEHICLE_MATCH_KEYS).orderBy("band")
    run_window = Window.partitionBy(*_VEHICLE_MATCH_KEYS, "run")
    hubs = (
        bands.withColumn("below", lag("high").over(band_window))
        .withColumn("run", count_if(~_prices_match("low", "below")).over(band_window))
        .select(
            *keys,
            F.min("first_id").over(run_window).alias("hub"),
            F.sum("adverts").over(run_window).alias("run_adverts"),
        )
        .where("run_adverts > 1")
    )
    return (
        lookup(candidates, hubs, keys, "inner")
        .selectExpr("listing_id AS a", "hub AS b")
        .where("a <> b")
    )


def nearest_comparables(listings: DataFrame, count: int = 3) -> DataFrame:
    """Return each listing's ``count`` nearest neighbours by mileage within its make, model and year.

    Ties are broken by lowest id, so the only candidates are the ``count + 1`` lowest ids at the listing's own mileage
    and at each of the ``count`` nearest mileages on either side. Only these are searched, not the whole group.

    Groups that fit in one task are shuffled once. Only skewed groups incur the cost of being split across tasks.
    """
    non_skewed, skewed = split_by_key_skew(
        listings.select(*VEHICLE_KEY_COLUMNS, *_CANDIDATE_COLUMNS), VEHICLE_KEY_COLUMNS
    )
    candidates = _candidates_by_group(non_skewed, count).unionByName(
        _candidates_by_slice(skewed, count)
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate.id != col("listing_id")),
        1,
        count,
    )
    exploded = candidates.select(
        "listing_id", posexplode(neighbours).alias("place", "other")
    )
    return exploded.selectExpr(
        "listing_id",
        "place + 1 AS match_rank",
        "other.id AS comparable_id",
        "other.gap AS mileage_gap",
        "other.price AS comparable_price",
    )


def relist_chains(raw: DataFrame) -> DataFrame:
    """Resolve each listing to the root of its relist chain, at any depth.

    A listing's parent is its latest non-null ``relist_of``, if that refers to another known listing. Paths that lead
    into a cycle are flagged as ``looped`` and have no root.
    """
    nodes = materialize(_latest_relist_parents(raw).toDF("node", "parent"))
    edges = nodes.where("parent <> node").join(
        nodes.selectExpr("node AS parent"), "parent", "semi"
    )
    resolved = resolve_roots(materialize(edges)).withColumn("relisted", lit(True))
    return nodes.join(resolved, "node", "left").selectExpr(
        "node AS listing_id",
        "if(relisted, root, node) AS root_id",
        "if(relisted, int(depth), 0) AS depth",
        "if(relisted, root IS NULL, false) AS looped",
    )


def mileage_rollbacks(
    raw: DataFrame, rules: Rules, min_drop_km: float = 5000
) -> DataFrame:
    """Find possible odometer rollbacks: relistings with a much lower mileage than the listing they replace.

    Uses each listing's latest parseable mileage. Numbers are repaired first; otherwise every switch from kilometres
    to miles would look like a rollback.
    """
    with_mileage = evaluate_once(repair_numbers(raw, rules), "mileage_km").where(
        "mileage_km IS NOT NULL"
    )
    mileages = materialize(latest_versions(with_mileage, ["seller_id", "mileage_km"]))
    parent_mileages = mileages.selectExpr(
        "listing_id AS relist_of", "mileage_km AS earlier_mileage_km"
    )
    return (
        _latest_relist_parents(raw.where("relist_of IS NOT NULL"))
        .join(mileages, "listing_id")
        .join(parent_mileages, "relist_of")
        .where(col("earlier_mileage_km") - col("mileage_km") >= min_drop_km)
        .select(
            "listing_id", "seller_id", "relist_of", "earlier_mileage_km", "mileage_km"
        )
    )


def vehicle_clusters(raw: DataFrame, rules: Rules) -> DataFrame:
    """Cluster relisted and cross-posted listings into vehicles, each identified by its lowest ``listing_id``."""
    nodes = raw.selectExpr("listing_id AS node").distinct()
    relist_refs = (
        raw.where("relist_of <> listing_id")
        .selectExpr("listing_id AS a", "relist_of AS b")
        .distinct()
    )
    relist_edges = lookup(relist_refs, nodes.toDF("b"), ["b"], "semi")
    duplicate_edges = duplicate_links(
        latest_versions(curate(raw, rules), ["price_usd", *_VEHICLE_MATCH_KEYS])
    )
    components = materialize(
        connected_components(relist_edges.unionByName(duplicate_edges))
    )

    sizes = components.groupBy(col("root").alias("vehicle_id")).agg(
        F.count("*").alias("other_adverts")
    )
    clustered = nodes.join(components, "node", "left").withColumn(
        "vehicle_id", coalesce("root", "node")
    )
    return lookup(clustered, sizes, ["vehicle_id"]).selectExpr(
        "node AS listing_id",
        "vehicle_id",
        "coalesce(other_adverts, 0) + 1 AS advert_count",
    )


def _candidates_by_group(listings: DataFrame, count: int) -> DataFrame:
    """Return each ``listing_id`` with the candidate ``shortlist`` for its mileage, sorting each group once.

    Candidates are collected and ranked on the first row of each mileage, then forward-filled to the remaining rows.
    """
    window = Window.partitionBy(*VEHICLE_KEY_COLUMNS).orderBy(
        "mileage_km", "listing_id"
    )
    is_first = (row_number().over(window) == 1) | ~equal_null(
        lag("mileage_km").over(window), "mileage_km"
    )
    following = collect_list(struct(*_CANDIDATE_COLUMNS)).over(
        window.rowsBetween(0, count)
    )
    candidates = F.filter(
        following, lambda candidate: equal_null(candidate.mileage_km, "mileage_km")
    )
    offset_exprs = (
        f"{func}(offers, {offset}) IGNORE NULLS"
        for func in ("lag", "lead")
        for offset in range(1, count + 1)
    )
    nearby = array_compact(
        array("offers", *(F.expr(expr).over(window) for expr in offset_exprs))
    )
    forward_filled = last("shortlist", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # These rows compress well. An explicit partition count stops AQE from coalescing them into fewer, larger sorts.
    return (
        listings.repartition(
            get_shuffle_partitions(listings.sparkSession), *VEHICLE_KEY_COLUMNS
        )
        .withColumn("offers", when(is_first, candidates))
        .withColumn(
            "shortlist",
            when(isnotnull("offers"), _nearest_by_mileage(nearby, count + 1)),
        )
        .select("listing_id", forward_filled.alias("shortlist"))
    )


def _candidates_by_slice(listings: DataFrame, count: int) -> DataFrame:
    """Like :func:`_candidates_by_group`, but never sends all rows of a group or mileage to a single task."""
    keys = [*VEHICLE_KEY_COLUMNS, "mileage_km"]
    # Spark also applies the row_number limit within each task, so skewed mileages are pruned before the shuffle.
    grouped = (
        listings.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("listing_id"))
        )
        .where(col("place") <= count + 1)
        .groupBy(*keys)
        .agg(collect_list(struct(*_CANDIDATE_COLUMNS)).alias("offers"))
    )
    by_mileage = SlicedOrder(
        VEHICLE_KEY_COLUMNS, ["mileage_km"], magnitude_slice(grouped, "mileage_km")
    )
    nearest = _nearest_by_mileage(col("nearby"), count + 1)
    candidates = by_mileage.with_nearby(grouped, "offers", count, "nearby").select(
        *keys, nearest.alias("shortlist")
    )
    return lookup(listings, candidates, keys).select("listing_id", "shortlist")


def _nearest_by_mileage(candidate_arrays: Column, count: int) -> Column:
    """Flatten the candidate arrays and return the ``count`` candidates closest to the current row's mileage."""

    def with_distance(candidate: Column) -> Column:
        distance = F.abs(as_double(candidate.mileage_km) - col("mileage_km"))
        return struct(
            distance.alias("gap"),
            candidate.listing_id.alias("id"),
            candidate.price_usd.alias("price"),
        )

    return F.slice(
        sort_array(transform(flatten(candidate_arrays), with_distance)), 1, count
    )


def _latest_relist_parents(raw: DataFrame) -> DataFrame:
    """Return the latest non-null ``relist_of`` for each ``listing_id``, or null if there is none."""
    latest_parent = F.expr(
        "max_by(relist_of, record_id) FILTER (WHERE relist_of IS NOT NULL)"
    )
    return raw.groupBy("listing_id").agg(latest_parent.alias("relist_of"))


def _with_price_bands(listings: DataFrame, width: float) -> DataFrame:
    """Normalize make, model and colour, and add a price ``band`` that is ``width`` times as wide as the tolerance.

    A width slightly above or below 1 prevents floating-point rounding from affecting the result.
    """
    columns = ("car_make", "model_name", "color")
    normalized = evaluate_once(
        listings.withColumns({name: fold(name) for name in columns}), *columns
    ).dropna(subset=columns)
    return normalized.withColumn(
        "band", floor(ln("price_usd") / (width * _LOG_PRICE_TOLERANCE))
    )


def _prices_match(left: str, right: str) -> Column:
    return _PRICE_TOLERANCE_DIVISOR * F.abs(
        as_double(left) - as_double(right)
    ) <= greatest(left, right)
