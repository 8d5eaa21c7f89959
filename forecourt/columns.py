"""Listing fields and their column names at each pipeline stage."""

from typing import NamedTuple


class Field(NamedTuple):
    """A field's header in seller CSV files, its raw string column name and its cleaned column name."""

    header: str
    raw: str
    clean: str

    @property
    def label(self) -> str:
        """The short name used in reports, such as ``price``."""
        return self.raw.removesuffix("_raw")


# Headers match the sellers' export format exactly, including stray spaces.
FIELDS = (
    Field("Car Make", "make_raw", "car_make"),
    Field("model_NAME", "model_raw", "model_name"),
    Field("YEAR ", "year_raw", "year"),
    Field("price($)", "price_raw", "price_usd"),
    Field("Mileage(km) ", "mileage_raw", "mileage_km"),
    Field("colour/Color", "color_raw", "color"),
    Field(" fuel_Type", "fuel_raw", "fuel_type"),
    Field("No. of Owners", "owners_raw", "num_owners"),
)
MAKE, MODEL, YEAR, PRICE, MILEAGE, COLOR, FUEL, OWNERS = FIELDS

# Fields required for a listing to be usable.
CRITICAL_FIELDS = (MAKE, MODEL, YEAR, PRICE, MILEAGE)
NUMERIC_FIELDS = (YEAR, PRICE, MILEAGE, OWNERS)

HEADERS = tuple(field.header for field in FIELDS)
RAW_COLUMNS = tuple(field.raw for field in FIELDS)
CLEAN_COLUMNS = tuple(field.clean for field in FIELDS)
CRITICAL_COLUMNS = tuple(field.clean for field in CRITICAL_FIELDS)
CURATED_COLUMNS = (
    *CLEAN_COLUMNS,
    "total_miles_per_year",
    "audit_timestamp",
    "listing_date",
)

# Composite key for grouping comparable vehicles.
VEHICLE_KEY_COLUMNS = ("car_make", "model_name", "year")

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
CURATED_SCHEMA = (
    "car_make string, model_name string, year int, price_usd float, mileage_km float, color string, "
    "fuel_type string, num_owners int, total_miles_per_year double, audit_timestamp timestamp, listing_date date"
)
