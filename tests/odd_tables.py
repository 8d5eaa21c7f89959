"""Small, valid tables that cover edge cases. All text is synthetic, and many values are deliberately malformed."""

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    HEADER,
    RECORD,
    advert,
    at,
    csv_text,
    make_removal,
    make_upload,
)

HOT_LISTING_ID = 7

_NULL_LIKE_VALUES = [None, "", " ", "N/A", "\tnull\u00a0", "-", "#n/a", "UNKNOWN", "?"]

# Typical values are repeated so they are sampled often enough for the tables to pass the data quality gates overall.
_RAW_VALUES_BY_COLUMN = {
    "make_raw": [
        *["Arvo"] * 8,
        *["Zorvane"] * 3,
        *["arvo", " A.R.V.O\u3000", "Arvvo", "Zorvn", "Étoile", "Lumen", "🚗rvo"],
    ],
    "model_raw": [
        *["Lumen"] * 8,
        "X-1",
        "x 1",
        "X1",
        "Arvo",
        'Lumen "GT", as new',
        "Lumen " + "very nice " * 500,
    ],
    "year_raw": [
        *["2018"] * 8,
        *["1990", "2024", "2020.0", "03/2019", "20241"] * 2,
        *["1989", "2025", "'14", "25", "２０１８"],
    ],
    "price_raw": [
        *[
            "10000",
            "$9,500",
            "9499",
            "9000.00",
            "10500 USD",
            "500",
            "200000",
            "-8000",
            "5000",
            "50000.",
        ]
        * 3,
        *["499.99", "200000.5", "12k", "1.2.3", ".", ".5", "9" * 45, "call us"],
    ],
    "mileage_raw": [
        *["60000", "60,000 km", "59000", "61000KM", "0", "37290.5 miles"] * 3,
        *["81k", "$9,500", "-5", "low"],
    ],
    "color_raw": ["Red", "RED", " red ", "Crème", "CRÈME", "Blue"],
    "fuel_raw": [
        "Petrol",
        "petrol\u00a0",
        "Gas",
        "Diesel",
        "D.I.E.S.E.L",
        "EV",
        "steam",
    ],
    "owners_raw": [
        "1",
        "2nd",
        "3.0",
        "\u00a0Two ",
        "ten",
        "99999999999",
        "0000000000004",
    ],
}

# Boundary timestamps for batches, daily runs, weeks and windows.
_CUTOFF_TIMES = [
    *(
        "2024-10-02T06:00",
        "2024-10-14",
        "2024-10-15",
        "2024-10-15T06:00",
        "2024-11-01",
        "2024-11-01T06:00",
    ),
    *("2024-11-14", "2024-11-15", "2024-12-01T06:00"),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for all six tables, keyed by table name."""
    rng = Random(1)
    listing_ids = [*range(1, 220), -3, 1 << 40, (1 << 62) + 5, 3 << 24, 5 << 24]
    return {
        "raw_listings": _make_adverts(rng, listing_ids),
        "listing_removals": _make_removals(rng, listing_ids),
        "feed_files": _make_uploads(rng),
        "sellers": _rows_to_dicts(
            "seller_id seller_name seller_kind market_area",
            (1, "Lot One", "dealer", "North"),
            (2, "Lot One", "DEALER", "north"),
            (3, None, None, None),
            (50, "Idle Motors", "fleet", "South"),
        ),
        "model_catalog": _rows_to_dicts(
            "model_id make_name model_name body_style first_year last_year list_price_usd",
            (4, "Arvo", "Lumen", "saloon", 2010, 2019, 30000.0),
            (3, "Arvo", "LUMEN", None, 2018, 2020, 0.0),
            (5, "Arvo", "Lumen", "estate", 2018, 2018, None),
            (6, "Arvo", "X-1", "coupe", 2020, None, 45000.0),
            (7, "Zorvane", "Lumen", "van", 1990, None, 20000.0),
            (8, "Étoile", "Arvo", "van", 2019, 2019, 20000.0),
            (9, "Arvo", "Arvo", None, 2000, None, -1.0),
            (10, "?", "?", None, 1990, None, 1000.0),
        ),
        "value_aliases": _rows_to_dicts(
            "alias_id field_name alias_text standard_text",
            (1, "make", "arvo", "Wrong"),
            (2, "make", "A-R-V-O", "Arvo"),
            (3, "make", "zorvane", "Zorvane"),
            (4, "make", "?", "Nothing"),
            (5, "make", None, "Nothing"),
            (6, "color", "red", "red"),
            (7, "color", "crème", "cream"),
            (8, "fuel", "petrol", "Petrol"),
            (9, "fuel", "gas", "Petrol"),
            (10, "fuel", "diesel", "Diesel"),
            (11, "fuel", "ev", "Electric"),
            (12, "fuel", "EV", None),
        ),
    }


def _rows_to_dicts(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp within one microsecond of a cutoff, or anywhere from late September to early December."""
    if rng.random() < 0.4:
        return at(rng.choice(_CUTOFF_TIMES)) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
    return at("2024-09-28") + timedelta(days=67 * rng.random())


def _random_raw_fields(rng: Random) -> dict[str, str | None]:
    return {
        column: rng.choice(_NULL_LIKE_VALUES if rng.random() < 0.06 else values)
        for column, values in _RAW_VALUES_BY_COLUMN.items()
    }


def _make_adverts(rng: Random, listing_ids: list[int]) -> list[dict]:
    rows = [
        advert(
            record_id,
            listing_id=(
                HOT_LISTING_ID if rng.random() < 1 / 3 else rng.choice(listing_ids)
            ),
            seller_id=rng.choice([1, 1, 1, 2, 3, 99, None]),
            relist_of=rng.choice(
                [*[None] * 9, HOT_LISTING_ID, 9999, *rng.sample(listing_ids, 2)]
            ),
            posted_at=None if rng.random() < 0.08 else _random_timestamp(rng),
            landed_at=_random_timestamp(rng),
            **_random_raw_fields(rng),
        )
        for record_id in rng.sample(range(-50, 5000), 700)
    ]
    relist_cycle = [advert(6000 + i, relist_of=6000 + (i + 1) % 3) for i in range(4)]
    resends = [
        row | {"record_id": 7000 + i} for i, row in enumerate(rng.sample(rows, 30))
    ]
    rows += [*relist_cycle, *resends, *rng.choices(rows, k=40), *[rows[0]] * 30]
    rng.shuffle(rows)
    return rows


def _make_removals(rng: Random, listing_ids: list[int]) -> list[dict]:
    rows = [
        make_removal(
            removal_id,
            rng.choice([HOT_LISTING_ID, 8888, *rng.sample(listing_ids, 8)]),
            None if rng.random() < 0.1 else _random_timestamp(rng),
            landed_at=_random_timestamp(rng),
            reason=rng.choice(
                ["sold", "SOLD\u00a0", "\tSold", "withdrawn", "unsold", None]
            ),
        )
        for removal_id in range(150)
    ]
    return rows + rng.choices(rows, k=20)


def _make_uploads(rng: Random) -> list[dict]:
    def make_raw_lines(count: int) -> list[str]:
        def quote_field(value: str | None) -> str:
            return (
                '"' + value.replace('"', '""') + '"'
                if value and "," in value
                else value or ""
            )

        return [
            ",".join(map(quote_field, _random_raw_fields(rng).values()))
            for _ in range(count)
        ]

    def make_modified_csv(old: str, new: str, count: int) -> str:
        return csv_text(*[RECORD.replace(old, new)] * count, *[RECORD] * (100 - count))

    bad_lines = [
        "",
        "Arvo",
        RECORD + ",surplus",
        HEADER,
        'Arvo,"never closed,2018',
        ",,,,,,,",
        'a"b,"c"d"e,""',
        " ",
    ]
    bad_headers = [
        "\ufeff" + HEADER,
        HEADER.upper(),
        HEADER.replace(",", ";"),
        HEADER + ",YEAR ",
        HEADER + ",,",
    ]
    resent_csv = csv_text(*make_raw_lines(120))
    file_contents = [
        *(
            None,
            "",
            "\r\n\n",
            HEADER,
            resent_csv,
            resent_csv,
            resent_csv,
            resent_csv + "\n",
        ),
        csv_text(*[RECORD] * 99),
        *(make_modified_csv("Lumen", " n/a", count) for count in (50, 51)),
        *(make_modified_csv("2018", "'18", count) for count in (50, 51)),
        *(make_modified_csv("2018", "1950", count) for count in (10, 11)),
        make_modified_csv("2018", "２０１８", 60),
        make_modified_csv("60000 km", "low", 51),
        "\n\n"
        + csv_text(*make_raw_lines(100), *bad_lines, line_end="\r\n")
        + 'Arvo,Lumen,2018,"$9',
        csv_text(*make_raw_lines(110), line_end="\r"),
        csv_text(
            *(f"x,{record}" for record in make_raw_lines(100)),
            header=f"Stock No,{HEADER}",
        ),
        csv_text(
            *make_raw_lines(100),
            header=HEADER.replace("Car Make,model_NAME", 'model_NAME,"Car Make"'),
        ),
        *(csv_text(*make_raw_lines(100), header=header) for header in bad_headers),
        csv_text(
            *make_raw_lines(100), header="car_make,model_name,year,price_usd,mileage_km"
        ),
    ]
    return [
        make_upload(
            file_id,
            text,
            seller_id=rng.choice([1, 1, 1, 2, 77, None]),
            landed_at=_random_timestamp(rng),
        )
        for file_id, text in enumerate(file_contents)
    ]
