"""Builders for test input tables. All names, addresses and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotline.schemas import TABLES, TEXT

BLANKS = [None, "", " ", "\t", "\u2003\xa0"]
EDGE_CASE_STRINGS = [
    "nan",
    "Null",
    "007",
    'say "hi"',
    "a,b",
    "a\tb",
    "two\nlines",
    "back\\",
    "#1",
    "青🏠é",
]
PRINT_KEYS = [f"0{n}.00-01-0{n % 3}.0A" for n in range(10, 40)]
STREETS = [
    "Velmora",
    "VELMORA ",
    "Velmor",
    "Vélmora",
    "Elm st",
    "Elm",
    "Old  Mill",
    "O",
    "🏠 Row",
]
NUMBERS = ["1", " 1", "2", "3", "12-14"]
SUFFIXES = ["ST", "st ", "Ave"]
ZIPS = ["00101", "00101 ", "00102", "00101-1234", "001011234", "101"]
FIRST_NAMES = ["Ada", " ada ", "Nan", "Zoë"]
LAST_NAMES = [
    "Lee",
    "LEE\xa0",
    "Brindlewood Holdings LLC",
    "Brindlewod Holdings LLC",
    *EDGE_CASE_STRINGS,
]
ACCOUNT_ID_FORMATS = ["TRN{}"] * 6 + [
    "TRN00{}",
    "{}",
    " TRN{}\t",
    "trn{}",
    "TRN{}A",
    "{}TRN",
    "TRN-{}",
]
FIELD_NOTES = [
    {"NOTE": 'a "b"', "TAGS": ["x", "y"]},
    {"TAGS": [1, None, ["z"]], "NOTE": None},
    *({"TAGS": tags, "NOTE": 1} for tags in ("x", "", [], {"a": [1]})),
    *({}, 3, "", [{"NOTE": "in a list"}], '{"NOTE": "in a string"}'),
]

TEXT_POOLS = {
    "print_key": PRINT_KEYS,
    "account_nbr": [
        "123456789012",
        "12345678901",
        "123",
        "1234567890123",
        "12345678901\n",
    ],
    "active": ["A"] * 8 + ["I", "a"],
    "prop_class": ["210", "311", " 210"],
    "owner_type": ["P"] * 6 + ["A"] * 3 + ["p", "X"],
    "owner_first_name": FIRST_NAMES,
    "owner_last_name": LAST_NAMES,
    "own_mail_state": ["NY", "ny ", "N.Y."],
    **dict.fromkeys(["loc_st_nbr", "mail_st_nbr"], NUMBERS),
    **dict.fromkeys(["loc_st_name", "mail_st_rt"], STREETS),
    **dict.fromkeys(["loc_mail_st_suff", "own_mail_st_suff"], SUFFIXES),
    **dict.fromkeys(["loc_zip", "mail_zip"], ZIPS),
    **dict.fromkeys(
        ["book", "pcl_book", "page", "pcl_page"], ["01", "01 ", "02", "   "]
    ),
    **dict.fromkeys(["sewer_type", "water_supply", "bldg_style"], ["1", " ", None]),
}


def write_county(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve tables. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    pq.write_table(arrow_table, path, row_group_size=25_000)


def read_county(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def feature(
    feed_seq: int, record_id: int, position: tuple | None = None, **properties
) -> dict:
    """Build an address feature at a grid `position` in feet. The town defaults to Main City."""
    coordinates = position and [position[0] / 300_000 - 40, position[1] / 360_000 + 30]
    return {
        "feed_seq": feed_seq,
        "id": record_id,
        "geometry": position and {"type": "Point", "coordinates": coordinates},
        "properties": json.dumps({"MCDNAME": "MAIN CITY", **properties}),
    }


def make_prior_export_row(
    row_seq: int, record_id: int | None, account_id: str | None, **columns
) -> dict:
    return {
        "row_seq": row_seq,
        "export_file": "prior",
        "county_record_id": record_id,
        "account_id": account_id,
        **columns,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small county from low-cardinality values to force ties, duplicates and nulls."""
    rng = random.Random(seed)
    tables = {
        **_generate_roll_tables(rng),
        "address_feature": [
            _generate_feature(rng, seq) for seq in rng.sample(range(1_000), 300)
        ],
        "export_row": [
            _generate_export_row(rng, seq) for seq in rng.sample(range(1_000), 300)
        ],
    }
    for name, rows in tables.items():
        for row in rows:
            for field in TABLES[name]:
                if field.dataType == TEXT and field.name not in row:
                    row[field.name] = _random_text(
                        rng, TEXT_POOLS.get(field.name, EDGE_CASE_STRINGS)
                    )
    for name in (
        "track_mgr",
        "parcel_to_owner",
        "land",
        "site",
        "historical",
        "deed_ref",
    ):
        tables[name] += rng.sample(tables[name], 20)
    return tables


def _random_text(rng: random.Random, pool: list):
    return rng.choice(BLANKS if rng.random() < 0.15 else pool)


def _generate_roll_tables(rng: random.Random) -> dict[str, list[dict]]:
    keys = [
        {"swis": swis, "parcel_id": n}
        for swis in ("001", "002", "10")
        for n in range(-1, 20)
    ]
    years = [2020, 2022, 2023, 2024]

    def choose(*values):
        return rng.choice(values)

    def random_timestamp():
        return choose(
            None,
            *[datetime(2023, 12, 31) + timedelta(minutes=15 * rng.randrange(200))] * 9,
        )

    def generate_rows(count, make_columns):
        return [rng.choice(keys) | make_columns() for _ in range(count)]

    def with_site_key(**columns):
        return {
            "roll_yr": choose(2023, 2024, 2024),
            "site_nbr": choose(0, 1),
            **columns,
        }

    def random_size():
        return choose(None, Decimal(0), Decimal("1.50"), Decimal(-2))

    def random_assessed_value():
        return choose(None, 0, -5, 100, 100, 250, 10**13)

    def random_coordinate():
        return choose(None, 0, 0, 100, 160, 250, -90)

    owners = [
        key | {"owner_id": n} for key in keys for n in range(4) if rng.random() < 0.7
    ]
    return {
        "parcel": [
            key
            | {
                "grid_east": random_coordinate(),
                "grid_north": random_coordinate(),
                "owner_id": choose(None, 99),
            }
            | {"parcel_create_date": choose(None, date(1986, 1, 1))}
            for key in rng.sample(keys, 55)
        ],
        "assessment": [
            key
            | {
                "roll_yr": year,
                "land_av": random_assessed_value(),
                "total_av": random_assessed_value(),
            }
            for key in keys
            for year in rng.sample(years, 3)
        ],
        "track_mgr": generate_rows(120, lambda: {"last_modified": random_timestamp()})
        + [keys[3] | {"last_modified": random_timestamp()} for _ in range(90)],
        "roll_owner": owners,
        "parcel_to_owner": generate_rows(
            900,
            lambda: {
                "owner_id": rng.randrange(4),
                "roll_yr": choose(*years, 2021, 2024, 2025),
            }
            | {
                "ranking_by_roll_yr": choose(1, 1, 1, 2, None),
                "sale_date": random_timestamp(),
            },
        ),
        "land": generate_rows(
            200,
            lambda: with_site_key(
                front=random_size(), depth=random_size(), acres=random_size()
            ),
        ),
        "site": generate_rows(200, with_site_key),
        "res_bldg": generate_rows(
            200, lambda: with_site_key(nbr_bedrooms=choose(None, 0, 3))
        ),
        "historical": generate_rows(120, lambda: {"counter": choose(None, 1, 2, 2)}),
        "deed_ref": generate_rows(120, lambda: {"counter": choose(None, 1, 2, 2)}),
    }


def _generate_feature(rng: random.Random, feed_seq: int) -> dict:
    reformatted_keys = [f" {key[1:].lower()}" for key in PRINT_KEYS[:8]]
    properties = {
        "OBJECTID": rng.choice([feed_seq, str(feed_seq), 1.5, None]),
        "MCDNAME": _random_text(
            rng, ["MAIN CITY"] * 9 + ["Main City ", "ST. ONDREL", "ST/ONDREL", "青岚"]
        ),
        "PRINTKEY": _random_text(
            rng, [*PRINT_KEYS, *reformatted_keys, *["UNKNOWN"] * 9, 7]
        ),
        "ST_NUMBER": _random_text(rng, [*NUMBERS, 1, 2, True]),
        "ST_NAME": _random_text(rng, STREETS * 3 + EDGE_CASE_STRINGS),
        "SUFFIX": _random_text(rng, SUFFIXES),
        "ZIPCODE": _random_text(rng, [*ZIPS, 101]),
        "zipcode": "99999",
        "UNIT": rng.choice(["APT 1", 4, [1, "x"], {"FLOOR": {"NO": 2}}]),
        "SURVEY": rng.choice(FIELD_NOTES),
    }
    lon_lat = [
        rng.uniform(-150, 350) / 300_000 - 40,
        rng.uniform(-150, 350) / 360_000 + 30,
    ]
    edge_case_coordinates = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [float("nan"), 30.0],
        [1e300, -1e300],
        [*lon_lat, 9.0],
    ]
    coordinates = lon_lat if rng.random() < 0.8 else rng.choice(edge_case_coordinates)
    shuffled = rng.sample(list(properties.items()), len(properties))
    payload = {key: value for key, value in shuffled if rng.random() < 0.95}
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    invalid_payloads = [
        None,
        "",
        "null",
        "5",
        f"[{text}]",
        text[:-3],
        text.replace('"', "'"),
    ]
    invalid_payloads += [text * 2, text + "}", text + " and more"]
    return {
        "feed_seq": feed_seq,
        "id": rng.randrange(150),
        "geometry": rng.choice(
            [None, *[{"type": "Point", "coordinates": coordinates}] * 19]
        ),
        "properties": text if rng.random() < 0.9 else rng.choice(invalid_payloads),
    }


def _generate_export_row(rng: random.Random, row_seq: int) -> dict:
    def random_nullable_int(stop):
        return None if rng.random() < 0.1 else rng.randrange(stop)

    return {
        "row_seq": row_seq,
        "export_file": rng.choice(["prior", "prior", "old", "new", "new", "Prior"]),
        "file_index": random_nullable_int(9),
        "account_id": _random_text(
            rng, [template.format(rng.randrange(70)) for template in ACCOUNT_ID_FORMATS]
        ),
        "county_record_id": random_nullable_int(90),
        "parcel_id": _random_text(rng, [*map(str, range(30)), "01", "1 ", "1-A"]),
        "parcel_id_old": random_nullable_int(40),
        "parcel_id_new": random_nullable_int(42),
    }
