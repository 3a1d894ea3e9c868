"""Explicit schemas for the input tables.

Schemas are never inferred: district codes, ZIPs and tax accounts are digit strings that would lose
their leading zeros under type inference.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
MEASURE = DecimalType(12, 2)

# Parcels have a composite key: a district code and an id that is unique within the district.
PARCEL_KEY = ["swis", "parcel_id"]
OWNER_KEY = [*PARCEL_KEY, "owner_id"]

# The same keys, reversed for joins and grouping. Spark sorts fastest when the leading column has
# high cardinality, and there are only a few districts.
BY_PARCEL = PARCEL_KEY[::-1]
BY_OWNER = OWNER_KEY[::-1]


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type, for unpacking into `struct`."""
    return dict.fromkeys(names, TEXT)


def parcel_keyed_schema(**columns: DataType) -> StructType:
    """Build a schema that starts with the parcel key columns."""
    return struct(swis=TEXT, parcel_id=LONG, **columns)


PARCEL = parcel_keyed_schema(
    **text("section", "sub_section", "block", "lot", "sub_lot", "suffix", "print_key"),
    grid_east=LONG,
    grid_north=LONG,
    **text(
        "loc_prefix_dir",
        "loc_st_nbr",
        "loc_st_name",
        "loc_mail_st_suff",
        "loc_post_dir",
    ),
    **text("loc_unit_name", "loc_unit_nbr", "loc_muni_name", "loc_zip", "account_nbr"),
    parcel_create_date=DATE,
    owner_id=LONG,
)

ASSESSMENT = parcel_keyed_schema(
    roll_yr=INT,
    **text("active", "prop_class", "roll_section", "bank_code", "mortgage_nbr"),
    **text("sch_code", "own_code"),
    land_av=LONG,
    total_av=LONG,
    **text("descript_1", "descript_2", "descript_3"),
)

ROLL_OWNER = parcel_keyed_schema(
    owner_id=LONG,
    **text("owner_type", "owner_first_name", "owner_initial_name", "owner_last_name"),
    **text("owner_name_suffix", "secondary_name"),
    **text("prefix_dir", "mail_st_nbr", "mail_st_rt", "own_mail_st_suff", "post_dir"),
    **text("mail_city", "own_mail_state", "mail_country", "mail_zip", "po_box"),
    **text("own_unit_name", "own_unit_nbr", "owner_addl_addr", "desig_status"),
)

ROLL_TABLES = {
    "parcel": PARCEL,
    "assessment": ASSESSMENT,
    "track_mgr": parcel_keyed_schema(last_modified=LOCAL_TIME),
    "roll_owner": ROLL_OWNER,
    "parcel_to_owner": parcel_keyed_schema(
        owner_id=LONG, roll_yr=INT, ranking_by_roll_yr=INT, sale_date=LOCAL_TIME
    ),
    "land": parcel_keyed_schema(
        roll_yr=INT, site_nbr=INT, front=MEASURE, depth=MEASURE, acres=MEASURE
    ),
    "site": parcel_keyed_schema(
        roll_yr=INT, site_nbr=INT, sewer_type=TEXT, water_supply=TEXT
    ),
    "res_bldg": parcel_keyed_schema(
        roll_yr=INT, site_nbr=INT, bldg_style=TEXT, nbr_bedrooms=INT
    ),
    "historical": parcel_keyed_schema(counter=INT, pcl_book=TEXT, pcl_page=TEXT),
    "deed_ref": parcel_keyed_schema(counter=INT, book=TEXT, page=TEXT),
}

GEOMETRY = struct(type=TEXT, coordinates=ArrayType(DOUBLE))

ADDRESS_FEATURE = struct(feed_seq=LONG, id=LONG, geometry=GEOMETRY, properties=TEXT)

EXPORT_ROW = struct(
    row_seq=LONG,
    export_file=TEXT,
    file_index=LONG,
    account_id=TEXT,
    county_record_id=LONG,
    parcel_id=TEXT,
    parcel_id_old=LONG,
    parcel_id_new=LONG,
    **text("print_key", "owner_last_name", "owner_first_name", "remarks"),
)

TABLES = {**ROLL_TABLES, "address_feature": ADDRESS_FEATURE, "export_row": EXPORT_ROW}

# Schemas of the three earlier export files archived in `export_row`: the last address-based
# import, the first parcel-based import and a later parcel list.
_EXPORTED = text("print_key", "owner_last_name", "owner_first_name")
EXPORT_FILES = {
    "prior": struct(
        account_id=TEXT, county_record_id=LONG, parcel_id=TEXT, **_EXPORTED
    ),
    "old": struct(file_index=LONG, parcel_id=TEXT, **_EXPORTED, remarks=TEXT),
    "new": struct(file_index=LONG, parcel_id_old=LONG, parcel_id_new=LONG, **_EXPORTED),
}
