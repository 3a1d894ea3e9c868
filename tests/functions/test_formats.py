"""Example-based tests for name, label, account and date formatting. All data is synthetic."""

from datetime import date, datetime

import pytest

from lotline.functions import labels
from lotline.functions.dates import format_compact_date, format_run_date
from lotline.functions.keys import account_number, normalise_print_key, pad_account
from lotline.schemas import ROLL_OWNER
from tests.support import configured, table


def evaluate(spark, expression, **values):
    values = dict.fromkeys(ROLL_OWNER.names) | values
    df = table(spark, ", ".join(f"{name} string" for name in values), [values.values()])
    return df.select(expression).first()[0]


@pytest.mark.parametrize(
    ("first", "initial", "last", "expected"),
    [
        (" Ada ", "Q", "Lee ", "Ada Q Lee"),
        ("Nan", " ", "Lee", "Nan Lee"),
        (None, "Q", "Acme LLC", "Acme LLC"),
        ("Ada", None, None, "Ada"),
        (None, None, None, ""),
    ],
)
def test_owner_name(spark, first, initial, last, expected):
    name = {
        "owner_first_name": first,
        "owner_initial_name": initial,
        "owner_last_name": last,
    }
    assert evaluate(spark, labels.owner_name(), **name) == expected


@pytest.mark.parametrize(
    ("pieces", "expected"),
    [
        (("5", "N", "Elm st", "ST ", "SW"), "5 N Elm st SW"),
        (("5", None, "FOREST", "ST", None), "5 FOREST ST"),
        (("5", None, "Elm\tSt", "st", None), "5 Elm\tSt"),
        (("5", None, "Elm St.", "St", None), "5 Elm St. St"),
        ((None, None, " ", "ST", None), "ST"),
        ((None,) * 5, ""),
    ],
)
def test_street_line(spark, pieces, expected):
    assert (
        evaluate(
            spark, labels.format_street_line(*"abcde"), **dict(zip("abcde", pieces))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("number", "name", "suffix", "expected"),
    [
        ("12", "OAK", "ST", "12 OAK ST"),
        (None, "OAK", None, "OAK"),
        ("12", "OAK ", "", "12 OAK  "),
    ],
)
def test_point_street_is_not_stripped(spark, number, name, suffix, expected):
    point = {"st_number": number, "st_name": name, "st_suffix": suffix}
    assert evaluate(spark, labels.format_point_street(), **point) == expected


@pytest.mark.parametrize(
    ("pieces", "expected"),
    [
        (("Troy", "NY", "01301", "APT", "2B"), "Troy, NY 01301 APT 2B"),
        (("Troy", None, None, None, None), "Troy,"),
        ((" ", "NY", "01301", None, None), "NY 01301"),
    ],
)
def test_locality_line(spark, pieces, expected):
    columns = (
        "mail_city",
        "own_mail_state",
        "mail_zip",
        "own_unit_name",
        "own_unit_nbr",
    )
    assert (
        evaluate(spark, labels.locality_line(), **dict(zip(columns, pieces)))
        == expected
    )


def test_owner_label_keeps_empty_lines_and_ignores_po_box(spark):
    assert (
        evaluate(spark, labels.format_owner_label(), owner_last_name="Lee", po_box="7")
        == "Lee\n\n"
    )


@pytest.mark.parametrize(
    ("account", "expected"),
    [
        ("123456789012", "123456789012"),
        ("12345678901", "012345678901"),
        ("123", "0123"),
        ("1234567890123", "01234567890123"),
        (" ", "0 "),
        (None, None),
    ],
)
def test_pad_account_adds_at_most_one_zero(spark, account, expected):
    assert evaluate(spark, pad_account("account"), account=account) == expected


@pytest.mark.parametrize(
    ("account_id", "expected"),
    [
        *((text, 7) for text in ("TRN007", "TRN7 ", "7", "TRN 7TRN")),
        *(
            (text, None)
            for text in ("trn7", "TRN7A", "TRN", "TRN+7", "TRN7.0", "TRN٧", None)
        ),
        ("9" * 18, 10**18 - 1),
        ("1" * 19, None),
    ],
)
def test_account_number(spark, account_id, expected):
    assert (
        evaluate(spark, account_number("account_id"), account_id=account_id) == expected
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (" 012.00-01-07.0a", "12.0-1-7.0A"),
        ("1 00.1005", "100.1005"),
        ("000", "0"),
        (" \t", None),
    ],
)
def test_normalise_print_key(spark, key, expected):
    assert evaluate(spark, normalise_print_key("key"), key=key) == expected


def test_compact_date_ignores_session_time_zone(spark):
    timestamps = table(
        spark, "at timestamp_ntz", [(datetime(2024, 3, 9, 23, 59),), (None,)]
    )
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert timestamps.select(format_compact_date("at")).collect() == [
            ("20240309",),
            (None,),
        ]


def test_run_date_has_no_zero_padding():
    assert format_run_date(date(2024, 7, 1)) == "7-1-2024"
