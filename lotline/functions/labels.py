"""Formatting of names, street lines and mailing labels.

Functions without arguments read the standard owner, parcel or address point columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import (
    ColumnOrName,
    blank_to_null,
    is_blank,
    concat_nonblank,
    strip,
    normalise_text,
)


def suffix_repeated(street: ColumnOrName, suffix: ColumnOrName) -> Column:
    """Check whether the last word of the street equals its suffix, e.g. 'Elm st' and 'ST'."""
    last_word = F.substring_index(normalise_text(street), " ", -1)
    return F.coalesce(last_word == F.upper(strip(suffix)), F.lit(False))


def format_street_line(
    number: str, pre_dir: str, street: str, suffix: str, post_dir: str
) -> Column:
    """Format a line like '5 N Elm St SW' from five named columns without duplicating the suffix."""
    deduplicated_suffix = F.when(~suffix_repeated(street, suffix), F.col(suffix))
    return concat_nonblank(number, pre_dir, street, deduplicated_suffix, post_dir)


def owner_street() -> Column:
    """Format the street line of an owner's mailing address."""
    return format_street_line(
        "mail_st_nbr", "prefix_dir", "mail_st_rt", "own_mail_st_suff", "post_dir"
    )


def format_parcel_street() -> Column:
    """Format the street line of a parcel's location as recorded in the roll."""
    return format_street_line(
        "loc_st_nbr",
        "loc_prefix_dir",
        "loc_st_name",
        "loc_mail_st_suff",
        "loc_post_dir",
    )


def format_point_street() -> Column:
    """Format an address point's street address, untrimmed because it is the import row's key."""
    return F.concat_ws(" ", "st_number", "st_name", "st_suffix")


def owner_name() -> Column:
    """Format a name like 'Ada Q Lee'. With no first name (e.g. a company), omit the initial too."""
    initial = F.when(~is_blank("owner_first_name"), F.col("owner_initial_name"))
    return concat_nonblank("owner_first_name", initial, "owner_last_name")


def normalise_owner_name() -> Column:
    """Normalise the first and last name into an owner grouping key; null if both are blank."""
    return normalise_text(F.concat_ws(" ", "owner_first_name", "owner_last_name"))


def zip5(zipcode: ColumnOrName) -> Column:
    """Return the ZIP code without its four-digit extension."""
    return F.substring(normalise_text(zipcode), 1, 5)


def normalise_mail_address() -> dict[str, Column]:
    """Return the three normalised key columns used to match owners by mailing address."""
    return {
        "st_nbr": normalise_text("mail_st_nbr"),
        "street": normalise_text("mail_st_rt"),
        "zip5": zip5("mail_zip"),
    }


def locality_line() -> Column:
    """Format a line like 'Troy, NY 12180 APT 2B', omitting the comma if the city is blank."""
    city = F.concat(blank_to_null("mail_city"), F.lit(","))
    return concat_nonblank(
        city, "own_mail_state", "mail_zip", "own_unit_name", "own_unit_nbr"
    )


def label(*lines: ColumnOrName) -> Column:
    """Join lines with newlines, keeping empty lines so that every label has the same height."""
    return F.concat_ws("\n", *lines)


def format_owner_label() -> Column:
    """Format a three-line label addressed to the owner at their mailing address."""
    return label(owner_name(), owner_street(), locality_line())


def format_property_label(state: str) -> Column:
    """Format a three-line label addressed to the owner at the property address."""
    city_state = F.concat("property_city", F.lit(f", {state}"))
    return label(
        owner_name(), "property_street", F.concat_ws(" ", city_state, "property_zip")
    )
