"""Per-municipality import settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from lotline.functions.keys import ACCOUNT_PREFIX


@dataclass(frozen=True)
class ImportSettings:
    """Settings for a property import.

    Attributes:
        municipality: The town to import, exactly as the feed names it; None imports the whole county.
        city: The city written on every row. Defaults to the municipality name in title case.
        state: The state written on every row.
        account_type: The account type for the downstream application to create.
        id_prefix: The prefix before the serial number in account ids.
        prefix_new_ids: If False, new ids have no prefix. Existing prefixed ids are still read.
        match_null_keys: If True, points with a null print key match the first parcel with a null key.
        address_key: The columns that uniquely identify an import row. Add "property_zip" to
            distinguish identical street addresses in different ZIPs.
        headers: Mapping from internal column names to output headers, applied to both exports.
    """

    municipality: str | None = "MAIN CITY"
    city: str | None = None
    state: str = "NY"
    account_type: str = "PROP"
    id_prefix: str = ACCOUNT_PREFIX
    prefix_new_ids: bool = True
    match_null_keys: bool = False
    address_key: tuple[str, ...] = ("property_city", "property_street")
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def printed_city(self) -> str | None:
        """The city written on every row, or None if each row uses its point's municipality."""
        return self.city or (self.municipality and self.municipality.title())


MAIN_CITY = ImportSettings()
WHOLE_COUNTY = ImportSettings(municipality=None)
