"""Jobs for the property import, the mail merge and their derived outputs."""

from lotline.plans.exports.account_table import account_table_upsert, import_delta
from lotline.plans.exports.handover import export_handover, legacy_account_crosswalk
from lotline.plans.exports.imports import (
    county_wide_import,
    mail_merge,
    property_import,
)
from lotline.plans.exports.letters import owner_letter_bundles, review_sample
from lotline.plans.exports.refresh import (
    parcel_renumber_chains,
    snapshot_refresh,
    snapshot_side_by_side,
)

__all__ = [
    "account_table_upsert",
    "county_wide_import",
    "export_handover",
    "import_delta",
    "legacy_account_crosswalk",
    "mail_merge",
    "owner_letter_bundles",
    "parcel_renumber_chains",
    "property_import",
    "review_sample",
    "snapshot_refresh",
    "snapshot_side_by_side",
]
