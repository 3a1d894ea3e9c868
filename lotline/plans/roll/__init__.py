"""Assessment roll jobs: ownership, deeds, values, the flat extract and data quality checks."""

from lotline.plans.roll.deeds import deed_disagreements, latest_deeds
from lotline.plans.roll.extract import (
    extract_fanout_causes,
    roll_extract,
    roll_extract_wide,
)
from lotline.plans.roll.ownership import (
    additional_owners,
    ownership_changes,
    ownership_history,
    primary_owners,
)
from lotline.plans.roll.quality import (
    owner_column_profile,
    roll_integrity_check,
    table_shapes,
)
from lotline.plans.roll.snapshots import csv_cache_round_trip, roll_street_lookup
from lotline.plans.roll.values import (
    approx_value_quantiles,
    assessment_changes,
    named_query_run,
    roll_totals,
    saved_script_run,
)

__all__ = [
    "additional_owners",
    "approx_value_quantiles",
    "assessment_changes",
    "csv_cache_round_trip",
    "deed_disagreements",
    "extract_fanout_causes",
    "latest_deeds",
    "named_query_run",
    "owner_column_profile",
    "ownership_changes",
    "ownership_history",
    "primary_owners",
    "roll_extract",
    "roll_extract_wide",
    "roll_integrity_check",
    "roll_street_lookup",
    "roll_totals",
    "saved_script_run",
    "table_shapes",
]
