"""Jobs that each expose an intermediate result of an export run, for debugging unexpected rows."""

from lotline.plans.steps.exporting import (
    highest_account_number,
    import_as_written,
    known_records,
    mail_merge_as_written,
    old_lines_with_new,
    street_survivors,
)
from lotline.plans.steps.extracting import (
    enriched_parcels,
    extract_line_index,
    final_year_assessments,
    latest_deed_entries,
    repeated_extract_rows,
    roll_years,
)
from lotline.plans.steps.pulling import expected_pull_sizes, feature_page_places

__all__ = [
    "enriched_parcels",
    "expected_pull_sizes",
    "extract_line_index",
    "feature_page_places",
    "final_year_assessments",
    "highest_account_number",
    "import_as_written",
    "known_records",
    "latest_deed_entries",
    "mail_merge_as_written",
    "old_lines_with_new",
    "repeated_extract_rows",
    "roll_years",
    "street_survivors",
]
