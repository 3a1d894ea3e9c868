"""Jobs that keep account ids stable across runs and audit the ids in earlier exports."""

from lotline.plans.accounts.audit import (
    account_identity_groups,
    parcel_account_numbers,
    registry_conflicts,
    reverse_id_registry,
)
from lotline.plans.accounts.registry import (
    assign_stable_ids,
    id_registry,
    registry_successive_runs,
)

__all__ = [
    "account_identity_groups",
    "assign_stable_ids",
    "id_registry",
    "parcel_account_numbers",
    "registry_conflicts",
    "registry_successive_runs",
    "reverse_id_registry",
]
