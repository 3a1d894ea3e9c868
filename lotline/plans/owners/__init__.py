"""Owner jobs: mailing addresses, holdings and entity resolution."""

from lotline.plans.owners.duplicates import owner_entity_resolution, similar_owner_pairs
from lotline.plans.owners.holdings import (
    approx_distinct_owners,
    landlord_networks,
    top_owner_portfolios,
)
from lotline.plans.owners.mail import (
    absentee_owners,
    approx_frequent_mail_addresses,
    owner_mailing_blocks,
    undeliverable_owner_mail,
)

__all__ = [
    "absentee_owners",
    "approx_distinct_owners",
    "approx_frequent_mail_addresses",
    "landlord_networks",
    "owner_entity_resolution",
    "owner_mailing_blocks",
    "similar_owner_pairs",
    "top_owner_portfolios",
    "undeliverable_owner_mail",
]
