"""Link address points to parcels, audit the links and propose matches for unlinked records."""

from lotline.plans.linking.audit import (
    address_disagreements,
    approx_print_key_overlap,
    link_coverage,
    point_dispositions,
    print_key_collisions,
    street_collisions,
)
from lotline.plans.linking.link import link_addresses, roll_by_print_key
from lotline.plans.linking.repair import (
    relink_by_clean_key,
    relink_by_nearest_parcel,
    relink_by_similar_street,
    relink_proposals,
    unmatched_parcel_fallback,
)

__all__ = [
    "address_disagreements",
    "approx_print_key_overlap",
    "link_addresses",
    "link_coverage",
    "point_dispositions",
    "print_key_collisions",
    "relink_by_clean_key",
    "relink_by_nearest_parcel",
    "relink_by_similar_street",
    "relink_proposals",
    "roll_by_print_key",
    "street_collisions",
    "unmatched_parcel_fallback",
]
