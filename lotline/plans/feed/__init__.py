"""Ingestion, decoding and validation of the county address feed."""

from lotline.plans.feed.checks import (
    feature_flatten,
    feed_count_reconcile,
    feed_page_plan,
    feed_schema_drift,
)

__all__ = [
    "feature_flatten",
    "feed_count_reconcile",
    "feed_page_plan",
    "feed_schema_drift",
]
