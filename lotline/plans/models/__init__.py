"""Models that impute missing roll values and address links.

Each model holds out 20% of its rows from training, predicts for all rows, and logs its metrics on
the holdout set.
"""

from lotline.plans.models.assessment import assessed_value_model, property_class_model

__all__ = ["assessed_value_model", "property_class_model"]
