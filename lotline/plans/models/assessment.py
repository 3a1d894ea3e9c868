"""Models that predict a parcel's assessed value and property class."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotline.operators.lookups import Lookup
from lotline.operators.numbering import with_row_number
from lotline.plans.models.features import (
    parcel_traits,
    with_code_effects,
    with_features,
)
from lotline.schemas import PARCEL_KEY
from lotline.scratch import checkpoint
from lotline.sources.tables import read_roll

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = ["swis", "bldg_style", "sewer_type", "water_supply"]

# Each tree node stores a count per class and bin, so use fewer bins when there are many classes.
_MAX_COUNT_ROWS = 100_000

# The logarithm of the largest value that the roll can store.
MAX_LOG_VALUE = 43.0


def _log_size_features() -> dict[str, Column]:
    # log(0) returns null, which is intended: the roll uses 0 for "not measured".
    return {name: F.log(name) for name in ("front", "depth", "acres", "nbr_bedrooms")}


def predict_values(parcels: DataFrame) -> DataFrame:
    """Add `predicted_av` to `parcel_traits` using log-linear regression on non-value features.

    Class, district and size have multiplicative effects, so the log value is roughly linear.
    Target encoding confounds category effects with size, so a second fit adds the first fit's
    per-category residuals. Each fit solves the normal equations in a single pass over the data.
    """
    is_training = ~F.col("held_out") & (F.col("total_av") > 0)
    if parcels.filter(is_training).isEmpty():
        return parcels.withColumn("predicted_av", F.lit(1.0))

    fitted = parcels.withColumns({"label": F.log("total_av"), "prediction": F.lit(0.0)})
    effects = []
    for name in ("average", "correction"):
        residual = {name: F.col("label") - F.col("prediction")}
        encoded = with_code_effects(
            fitted, is_training, [*CATEGORICAL_COLUMNS, "known_class"], **residual
        )
        effects.append(name)
        assembled = with_features(
            checkpoint(encoded.drop("prediction")), effects, _log_size_features()
        )
        model = LinearRegression(solver="normal", regParam=0.001).fit(
            assembled.filter(is_training)
        )
        fitted = model.transform(assembled).drop("features")
    log_value = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_VALUE))
    return fitted.select(
        *parcels.columns, F.rint(F.exp(log_value)).alias("predicted_av")
    )


def evaluate_value_predictions(predictions: DataFrame) -> Row:
    """Return the holdout mean absolute log error of the model and a training-median baseline."""
    labelled = predictions.filter(F.col("total_av") > 0)
    median = (
        labelled.filter(~F.col("held_out"))
        .agg(F.percentile_approx("total_av", 0.5))
        .first()[0]
    )
    estimates = {"model": F.col("predicted_av"), "baseline": F.lit(median)}
    errors = (
        F.avg(F.abs(F.log(estimate / F.col("total_av"))))
        for estimate in estimates.values()
    )
    return labelled.filter("held_out").agg(*errors).toDF(*estimates).first()


def assessed_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current assessment's value from land, building, class and district features."""
    predictions = predict_values(checkpoint(parcel_traits(read_roll(spark, data_dir))))
    result = checkpoint(
        predictions.select(*PARCEL_KEY, "held_out", "total_av", "predicted_av")
    )
    log.info(
        "held-out log error %s, against %s for the training median",
        *evaluate_value_predictions(result),
    )
    return result


def predict_classes(parcels: DataFrame) -> DataFrame:
    """Add `predicted_class` to `parcel_traits` using a decision tree on non-class features.

    A tree suits classes defined by thresholds, such as vacant, three bedrooms or over an acre.
    Tree depth and bin count scale with the number of classes so that every class seen in training
    can be predicted. The prediction is null if there are no training rows.
    """
    is_training = ~F.col("held_out") & F.col("known_class").isNotNull()
    class_counts = (
        parcels.filter(is_training).groupBy(F.col("known_class").alias("class")).count()
    )
    ranked = with_row_number(class_counts, [F.desc("count"), "class"], "place")
    classes = Lookup(ranked.select("class", (F.col("place") - 1.0).alias("label")))
    if classes.count < 2:
        only_class = classes.rows.first()["class"] if classes.count else None
        return parcels.withColumn("predicted_class", F.lit(only_class).cast("string"))

    numeric_features = {
        **_log_size_features(),
        "land_av": F.log("land_av"),
        "total_av": F.log("total_av"),
        "land_share": F.try_divide("land_av", "total_av"),
    }
    labelled = parcels.withColumn("class", F.col("known_class"))
    labelled = classes.joined_to(labelled, ["class"], "left")
    targets = {
        "to_rare": F.log1p("label"),
        "to_commonest": (F.col("label") == 0).cast("double"),
    }
    encoded = checkpoint(
        with_code_effects(labelled, is_training, CATEGORICAL_COLUMNS, **targets)
    )
    assembled = with_features(encoded, list(targets), numeric_features)
    # The tree samples rows to pick splits; fixed partitioning and order make that deterministic.
    training = (
        assembled.filter(is_training)
        .repartition(parcels.sparkSession.sparkContext.defaultParallelism, *PARCEL_KEY)
        .sortWithinPartitions(*PARCEL_KEY)
        .withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": classes.count}}
        )
    )
    tree = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=classes.count.bit_length() + 4,
        maxBins=max(32, min(4 * classes.count, _MAX_COUNT_ROWS // classes.count)),
        minInstancesPerNode=5,
        seed=1,
    )
    predictions = tree.fit(training.select("features", "label")).transform(assembled)
    predicted_labels = predictions.select(
        *parcels.columns, F.col("prediction").alias("label")
    )
    decoded = classes.joined_to(predicted_labels, ["label"])
    return decoded.select(*parcels.columns, F.col("class").alias("predicted_class"))


def evaluate_class_predictions(predictions: DataFrame) -> Row:
    """Return the holdout accuracy of the model and a majority-class baseline."""
    labelled = predictions.filter(F.col("known_class").isNotNull())
    counts = labelled.filter(~F.col("held_out")).groupBy("known_class").count()
    majority_class = [
        row.known_class
        for row in counts.orderBy(F.desc("count"), "known_class").take(1)
    ]
    matches = {
        "model": F.col("predicted_class") == F.col("known_class"),
        "baseline": F.col("known_class").isin(majority_class),
    }
    accuracies = (
        F.avg(is_correct.cast("int")).alias(name)
        for name, is_correct in matches.items()
    )
    return labelled.filter("held_out").agg(*accuracies).first()


def property_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current assessment's class from size, building, utility and value features."""
    predictions = predict_classes(checkpoint(parcel_traits(read_roll(spark, data_dir))))
    result = checkpoint(
        predictions.select(*PARCEL_KEY, "held_out", "known_class", "predicted_class")
    )
    log.info(
        "held-out accuracy %s, against %s for the commonest class",
        *evaluate_class_predictions(result),
    )
    return result
