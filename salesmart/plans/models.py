"""Models over the feeds, trained and applied with Spark MLlib.

* :func:`cancellation_risk_model` - logistic regression scoring each
  domestic order line's chance of being cancelled from its channel, service
  level, category, size, style and buyer type.
* :func:`sku_price_clusters` - k-means over each listing's price profile
  across the eight marketplaces.

Both train on the whole input (an order line counts once, in its latest state); MLlib
spreads the gradient and centroid passes over the executors, and only the
fitted coefficients or centroids reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import quoted
from salesmart.plans.cleaning import PLATFORMS
from salesmart.plans.order_feed import latest_order_line_status

# Order-line attributes the cancellation model learns from.
# All but the style take few values; styles grow with the catalog and are hashed.
FEW_VALUED_FEATURES = ["fulfilment", "sales_channel", "ship_service_level", "category", "size", "b2b"]
STYLE_BUCKETS = 1 << 14


def _held_out(key: str, folds: int = 5) -> Column:
    """A stable one-in-``folds`` split by hashing ``key``, so an order stays on one side."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)) == 0


def risk_training_rows(raw: DataFrame) -> DataFrame:
    """One row per order line, in its latest state, with normalized features and the cancelled label.

    Text features are trimmed and case-folded (NULL becomes ``unknown``);
    the buyer type is the parsed business flag.
    """
    lines = latest_order_line_status(raw)
    feats = [
        F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("unknown")).alias(c)
        for c in [*FEW_VALUED_FEATURES, "style"] if c != "b2b"
    ]
    b2b = F.coalesce(F.col("b2b").try_cast("boolean").cast("string"), F.lit("unknown")).alias("b2b")
    label = (F.lower(F.trim("status")) == F.lit("cancelled")).cast("double").alias("label")
    return lines.select("row_no", "order_id", "sku", *feats, b2b, label, _held_out("order_id").alias("held_out"))


def fit_cancellation_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the feature encoding, one pass for all columns, and a logistic regression on training rows."""
    numbers, vectors = ([f"{c}_{x}" for c in FEW_VALUED_FEATURES] for x in ("idx", "vec"))
    indexer = StringIndexer(inputCols=FEW_VALUED_FEATURES, outputCols=numbers, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=numbers, outputCols=vectors, handleInvalid="keep")
    hasher = FeatureHasher(inputCols=["style"], outputCol="style_vec", numFeatures=STYLE_BUCKETS)
    assembler = VectorAssembler(inputCols=[*vectors, "style_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, hasher, assembler, lr]).fit(training)


def cancellation_risk_model(raw: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Score every order line's cancellation probability.

    The model is fitted on the lines whose order is not in the held-out fifth
    and applied to all lines; ``held_out`` marks the lines it never saw, so
    callers can measure accuracy on them.
    """
    rows = risk_training_rows(raw)
    model = fit_cancellation_model(rows.where(~F.col("held_out")), reg_param)
    scored = model.transform(rows)
    return scored.select(
        "row_no", "order_id", "sku",
        F.col("label").cast("boolean").alias("Cancelled"),
        vector_to_array("probability")[1].alias("Cancel_Probability"),
        "held_out",
    )


def price_profiles(pricing: DataFrame) -> DataFrame:
    """Listings with at least one price, as log prices with gaps filled by the listing mean."""
    present = sum(quoted(p).isNotNull().cast("int") for p in PLATFORMS)
    total = sum(F.coalesce(quoted(p).cast("double"), F.lit(0.0)) for p in PLATFORMS)
    mean = total / present
    filled = [F.log1p(F.coalesce(quoted(p).cast("double"), mean)).alias(f"_p{i}") for i, p in enumerate(PLATFORMS)]
    return pricing.where(present > 0).select(
        "index", "Sku", mean.alias("Mean_Price"), present.alias("Priced_Platforms"), *filled
    )


def sku_price_clusters(pricing: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each priced listing to one of ``k`` clusters of similar price profiles.

    Profiles are the log prices per platform, a missing price taking the
    listing's mean.  Listings without any price get no cluster.
    """
    profiles = price_profiles(pricing)
    assembled = VectorAssembler(inputCols=[f"_p{i}" for i in range(len(PLATFORMS))], outputCol="features").transform(
        profiles
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(assembled)
    return model.transform(assembled).select(
        "index", "Sku", F.col("cluster").cast("int").alias("cluster"), "Mean_Price", "Priced_Platforms"
    )
