"""Learned views of the curated listings: price model, superhost classifier, segments.

All three use Spark ML pipelines, so feature building, training and scoring
run as distributed Spark jobs. Held-out listings are those with id % 5 = 0;
models are fitted on the other listings only and then score every listing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.parsing import response_hours
from lodgekit.operators.joins import join_on
from lodgekit.operators.quantiles import group_medians
from lodgekit.plans.curate import REVIEW_SCORES, curated_listings
from lodgekit.plans.listings import newest_rows
from lodgekit.sources import tables

SEED = 7


def is_test(id_col: str = "id"):
    """Held-out rule: listings whose id is a multiple of 5."""
    return (F.col(id_col) % 5) == 0


def with_raw_attributes(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Curated listings joined (by id) to columns of each id's newest raw row."""
    cur = curated_listings(raw)
    extra = newest_rows(raw, columns, keep_null_city=True).select("id", *columns)
    return cur.join(extra, "id", "left")


# Price model ------------------------------------------------------------------------------------

PRICE_FEATURES = ["accommodates", "bedrooms", "bathrooms", "amenities_count", *REVIEW_SCORES]


def price_model_input(raw: DataFrame) -> DataFrame:
    """Priced curated listings with room type, features, log price and the held-out flag."""
    df = with_raw_attributes(raw, ["room_type"]).where(F.col("price").isNotNull() & (F.col("price") > 0))
    return df.select(
        "id",
        F.coalesce("city", F.lit("(none)")).alias("city_key"),
        F.coalesce("room_type", F.lit("(none)")).alias("room_key"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES],
        F.log("price").alias("log_price"),
        is_test().alias("is_test"),
    )


def price_pipeline(learner: str = "gbt") -> Pipeline:
    """Features -> residual of log price against the city's median (shrunk towards zero)."""
    stages = [
        StringIndexer(inputCols=["room_key"], outputCols=["room_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["room_ix"], outputCols=["room_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["room_vec", *PRICE_FEATURES], outputCol="raw_features", handleInvalid="keep"),
    ]
    if learner == "linear":
        stages += [
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="residual", regParam=0.3, elasticNetParam=0.0),
        ]
    else:
        stages.append(
            GBTRegressor(
                featuresCol="raw_features", labelCol="residual", maxDepth=3, maxIter=40, stepSize=0.05,
                minInstancesPerNode=5, seed=SEED,
            )
        )
    return Pipeline(stages=stages)


def price_model(raw: DataFrame, learner: str = "gbt") -> DataFrame:
    """(id, is_test, predicted_price) for every curated listing with a positive USD price.

    The model starts from the exact median training price of the listing's
    city (the overall training median for a city without training rows) and
    learns, from room type, capacity, amenities and ratings, how far a
    listing's log price sits from it. Small boosting steps keep the
    correction conservative where training rows are few; predictions are
    always positive.
    """
    data = price_model_input(raw)
    train = data.where(~F.col("is_test"))
    city_median = group_medians(train, ["city_key"], {"city_median": F.exp("log_price")})
    # Fallback for cities without training rows: one sketched scalar.
    overall = train.agg(F.percentile_approx(F.exp("log_price"), 0.5, 10000)).first()[0]
    base = (
        join_on(data, city_median, ["city_key"], "left")
        .withColumn("base_log", F.log(F.coalesce(F.col("city_median"), F.lit(overall))))
        .withColumn("residual", F.col("log_price") - F.col("base_log"))
    )
    model = price_pipeline(learner).fit(base.where(~F.col("is_test")))
    scored = model.transform(base)
    return scored.select("id", "is_test", F.exp(F.col("base_log") + F.col("prediction")).alias("predicted_price"))


# Superhost classifier ---------------------------------------------------------------------------

SUPERHOST_FEATURES = ["response_hours", "host_response_rate", "host_acceptance_rate", *REVIEW_SCORES, "log_reviews"]


def superhost_input(raw: DataFrame) -> DataFrame:
    """Curated listings with a t/f superhost flag, their features, label and held-out flag."""
    df = with_raw_attributes(raw, ["host_is_superhost"]).where(F.col("host_is_superhost").isin("t", "f"))
    return df.select(
        "id",
        F.coalesce(response_hours("host_response_time").cast("double"), F.lit(96.0)).alias("response_hours"),
        "host_response_rate",
        "host_acceptance_rate",
        *REVIEW_SCORES,
        F.log1p(F.col("number_of_reviews").cast("double")).alias("log_reviews"),
        (F.col("host_is_superhost") == "t").cast("double").alias("label"),
        is_test().alias("is_test"),
    )


def superhost_classifier(raw: DataFrame) -> DataFrame:
    """(id, is_test, score) for every curated listing with a t/f superhost flag; score in [0, 1]."""
    data = superhost_input(raw)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SUPERHOST_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=40, seed=SEED),
        ]
    )
    model = pipeline.fit(data.where(~F.col("is_test")))
    scored = model.transform(data)
    return scored.select("id", "is_test", vector_to_array("probability")[1].alias("score"))


# Segments ---------------------------------------------------------------------------------------

SEGMENT_FEATURES = ["log_price", "accommodates", "bedrooms", "bathrooms", "amenities_count", "review_scores_rating"]


def listing_segments(listings: DataFrame, k: int = 6) -> DataFrame:
    """Market segments of curated listings with a USD price: k-means on standardised features.

    Returns each listing's segment and the features it was placed by.
    """
    data = listings.where(F.col("price").isNotNull() & (F.col("price") > 0)).select(
        "id",
        "city",
        "price",
        F.log("price").alias("log_price"),
        *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES[1:]],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select(
        "id", "city", F.col("segment").cast("int").alias("segment"), "price", *SEGMENT_FEATURES[1:]
    )


def run_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_model(tables.listing_snapshots(spark, base_dir))


def run_superhost_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return superhost_classifier(tables.listing_snapshots(spark, base_dir))


def run_listing_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_segments(curated_listings(tables.listing_snapshots(spark, base_dir)))
