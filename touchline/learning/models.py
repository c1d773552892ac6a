"""Models learned from player skills with Spark ML.

Training and scoring are distributed Spark ML pipelines: missing skills are
imputed with column means learned on the training rows, features are
assembled into vectors and standardized, and the estimators (multinomial logistic
regression, linear regression, k-means) fit on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.money import money_euros
from touchline.operators.cleaning import cleaned_players
from touchline.schema import SKILLS
from touchline.sources.tables import read_players


def held_out(df: DataFrame, modulus: int = 5) -> DataFrame:
    """Rows kept out of training: player_id divisible by ``modulus``."""
    return df.where(F.col("player_id") % modulus == 0)


def training(df: DataFrame, modulus: int = 5) -> DataFrame:
    return df.where(F.col("player_id") % modulus != 0)


def _with_features(df: DataFrame, learned_from: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``features``: a vector of the columns, missing values set to the
    mean over ``learned_from``, and of the row's count of missing values.

    Estimators turn the rows into vectors once for every pass they make, so
    this is a single array expression, not a stage of its own per step."""
    means = learned_from.agg(*[F.avg(c) for c in columns]).first()
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(mean or 0.0)) for c, mean in zip(columns, means)]
    missing = F.size(F.filter(F.array(*columns), lambda value: value.isNull()))
    return df.withColumn("features", array_to_vector(F.array(*imputed, missing.cast("double"))))


def _scaler() -> StandardScaler:
    """Standardize ``features`` for estimators that don't center them themselves."""
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)


def position_from_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position code from the 34 skills with a multinomial
    logistic regression trained on rows whose player_id is not divisible by
    5; report predictions for the held-out rows."""
    cleaned = cleaned_players(read_players(spark, data_dir))
    featured = _with_features(cleaned, training(cleaned), SKILLS)
    indexer = StringIndexer(inputCol="position", outputCol="label", handleInvalid="keep")
    model = Pipeline(
        stages=[
            indexer,
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001, family="multinomial"),
        ]
    ).fit(training(featured))
    labels = model.stages[0].labels
    scored = model.transform(held_out(featured))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return decoded.select("player_id", "position", "predicted")


VALUE_FEATURES = ["age", "overall", "potential", *SKILLS]


def value_from_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the natural log of market value in euros from age, ratings
    and skills (linear regression with rating interactions); rows need a
    positive value. Trained on rows whose player_id is not divisible by 5,
    reported for the held-out rows."""
    cleaned = cleaned_players(read_players(spark, data_dir))
    valued = cleaned.withColumn("_euros", money_euros("value")).where(F.col("_euros") > 0)
    with_terms = valued.withColumns(
        {
            "overall_sq": F.col("overall") * F.col("overall"),
            "age_sq": F.col("age") * F.col("age"),
            "overall_age": F.col("overall") * F.col("age"),
            "potential_gap": F.col("potential") - F.col("overall"),
            "label": F.log(F.col("_euros")),
        }
    )
    columns = [*VALUE_FEATURES, "overall_sq", "age_sq", "overall_age", "potential_gap"]
    featured = _with_features(with_terms, training(with_terms), columns)
    model = Pipeline(
        stages=[_scaler(), LinearRegression(featuresCol="scaled", labelCol="label", regParam=0.0)]
    ).fit(training(featured))
    scored = model.transform(held_out(featured))
    return scored.select(
        "player_id", F.col("label").alias("actual_log_value"), F.col("prediction").alias("predicted_log_value")
    )


def player_role_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster cleaned rows by standardized skill profile with k-means and
    report each row's cluster, with the cluster's most common position code
    as a role label, so roles can be compared across position codes."""
    cleaned = cleaned_players(read_players(spark, data_dir))
    featured = _with_features(cleaned, cleaned, SKILLS)
    model = Pipeline(
        stages=[_scaler(), KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed)]
    ).fit(featured)
    assigned = model.transform(featured).select("player_id", "position", "overall", F.col("cluster").cast("int"))
    role = (
        assigned.groupBy("cluster", "position")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("cluster")
        .agg(
            F.min_by("position", F.struct(-F.col("_n"), F.col("position"))).alias("cluster_role"),
            F.sum("_n").alias("cluster_size"),
        )
    )
    # One row per cluster: a shuffle by cluster would send a k-th of all rows to one task.
    return assigned.join(F.broadcast(role), "cluster").select("player_id", "position", "overall", "cluster", "cluster_role", "cluster_size")
