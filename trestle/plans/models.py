"""Learned answers over current bridges, fitted with Spark ML.

Every fit is distributed (each optimizer step is a Spark aggregation over the
partitions); only model coefficients reach the driver.  Train/test splits are
decided by a seeded hash of the bridge id, so they are repeatable and
independent of partitioning.

* ``bridge_segments``: k-means over standardized age, traffic, size and risk.
* ``poor_condition_model``: logistic regression of poor condition on age,
  traffic, material, design and spans; every current bridge is scored.
* ``risk_weight_calibration``: least-squares weights per code so that an
  additive score tracks the recorded structural evaluation.
* ``traffic_forecast_model``: linear regression of log future traffic on log
  current traffic, count year, lanes, truck share and state; forecasts fill
  the bridges whose future traffic is unknown.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.lenient import rating
from trestle.plans import spec
from trestle.plans.condition import POOR_AT, rated_current_gold
from trestle.plans.layers import (
    GOLD_INPUTS,
    current_gold,
    current_records_of,
    gold_of,
    inventory,
    read_code_tables,
    silver_of,
)
from trestle.plans.sampling import sample_draw
from trestle.session import reliable_checkpoint

AS_OF_YEAR = 2025
HOLDOUT = 0.2
SEED = 11


def _age() -> F.Column:
    y = F.col("year_built")
    return F.when((y > 0) & (y <= AS_OF_YEAR), F.lit(AS_OF_YEAR) - y)


def _is_test() -> F.Column:
    return sample_draw(spec.KEY, SEED) < HOLDOUT


def bridge_segments_of(current: DataFrame, k: int = 6) -> DataFrame:
    feats = current.select(
        spec.KEY,
        "state_code",
        _age().alias("age"),
        F.when(F.col("daily_traffic") > 0, F.col("daily_traffic")).alias("daily_traffic"),
        F.when(F.col("lanes") > 0, F.col("lanes")).alias("lanes"),
        F.when(F.col("spans") > 0, F.col("spans")).alias("spans"),
        "risk",
    )
    measures = ["age", "daily_traffic", "lanes", "spans", "risk"]
    complete = reduce(and_, [F.col(c).isNotNull() for c in measures])
    known = {f"known_{c}": F.coalesce(F.col(c), F.lit(0)) for c in measures}
    known["known_daily_traffic"] = F.log1p(known["known_daily_traffic"])
    feats = reliable_checkpoint(feats.withColumns(known))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(known), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment", maxIter=30),
        ]
    )
    model = pipeline.fit(feats.where(complete))
    # Bridges lacking a measure keep their row with a NULL segment.
    segment = F.when(complete, F.col("segment").cast("int")).alias("segment")
    return model.transform(feats).select(spec.KEY, "state_code", *measures, segment)


def bridge_segments(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Segments of current bridges with similar age, traffic, size and risk (k-means)."""
    needed = ["state_code", "year_built", "daily_traffic", "lanes", "spans"]
    return bridge_segments_of(current_gold(spark, source_dir, needed), k)


def poor_condition_model_of(rated_gold: DataFrame) -> DataFrame:
    low = F.col("lowest_rating")
    data = rated_gold.select(
        spec.KEY,
        "state_code",
        F.coalesce(_age(), F.lit(0)).cast("double").alias("age"),
        _age().isNull().cast("double").alias("age_unknown"),
        F.log1p(F.greatest(F.col("daily_traffic"), F.lit(0))).alias("log_traffic"),
        F.col("material_code").cast("string").alias("material"),
        F.col("design_code").cast("string").alias("design"),
        F.col("spans").cast("double").alias("spans"),
        F.when(low.isNotNull(), (low <= POOR_AT).cast("double")).alias("poor"),
        _is_test().alias("held_out"),
    )
    stages = [
        # Every code that occurs is a category of its own; codes met later share one for unknown ones.
        StringIndexer(inputCols=["material", "design"], outputCols=["material_idx", "design_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["material_idx", "design_idx"], outputCols=["material_vec", "design_vec"],
                      handleInvalid="keep"),
        VectorAssembler(
            inputCols=["age", "age_unknown", "log_traffic", "spans", "material_vec", "design_vec"], outputCol="features"
        ),
        LogisticRegression(featuresCol="features", labelCol="poor", maxIter=50, regParam=0.01),
    ]
    # Every step of the fit reads these few columns, so they are computed once.
    data = reliable_checkpoint(data)
    train = data.where(F.col("poor").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=stages).fit(train)
    return model.transform(data).select(
        spec.KEY,
        "state_code",
        (F.col("poor") == 1.0).alias("poor"),
        vector_to_array("probability")[1].alias("poor_probability"),
        (F.col("prediction") > 0.5).alias("predicted_poor"),
        "held_out",
    )


def poor_condition_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of poor condition for every current bridge, from a logistic model.

    ``poor`` is the recorded label (NULL when unrated); ``held_out`` marks
    bridges kept out of training for evaluation.
    """
    return poor_condition_model_of(
        rated_current_gold(spark, source_dir, ["state_code", "year_built", "daily_traffic", "design_code", "spans"])
    )


# Score terms whose codes get a fitted weight, with the gold column holding the code.
CALIBRATED_TERMS = {
    "historic": "historic_code",
    "restriction": "restriction_code",
    "material": "material_code",
    "fracture": "fracture_code",
}
CURRENT_WEIGHT = {
    "historic": "historic_code",
    "restriction": "restriction_weight",
    "material": "material_weight",
    "fracture": "fracture_weight",
}


def risk_weight_calibration_of(current: DataFrame) -> DataFrame:
    """One row per (term, code): rows, the weight in use and the fitted weight.

    Target: ``9 - structural_eval`` (0 best .. 9 worst) for scored bridges
    with a recorded evaluation.  Codes are one-hot features of an ordinary
    least-squares fit; the fitted weights are shifted so each term's smallest
    weight is 0 and the intercept absorbs the rest.
    """
    spark = current.sparkSession
    ev = F.col("recorded_eval")
    scored = current.where(F.col("risk").isNotNull() & (ev >= 0) & (ev <= 9))
    coded = scored.select(
        (F.lit(9) - ev).cast("double").alias("target"),
        *[F.col(c).cast("string").alias(t) for t, c in CALIBRATED_TERMS.items()],
        *[F.col(c).alias(f"{t}_weight") for t, c in CURRENT_WEIGHT.items()],
    )
    coded = reliable_checkpoint(coded)
    # The code vocabulary per term: a handful of rows per code table.
    levels = {}
    for t in CALIBRATED_TERMS:
        rows = coded.groupBy(t).agg(F.count(F.lit(1)).alias("n"), F.first(f"{t}_weight").alias("w")).collect()
        levels[t] = sorted(rows, key=lambda r: r[t])
    indicator_cols = []
    names = []
    for t, rows in levels.items():
        for r in rows[1:]:
            indicator_cols.append((F.col(t) == r[t]).cast("double").alias(f"{t}={r[t]}"))
            names.append((t, r[t]))
    design = coded.select("target", *indicator_cols)
    features = VectorAssembler(inputCols=[f"{t}={c}" for t, c in names], outputCol="features").transform(design)
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.0, solver="normal").fit(features)
    fitted = dict(zip(names, model.coefficients.toArray().tolist()))
    least = {t: min(fitted.get((t, r[t]), 0.0) for r in rows) for t, rows in levels.items() if rows}
    out = []
    for t, rows in levels.items():
        for r in rows:
            weight = None if r["w"] is None else int(r["w"])
            out.append((t, r[t], int(r["n"]), weight, float(fitted.get((t, r[t]), 0.0) - least[t])))
    schema = "term string, code string, rows bigint, current_weight int, fitted_weight double"
    return spark.createDataFrame(out, schema)


def risk_weight_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code weights fitted so that the additive score tracks structural evaluations."""
    current = current_records_of(inventory(spark, source_dir), [*GOLD_INPUTS, "structural_eval"])
    # Silver fills unknown evaluations with 0, the worst grade; only recorded ones are a target.
    current = current.withColumn("recorded_eval", rating("structural_eval"))
    return risk_weight_calibration_of(gold_of(silver_of(current, report=False), read_code_tables(spark, source_dir), validate=True))


def traffic_forecast_model_of(current: DataFrame) -> DataFrame:
    known = (F.col("future_traffic") > 0) & (F.col("daily_traffic") > 0)
    data = current.select(
        spec.KEY,
        "state_code",
        "daily_traffic",
        F.when(F.col("future_traffic") > 0, F.col("future_traffic")).alias("future_traffic"),
        F.log1p(F.greatest(F.col("daily_traffic"), F.lit(0))).alias("log_daily"),
        F.when(F.col("traffic_year") > 0, F.col("traffic_year") - 2000)
        .otherwise(F.lit(0))
        .cast("double")
        .alias("year"),
        F.col("lanes").cast("double").alias("lanes"),
        F.col("truck_traffic").cast("double").alias("truck"),
        F.col("state_code").cast("string").alias("state"),
        F.when(known, F.log1p(F.col("future_traffic"))).alias("log_future"),
        _is_test().alias("held_out"),
    )
    stages = [
        StringIndexer(inputCol="state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_daily", "year", "lanes", "truck", "state_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_future", regParam=0.001),
    ]
    data = reliable_checkpoint(data)
    train = data.where(F.col("log_future").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=stages).fit(train)
    predicted = model.transform(data.withColumn("log_future", F.coalesce(F.col("log_future"), F.lit(0.0))))
    forecast = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return predicted.select(
        spec.KEY,
        "state_code",
        "daily_traffic",
        "future_traffic",
        forecast.alias("forecast_traffic"),
        F.coalesce(F.col("future_traffic").cast("double"), forecast).alias("future_traffic_filled"),
        F.col("future_traffic").isNull().alias("is_forecast"),
        "held_out",
    )


def traffic_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Future daily traffic learned from current traffic; forecasts fill the unknown values."""
    needed = ["state_code", "daily_traffic", "future_traffic", "traffic_year", "lanes", "truck_traffic"]
    return traffic_forecast_model_of(current_gold(spark, source_dir, needed))
