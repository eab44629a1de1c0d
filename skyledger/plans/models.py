"""Learned models over the observation history (Spark MLlib, JVM-side).

Each model trains on an earlier period and is evaluated on a later one, so a
prediction never uses what it predicts. Where a simple baseline (persistence,
the most frequent label) must not be beaten by a worse model, a validation slice
of the training period decides between the model and that baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (Imputer, IndexToString, PolynomialExpansion, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, hour_of
from skyledger.operators.sequence import shift_within
from skyledger.plans import gold
from skyledger.sources import tables
from skyledger.session import checkpointed

CITY, TS = gold.CITY, gold.TS
QUARTER_START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
LAST_MONTH_START = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _before(cut: dt.datetime):
    return F.col(TS) < F.lit(cut)


def climate_clusters(history: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster cities by mean temperature, mean daily range, humidity and pressure."""
    obs = gold.observations(history)
    daily = gold.thermal_amplitude(obs).groupBy(CITY).agg(F.avg("amplitude").alias("amplitude_mean"))
    means = obs.groupBy(CITY).agg(F.avg("temperatura").alias("temp_mean"),
                                  F.avg("humidity").alias("humidity_mean"),
                                  F.avg("pressure").alias("pressure_mean"))
    features = ["temp_mean", "amplitude_mean", "humidity_mean", "pressure_mean"]
    cities = checkpointed(means.join(daily, CITY, "left"))
    n = cities.count()
    filled = [f"_{c}" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=max(1, min(k, n)), seed=seed)])
    model = pipeline.fit(cities)
    return model.transform(cities).select(CITY, F.col("cluster").cast("int"), *features)


def feels_like_model(history: DataFrame, cut: dt.datetime = QUARTER_START) -> DataFrame:
    """Felt temperature from temperature, humidity and wind speed (quadratic
    terms, linear regression), trained before ``cut`` and predicted after it."""
    feats = ["temperatura", "humidity", "vento_velocidade"]
    rows = history.filter(F.col("feels_like").isNotNull() & F.col(TS).isNotNull())
    for c in feats:
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.select("id", TS, "feels_like", *[F.col(c).cast("double") for c in feats])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="_raw"),
        PolynomialExpansion(degree=2, inputCol="_raw", outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="feels_like", predictionCol="predicted",
                         regParam=1e-6)])
    model = pipeline.fit(rows.filter(_before(cut)))
    return model.transform(rows.filter(~_before(cut))).select("id", "feels_like", "predicted")


def _next_rows(history: DataFrame) -> DataFrame:
    """Each reading with the city's next reading (time order, then id)."""
    obs = (gold.observations(history).filter(F.col("temperatura").isNotNull())
           .select("id", CITY, TS, "temperatura",
                   F.struct(F.col(TS).alias("t"), F.col("temperatura").alias("v")).alias("_cur")))
    nxt = shift_within(obs, [CITY], day_of(TS), [TS, "id"], "_cur", "_next", direction="next")
    return (nxt.filter(F.col("_next").isNotNull())
            .select("id", CITY, TS, "temperatura", F.col("_next.t").alias("next_at"),
                    F.col("_next.v").alias("actual")))


def next_observation_forecast(history: DataFrame, cut: dt.datetime = LAST_MONTH_START) -> DataFrame:
    """Next reading per city from the current one and the city's hour-of-day
    climatology (learned before ``cut``): a linear model of the change. Falls
    back to persistence if that is better on the last training month."""
    rows = _next_rows(history).withColumn("_h", hour_of(TS)).withColumn("_nh", hour_of("next_at"))
    # The target of a city's last row before the cut lies after it.
    known = _before(cut) & (F.col("next_at") < F.lit(cut))
    train = rows.filter(known)
    clim = train.groupBy(CITY, F.col("_h").alias("_k")).agg(F.avg("temperatura").alias("_c"))
    city_mean = train.groupBy(CITY).agg(F.avg("temperatura").alias("_m"))
    clim_now = clim.withColumnRenamed("_k", "_h").withColumnRenamed("_c", "_c_now")
    clim_next = clim.withColumnRenamed("_k", "_nh").withColumnRenamed("_c", "_c_next")
    feat = (rows.join(city_mean, CITY, "left")
            .join(clim_now, [CITY, "_h"], "left")
            .join(clim_next, [CITY, "_nh"], "left"))
    feat = checkpointed(feat.withColumn("_gap_h", (F.unix_seconds("next_at") - F.unix_seconds(TS)) / 3600.0)
            .withColumn("_d_clim", F.coalesce(F.col("_c_next") - F.col("_c_now"), F.lit(0.0)))
            .withColumn("_to_mean", F.coalesce(F.col("_m") - F.col("temperatura"), F.lit(0.0)))
            .withColumn("_gap_c", F.least(F.col("_gap_h"), F.lit(48.0)))
            .withColumn("_mix", F.col("_to_mean") * F.col("_gap_c") / 48.0)
            .withColumn("_delta", F.col("actual") - F.col("temperatura")))
    inputs = ["_d_clim", "_to_mean", "_mix"]
    lr = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_x"),
                          LinearRegression(featuresCol="_x", labelCol="_delta",
                                           predictionCol="_pd", regParam=1e-3)])
    train_f = feat.filter(known)
    valid_cut = cut - dt.timedelta(days=30)
    fit_part = train_f.filter(_before(valid_cut))
    valid = train_f.filter(~_before(valid_cut))
    trial = lr.fit(fit_part).transform(valid)
    errs = trial.agg(F.avg(F.abs(F.col("temperatura") + F.col("_pd") - F.col("actual"))).alias("m"),
                     F.avg(F.abs(F.col("temperatura") - F.col("actual"))).alias("p")).first()
    test = feat.filter(~_before(cut))
    if errs["m"] is not None and errs["p"] is not None and errs["m"] < errs["p"]:
        scored = lr.fit(train_f).transform(test).withColumn("predicted", F.col("temperatura") + F.col("_pd"))
    else:
        scored = test.withColumn("predicted", F.col("temperatura"))
    return scored.select("id", "actual", "predicted")


def condition_classifier(history: DataFrame, cut: dt.datetime = QUARTER_START) -> DataFrame:
    """Main condition from the measurements (random forest; missing values get a
    sentinel and a missing flag). Falls back to the most frequent training label
    if that scores better on the last training month."""
    feats = ["temperatura", "humidity", "pressure", "nuvens_cobertura", "visibilidade",
             "vento_velocidade"]
    rows = history.filter(F.col("weather_main").isNotNull() & F.col(TS).isNotNull())
    cols = []
    for c in feats:
        rows = (rows.withColumn(f"_{c}", F.coalesce(F.col(c).cast("double"), F.lit(-999.0)))
                .withColumn(f"_{c}_missing", F.col(c).isNull().cast("double")))
        cols += [f"_{c}", f"_{c}_missing"]
    rows = checkpointed(rows.select("id", TS, "weather_main", *cols))
    train = rows.filter(_before(cut))
    indexer = StringIndexer(inputCol="weather_main", outputCol="_label").fit(train)
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_x"),
        RandomForestClassifier(featuresCol="_x", labelCol="_label", predictionCol="_p",
                               numTrees=40, maxDepth=10, seed=11,
                               cacheNodeIds=True),  # else each level walks every tree from its root
        IndexToString(inputCol="_p", outputCol="predicted", labels=indexer.labels)])
    majority = indexer.labels[0]
    valid_cut = cut - dt.timedelta(days=30)
    fit_part = indexer.transform(train.filter(_before(valid_cut)))
    valid = train.filter(~_before(valid_cut))
    acc = (forest.fit(fit_part).transform(valid)
           .agg(F.avg((F.col("predicted") == F.col("weather_main")).cast("double")).alias("m"),
                F.avg((F.col("weather_main") == F.lit(majority)).cast("double")).alias("b")).first())
    test = rows.filter(~_before(cut))
    if acc["m"] is not None and acc["b"] is not None and acc["m"] >= acc["b"]:
        scored = forest.fit(indexer.transform(train)).transform(test)
    else:
        scored = test.withColumn("predicted", F.lit(majority))
    return scored.select("id", F.col("weather_main").alias("actual"), "predicted")


def run_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_clusters(tables.history(spark, data_dir))


def run_feels_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return feels_like_model(tables.history(spark, data_dir))


def run_next_observation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_observation_forecast(tables.history(spark, data_dir))


def run_condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_classifier(tables.history(spark, data_dir))
