"""Profitability model: logistic regression over the feature table (MLlib).

Training rows are selected targets with a known 0/1 outcome. Features are the
numeric columns of the feature table, standardised; missing values are 0.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetrix.operators.running import running_total
from telemetrix.schema import FEATURE_COLUMNS, STRING_FEATURES
from telemetrix.session import materialize

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in STRING_FEATURES]


def latest_labels(targets: DataFrame) -> DataFrame:
    """Each user's outcome (`profitable`) at the latest application that has one; the greater wins a tie."""
    return targets.where("profitable is not null").groupBy("user_id").agg(
        F.max_by("profitable", F.struct("applied_at", "profitable")).alias("profitable"))


def labelled(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Feature rows with one label per user; a user whose repeated target rows
    disagree on the outcome takes the larger label."""
    labels = (targets.where(F.col("profitable").isNotNull()).groupBy("user_id")
              .agg(F.max("profitable").cast("double").alias("label")))
    return features.join(labels, "user_id")


def _prepared(features: DataFrame) -> DataFrame:
    return features.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                        for c in NUMERIC_FEATURES])


def pipeline(reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])


def train(features: DataFrame, targets: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on labelled feature rows. The training table is checkpointed first:
    the optimiser passes over it many times and must not re-run the feature
    plan on each pass."""
    data = materialize(labelled(_prepared(features), targets))
    return pipeline(reg).fit(data)


def score(fitted: PipelineModel, features: DataFrame) -> DataFrame:
    """user_id and the probability of a profitable outcome."""
    out = fitted.transform(_prepared(features))
    return out.select("user_id", vector_to_array("probability")[1].alias("probability"))


def coefficients(spark: SparkSession, fitted: PipelineModel) -> DataFrame:
    """The fitted model as (term, weight) rows on the standardised scale."""
    lr = fitted.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(name, float(w)) for name, w in zip(NUMERIC_FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def _fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(folds))


def cross_scores(users: DataFrame, features: DataFrame, targets: DataFrame, folds: int = 3) -> DataFrame:
    """`score` of all `users`, each by a model that did not learn from that user."""
    parts = [score(train(features.where(_fold(folds) != k), targets), users.where(_fold(folds) == k))
             for k in range(folds)]
    return functools.reduce(DataFrame.unionByName, parts)


def held_out_quality(features: DataFrame, targets: DataFrame, folds: int = 3) -> DataFrame:
    """One row (`held_out_auc`, value): how well scores rank labelled users the model did not learn from."""
    scored = labelled(cross_scores(features, features, targets, folds), targets)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    return features.sparkSession.createDataFrame([("held_out_auc", float(auc))], "term string, weight double")


def screen_features(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Per numeric feature, how it differs between labelled users with label 1 and 0.

    `auc` is the share of pairs, one user of each label, in which the profitable
    one has the greater value; equal values (to 6 decimals) count half. It is
    computed from running totals over distinct values, never from pairs.
    """
    spark = features.sparkSession
    cells = labelled(features, targets).select("label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])).alias("cell")
    ).select("label", "cell.*")
    good, bad = F.col("label") == 1, F.col("label") == 0
    means = cells.groupBy("feature").agg(
        F.count("value").alias("n_targets"), F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg(F.when(good, F.col("value"))).alias("mean_profitable"),
        F.avg(F.when(bad, F.col("value"))).alias("mean_unprofitable"))

    values = cells.where("value is not null").groupBy("feature", F.round("value", 6).alias("value")).agg(
        F.count_if(good).alias("good"), F.count_if(bad).alias("bad"))
    # Each range of values is one piece of its feature's running total.
    ranges = materialize(values.repartitionByRange("feature", "value").withColumn("piece", F.spark_partition_id()))
    ranked = running_total(ranges, ["feature"], "piece", ["value"], "bad", "bad_so_far")
    auc = ranked.groupBy("feature").agg(F.try_divide(
        F.sum(F.col("good") * (F.col("bad_so_far") - F.col("bad") / 2)),
        F.sum("good").cast("double") * F.sum("bad")).alias("auc"))
    names = spark.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    return names.join(means, "feature", "left").join(auc, "feature", "left").fillna(0, ["n_targets", "n_missing"]).select(
        "feature", "n_targets", "n_missing", "mean_profitable", "mean_unprofitable", "auc")


def feature_drift(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Per numeric feature and month of application, how its values differ from the first month's.

    `drift` is the greatest difference between the two months' shares of values
    up to any one number (0: alike, 1: no overlap), with values compared to 6
    decimals. It comes from running totals over distinct values. A user who
    applied in several months counts in each. Without values, `mean` and `drift`
    are null.
    """
    months = targets.select("user_id", F.trunc("applied_at", "month").alias("month")).distinct()
    cells = features.join(months, "user_id").select("month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])).alias("cell")
    ).select("month", "cell.*")
    key = ["feature", "month"]
    values = materialize(cells.groupBy(*key, F.round("value", 6).alias("value")).agg(
        F.count("*").alias("n"), F.sum("value").alias("total")), "monthly-values")
    known = F.col("value").isNotNull()
    sizes = values.groupBy(key).agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_users"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_missing"), F.sum("total").alias("total"))
    first = F.col("month") == F.lit(values.agg(F.min("month")).first()[0])
    sizes = sizes.join(sizes.where(first).select("feature", F.col("n_users").alias("n_first")), "feature")

    # Shares are compared as whole numbers: both months' counts, each times the other's size.
    own = values.where(known).join(sizes, key).select(*key, "value", (F.col("n") * F.col("n_first")).alias("ahead"))
    others = values.where(known & first).drop("month", "total").join(sizes, "feature").select(
        *key, "value", (-F.col("n") * F.col("n_users")).alias("ahead"))
    steps = own.unionByName(others).groupBy(*key, "value").agg(F.sum("ahead").alias("ahead"))
    ranges = materialize(steps.repartitionByRange(*key, "value").withColumn("piece", F.spark_partition_id()))
    drift = running_total(ranges, key, "piece", ["value"], "ahead", "so_far").groupBy(key).agg(
        F.max(F.abs("so_far")).alias("most"))
    return sizes.join(drift, key, "left").select(
        *key, "n_users", "n_missing", F.try_divide("total", "n_users").alias("mean"),
        F.try_divide(F.col("most").cast("double"), F.col("n_users").cast("double") * F.col("n_first")).alias("drift"))
