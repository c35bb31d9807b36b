"""The profitability model learns a planted signal (held-out accuracy)."""

from pyspark.sql import functions as F

from telemetrix.plans import model
from telemetrix.schema import FEATURE_COLUMNS, STRING_FEATURES


def test_held_out_accuracy(spark):
    # Made-up users: the label depends on two features plus noise.
    base = spark.range(1, 2001).withColumnRenamed("id", "user_id")
    cols = {c: F.lit(0.0) for c in FEATURE_COLUMNS if c not in STRING_FEATURES}
    cols["Total_Entries"] = F.rand(1) * 100
    cols["disk_pct"] = F.rand(2) * 100
    feats = base.withColumns(cols).withColumn("battery_state", F.lit(None).cast("string"))
    score = F.col("Total_Entries") - F.col("disk_pct") + (F.rand(3) - 0.5) * 10
    targets = feats.select("user_id", F.when(score > 0, 1).otherwise(0).alias("profitable"))
    train = feats.where(F.col("user_id") % 5 != 0)
    test = feats.where(F.col("user_id") % 5 == 0)
    fitted = model.train(train, targets)
    scored = model.score(fitted, test).join(targets, "user_id")
    accuracy = scored.select(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("profitable")).cast("double"))).first()[0]
    assert accuracy > 0.9


def test_screening_equals_comparing_all_pairs(spark):
    # Made-up users with many equal and some missing values.
    rows = [(i, None if i % 11 == 0 else float(i * 7 % 13), int(i * 5 % 7 > 2)) for i in range(200)]
    base = spark.createDataFrame(rows, "user_id long, disk_pct double, profitable int")
    feats = base.select("user_id", "disk_pct", *[F.lit(0.0).alias(c) for c in model.NUMERIC_FEATURES if c != "disk_pct"])
    got = {r.feature: r for r in model.screen_features(feats, base.select("user_id", "profitable")).collect()}
    good, bad = ([v for _, v, label in rows if label == k and v is not None] for k in (1, 0))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    own = got["disk_pct"]
    assert len(got) == 152 and got["speed"].auc == 0.5
    assert abs(own.auc - auc) < 1e-12 and abs(own.mean_profitable - sum(good) / len(good)) < 1e-9
    assert (own.n_targets, own.n_missing) == (len(good) + len(bad), 200 - len(good) - len(bad))
