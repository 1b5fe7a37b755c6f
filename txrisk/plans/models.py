"""Model jobs: boosted trees, a random forest and the anomaly autoencoder, fitted on the
training split of the feature table, saved as a bundle and used to score and evaluate.

A bundle is a folder under the session's shared folder: Spark ML models, the scaler, category
codes, feature order, autoencoder weights and threshold, and a JSON manifest. Jobs of one
application reuse the bundle of a data folder instead of refitting it.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from txrisk import schemas
from txrisk.functions.columns import hash_unit, round_half_even
from txrisk.operators import autoencoder, encode, metrics, prepare, ranking, split
from txrisk.plans.evaluation import REPORTED_TYPOLOGIES
from txrisk.plans.features import data_version, deduplicated_payments, stored_feature_rows
from txrisk.plans.online import online_feature_rows
from txrisk.session import output_path
from txrisk.sources import store, tables

# Boosted trees: rounds, depth, learning rate, row and feature sampling.
BOOSTED_PARAMS = {"maxIter": 300, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8"}
# Random forest: trees and depth.
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 15}
ANOMALY_PERCENTILE = 0.95
VALIDATION_SHARE = 0.1
ROWS_PER_TASK = 250_000
# A boosted fit runs thousands of short jobs, so fewer rows than this are not worth a task of their own.
ROWS_PER_BOOSTED_TASK = 20_000
FITS_AT_ONCE = 3
SEED = 42


def labelled_vectors(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Feature rows with the input array, ML vector, split and typology."""
    rows = rows if rows is not None else stored_feature_rows(spark, data_dir)
    codes = encode.sorted_codes(tables.payments(spark, data_dir))
    return (split.with_split(encode.model_inputs(rows, codes))
            .select("transaction_id", "timestamp", "is_fraud", "fraud_type", "split", "features",
                    *schemas.FEATURE_ORDER)
            .withColumn("vec", array_to_vector("features")))


def side_by_side(*fits: Callable[[], object]) -> list:
    """The results of independent fits, up to three of them running at a time: their short jobs alone leave most cores idle."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(lambda fit: fit(), [inherit(fit) for fit in fits]))


def for_boosting(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in as many tasks as its rows are worth."""
    return df.coalesce(-(-rows // ROWS_PER_BOOSTED_TASK) or 1)


def fit_boosted(train: DataFrame, params: dict | None = None) -> tuple[GBTClassificationModel, float]:
    neg, pos = prepare.class_counts(train)
    w = for_boosting(prepare.with_weights(train, neg, pos, "boosted"), neg + pos)
    est = GBTClassifier(featuresCol="vec", labelCol="is_fraud", weightCol="weight", seed=SEED,
                        **(params or BOOSTED_PARAMS))
    t = time.time()
    model = est.fit(w)
    return model, time.time() - t


def fit_forest(train: DataFrame, params: dict | None = None) -> tuple[RandomForestClassificationModel, float]:
    neg, pos = prepare.class_counts(train)
    w = prepare.with_weights(train, neg, pos, "forest")
    est = RandomForestClassifier(featuresCol="vec", labelCol="is_fraud", weightCol="weight", seed=SEED,
                                 **(params or FOREST_PARAMS))
    t = time.time()
    model = est.fit(w)
    return model, time.time() - t


def fraud_probability(model, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of fraud) and ``prediction`` (probability > 0.5)."""
    out = model.transform(df.drop("probability", "prediction", "rawPrediction"))
    p = vector_to_array("probability")[1]
    return (out.withColumn("probability", p)
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .drop("rawPrediction"))


def fit_anomaly(train: DataFrame, epochs: int = 50, patience: int | None = 10,
                snapshot_epochs: set[int] | None = None):
    """Scaler, autoencoder and threshold from legitimate training rows."""
    legit = train.where(F.col("is_fraud") == 0)
    means, stds = prepare.fit_scaler(legit)
    scaled = prepare.standardize(legit, means, stds)
    is_val = hash_unit(f"val:{SEED}", "transaction_id") < VALIDATION_SHARE
    # each task holds its rows in memory, so their number follows the table
    fit_rows = scaled.where(~is_val).repartition(max(8, -(-legit.count() // ROWS_PER_TASK)))
    val_rows = scaled.where(is_val)
    res = autoencoder.train(fit_rows, val_rows, epochs=epochs, patience=patience,
                            snapshot_epochs=snapshot_epochs)
    errors = autoencoder.score(scaled, res.params)
    cut = ranking.exact_percentiles(errors.withColumn("all", F.lit(1)), ["all"], "error", {"threshold": ANOMALY_PERCENTILE})
    stats = errors.agg(F.avg("error").alias("mean_error"), F.stddev_pop("error").alias("std_error")).join(
        F.broadcast(cut.select("threshold"))).collect()[0]
    return means, stds, res, {k: float(stats[k]) for k in ("threshold", "mean_error", "std_error")}


_BUNDLES: dict[tuple, str] = {}


def bundle(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> str:
    """Fit (once per application) and save the model bundle; returns its folder.

    Training rows are the 'train' split, or with ``cutoff`` every payment timed before it.
    """
    key = (*data_version(spark, data_dir), cutoff or "split")
    if key in _BUNDLES:
        return _BUNDLES[key]
    path = output_path(spark, "bundle")
    d = labelled_vectors(spark, data_dir)
    if cutoff:
        train = d.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    else:
        train = d.where(F.col("split") == "train")
    train = train.cache()
    train.count()  # fills the cache once for all fits
    (boosted, t_boost), (means, stds, res, stats), *forests = side_by_side(
        lambda: fit_boosted(train), lambda: fit_anomaly(train), *([] if cutoff else [lambda: fit_forest(train)]))
    boosted.write().overwrite().save(f"{path}/boosted")
    forest_time = None
    for forest, forest_time in forests:
        forest.write().overwrite().save(f"{path}/forest")
    weights = autoencoder.pack(res.params)
    codes = encode.sorted_codes(tables.payments(spark, data_dir))
    importances = boosted.featureImportances.toArray().tolist()
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], i))[:10]
    manifest = {
        "feature_order": schemas.FEATURE_ORDER, "codes": codes, "scaler": {"mean": means, "std": stds},
        "anomaly": {**stats, "percentile": ANOMALY_PERCENTILE, "best_epoch": res.best_epoch},
        "boosted_params": BOOSTED_PARAMS, "forest_params": FOREST_PARAMS,
        "training_seconds": {"boosted": t_boost, "forest": forest_time},
        "top_importances": [[schemas.FEATURE_ORDER[i], importances[i]] for i in order],
        "profile": "batch", "cutoff": cutoff,
    }
    spark.createDataFrame([(weights, json.dumps(manifest))], "weights binary, manifest string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
    train.unpersist()
    _BUNDLES[key] = path
    return path


def load_manifest(spark: SparkSession, path: str) -> dict:
    """The description of a saved bundle, without its models."""
    return json.loads(spark.read.parquet(f"{path}/manifest").first()["manifest"])


def load_bundle(spark: SparkSession, path: str) -> dict:
    """Models, scaler, codes, weights and threshold of a saved bundle."""
    row = spark.read.parquet(f"{path}/manifest").collect()[0]
    manifest = json.loads(row["manifest"])
    out = {"manifest": manifest, "ae": autoencoder.unpack(row["weights"]),
           "boosted": GBTClassificationModel.load(f"{path}/boosted")}
    fitted = manifest["training_seconds"]["forest"] is not None
    out["forest"] = RandomForestClassificationModel.load(f"{path}/forest") if fitted else None
    return out


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_vectors(spark, data_dir).where(F.col("split") == "test")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree fraud probability and class of every test payment."""
    b = load_bundle(spark, bundle(spark, data_dir))
    out = fraud_probability(b["boosted"], _test(spark, data_dir))
    return out.select("transaction_id", "is_fraud", "probability", "prediction")


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest fraud probability and class of every test payment."""
    b = load_bundle(spark, bundle(spark, data_dir))
    out = fraud_probability(b["forest"], _test(spark, data_dir))
    return out.select("transaction_id", "is_fraud", "probability", "prediction")


def _errors(b: dict, df: DataFrame, keep: list[str]) -> DataFrame:
    sc = b["manifest"]["scaler"]
    scaled = prepare.standardize(df, sc["mean"], sc["std"])
    return autoencoder.score(scaled, b["ae"], keep=keep)


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error and anomaly flag of every test payment."""
    b = load_bundle(spark, bundle(spark, data_dir))
    th = b["manifest"]["anomaly"]["threshold"]
    e = _errors(b, _test(spark, data_dir), ["transaction_id", "is_fraud"])
    return e.select("transaction_id", "is_fraud", "error", (F.col("error") > th).alias("is_anomaly"))


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error (6 decimals) and anomaly flag of every payment."""
    b = load_bundle(spark, bundle(spark, data_dir))
    th = b["manifest"]["anomaly"]["threshold"]
    e = _errors(b, labelled_vectors(spark, data_dir), ["transaction_id"])
    return e.select("transaction_id", round_half_even(F.col("error"), 6).alias("error"),
                    (F.col("error") > th).alias("is_anomaly"))


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important inputs of the boosted model, normalised to sum to 1."""
    m = load_bundle(spark, bundle(spark, data_dir))["manifest"]
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(m["top_importances"])]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _scored_test(spark: SparkSession, data_dir: str, b: dict) -> DataFrame:
    test = _test(spark, data_dir)
    boosted = fraud_probability(b["boosted"], test).select(
        "transaction_id", "is_fraud", "fraud_type", F.col("probability").alias("p"), "features")
    forest = fraud_probability(b["forest"], test).select("transaction_id", F.col("probability").alias("q"))
    err = _errors(b, test, ["transaction_id"]).select("transaction_id", F.col("error").alias("e"))
    return boosted.join(forest, "transaction_id").join(err, "transaction_id").drop("features")


def evaluate_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, PR-AUC and cut of each model and the blend on the test split,
    with the champion; the full report with every typology's quality is saved with the bundle."""
    path = bundle(spark, data_dir)
    b = load_bundle(spark, path)
    th = b["manifest"]["anomaly"]["threshold"]
    s = _scored_test(spark, data_dir, b).withColumn(
        "ens", metrics.blend_batch(F.col("p"), F.col("e"), F.lit(th))).cache()
    sweep = metrics.threshold_sweep(s, "is_fraud", "ens").where("best").collect()
    cut = float(sweep[0]["threshold"]) if sweep else 0.5
    models = [("boosted", "p", F.col("p") > 0.5, 0.5), ("forest", "q", F.col("q") > 0.5, 0.5),
              ("autoencoder", "e", F.col("e") > th, th), ("ensemble", "ens", F.col("ens") >= cut, cut)]
    long = s.select("is_fraud", "fraud_type", F.explode(F.array(*[
        F.struct(F.lit(i).alias("o"), F.lit(name).alias("model"), F.col(col).alias("score"),
                 pred.alias("pred"), F.lit(c).alias("cut"))
        for i, (name, col, pred, c) in enumerate(models)])).alias("m")).select(
        "is_fraud", "fraud_type", "m.*")
    m = metrics.binary_metrics(long, "is_fraud", F.col("pred"), ["o", "model", "cut"])
    auc = metrics.pr_auc(long, "is_fraud", "score", ["model"])
    size = s.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("is_fraud").alias("test_fraud_rate"))
    j = metrics.attach_scalar(m.join(auc, "model"), size).withColumn(
        "pr_auc", round_half_even(F.col("pr_auc"), 4))
    # Four rows: a global window ranks them.
    w = Window.orderBy(F.col("pr_auc").desc(), F.col("o"))
    report = (j.withColumn("champion", F.row_number().over(w) == 1).orderBy("o")
              .select("model", "precision", "recall", "f1", "pr_auc", "cut", "test_rows",
                      "test_fraud_rate", "champion"))
    out = output_path(spark, "evaluate_models_report")
    tables.write_table(report, out, fmt="json")
    result = spark.read.schema(report.schema).json(out)
    store.publish({"models": result, "typologies": typology_quality(long)}, f"{path}/reports",
                  {"ensemble_threshold": cut, "test_fraud": s.where("is_fraud = 1").count()})
    s.unpersist()
    return result


def typology_quality(scored: DataFrame) -> DataFrame:
    """Count, detected, recall and PR-AUC per model and reported typology, all other rows being negatives.

    ``scored`` has a row per model and payment, with fraud_type, score and pred. Typologies without rows are left out.
    """
    per = scored.select("model", "score", "pred", F.inline(F.array(*(
        F.struct(F.lit(i).alias("place"), F.lit(t).alias("typology"), F.coalesce(F.col("fraud_type") == t, F.lit(False)).cast("int").alias("hit"))
        for i, t in enumerate(REPORTED_TYPOLOGIES)))))
    counts = per.groupBy("model", "place", "typology").agg(F.sum("hit").alias("count"), F.count_if(F.col("pred") & (F.col("hit") == 1)).alias("detected"))
    return (counts.where("count > 0").join(metrics.pr_auc(per, "hit", "score", ["model", "typology"]), ["model", "typology"])
            .select("model", "place", F.col("typology").alias("fraud_type"), "count", "detected",
                    round_half_even(F.col("detected") / F.col("count"), 4).alias("recall"), round_half_even("pr_auc", 4).alias("pr_auc")))


def read_model_card(spark: SparkSession, path: str) -> DataFrame:
    """One row that describes the models of a saved bundle, from its manifest and its latest report."""
    manifest = load_manifest(spark, path)
    report, about = store.latest(spark, f"{path}/reports")
    typologies = spark.read.parquet(f"{report}/typologies").groupBy("model").agg(
        F.sort_array(F.collect_list(F.struct("place", "fraud_type", "count", "detected", "recall", "pr_auc"))).alias("t")).select(
        "model", F.transform("t", lambda t: t.dropFields("place")).alias("typologies"))
    order = F.array_position(F.array(*(F.lit(m) for m in ("boosted", "forest", "autoencoder", "ensemble"))), F.col("model"))
    none = F.array().cast(typologies.schema["typologies"].dataType)
    models = spark.read.parquet(f"{report}/models").join(typologies, "model", "left").withColumn("typologies", F.coalesce("typologies", none))
    card = models.agg(  # four rows
        F.max(F.when(F.col("champion"), F.col("model"))).alias("champion"), F.max("test_rows").alias("test_rows"),
        F.sort_array(F.collect_list(F.struct(order.alias("place"), "model", "precision", "recall", "f1", "pr_auc", "typologies"))).alias("m"))
    fraud = F.lit(about["test_fraud"]).cast("long")
    return card.select(
        "champion", F.lit(len(manifest["feature_order"])).alias("feature_count"), F.array(*map(F.lit, manifest["feature_order"])).alias("feature_names"),
        F.transform("m", lambda m: m.dropFields("place")).alias("models"), F.lit(manifest["anomaly"]["threshold"]).alias("anomaly_threshold"),
        F.lit(about["ensemble_threshold"]).alias("ensemble_threshold"),
        F.struct(F.lit(0.8).alias("boosted"), F.lit(0.2).alias("autoencoder")).alias("ensemble_weights"),
        "test_rows", fraud.alias("test_fraud"), round_half_even(fraud / F.col("test_rows"), 4).alias("test_fraud_rate"))


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the models of a data folder, then describe them from what was saved."""
    evaluate_models_report(spark, data_dir)
    return read_model_card(spark, bundle(spark, data_dir))


def _shap_tables(spark: SparkSession, path: str):
    from txrisk.operators import treeshap
    trees, weights = treeshap.read_gbt(spark, f"{path}/boosted")
    return treeshap.build_tables(trees, weights)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley value, in log-odds, of each input of each payment under the boosted
    model; per payment they add up to the margin minus the expected margin."""
    from txrisk.operators import treeshap
    path = bundle(spark, data_dir)
    leaves, _ = _shap_tables(spark, path)
    rows = labelled_vectors(spark, data_dir).select("transaction_id", "features")
    e = treeshap.explain(rows, leaves)
    return e.select("transaction_id", F.posexplode(F.arrays_zip(
        F.col("features").alias("value"), F.col("contributions").alias("contribution"))).alias("i", "z")).select(
        "transaction_id", F.element_at(F.array(*[F.lit(f) for f in schemas.FEATURE_ORDER]), F.col("i") + 1)
        .alias("feature"), F.col("z.value").alias("value"), F.col("z.contribution").alias("contribution"))


SCORING_CUTOFF = "2026-02-22 00:00:00"


def score_features(spark: SparkSession, b: dict, path: str, rows: DataFrame, key: str = "transaction_id",
                   online: bool = False) -> DataFrame:
    """Score feature rows with a loaded bundle: boosted probability, anomaly error, blended
    score (batch or online form, 4 decimals), decision and confidence from the unrounded score
    and the five main reasons by exact tree Shapley values."""
    from txrisk.operators import explain as reasons
    from txrisk.operators import treeshap
    th = b["manifest"]["anomaly"]["threshold"]
    leaves, _ = _shap_tables(spark, path)
    d = encode.model_inputs(rows, b["manifest"]["codes"]).withColumn("vec", array_to_vector("features"))
    scored = fraud_probability(b["boosted"], d.select(key, "features", "vec"))
    scored = _errors(b, scored, [key, "features", "probability"])
    scored = treeshap.explain(scored, leaves, key=key)
    contrib = {f: F.col("contributions")[i] for i, f in enumerate(schemas.FEATURE_ORDER)}
    blend = metrics.blend_online if online else metrics.blend_batch
    s = blend(F.col("probability"), F.col("error"), F.lit(th))
    decision, confidence = metrics.decide(s)
    return reasons.top_reasons(scored, contrib).select(
        key, round_half_even(s, 4).alias("fraud_score"),
        round_half_even(F.col("probability"), 4).alias("boosted_score"),
        round_half_even(F.col("error"), 6).alias("ae_anomaly_score"),
        decision.alias("decision"), confidence.alias("confidence"), "top_features")


def score_payments_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on payments before the cutoff, save and reload the bundle, then score every payment:
    boosted probability, anomaly error, blended score, decision and the five main reasons.
    The scored table is written and read back."""
    path = bundle(spark, data_dir, cutoff=SCORING_CUTOFF)
    b = load_bundle(spark, path)
    out = score_features(spark, b, path, stored_feature_rows(spark, data_dir))
    target = output_path(spark, "score_payments_batch")
    tables.write_table(out, target)
    return spark.read.parquet(target)


def score_payments_batch_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment as the live service would have on its arrival, with the models of :func:`score_payments_batch`.

    Features are those known at that moment, and the anomaly term has its online form. The scored table is written and read back.
    """
    path = bundle(spark, data_dir, cutoff=SCORING_CUTOFF)
    target = output_path(spark, "score_payments_batch_online")
    rows = online_feature_rows(spark, data_dir)
    tables.write_table(rows, f"{target}/features")
    rows = spark.read.parquet(f"{target}/features")
    scored = score_features(spark, load_bundle(spark, path), path, rows, online=True)
    tables.write_table(rows.select("transaction_id", "is_fraud").join(scored, "transaction_id"), f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def decision_outcomes(scored: DataFrame) -> DataFrame:
    """Per day and decision, payments and fraud in number and money; every day has all three decisions.

    ``scored`` has timestamp, decision, is_fraud and amount_vnd.
    """
    fraud = F.col("is_fraud") == 1

    def outcome(decision: str) -> Column:
        hit = F.col("decision") == decision
        return F.struct(F.lit(decision).alias("decision"), F.count_if(hit).alias("payments"), F.count_if(hit & fraud).alias("fraud_payments"),
                        F.sum(F.when(hit, F.col("amount_vnd")).otherwise(0.0)).alias("amount_vnd"),
                        F.sum(F.when(hit & fraud, F.col("amount_vnd")).otherwise(0.0)).alias("fraud_amount_vnd"))

    return scored.groupBy(F.col("timestamp").cast("date").alias("day")).agg(
        F.array(*map(outcome, ("approve", "flag", "block"))).alias("outcomes")).select("day", F.inline("outcomes"))


def live_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud that the live decisions would have stopped or missed and honest payments they would have held up, day by day.

    Covers the payments that the models of :func:`score_payments_batch_online` were not fitted on.
    """
    decisions = score_payments_batch_online(spark, data_dir).select("transaction_id", "decision")
    later = deduplicated_payments(spark, data_dir).where(F.col("timestamp") >= F.lit(SCORING_CUTOFF).cast("timestamp_ntz"))
    return decision_outcomes(later.select("transaction_id", "timestamp", "is_fraud", "amount_vnd").join(decisions, "transaction_id"))


# Epochs reported by the training-length sweep.
SWEEP_EPOCHS = [1] + list(range(10, 201, 10))


def epoch_sweep(spark: SparkSession, data_dir: str, epochs: int = 200) -> DataFrame:
    """Threshold, F1, PR-AUC and validation loss of the autoencoder at epochs 1, 10, ..., 200
    of one run without early stopping; ``best`` marks the earliest epoch with the top F1."""
    d = labelled_vectors(spark, data_dir)
    train = d.where(F.col("split") == "train").cache()
    means, stds, res, _ = fit_anomaly(train, epochs=epochs, patience=None, snapshot_epochs=set(SWEEP_EPOCHS))
    legit = prepare.standardize(train.where(F.col("is_fraud") == 0), means, stds)
    test = prepare.standardize(d.where(F.col("split") == "test"), means, stds)
    snaps = {e: p for e, p in res.snapshots.items() if e in SWEEP_EPOCHS}
    th = ranking.exact_percentiles(autoencoder.score_snapshots(legit, snaps), ["epoch"], "error", {"threshold": ANOMALY_PERCENTILE})
    err = autoencoder.score_snapshots(test, snaps, keep=["transaction_id", "is_fraud"]).join(
        F.broadcast(th), "epoch")
    f1 = metrics.binary_metrics(err, "is_fraud", F.col("error") > F.col("threshold"), ["epoch", "threshold"],
                                digits=None).select("epoch", "threshold", "f1")
    auc = metrics.pr_auc(err, "is_fraud", "error", ["epoch"])
    losses = spark.createDataFrame([(h["epoch"], h["val_loss"]) for h in res.history if h["epoch"] in snaps],
                                   "epoch int, val_loss double")
    out = f1.join(auc, "epoch").join(losses, "epoch")
    # 21 rows: a global window picks the best one.
    w = Window.orderBy(F.col("f1").desc(), F.col("epoch"))
    out = out.withColumn("best", F.row_number().over(w) == 1)
    train.unpersist()
    return out.select(F.col("epoch").cast("int"), "threshold", "f1", "pr_auc", "val_loss", "best")


BALANCING_METRICS = ["precision", "recall", "f1", "pr_auc", "recall_fake_shipper", "recall_quishing",
                     "recall_biometric_evasion"]


def _test_metrics(model, test: DataFrame) -> dict[str, float]:
    s = fraud_probability(model, test).select("is_fraud", "fraud_type", "probability").cache()
    pred = F.col("probability") > 0.5
    m = metrics.binary_metrics(s, "is_fraud", pred, digits=None).collect()[0]
    auc = metrics.pr_auc(s, "is_fraud", "probability").collect()[0]["pr_auc"]
    typ = {r["fraud_type"]: r["recall"] for r in s.where(F.col("is_fraud") == 1).groupBy("fraud_type").agg(
        (F.count_if(pred) / F.count(F.lit(1))).alias("recall")).collect()}
    s.unpersist()
    out = {"precision": m["precision"], "recall": m["recall"], "f1": m["f1"], "pr_auc": float(auc or 0.0)}
    for t in ("fake_shipper", "quishing", "biometric_evasion"):
        out[f"recall_{t}"] = typ.get(t)
    return out


def balancing_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on SMOTE-oversampled training rows against boosted trees on the real
    training rows with positive weight legit / fraud, on the same test rows, per metric."""
    from txrisk.operators import smote
    d = labelled_vectors(spark, data_dir)
    train = d.where(F.col("split") == "train").select("transaction_id", "is_fraud", "features", "vec").cache()
    test = d.where(F.col("split") == "test").select("is_fraud", "fraud_type", "vec").cache()
    smoted = smote.smote(train.select("transaction_id", "is_fraud", "features"), seed=SEED)
    smoted = smoted.select("is_fraud", array_to_vector("features").alias("vec")).cache()
    est = GBTClassifier(featuresCol="vec", labelCol="is_fraud", seed=SEED, **BOOSTED_PARAMS)
    with_smote, without_smote = side_by_side(
        lambda: _test_metrics(est.fit(for_boosting(smoted, smoted.count())), test), lambda: _test_metrics(fit_boosted(train)[0], test))
    rows = []
    for name in BALANCING_METRICS:
        a, b = with_smote[name], without_smote[name]
        if a is None or b is None:
            rows.append((name, a, b, None, None))
            continue
        delta = b - a
        winner = "tie" if round(a, 4) == round(b, 4) else ("without_smote" if delta > 0 else "with_smote")
        rows.append((name, a, b, delta, winner))
    pa, pb = with_smote["pr_auc"], without_smote["pr_auc"]
    rows.append(("overall", None, None, None, "without_smote" if round(pb, 4) > round(pa, 4) else "with_smote"))
    for table in (train, test, smoted):
        table.unpersist()
    return spark.createDataFrame(rows, "metric string, with_smote double, without_smote double, delta double, "
                                       "winner string")
