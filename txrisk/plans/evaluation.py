"""Evaluation reports on fixed stand-in scores.

The stand-in scores (:mod:`txrisk.operators.standin`) let the metric plans run and be checked
exactly without a trained model; the same operators evaluate real model output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.functions.columns import round_half_even
from txrisk.operators import explain, metrics, ranking, standin
from txrisk.sources import tables

# Typologies reported by the detection breakdown.
REPORTED_TYPOLOGIES = ["fake_shipper", "quishing", "biometric_evasion"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin.with_standin_scores(tables.payments(spark, data_dir))


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the 95th percentile (linear) of legitimate errors with their mean and std."""
    legit = scored.where(F.col("is_fraud") == 0)
    cut = ranking.exact_percentiles(legit.select("e", F.lit(1).alias("all")), ["all"], "e", {"threshold": 0.95})
    stats = legit.agg(F.avg("e").alias("mean_error"), F.stddev_pop("e").alias("std_error"), F.count(F.lit(1)).alias("legit_rows"))
    return metrics.attach_scalar(stats, cut.select("threshold")).select("threshold", "mean_error", "std_error", "legit_rows")


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold, mean and population std of the anomaly error over legitimate rows."""
    return _threshold(_scored(spark, data_dir))


def _with_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir)
    return metrics.attach_scalar(s, _threshold(s).select("threshold"))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """error = e; is_anomaly when e is strictly above the threshold."""
    d = _with_threshold(spark, data_dir)
    return d.select("transaction_id", F.col("e").alias("error"),
                    (F.col("e") > F.col("threshold")).alias("is_anomaly"))


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and online blends of the stand-in probability and anomaly error."""
    d = _with_threshold(spark, data_dir)
    return d.select("transaction_id",
                    metrics.blend_batch(F.col("p"), F.col("e"), F.col("threshold")).alias("batch_score"),
                    metrics.blend_online(F.col("p"), F.col("e"), F.col("threshold")).alias("online_score"))


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _with_threshold(spark, data_dir)
    s = metrics.blend_online(F.col("p"), F.col("e"), F.col("threshold"))
    dec, conf = metrics.decide(s)
    return d.select("transaction_id", round_half_even(s, 4).alias("fraud_score"),
                    dec.alias("decision"), conf.alias("confidence"))


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and confidence of each payment from the online blend."""
    return _decisions(spark, data_dir)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per decision and their share."""
    counts = _decisions(spark, data_dir).groupBy("decision").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_rows"))
    return metrics.attach_scalar(counts, total).select(
        "decision", "count", (F.col("count") / F.col("_rows")).alias("share"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells, precision, recall and F1 of the boosted and forest stand-ins at 0.5."""
    d = _scored(spark, data_dir)
    long = d.select("is_fraud", F.explode(F.array(
        F.struct(F.lit("boosted").alias("model"), F.col("p").alias("score")),
        F.struct(F.lit("forest").alias("model"), F.col("q").alias("score")))).alias("m")).select(
        "is_fraud", "m.model", "m.score")
    out = metrics.binary_metrics(long, "is_fraud", F.col("score") >= 0.5, ["model"])
    return out.select("model", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages (boosted)."""
    d = _scored(spark, data_dir)
    c = metrics.confusion(d, "is_fraud", F.col("p") >= 0.5)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1, f1 = metrics.prf(tp, fp, fn)
    p0, r0, f0 = metrics.prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = (s1 + s0)
    acc = metrics.safe_div((tp + tn).cast("double"), n.cast("double"))
    wide = c.select(p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), p0.alias("p0"), r0.alias("r0"),
                    f0.alias("f0"), s1.alias("s1"), s0.alias("s0"), n.alias("n"), acc.alias("acc"))
    w1 = F.col("s1") / F.col("n")
    w0 = F.col("s0") / F.col("n")
    def row(label, p, r, f, n):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        n.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")))
    return wide.select(F.explode(rows).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the boosted stand-in at every distinct score."""
    return metrics.pr_curve(_scored(spark, data_dir), "is_fraud", "p")


def _long_scores(d: DataFrame, models: dict[str, F.Column]) -> DataFrame:
    return d.select("is_fraud", "fraud_type", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), col.alias("score")) for name, col in models.items()
    ])).alias("m")).select("is_fraud", "fraud_type", "m.model", "m.score")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR-AUC of the boosted and forest stand-ins."""
    long = _long_scores(_scored(spark, data_dir), {"boosted": F.col("p"), "forest": F.col("q")})
    return metrics.pr_auc(long, "is_fraud", "score", ["model"]).select("model", "pr_auc")


def typology_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typology: count, detected, missed, recall and PR-AUC with other rows as negatives."""
    d = _scored(spark, data_dir)
    per = d.select("p", F.explode(F.array(*[
        F.struct(F.lit(t).alias("typ"), (F.col("fraud_type") == t).cast("int").alias("y"))
        for t in REPORTED_TYPOLOGIES])).alias("t")).select("p", "t.typ", "t.y")
    counts = per.groupBy("typ").agg(
        F.sum("y").alias("count"), F.count_if((F.col("y") == 1) & (F.col("p") >= 0.5)).alias("detected"))
    auc = metrics.pr_auc(per, "y", "p", ["typ"])
    return (counts.where(F.col("count") > 0).join(auc, "typ")
            .select(F.col("typ").alias("fraud_type"), F.col("count").cast("long").alias("count"),
                    F.col("detected").cast("long").alias("detected"),
                    (F.col("count") - F.col("detected")).cast("long").alias("missed"),
                    round_half_even(F.col("detected") / F.col("count"), 4).alias("recall"),
                    round_half_even(F.col("pr_auc"), 4).alias("pr_auc")))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the batch blend at cuts 0.10..0.89 and the best cut."""
    d = _with_threshold(spark, data_dir)
    d = d.withColumn("score", metrics.blend_batch(F.col("p"), F.col("e"), F.col("threshold")))
    return metrics.threshold_sweep(d, "is_fraud", "score")


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and PR-AUC of boosted, forest and ensemble; champion by PR-AUC."""
    d = _with_threshold(spark, data_dir)
    order = {"boosted": 0, "forest": 1, "ensemble": 2}
    long = _long_scores(d, {"boosted": F.col("p"), "forest": F.col("q"),
                            "ensemble": metrics.blend_batch(F.col("p"), F.col("e"), F.col("threshold"))})
    m = metrics.binary_metrics(long, "is_fraud", F.col("score") >= 0.5, ["model"])
    auc = metrics.pr_auc(long, "is_fraud", "score", ["model"])
    j = m.join(auc, "model").withColumn("pr_auc", round_half_even(F.col("pr_auc"), 4))
    j = j.withColumn("_ord", F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
                     [F.col("model")])
    # Three rows: a global window is the plain way to rank them.
    w = Window.orderBy(F.col("pr_auc").desc(), F.col("_ord"))
    return (j.withColumn("champion", F.row_number().over(w) == 1).orderBy("_ord")
            .select("model", "precision", "recall", "f1", "pr_auc", "champion"))


def error_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows, mean and population std of the error; fraud mean over legit mean."""
    d = _scored(spark, data_dir)
    per = d.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"), F.avg("e").alias("mean_error"),
                                    F.stddev_pop("e").alias("std_error"))
    ratio = d.agg((F.avg(F.when(F.col("is_fraud") == 1, F.col("e"))) /
                   F.when(F.avg(F.when(F.col("is_fraud") == 0, F.col("e"))) != 0,
                          F.avg(F.when(F.col("is_fraud") == 0, F.col("e"))))).alias("ratio"))
    return metrics.attach_scalar(per, ratio).select("is_fraud", "rows", "mean_error", "std_error", "ratio")


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five strongest stand-in contributions per payment with direction and wording."""
    from txrisk.plans.features import stored_feature_rows
    rows = stored_feature_rows(spark, data_dir)
    from txrisk.operators import encode
    coded = encode.model_inputs(rows, encode.sorted_codes(rows))
    contrib = {f: standin.standin_contribution(f) for f in schemas.FEATURE_ORDER}
    return explain.top_reasons(coded, contrib).select("transaction_id", "top_features")


_S = """WITH p AS (SELECT DISTINCT * EXCLUDE (fraud_type), coalesce(fraud_type, 'none') AS fraud_type FROM payments),
s AS (
  SELECT *,
    floor(1000 * (0.35 * is_fraud + 0.65 * (CAST(('0x' || substr(md5('gbt:' || transaction_id), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)) / 1000 AS p,
    floor(1000 * (0.25 * is_fraud + 0.75 * (CAST(('0x' || substr(md5('rf:' || transaction_id), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)) / 1000 AS q,
    floor(1000 * (1 + is_fraud) * (CAST(('0x' || substr(md5('ae:' || transaction_id), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0) / 10000 AS e
  FROM p),
th AS (SELECT quantile_cont(e, 0.95) AS threshold, avg(e) AS mean_error, stddev_pop(e) AS std_error,
              count(*) AS legit_rows FROM s WHERE is_fraud = 0),
st AS (SELECT s.*, th.threshold FROM s, th)"""

ANOMALY_THRESHOLD_SQL = f"{_S} SELECT * FROM th"

FLAG_ANOMALIES_SQL = f"{_S} SELECT transaction_id, e AS error, e > threshold AS is_anomaly FROM st"

ENSEMBLE_SCORE_SQL = f"""{_S}
SELECT transaction_id,
  0.8 * p + 0.2 * least(greatest(e / (3 * threshold), 0), 1) AS batch_score,
  0.8 * p + 0.2 * CASE WHEN threshold > 0 THEN least(e / threshold, 1) ELSE 0 END AS online_score
FROM st"""

_DEC = f"""{_S}, d AS (
  SELECT transaction_id, 0.8 * p + 0.2 * CASE WHEN threshold > 0 THEN least(e / threshold, 1) ELSE 0 END AS s
  FROM st)"""

DECISION_BANDS_SQL = f"""{_DEC}
SELECT transaction_id, round_even(s * 10000, 0) / 10000 AS fraud_score,
  CASE WHEN s < 0.3 THEN 'approve' WHEN s < 0.7 THEN 'flag' ELSE 'block' END AS decision,
  CASE WHEN s < 0.3 THEN 'high' WHEN s < 0.5 THEN 'medium' ELSE 'high' END AS confidence
FROM d"""

DECISION_SUMMARY_SQL = f"""{_DEC}
SELECT CASE WHEN s < 0.3 THEN 'approve' WHEN s < 0.7 THEN 'flag' ELSE 'block' END AS decision,
       count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY 1"""

_BM = """SELECT model, tp, fp, fn, tn,
  round_even(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 4) AS precision,
  round_even(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 4) AS recall,
  round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1
FROM c"""

BINARY_METRICS_SQL = f"""{_S}, l AS (
  SELECT 'boosted' AS model, is_fraud, p AS score FROM s UNION ALL SELECT 'forest', is_fraud, q FROM s),
c AS (SELECT model,
  count(*) FILTER (WHERE is_fraud = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE is_fraud = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND score < 0.5) AS tn
  FROM l GROUP BY model)
{_BM}"""

PR_CURVE_SQL = f"""{_S}, g AS (SELECT p AS threshold, count(*) FILTER (WHERE is_fraud = 1) AS pos,
                                  count(*) FILTER (WHERE is_fraud = 0) AS neg FROM s GROUP BY p),
c AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS allpos FROM g)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
       CASE WHEN allpos > 0 THEN tp / allpos ELSE 0 END AS recall FROM c"""

_AUC = """g AS (SELECT grp, score AS threshold, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
            FROM l GROUP BY grp, score),
c AS (SELECT grp, threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY grp) AS allpos
      FROM g WINDOW w AS (PARTITION BY grp ORDER BY threshold DESC)),
pts AS (SELECT grp, threshold, tp / (tp + fp) AS pr, CASE WHEN allpos > 0 THEN tp / allpos ELSE 0 END AS rc FROM c),
seg AS (SELECT grp, (rc - coalesce(lag(rc) OVER w, 0)) * (pr + coalesce(lag(pr) OVER w, 1)) / 2 AS a
        FROM pts WINDOW w AS (PARTITION BY grp ORDER BY threshold DESC)),
auc AS (SELECT grp, sum(a) AS pr_auc FROM seg GROUP BY grp)"""

PR_AUC_SQL = f"""{_S}, l AS (SELECT 'boosted' AS grp, is_fraud AS y, p AS score FROM s
                             UNION ALL SELECT 'forest', is_fraud, q FROM s),
{_AUC}
SELECT grp AS model, pr_auc FROM auc"""

TYPOLOGY_METRICS_SQL = f"""{_S}, t AS (SELECT unnest(['fake_shipper', 'quishing', 'biometric_evasion']) AS grp),
l AS (SELECT t.grp, CAST(s.fraud_type = t.grp AS INTEGER) AS y, s.p AS score FROM s, t),
{_AUC},
k AS (SELECT grp, sum(y) AS count, count(*) FILTER (WHERE y = 1 AND score >= 0.5) AS detected FROM l GROUP BY grp)
SELECT k.grp AS fraud_type, CAST(count AS BIGINT) AS count, CAST(detected AS BIGINT) AS detected,
       CAST(count - detected AS BIGINT) AS missed, round_even(detected / count, 4) AS recall,
       round_even(pr_auc, 4) AS pr_auc
FROM k JOIN auc USING (grp) WHERE count > 0"""

THRESHOLD_SWEEP_SQL = f"""{_S}, b AS (SELECT is_fraud, 0.8 * p + 0.2 * least(greatest(e / (3 * threshold), 0), 1) AS score FROM st),
t AS (SELECT round(x / 100.0, 2) AS threshold FROM range(10, 90) r(x)),
c AS (SELECT threshold,
        count(*) FILTER (WHERE is_fraud = 1 AND score >= threshold) AS tp,
        count(*) FILTER (WHERE is_fraud = 0 AND score >= threshold) AS fp,
        count(*) FILTER (WHERE is_fraud = 1 AND score < threshold) AS fn
      FROM t, b GROUP BY threshold),
f AS (SELECT threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) AS rk, max(f1) OVER () AS mx FROM f)
SELECT threshold, f1, CASE WHEN mx > 0 THEN rk = 1 ELSE threshold = 0.5 END AS best FROM r"""

SELECT_CHAMPION_SQL = f"""{_S}, l AS (
  SELECT 'boosted' AS grp, 0 AS o, is_fraud AS y, p AS score FROM st
  UNION ALL SELECT 'forest', 1, is_fraud, q FROM st
  UNION ALL SELECT 'ensemble', 2, is_fraud, 0.8 * p + 0.2 * least(greatest(e / (3 * threshold), 0), 1) FROM st),
{_AUC},
cm AS (SELECT grp AS model, min(o) AS o,
  count(*) FILTER (WHERE y = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE y = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE y = 0 AND score < 0.5) AS tn
  FROM l GROUP BY grp),
m AS (SELECT o, model,
  round_even(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 4) AS precision,
  round_even(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 4) AS recall,
  round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1,
  round_even(pr_auc, 4) AS pr_auc FROM cm JOIN auc ON cm.model = auc.grp)
SELECT model, precision, recall, f1, pr_auc, row_number() OVER (ORDER BY pr_auc DESC, o) = 1 AS champion
FROM m ORDER BY o"""

ERROR_SEPARATION_SQL = f"""{_S}, r AS (SELECT avg(e) FILTER (WHERE is_fraud = 1) /
    nullif(avg(e) FILTER (WHERE is_fraud = 0), 0) AS ratio FROM s)
SELECT is_fraud, count(*) AS rows, avg(e) AS mean_error, stddev_pop(e) AS std_error, any_value(r.ratio) AS ratio
FROM s, r GROUP BY is_fraud"""

CLASS_REPORT_SQL = f"""{_S}, c AS (SELECT
  count(*) FILTER (WHERE is_fraud = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND p >= 0.5) AS fp,
  count(*) FILTER (WHERE is_fraud = 1 AND p < 0.5) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND p < 0.5) AS tn FROM s),
m AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
               CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""
