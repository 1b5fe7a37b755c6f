"""Classification metrics as grouped aggregations: confusion cells, precision-recall curves,
trapezoid PR-AUC, threshold sweeps, champion selection and score blending.

Each metric is one aggregation over the scored rows (map-side partial aggregation), never a
loop of passes on the driver; curves are built from per-score counts and skew-safe prefix
sums over score buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import round_half_even
from txrisk.operators import blocked


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast equi-join)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion(df: DataFrame, label: str, pred: Column, groups: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn per group (pred a boolean column)."""
    y = F.col(label) == 1
    return df.groupBy(*(groups or [])).agg(
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(~y & ~pred).alias("tn"))


def prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1, each 0 on a zero denominator."""
    p = safe_div(tp.cast("double"), (tp + fp).cast("double"))
    r = safe_div(tp.cast("double"), (tp + fn).cast("double"))
    f = safe_div(2 * p * r, p + r)
    return p, r, f


def binary_metrics(df: DataFrame, label: str, pred: Column, groups: list[str] | None = None,
                   digits: int | None = 4) -> DataFrame:
    c = confusion(df, label, pred, groups)
    p, r, f = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    if digits is not None:
        p, r, f = (round_half_even(x, digits) for x in (p, r, f))
    return c.withColumns({"precision": p, "recall": r, "f1": f})


def _score_bucket(score: Column) -> Column:
    # Scores descending: higher scores first, so the bucket grows as the score falls.
    return F.floor((F.lit(1.0) - score) * 4096).cast("long")


def pr_curve(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """Per group and distinct score t: tp and fp of ``score >= t``, precision and recall."""
    groups = groups or []
    y = F.col(label) == 1
    per = df.groupBy(*groups, F.col(score).alias("threshold")).agg(
        F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg"))
    cum = blocked.running(per, groups, [F.col("threshold").desc()],
                          [blocked.Running("tp", "sum", F.col("_pos")),
                           blocked.Running("fp", "sum", F.col("_neg"))],
                          block=_score_bucket(F.col("threshold")))
    pos = per.groupBy(*groups).agg(F.sum("_pos").alias("_all_pos"))
    out = cum.join(pos, groups) if groups else attach_scalar(cum, pos)
    return out.select(*groups, "threshold", F.col("tp").cast("long").alias("tp"),
                      F.col("fp").cast("long").alias("fp"),
                      safe_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
                      .alias("precision"),
                      safe_div(F.col("tp").cast("double"), F.col("_all_pos").cast("double")).alias("recall"))


def pr_auc(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the PR curve, from (recall 0, precision 1), per group.

    Points follow falling thresholds (rising recall); each segment adds
    (r2 - r1) * (p1 + p2) / 2, where the first point pairs with (0, 1).
    """
    groups = groups or []
    curve = pr_curve(df, label, score, groups)
    prev = blocked.running(
        curve, groups, [F.col("threshold").desc()],
        [blocked.Running("_prev", "max", F.struct(F.lit(0).alias("z"), (-F.col("threshold")).alias("t"),
                                                   F.col("recall").alias("r"),
                                                   F.col("precision").alias("p")),
                         include_current=False)],
        block=_score_bucket(F.col("threshold")))
    r1 = F.coalesce(F.col("_prev.r"), F.lit(0.0))
    p1 = F.coalesce(F.col("_prev.p"), F.lit(1.0))
    seg = (F.col("recall") - r1) * (p1 + F.col("precision")) / 2
    return prev.groupBy(*groups).agg(F.sum(seg).alias("pr_auc"))


def blend_batch(p: Column, e: Column, threshold: Column) -> Column:
    """0.8 * p + 0.2 * clip(e / (3 * threshold), 0, 1)."""
    term = F.least(F.greatest(F.try_divide(e, 3 * threshold), F.lit(0.0)), F.lit(1.0))
    return 0.8 * p + 0.2 * F.coalesce(term, F.lit(0.0))


def blend_online(p: Column, e: Column, threshold: Column) -> Column:
    """0.8 * p + 0.2 * min(e / threshold, 1); the term is 0 when threshold <= 0."""
    term = F.when(threshold > 0, F.least(e / threshold, F.lit(1.0))).otherwise(F.lit(0.0))
    return 0.8 * p + 0.2 * term


def decide(score: Column) -> tuple[Column, Column]:
    """Decision and confidence bands on the unrounded score."""
    decision = (F.when(score < 0.3, "approve").when(score < 0.5, "flag").when(score < 0.7, "flag")
                .otherwise("block"))
    confidence = F.when(score < 0.3, "high").when(score < 0.5, "medium").otherwise("high")
    return decision, confidence


def threshold_sweep(df: DataFrame, label: str, score: str, lo: int = 10, hi: int = 89,
                    step: float = 0.01, default: float = 0.5) -> DataFrame:
    """F1 of ``score >= t`` for t = lo..hi hundredths, one aggregation over all cuts.

    best marks the lowest t with the highest F1, or a row at ``default`` if every F1 is 0.
    """
    cuts = [round(i * step, 2) for i in range(lo, hi + 1)]
    if default not in cuts:
        cuts_all = cuts + [default]
    else:
        cuts_all = cuts
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(cuts_all):
        pred = F.col(score) >= F.lit(t)
        aggs += [F.count_if(y & pred).alias(f"tp{i}"), F.count_if(~y & pred).alias(f"fp{i}"),
                 F.count_if(y & ~pred).alias(f"fn{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                                        F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
                                        F.lit(t in cuts).alias("in_grid"))
                               for i, t in enumerate(cuts_all)]))
    long = wide.select(rows.alias("r")).select("r.*")
    _, _, f1 = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    long = long.withColumn("f1", f1)
    w = Window.orderBy(F.col("f1").desc(), F.col("threshold"))
    # The sweep table has one row per cut, so these windows run over a handful of rows.
    ranked = long.where("in_grid").withColumn("_rk", F.row_number().over(w))
    best_any = F.max("f1").over(Window.partitionBy())
    out = long.withColumn("_max", best_any).join(
        ranked.select("threshold", "_rk"), "threshold", "left")
    best = F.when(F.col("_max") > 0, F.col("_rk") == 1).otherwise(F.col("threshold") == F.lit(default))
    out = out.withColumn("best", F.coalesce(best, F.lit(False)))
    keep = F.col("in_grid") | ((F.col("_max") <= 0) & (F.col("threshold") == F.lit(default)))
    return out.where(keep).select("threshold", "f1", "best")
