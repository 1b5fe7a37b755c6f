"""The model jobs end to end, with fits of a few rounds: what is saved, read back, scored and explained."""

from __future__ import annotations

import numpy as np
import pytest

from txrisk import schemas
from txrisk.plans import models
from txrisk.sources import tables


@pytest.fixture(scope="module", autouse=True)
def quick_fits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "BOOSTED_PARAMS", {"maxIter": 5, "maxDepth": 4, "stepSize": 0.3})
        patch.setattr(models, "FOREST_PARAMS", {"numTrees": 8, "maxDepth": 5})
        patch.setattr(models.fit_anomaly, "__defaults__", (4, None, None))
        patch.setattr(models, "_BUNDLES", {})
        yield


def test_card_tells_what_the_models_do(spark, small_dir):
    card = models.model_card(spark, small_dir).first()
    assert card.feature_names == schemas.FEATURE_ORDER and card.feature_count == 32
    assert [m.model for m in card.models] == ["boosted", "forest", "autoencoder", "ensemble"]
    test = models.train_boosted_model(spark, small_dir).toPandas()
    assert (card.test_rows, card.test_fraud) == (len(test), test.is_fraud.sum())
    boosted = card.models[0]
    hits = ((test.prediction == 1) & (test.is_fraud == 1)).sum()
    assert boosted.recall == pytest.approx(hits / test.is_fraud.sum(), abs=1e-4)
    assert boosted.precision == pytest.approx(hits / test.prediction.sum(), abs=1e-4)
    best = max(card.models, key=lambda m: m.pr_auc)
    assert card.champion == best.model and best.pr_auc > 2 * card.test_fraud_rate
    rows = {r.transaction_id: r.fraud_type for r in models.labelled_vectors(spark, small_dir).select("transaction_id", "fraud_type").collect()}
    kinds = test.transaction_id.map(rows)
    for m in card.models:
        assert [t.fraud_type for t in m.typologies] == [k for k in ("fake_shipper", "quishing", "biometric_evasion") if (kinds == k).any()]
        for t in m.typologies:
            assert t["count"] == (kinds == t.fraud_type).sum() and t.recall == pytest.approx(t.detected / t["count"], abs=1e-4)
    assert [t.detected for t in boosted.typologies] == [((kinds == t.fraud_type) & (test.prediction == 1)).sum() for t in boosted.typologies]


def test_reasons_add_up_to_the_margin(spark, small_dir):
    """Shapley values of a payment differ from its log-odds by the same number for all payments."""
    parts = models.explain_scores(spark, small_dir).groupBy("transaction_id").sum("contribution").toPandas().set_index("transaction_id")
    scored = models.train_boosted_model(spark, small_dir).toPandas().set_index("transaction_id")
    odds = np.log(scored.probability / (1 - scored.probability))
    base = odds - parts.iloc[:, 0].loc[scored.index]
    assert base.std() < 1e-6 < odds.std()


def test_anomaly_flags_follow_the_threshold(spark, small_dir):
    path = models.bundle(spark, small_dir)
    threshold = models.load_manifest(spark, path)["anomaly"]["threshold"]
    errors = models.train_anomaly_model(spark, small_dir).toPandas()
    assert ((errors.error > threshold) == errors.is_anomaly).all() and (errors.error >= 0).all()
    everyone = models.reconstruction_error(spark, small_dir).toPandas().set_index("transaction_id")
    assert np.allclose(everyone.error.loc[errors.transaction_id], errors.error, atol=1e-6)


def test_online_scores(spark, small_dir):
    got = models.score_payments_batch_online(spark, small_dir).toPandas()
    assert len(got) == models.labelled_vectors(spark, small_dir).count() and got.transaction_id.is_unique
    threshold = models.load_manifest(spark, models.bundle(spark, small_dir, models.SCORING_CUTOFF))["anomaly"]["threshold"]
    score = 0.8 * got.boosted_score + 0.2 * np.minimum(got.ae_anomaly_score / threshold, 1)
    assert np.allclose(score, got.fraud_score, atol=2e-4)
    sure = np.abs(got.fraud_score.to_numpy()[:, None] - [0.3, 0.5, 0.7]).min(axis=1) > 1e-3
    want = np.select([got.fraud_score < 0.3, got.fraud_score < 0.7], ["approve", "flag"], "block")
    assert (got.decision[sure] == want[sure]).all()
    for reasons in got.top_features:
        size = [abs(r["contribution"]) for r in reasons]
        assert len(reasons) == 5 and size == sorted(size, reverse=True)
        assert all(r["direction"] == ("fraud" if r["contribution"] > 0 else "legit") or r["contribution"] == 0 for r in reasons)


def test_live_outcomes_add_up_to_the_payments(spark, small_dir):
    got = models.live_decision_outcomes(spark, small_dir).toPandas()
    p = tables.payments(spark, small_dir).toPandas()
    p = p[p.timestamp >= models.SCORING_CUTOFF]
    days = p.groupby(p.timestamp.dt.date).agg(payments=("is_fraud", "size"), fraud_payments=("is_fraud", "sum"), amount_vnd=("amount_vnd", "sum"))
    assert len(got) == 3 * len(days) and set(got.decision) == {"approve", "flag", "block"}
    sums = got.groupby("day")[list(days.columns)].sum()
    assert (sums.to_numpy() == days.to_numpy()).all()
    assert (got.fraud_amount_vnd <= got.amount_vnd).all()
