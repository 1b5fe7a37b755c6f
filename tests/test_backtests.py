"""Later payments scored by models of the earlier ones: what each row counts, and that nothing later leaks in."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from txrisk.plans import models


@pytest.fixture(scope="module", autouse=True)
def quick_fits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "BOOSTED_PARAMS", {"maxIter": 6, "maxDepth": 4, "stepSize": 0.3})
        yield


def test_outcomes_of_decisions(spark):
    day, night = datetime(2026, 2, 22, 0, 0), datetime(2026, 2, 22, 23, 59, 59)
    scored = spark.createDataFrame(
        [(day, "block", 1, 5.0), (night, "block", 0, 7.0), (night, "approve", 1, 3.0), (datetime(2026, 2, 23), "flag", 0, 2.0)],
        "timestamp timestamp_ntz, decision string, is_fraud int, amount_vnd double")
    got = {(r.day.day, r.decision): tuple(r)[2:] for r in models.decision_outcomes(scored).collect()}
    none = (0, 0, 0.0, 0.0)
    assert got == {(22, "approve"): (1, 1, 3.0, 3.0), (22, "flag"): none, (22, "block"): (2, 1, 12.0, 5.0),
                   (23, "approve"): none, (23, "flag"): (1, 0, 2.0, 0.0), (23, "block"): none}
