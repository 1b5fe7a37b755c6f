"""Fixed stand-in model scores for checking score-consuming operators without a model.

They are built from the label on purpose and say nothing about model quality:
boosted p = floor(1000 * (0.35 * is_fraud + 0.65 * U('gbt'))) / 1000,
forest q = floor(1000 * (0.25 * is_fraud + 0.75 * U('rf'))) / 1000,
anomaly error e = floor(1000 * (1 + is_fraud) * U('ae')) / 10000,
where U(tag) is the repeatable hash draw of the transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import hash_unit


def with_standin_scores(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    y = F.col("is_fraud").cast("double")
    return df.withColumns({
        "p": F.floor(1000 * (0.35 * y + 0.65 * hash_unit("gbt", id_col))) / 1000.0,
        "q": F.floor(1000 * (0.25 * y + 0.75 * hash_unit("rf", id_col))) / 1000.0,
        "e": F.floor(1000 * (1 + y) * hash_unit("ae", id_col)) / 10000.0,
    })


def standin_contribution(feature: str, id_col: str = "transaction_id"):
    """Stand-in contribution of ``feature``: 2 * U(feature) - 1."""
    return 2 * hash_unit(feature, id_col) - 1
