"""Category codes and the ordered model input vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import bank_norm
from txrisk.schemas import FEATURE_ORDER

CATEGORICAL = ["receiver_bank_code", "transaction_type"]
# A category list this long means the column is not categorical; refuse to collect it.
MAX_CATEGORIES = 10_000


def fit_category_codes(df: DataFrame) -> DataFrame:
    """(column_name, value, code): 0-based code by code-point order of the distinct values.

    Banks are trimmed and upper-cased; nulls are left out.
    """
    values = df.select(F.explode(F.array(
        F.struct(F.lit("receiver_bank_code").alias("column_name"), bank_norm("receiver_bank_code").alias("value")),
        F.struct(F.lit("transaction_type").alias("column_name"), F.col("transaction_type").alias("value")),
    )).alias("c")).select("c.*").where(F.col("value").isNotNull()).distinct()
    # Runs over the distinct categories only.
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def sorted_codes(df: DataFrame) -> dict[str, dict[str, int]]:
    """The fitted codes as small dictionaries, checked to be small before collecting."""
    codes = fit_category_codes(df)
    rows = codes.limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError("too many category values to encode")
    out: dict[str, dict[str, int]] = {c: {} for c in CATEGORICAL}
    for r in rows:
        out[r["column_name"]][r["value"]] = r["code"]
    return out


def code_lookup(values: dict[str, int], c: Column, unseen: int = -1) -> Column:
    """The code of ``c`` in ``values``; ``unseen`` for a value without a code or null."""
    if not values:
        return F.lit(unseen)
    m = F.create_map(*[x for k, v in sorted(values.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(unseen)).cast("int")


def apply_codes(df: DataFrame, codes: dict[str, dict[str, int]], unseen: int = -1) -> DataFrame:
    """bank_code and type_code columns from the fitted codes."""
    return df.withColumns({
        "bank_code": code_lookup(codes["receiver_bank_code"], bank_norm("receiver_bank_code"), unseen),
        "type_code": code_lookup(codes["transaction_type"], F.col("transaction_type"), unseen),
    })


def input_columns(codes: dict[str, dict[str, int]]) -> dict[str, Column]:
    """Each model feature as a double column, categories coded and the flag as 0/1."""
    cols = {}
    for f in FEATURE_ORDER:
        if f == "receiver_bank_code":
            c = code_lookup(codes[f], bank_norm(f))
        elif f == "transaction_type":
            c = code_lookup(codes[f], F.col(f))
        elif f == "is_biometric_verified":
            c = F.col(f).cast("int")
        else:
            c = F.col(f)
        cols[f] = c.cast("double")
    return cols


def model_inputs(rows: DataFrame, codes: dict[str, dict[str, int]], out: str = "features") -> DataFrame:
    """Add ``out``: the 32 features as array<double> in the model's fixed order."""
    cols = input_columns(codes)
    return rows.withColumn(out, F.array(*[cols[f] for f in FEATURE_ORDER]))
