"""Per-key windows for keys whose rows fit one task.

All functions but :func:`by_size` add columns in place. Given rows that are repartitioned by the key, they leave them there: a
chain of them moves each row once, where the time blocks of :mod:`txrisk.operators.blocked` copy rows and join results back.

A count or sum over ``[t - w, t]`` is the one up to ``t`` less the one up to just before ``t - w``. Spark adds to both row by
row, so the work is linear whatever the frame length; only a maximum looks at its frame again for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys with more rows than this are cut into time blocks.
ROWS_PER_KEY = 50_000
START, HERE = Window.unboundedPreceding, Window.currentRow


def by_size(df: DataFrame, key: str, filled: list[str], most: int = ROWS_PER_KEY) -> tuple[DataFrame, DataFrame]:
    """(rows of keys with ``most`` rows at most, all other rows).

    The others include rows without a key and keys with a null in a column of ``filled``. There are few such keys, so their
    list is sent to every task.
    """
    lacking = F.count_if(F.greatest(*[F.col(c).isNull().cast("int") for c in filled], F.lit(0)) > 0)
    other = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), lacking.alias("_lacking")).where(
        (F.col("_n") > most) | (F.col("_lacking") > 0)).select(key, F.lit(True).alias("_other"))
    marked = df.join(F.broadcast(other), key, "left")
    is_other = F.col("_other").isNotNull() | F.col(key).isNull()
    return marked.where(~is_other).select(*df.columns), marked.where(is_other).select(*df.columns)


def once(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """One of the rows of each id, for copies that have the same key."""
    nth = F.row_number().over(Window.partitionBy(key, id_col).orderBy(id_col))
    return df.withColumn("_nth", nth).where(F.col("_nth") == 1).drop("_nth")


def rolling_stats(df: DataFrame, key: str, us: str, value: str, windows: dict[str, int], stats: dict[str, tuple[str, ...]],
                  ties: str = "all", tiebreak: str | None = None) -> DataFrame:
    """The columns of :func:`txrisk.operators.blocked.rolling_stats`."""
    dec = F.col(value).cast("decimal(24,4)")
    sums = {"n": F.count(F.lit(1)), "s": F.sum(dec), "q": F.sum((dec * dec).cast("decimal(38,6)"))}
    times = Window.partitionBy(key).orderBy(us)
    if ties == "all":
        upto, last = times.rangeBetween(START, HERE), 0
    else:
        upto, last = Window.partitionBy(key).orderBy(us, tiebreak).rowsBetween(START, HERE), -1
    wanted = {s for ss in stats.values() for s in ss}
    d = df.withColumns({f"_to_{s}": sums[s].over(upto) for s in sorted(wanted - {"mx"})})
    if ties == "prior" and "mx" in wanted:
        d = d.withColumn("_to_mx", F.max(value).over(Window.partitionBy(key, us).orderBy(tiebreak).rowsBetween(START, HERE)))
    d = d.withColumns({f"_{name}_{s}": F.max(value).over(times.rangeBetween(-windows[name], last)) if s == "mx"
                       else sums[s].over(times.rangeBetween(START, -windows[name] - 1))
                       for name, ss in stats.items() for s in ss})
    found = {}
    for name, ss in stats.items():
        for s in ss:
            part = F.col(f"_{name}_{s}")
            if s == "mx":
                found[f"{name}_{s}"] = part if ties == "all" else F.greatest(part, "_to_mx")
            else:
                found[f"{name}_{s}"] = F.col(f"_to_{s}") - F.coalesce(part, F.lit(0))
    return d.select(*df.columns, *[c.alias(name) for name, c in found.items()])


def recent(df: DataFrame, key: str, us: str, values: dict[str, Column], w_us: int, tiebreak: str, ties: str = "all",
           before: str = "prev_us") -> DataFrame:
    """The columns ``before`` and ``values`` of :func:`txrisk.operators.blocked.recent`.

    A value is in use from a row until ``w`` later. Uses that overlap are one: it starts at a row without an earlier one of
    the same value within ``w`` and ends with a row without a later one. The count is that of uses begun less those ended.
    """
    order, times = Window.partitionBy(key).orderBy(us, tiebreak), Window.partitionBy(key).orderBy(us)
    d, counts = df, {}
    for i, (name, value) in enumerate(values.items()):
        x, begins, ends = f"_x{i}", f"_begins{i}", f"_ends{i}"
        same = Window.partitionBy(key, x).orderBy(us, tiebreak)
        d = d.withColumn(x, value).withColumns({begins: F.lag(us).over(same), ends: F.lead(us).over(same)})
        d = d.withColumns({
            begins: (F.col(x).isNotNull() & (F.col(begins).isNull() | (F.col(us) - F.col(begins) > w_us))).cast("int"),
            ends: (F.col(x).isNotNull() & (F.col(ends).isNull() | (F.col(ends) - F.col(us) > w_us))).cast("int")}).drop(x)
        begun = F.sum(begins).over(times.rangeBetween(START, HERE) if ties == "all" else order.rowsBetween(START, -1))
        ended = F.sum(ends).over(times.rangeBetween(START, -w_us - 1))
        counts[name] = F.coalesce(begun, F.lit(0)) - F.coalesce(ended, F.lit(0))
    return d.withColumns({before: F.lag(us).over(order), **counts}).select(*df.columns, before, *values)


def distinct_values(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add the number of distinct non-null ``values`` among all rows of the key."""
    d = df
    for i, value in enumerate(values.values()):
        x = f"_x{i}"
        d = d.withColumn(x, value)
        first = F.row_number().over(Window.partitionBy(key, x).orderBy(x)) == 1
        d = d.withColumn(x, (F.col(x).isNotNull() & first).cast("int"))
    return d.withColumns({name: F.sum(f"_x{i}").over(Window.partitionBy(key)) for i, name in enumerate(values)}).select(
        *df.columns, *values)


def sessions(df: DataFrame, keys: list[str], us: str, tiebreak: str, idle_us: int, out: str) -> DataFrame:
    """Number the sessions of ``keys``: a new one begins when more than ``idle_us`` passed since the row before."""
    order = Window.partitionBy(*keys).orderBy(us, tiebreak)
    d = df.withColumn(out, F.coalesce((F.col(us) - F.lag(us).over(order) > idle_us).cast("int"), F.lit(0)))
    return d.withColumn(out, F.sum(out).over(order.rowsBetween(START, HERE)))


def seen_in_session(df: DataFrame, key: str, value: Column, us: str, tiebreak: str, idle_us: int, out: str) -> DataFrame:
    """Add the number of distinct non-null values in earlier rows of the key's session."""
    d = sessions(df, [key], us, tiebreak, idle_us, "_sess").withColumn("_x", value)
    first = F.row_number().over(Window.partitionBy(key, "_sess", "_x").orderBy(us, tiebreak)) == 1
    d = d.withColumn("_x", (F.col("_x").isNotNull() & first).cast("int"))
    earlier = Window.partitionBy(key, "_sess").orderBy(us, tiebreak).rowsBetween(START, -1)
    return d.withColumn(out, F.coalesce(F.sum("_x").over(earlier), F.lit(0))).drop("_sess", "_x")
