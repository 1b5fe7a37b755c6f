"""Skew-safe per-key window primitives.

A window partitioned by a customer alone puts every row of that customer in one task. One
payout account can hold a large share of all payments, so every per-key running or rolling
aggregate here is partitioned by (key, time block) instead:

- a running aggregate of a row is the aggregate of its own block up to the row (an incremental
  prefix frame inside the block) merged with the aggregate of all earlier blocks of the key
  (read from a small per-(key, block) table, one row per active block);
- a rolling aggregate over ``[t - w, t]`` with ``w`` a whole number ``m`` of blocks is the head
  of the row's own block, the ``m - 1`` full blocks before it (from the block table) and the
  tail of block ``b - m``, whose rows are copied forward ``m`` blocks so that "time >= t - w"
  becomes "offset inside the block >= the row's offset": a descending prefix frame.

Only prefix frames (UNBOUNDED PRECEDING to CURRENT ROW) run over raw rows, and Spark
evaluates those incrementally, so the cost per task is linear in its rows whatever the frame
length or the number of same-second rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import HOUR_US
from txrisk.operators import whole

BLOCK = "_blk"
OFFSET = "_off"
TAG = "_tag"
ROW = "_row"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` 'sum' or 'max' of ``expr``, with or without the row."""

    name: str
    kind: str
    expr: Column
    include_current: bool = True


def _agg(kind: str, c: Column) -> Column:
    return F.sum(c) if kind == "sum" else F.max(c)


def running(df: DataFrame, keys: list[str], order: list[str | Column], aggs: list[Running],
            block_us: int = HOUR_US, block: Column | None = None) -> DataFrame:
    """Running sums or maxima per key along ``order``.

    Rows are split into blocks by ``block`` (a long that must not decrease along ``order``),
    by default ``order[0] // block_us`` for an epoch-microsecond first order column. ``keys``
    may be empty for a global running aggregate. ``order`` must break all ties that matter.
    The result keeps every input column and adds one column per aggregate (0 for an empty
    sum, null for an empty max).
    """
    blk = block if block is not None else F.floor(F.col(order[0]) / F.lit(block_us))
    d = df.withColumn(BLOCK, blk)
    names = [a.name for a in aggs]
    inner = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    incl = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = inner.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({f"{a.name}_in": _agg(a.kind, a.expr).over(incl if a.include_current else excl)
                       for a in aggs})
    blocks = (df.withColumn(BLOCK, blk).groupBy(*keys, BLOCK)
              .agg(*[_agg(a.kind, a.expr).alias(f"{a.name}_bt") for a in aggs]))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, BLOCK, *[_agg(a.kind, F.col(f"{a.name}_bt")).over(earlier)
                                          .alias(f"{a.name}_pre") for a in aggs])
    d = d.join(blocks, [*keys, BLOCK], "left")
    out = {}
    for a in aggs:
        inside, before = F.col(f"{a.name}_in"), F.col(f"{a.name}_pre")
        if a.kind == "sum":
            out[a.name] = F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
        else:
            out[a.name] = F.greatest(inside, before)
    d = d.withColumns(out)
    return d.drop(BLOCK, *[f"{n}_in" for n in names], *[f"{n}_pre" for n in names])


def previous(df: DataFrame, keys: list[str], us: str, tiebreak: str, out: str = "prev_us",
             block_us: int = HOUR_US) -> DataFrame:
    """Epoch microseconds of the key's previous row in (us, tiebreak) order; null for the first."""
    agg = Running("_prev", "max", F.struct(F.col(us).alias("u"), F.col(tiebreak).alias("t")),
                  include_current=False)
    d = running(df, keys, [us, tiebreak], [agg], block_us)
    return d.withColumn(out, F.col("_prev.u")).drop("_prev")


STATS = ("n", "s", "q", "mx")


def rolling_stats(df: DataFrame, key: str, us: str, value: str, windows: dict[str, int],
                  stats: dict[str, tuple[str, ...]], ties: str = "all", tiebreak: str | None = None,
                  block_us: int = HOUR_US, most: int = whole.ROWS_PER_KEY) -> DataFrame:
    """Per-row aggregates of ``value`` over the key's rows with time in ``[t - w, t]``.

    ``windows`` maps a name to ``w`` in microseconds (a whole number of blocks). ``stats`` maps
    the same names to the statistics wanted: ``n`` row count, ``s`` exact sum, ``q`` exact sum
    of squares, ``mx`` maximum. Sums are decimal so whole-dong sums stay exact. Output columns
    are ``{name}_{stat}``.

    ``ties='all'`` counts every row at time t (the batch definition). ``ties='prior'`` counts
    rows at time t only if they come before this row in ``tiebreak`` order, plus the row itself
    (the point-in-time definition). Keys with more than ``most`` rows are cut into blocks.
    """
    for name, w in windows.items():
        if w % block_us or w <= 0:
            raise ValueError(f"window {name} must be a positive multiple of the block")
    if ties == "prior" and tiebreak is None:
        raise ValueError("ties='prior' needs a tiebreak column")
    small, busy = whole.by_size(df, key, [us, value], most)
    return whole.rolling_stats(small.repartition(key), key, us, value, windows, stats, ties, tiebreak).unionByName(
        block_stats(busy, key, us, value, windows, stats, ties, tiebreak, block_us))


def block_stats(df: DataFrame, key: str, us: str, value: str, windows: dict[str, int], stats: dict[str, tuple[str, ...]],
                ties: str = "all", tiebreak: str | None = None, block_us: int = HOUR_US) -> DataFrame:
    """:func:`rolling_stats` by time blocks."""
    spans = {name: w // block_us for name, w in windows.items()}
    lags = sorted(set(spans.values()))
    other = [c for c in df.columns]
    base = (df.withColumn(BLOCK, F.floor(F.col(us) / F.lit(block_us)))
            .withColumn(OFFSET, F.col(us) - F.col(BLOCK) * F.lit(block_us)))
    narrow = base.select(
        F.col(key), F.col(BLOCK), F.col(OFFSET),
        *([F.col(tiebreak)] if tiebreak and tiebreak != key else []),
        F.col(value).alias("_v"),
        F.struct(*[F.col(c) for c in other]).alias(ROW),
    )
    # Home rows keep tag 0; each copy for a window of m blocks moves m blocks forward.
    copies = (narrow.withColumn(TAG, F.explode(F.array(*[F.lit(m) for m in [0] + lags])))
              .withColumn(BLOCK, F.col(BLOCK) + F.col(TAG))
              .withColumn(ROW, F.when(F.col(TAG) == 0, F.col(ROW))))
    part = Window.partitionBy(key, BLOCK)
    if ties == "all":
        head = part.orderBy(OFFSET).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        head = part.orderBy(OFFSET, tiebreak, TAG).rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
    tail = part.orderBy(F.col(OFFSET).desc()).rangeBetween(Window.unboundedPreceding,
                                                           Window.currentRow)
    home = F.col(TAG) == 0
    # Exact decimal sums are computed after the shuffle, so only the double travels.
    dec = F.col("_v").cast("decimal(24,4)")
    sq = (dec * dec).cast("decimal(38,6)")

    def cond(stat: str, mask: Column) -> Column:
        if stat == "n":
            return F.count(F.when(mask, F.lit(1)))
        if stat == "s":
            return F.sum(F.when(mask, dec))
        if stat == "q":
            return F.sum(F.when(mask, sq))
        return F.max(F.when(mask, F.col("_v")))

    wanted = sorted({s for ss in stats.values() for s in ss})
    cols = {f"_h_{s}": cond(s, home).over(head) for s in wanted}
    for m in lags:
        need = sorted({s for name, ss in stats.items() if spans[name] == m for s in ss})
        cols.update({f"_t{m}_{s}": cond(s, F.col(TAG) == m).over(tail) for s in need})
    rows = copies.withColumns(cols).filter(home)

    mids = [m for m in lags if m > 1]
    if mids:
        blocks = narrow.groupBy(key, BLOCK).agg(
            F.count(F.lit(1)).alias("_b_n"), F.sum(dec).alias("_b_s"),
            F.sum(sq).alias("_b_q"), F.max("_v").alias("_b_mx"))
        mid_cols = []
        for m in mids:
            need = sorted({s for name, ss in stats.items() if spans[name] == m for s in ss})
            frame = Window.partitionBy(key).orderBy(BLOCK).rangeBetween(-(m - 1), -1)
            for s in need:
                fn = F.max if s == "mx" else F.sum
                mid_cols.append(fn(f"_b_{s}").over(frame).alias(f"_m{m}_{s}"))
        blocks = blocks.select(key, BLOCK, *mid_cols)
        rows = rows.join(blocks, [key, BLOCK], "left")

    result = {}
    for name, ss in stats.items():
        m = spans[name]
        for s in ss:
            parts = [F.col(f"_h_{s}"), F.col(f"_t{m}_{s}")]
            if m > 1:
                parts.append(F.col(f"_m{m}_{s}"))
            if s == "mx":
                result[f"{name}_{s}"] = F.greatest(*parts)
            else:
                zero = F.lit(0)
                total = parts[0]
                for p in parts[1:]:
                    total = total + F.coalesce(p, zero)
                result[f"{name}_{s}"] = total.cast("long") if s == "n" else total
    return rows.select(*[F.col(f"{ROW}.{c}").alias(c) for c in other],
                       *[v.alias(k) for k, v in result.items()])


def recent(df: DataFrame, key: str, us: str, values: dict[str, Column], w_us: int, tiebreak: str,
           ties: str = "all", before: str = "prev_us", block_us: int = HOUR_US, most: int = whole.ROWS_PER_KEY) -> DataFrame:
    """(``tiebreak``, ``us``, ``before``, one count per entry of ``values``) for every row of ``df``.

    ``before`` is the time of the key's previous row in (time, ``tiebreak``) order. Each count is
    the number of distinct non-null values among the key's rows with time in ``[t - w, t]``;
    ``ties='prior'`` counts only rows before this one in that order, and not the row itself.
    Keys with more than ``most`` rows are cut into blocks.
    """
    used = {f"_value{i}": v for i, v in enumerate(values.values())}
    small, busy = whole.by_size(df.select(key, us, tiebreak, *[v.alias(c) for c, v in used.items()]), key, [us], most)
    named = {name: F.col(c) for name, c in zip(values, used)}
    columns = [tiebreak, us, before, *values]
    return whole.recent(small.repartition(key), key, us, named, w_us, tiebreak, ties, before).select(*columns).unionByName(
        block_recent(busy, key, us, named, w_us, tiebreak, ties, before, block_us))


def block_recent(df: DataFrame, key: str, us: str, values: dict[str, Column], w_us: int, tiebreak: str, ties: str = "all",
                 before: str = "prev_us", block_us: int = HOUR_US) -> DataFrame:
    """:func:`recent` by time blocks.

    All counts come from one sweep. A row enters it once for itself and once for each value. A
    value is in use from each of its rows until ``w`` later: +1 at the row, or when the use by the
    value's previous row ends if that is later, and -1 when its own use ends. The running sums of
    these steps at the rows themselves are the counts.
    """
    kinds = F.array(F.struct(F.lit(0).alias("_kind"), F.lit("").alias("_val")),
                    *[F.struct(F.lit(i).alias("_kind"), v.cast("string").alias("_val"))
                      for i, v in enumerate(values.values(), 1)])
    rows = (df.select(F.col(key), F.col(us).alias("_u"), F.col(tiebreak).alias("_id"), F.inline(kinds))
            .where(F.col("_val").isNotNull()))
    rows = previous(rows, [key, "_kind", "_val"], "_u", "_id", out="_pu", block_us=block_us)

    def event(at: Column, rank: Column | int, tie: Column | str, last: int, step: int) -> Column:
        """An event at ``at``; at one time, ends of use come first, then what ``rank`` says."""
        return F.struct(at.alias("_at"), F.lit(rank).alias("_rank"), F.lit(tie).cast("string").alias("_tie"),
                        F.lit(last).alias("_last"), F.lit(step).alias("_step"))

    own = F.col("_id") if ties == "prior" else ""
    fresh = F.col("_pu").isNull() | (F.col("_u") - F.col("_pu") > w_us)
    asks = F.array(event(F.col("_u"), 1 if ties == "prior" else 2, own, 0, 0))
    starts = F.when(fresh, event(F.col("_u"), 1, own, 1, 1)).otherwise(event(F.col("_pu") + w_us + 1, 0, "", 0, 1))
    steps = F.array(starts, event(F.col("_u") + w_us + 1, 0, "", 0, -1))
    events = rows.select(key, "_kind", "_id", "_pu", F.inline(F.when(F.col("_kind") == 0, asks).otherwise(steps)))
    sums = [Running(name, "sum", F.when(F.col("_kind") == i, F.col("_step")).otherwise(0))
            for i, name in enumerate(values, 1)]
    # Events that share the whole sort key are steps between two rows, whose order changes no count.
    swept = running(events, [key], ["_at", "_rank", "_tie", "_last"], sums, block_us)
    return swept.where(F.col("_kind") == 0).select(
        F.col("_id").alias(tiebreak), F.col("_at").alias(us), F.col("_pu").alias(before),
        *[F.col(name).cast("long").alias(name) for name in values])


def frame_rows(asks: DataFrame, rows: DataFrame, key: str, us: str, w_us: int, ask_id: str, tiebreak: str,
               per_part: int = 1000, block_us: int = HOUR_US) -> DataFrame:
    """(``ask_id``, columns of ``rows``): each ask with the rows of its key timed in ``[t - w, t]``.

    Both tables have the columns ``key`` and ``us``; ``ask_id`` and ``tiebreak`` are unique in
    theirs. Rows are numbered along time within their key, so the rows of a frame are one range
    of numbers. The join runs on (key, number // ``per_part``): a second with a million rows of
    one key is spread like any other million rows, and each pair of parts but those at the two
    ends of a frame consists of results only.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    ask_type = asks.schema[ask_id].dataType
    numbered = rows.select(key, F.col(us).alias("_at"), F.lit(1).alias("_rank"), F.col(tiebreak).cast("string").alias("_tie"),
                           payload.alias(ROW), F.lit(None).cast(ask_type).alias("_ask"))
    # A frame starts before the rows of its first moment and ends after those of its last.
    ends = F.array(F.struct((F.col(us) - w_us).alias("_at"), F.lit(0).alias("_rank")),
                   F.struct(F.col(us).alias("_at"), F.lit(2).alias("_rank")))
    edges = asks.select(key, F.col(ask_id).alias("_ask"), F.inline(ends)).withColumns(
        {"_tie": F.lit(""), ROW: F.lit(None).cast(numbered.schema[ROW].dataType)})
    is_row = F.col("_rank") == 1
    counted = running(numbered.unionByName(edges), [key], ["_at", "_rank", "_tie"],
                      [Running("_n", "sum", is_row.cast("int"))], block_us)
    parts = counted.where(is_row).select(
        key, (F.col("_n") - 1).alias("_pos"), F.floor((F.col("_n") - 1) / per_part).alias("_part"), ROW)
    frames = counted.where(~is_row).groupBy(key, "_ask").agg(F.min("_n").alias("_from"), F.max("_n").alias("_to"))
    frames = frames.where(F.col("_to") > F.col("_from")).withColumn("_part", F.explode(
        F.sequence(F.floor(F.col("_from") / per_part), F.floor((F.col("_to") - 1) / per_part))))
    found = frames.join(parts, [key, "_part"]).where((F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to")))
    return found.select(F.col("_ask").alias(ask_id), f"{ROW}.*")
