"""Interleaving sources so that every prefix of the mix keeps their target weights.

Each source is cut into blocks of equal size. With a share of ``a`` in ``P``,
block k of a source is released at slot ``floor(k P / a)`` and due by slot
``ceil((k + 1) P / a)``; giving each slot to the released block that is due
first keeps every source less than one block away from its target (Pfair
scheduling). The order repeats after ``P`` slots, so one period is planned and
Spark derives the slot of every block from it. When a source has no more
blocks, the others go on at their shares of the rest; no row is dropped.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.ranks import rank_within

PLAN = "_source string, _first long, _last long, _share long, _period long, _begin long, _slots array<long>"
PLACES = ["block", "slot", "position"]


def damped_shares(sizes: dict[str | None, int], power: float = 0.5, total: int = 1000) -> dict[str | None, int]:
    """Whole-number shares in proportion to ``size ** power``, at least 1 each.

    A power below 1 gives small sources more weight than their size.
    """
    scaled = {s: n**power for s, n in sizes.items() if n > 0}
    whole = sum(scaled.values())
    return {s: max(1, round(total * x / whole)) for s, x in scaled.items()}


def period_order(shares: dict[str | None, int]) -> list[str | None]:
    """The source of each slot of one period, earliest deadline first."""
    period = sum(shares.values())
    waiting = [(0, k, s) for k, s in enumerate(shares)]  # release, index, source
    heapq.heapify(waiting)
    done = dict.fromkeys(shares, 0)
    ready: list[tuple[int, int, str | None]] = []
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, k, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(done[s] + 1) * period // shares[s]), k, s))
        _, k, s = heapq.heappop(ready)
        order.append(s)
        done[s] += 1
        if done[s] < shares[s]:
            heapq.heappush(waiting, (done[s] * period // shares[s], k, s))
    return order


def mix_plan(blocks: dict[str | None, int], shares: dict[str | None, int]) -> list[tuple]:
    """Rows of PLAN: where runs of each source's blocks go, one run per phase.

    A phase lasts until a slot falls to a source that has no block left.
    """
    missing = [s for s, n in blocks.items() if n and shares.get(s, 0) <= 0]
    if missing:
        raise ValueError(f"sources without a positive share: {missing}")
    left = {s: n for s, n in blocks.items() if n}
    taken = dict.fromkeys(left, 0)
    plan, begin = [], 0
    while left:
        common = math.gcd(*(shares[s] for s in left))
        active = {s: shares[s] // common for s in left}
        order = period_order(active)
        rounds = min(left[s] // a for s, a in active.items())
        used = {s: a * rounds for s, a in active.items()}
        length = rounds * len(order)
        for s in order:  # the begun period, up to the first missing block
            if used[s] == left[s]:
                break
            used[s] += 1
            length += 1
        slots: dict[str | None, list[int]] = {s: [] for s in active}
        for slot, s in enumerate(order):
            slots[s].append(slot)
        for s, n in used.items():
            if n:
                plan.append((s, taken[s], taken[s] + n - 1, active[s], len(order), begin, slots[s]))
            taken[s] += n
            left[s] -= n
        left = {s: n for s, n in left.items() if n}
        begin += length
    return plan


def mix_sources(
    rows: DataFrame,
    shares: dict[str | None, int] | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 16,
) -> DataFrame:
    """Add ``block``, ``slot`` and ``position`` to every row; sort by position to get the mix.

    ``shares`` gives whole-number weights per source (a null source is one of
    its own); by default they are damped by size. ``block_rows`` rows of a
    source form a block, in an order that looks random and is fixed by ``key``.
    Positions are unique and ascend with the slot; only a source's last, shorter
    block leaves a gap. ``rows`` is read more than once. The plan has a row per
    source and phase, so it suits up to some hundreds of sources. Columns of
    ``rows`` that have the names of the added ones are replaced.
    """
    spark = rows.sparkSession
    sizes = {r[0]: r[1] for r in rows.groupBy(source).agg(F.count("*")).collect()}
    plan = mix_plan({s: -(-n // block_rows) for s, n in sizes.items()}, shares or damped_shares(sizes))
    planned = F.broadcast(spark.createDataFrame(plan, PLAN))
    others = [c for c in rows.columns if c not in PLACES]
    ranked = rank_within(rows.select(others), source, [key], "_rank")
    block = F.floor(F.col("_rank") / block_rows).cast("long")
    nth = block - F.col("_first")
    turn = F.element_at("_slots", (nth % F.col("_share") + 1).cast("int"))
    slot = (F.col("_begin") + F.floor(nth / F.col("_share")) * F.col("_period") + turn).cast("long")
    matched = F.col(source).eqNullSafe(F.col("_source")) & block.between(F.col("_first"), F.col("_last"))
    position = slot * block_rows + F.col("_rank") % block_rows
    places = [place.alias(name) for place, name in zip((block, slot, position), PLACES)]
    return ranked.join(planned, matched).select(*others, *places)
