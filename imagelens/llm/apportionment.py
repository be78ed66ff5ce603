"""Allocate a total in proportion to weights, subject to a cap per party.

Each method has two implementations: NumPy for a few parties within one task, and DataFrame for any number of parties.
"""

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from imagelens.plans.ordering import with_rank

_QUOTIENT_BATCH_SIZE = 1 << 16


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap.

    Parties with zero weight get nothing. If the remaining caps sum to less than the total, each party gets its cap.
    """
    weights, caps = np.asarray(weights, float), np.where(
        np.asarray(weights) > 0, caps, 0.0
    )
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(caps[order] / weights[order], kind="stable")]
    # Share per unit of weight, assuming all preceding parties are capped.
    levels = (total - (np.cumsum(caps[order]) - caps[order])) / np.cumsum(
        weights[order][::-1]
    )[::-1]
    feasible_indices = np.flatnonzero(levels * weights[order] <= caps[order])
    return (
        np.minimum(caps, levels[feasible_indices[0]] * weights)
        if len(feasible_indices)
        else caps
    )


def sainte_lague(seats: int, votes: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Assign each seat to the party below its cap with the highest quotient, votes / (2 * allocated + 1).

    Ties go to the lowest index, and seats that no party can take stay unallocated. Allocation starts from a divisor
    that leaves few seats to assign, so the cost depends on the number of parties rather than the number of seats.
    """
    votes, caps = np.asarray(votes, float), np.asarray(caps, np.int64)
    # Rounding changes each share by at most 0.5, so this cannot over-allocate.
    allocated = np.floor(
        allocate_capped_shares(max(seats - len(votes), 0), votes, caps) + 0.5
    ).astype(np.int64)
    allocated = np.maximum(allocated - 1, 0)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = [
        make_heap_entry(party)
        for party in np.flatnonzero((votes > 0) & (allocated < caps))
    ]
    heapq.heapify(heap)
    remaining_seats = seats - int(allocated.sum())
    while heap and remaining_seats > 0:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def capped_share_expr(parties: DataFrame, total: float) -> Column:
    """Return `allocate_capped_shares` as a column expression over a materialized table of parties (weight, cap)."""
    (level,) = _compute_water_fill_levels(parties, total)
    return least(col("cap").cast("double"), level * col("weight"))


def with_seats(parties: DataFrame, seats: int) -> DataFrame:
    """Add a `seats` column with the `sainte_lague` allocation to a materialized table of parties (party, weight, cap).

    `party` must be unique, and ties go to the lower value. Two divisors give lower and upper bounds on the allocation.
    Only the quotients between them are ranked, and their count is at most three times the number of parties.
    """
    n_parties = parties.count()
    levels = _compute_water_fill_levels(parties, seats - n_parties, seats + n_parties)
    min_seats, max_seats = (
        least("cap", floor(level * col("weight") + 0.5)) for level in levels
    )
    remaining_seats = seats - (parties.select(F.sum(min_seats)).first()[0] or 0)

    batch_start = col("first")
    candidates = parties.filter(min_seats < max_seats)
    candidates = candidates.withColumn(
        "first", explode(sequence(min_seats, max_seats - 1, lit(_QUOTIENT_BATCH_SIZE)))
    )
    candidates = candidates.withColumn(
        "seat",
        explode(
            sequence(
                batch_start, least(batch_start + _QUOTIENT_BATCH_SIZE, max_seats) - 1
            )
        ),
    )
    candidates = candidates.selectExpr(
        "party", "seat", "weight / (2 * seat + 1) AS quotient"
    )
    ranked = with_rank(candidates, [], [-col("quotient"), "party", "seat"], "rank")
    extra_seats = (
        ranked.filter(col("rank") <= remaining_seats)
        .groupBy("party")
        .agg(count("*").alias("seats"))
    )
    return parties.join(extra_seats, "party", "left").withColumn(
        "seats", min_seats + coalesce("seats", lit(0))
    )


def _compute_water_fill_levels(parties: DataFrame, *totals: float) -> list[float]:
    """For each total, return the share per unit of weight that fully allocates it or caps every party.

    Each iteration redistributes the amount left after capped parties. This is a Newton step, so it converges quickly.
    """

    def build_sums_expr(level: float) -> Column:
        is_capped = col("cap") <= level * col("weight")
        # Unlike sums of doubles, decimal sums do not depend on row order.
        weight = col("weight").cast("decimal(38, 18)")
        return struct(
            F.sum(when(is_capped, col("cap"))), F.sum(when(~is_capped, weight))
        )

    levels, previous_levels = [0.0] * len(totals), None
    while levels != previous_levels:
        previous_levels, sums = (
            levels,
            parties.select(*map(build_sums_expr, levels)).first(),
        )
        levels = [
            (
                max(level, (total - (capped_total or 0)) / float(uncapped_weight))
                if uncapped_weight
                else level
            )
            for level, total, (capped_total, uncapped_weight) in zip(
                previous_levels, totals, sums, strict=True
            )
        ]
    return levels
