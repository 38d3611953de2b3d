"""Which lengths share a sequence: a configuration linear program, rounded.

The input is a histogram with at most ``capacity`` entries, however large the
corpus. A pattern is a list of lengths that fits one sequence; the program asks
for the fewest patterns that use up the histogram.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _best_fills(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room 0..capacity the best price of lengths that fit, and the length to take first."""
    capacity = len(prices) - 1
    worth, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    offered = np.flatnonzero(prices > 0)
    upto = np.searchsorted(offered, np.arange(capacity + 1), side="right")
    of = prices[offered]
    for room in range(1, capacity + 1):
        n = upto[room]
        if n:
            values = worth[room - offered[:n]] + of[:n]
            best = int(values.argmax())
            worth[room], first[room] = values[best], offered[best]
    return worth, first


def _priced_patterns(prices: np.ndarray) -> list[tuple[int, ...]]:
    """For each offered length the best pattern that holds it, the dearest patterns first."""
    capacity = len(prices) - 1
    worth, first = _best_fills(prices)
    offered = np.flatnonzero(prices > 0)
    order = np.argsort(-(prices[offered] + worth[capacity - offered]), kind="stable")
    patterns = []
    next_length = first.tolist()
    for length in offered[order].tolist():
        pattern, room = [length], capacity - length
        while next_length[room]:
            pattern.append(next_length[room])
            room -= next_length[room]
        patterns.append(tuple(sorted(pattern, reverse=True)))
    return patterns


def fractional_patterns(histogram: np.ndarray, rounds: int = 40, rate: float = 1.0) -> dict[tuple[int, ...], float]:
    """How often to use each pattern, in fractions, by multiplicative weights.

    Each round prices the lengths, finds the dearest patterns by a knapsack
    recurrence and uses them for one more share of the histogram. A length that
    falls behind its share becomes dearer by a constant factor.
    """
    capacity = len(histogram) - 1
    demand = histogram.astype(float)
    left = demand.copy()
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    used: dict[tuple[int, ...], float] = {}
    for done in range(1, rounds + 1):
        allowed = (left - demand * (1 - done / rounds)).tolist()
        for pattern in _priced_patterns(prices):
            needs = Counter(pattern)
            times = min(allowed[length] / n for length, n in needs.items())
            if times > 1e-9:
                used[pattern] = used.get(pattern, 0.0) + times
                for length, n in needs.items():
                    allowed[length] -= n * times
                    left[length] -= n * times
        behind = np.divide(left, demand, out=np.zeros_like(left), where=demand > 0) - (1 - done / rounds)
        prices = np.where(left > 1e-9, prices * np.exp(rate * behind), 0.0)
    return used


def _fullest(room: int, counts: list[int]) -> list[int]:
    """Lengths still to place whose sum comes closest to ``room`` without passing it."""
    sums, before = 1, []
    mask = (1 << (room + 1)) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        n = min(counts[length], room // length)
        step = 1
        while n > 0:
            take = min(step, n)
            before.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            if sums >> room:
                n = 0
                break
            n -= take
            step *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, take, earlier in reversed(before):
        if not earlier >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def _rounded(histogram: np.ndarray, shares: dict[tuple[int, ...], float]) -> Counter[tuple[int, ...]]:
    """Whole uses of the full patterns, and sequences for what they leave over."""
    capacity = len(histogram) - 1
    counts = histogram.astype(int).tolist()
    plan: Counter[tuple[int, ...]] = Counter()
    for pattern, times in shares.items():
        if sum(pattern) == capacity and (whole := int(times + 1e-6)):
            plan[pattern] += whole
            for length in pattern:
                counts[length] -= whole
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            pattern = (length, *sorted(_fullest(capacity - length, counts), reverse=True))
            counts[length] += 1
            needs = Counter(pattern)
            times = min(counts[x] // n for x, n in needs.items())
            plan[pattern] += times
            for x, n in needs.items():
                counts[x] -= n * times
    return plan


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences take each; together they use the histogram exactly.

    ``histogram[length]`` counts the pieces of a length from 1 to the capacity.
    The program's shares are rounded down; what remains, at most a few pieces
    for each pattern, is placed longest first, each sequence filled as far as
    the remaining lengths can fill it. If that needs more sequences than the
    tokens alone would, the program is solved again with other steps, keeping
    only its patterns of few pieces, and the shortest plan counts.
    """
    tokens = int((histogram * np.arange(len(histogram))).sum())
    best: Counter[tuple[int, ...]] | None = None
    for rounds, rate, pieces in ((40, 1.0, len(histogram)), (25, 3.0, 3), (25, 1.0, 2)):
        shares = fractional_patterns(histogram, rounds, rate)
        plan = _rounded(histogram, {p: times for p, times in shares.items() if len(p) <= pieces})
        if best is None or plan.total() < best.total():
            best = plan
        if best.total() * (len(histogram) - 1) < tokens + len(histogram) - 1:
            break
    return sorted(best.items())
