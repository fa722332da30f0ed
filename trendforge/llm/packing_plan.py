"""How many sequences of which composition pack a histogram of piece lengths.

The configuration program asks for as few sequences as possible such that the
chosen compositions (multisets of lengths that fit) hold every piece. It is
solved by multiplicative weights: each length has a price, a knapsack dynamic
program finds the composition worth most, that composition is used a number of
times, and the prices of the lengths it served fall. Whole uses only are kept:
the solution is rounded as it grows. What remains in the end is packed by best fit.

Everything here works on the histogram, so its size is bounded by the capacity
and not by the number of documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def best_composition(price: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths within ``capacity`` with the largest total price.

    ``price[l]`` is the price of length l; lengths that must not be used have a
    price of 0 or less.
    """
    worth = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        # ``worth[room - l] + price[l]`` for every l from 1 to room.
        values = worth[room - 1 :: -1][:room] + price[1 : room + 1]
        best = int(values.argmax())
        if values[best] > worth[room - 1]:
            worth[room], choice[room] = values[best], best + 1
        else:
            worth[room] = worth[room - 1]
    taken, room = Counter(), capacity
    while room:
        if choice[room]:
            taken[int(choice[room])] += 1
            room -= int(choice[room])
        else:
            room -= 1
    return taken


def _fit(left: np.ndarray, wanted: Counter, capacity: int) -> Counter:
    """``wanted`` as far as pieces are left, its room then filled by best fit."""
    taken = Counter({length: min(n, int(left[length])) for length, n in wanted.items()})
    room = capacity - sum(length * n for length, n in taken.items())
    while room:
        open_lengths = np.flatnonzero(left[: room + 1])[::-1]
        length = next((int(x) for x in open_lengths if left[x] > taken[int(x)]), 0)
        if not length:
            break
        more = min(room // length, int(left[length]) - taken[length])
        taken[length] += more
        room -= more * length
    return +taken


def _use(left: np.ndarray, composition: Counter, share: float) -> tuple[Counter, int]:
    """Take the pieces for using ``composition`` for ``share`` of its scarcest length, once at least."""
    times = min(int(left[length]) // n for length, n in composition.items())
    times = max(1, int(times * share))
    for length, n in composition.items():
        left[length] -= times * n
    return composition, times


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Sequences for all pieces that are left, each begun with the longest one."""
    left, plan = left.copy(), []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        plan.append(_use(left, _fit(left, Counter({longest: 1}), capacity), share=1))
    return plan


def plan_sequences(
    counts: dict[int, int], capacity: int, rounds: int = 2000, rate: float = 0.01
) -> list[tuple[Counter, int]]:
    """Compositions with the number of sequences that use each; every piece has a place.

    ``counts`` maps lengths from 1 to ``capacity`` to numbers of pieces. Pricing
    goes on until best fit needs no more sequences for the rest than its tokens
    fill, or ``rounds`` are over.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    # Slightly more than in proportion to length: long pieces are harder to place later.
    price = (np.arange(capacity + 1) / capacity) ** 1.1
    plan: list[tuple[Counter, int]] = []
    for done in range(rounds):
        if not left.any():
            return plan
        if done % 100 == 0:
            rest = _best_fit(left, capacity)
            if sum(times for _, times in rest) * capacity < left @ np.arange(capacity + 1) + capacity:
                return plan + rest
        composition = _fit(left, best_composition(np.where(left > 0, price, 0), capacity), capacity)
        before = {length: int(left[length]) for length in composition}
        plan.append(_use(left, composition, share=0.5))
        for length, n in before.items():
            price[length] *= 1 - rate * (n - left[length]) / n
    return plan + _best_fit(left, capacity)
