"""A grouping genetic algorithm for packing lengths into equal bins.

A solution is a list of bins.  Crossover takes whole well-filled bins of one
parent into the other, drops the bins that now hold a document twice, and
puts the displaced documents back where they fit best.
"""

from __future__ import annotations

import numpy as np

Bins = list[list[int]]


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Add the documents of ``order`` to ``bins``, each to the bin that it
    fills best, or to a new one.  ``room`` has the bins of each free length,
    and ``free`` one bit per length that occurs."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for b, held in enumerate(bins):
        left = capacity - sum(lengths[i] for i in held)
        room[left].append(b)
        free |= 1 << left
    for i in order:
        n = lengths[i]
        fitting = free >> n
        if fitting:
            left = n + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            b, left = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        room[left - n].append(b)
        free |= 1 << left - n
    return bins


def fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Smaller is better: fewer bins, then more unequal ones."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(into: Bins, other: Bins, lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """A child of two solutions."""
    waste = capacity // 200
    filled = [b for b in other if capacity - sum(lengths[i] for i in b) <= waste]
    injected = [list(b) for b, take in zip(filled, rng.random(len(filled)) < 0.3) if take]
    moved = {i for b in injected for i in b}
    loose = rng.random(len(into)) < 0.02
    kept, displaced = injected, []
    for b, opened in zip(into, loose):
        full = capacity - sum(lengths[i] for i in b) <= waste
        if moved.isdisjoint(b) and (full or not opened):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in moved]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, capacity, kept)


def evolve(lengths: list[int], capacity: int, elites: list[Bins], seed: int,
           population: int = 5, generations: int = 12) -> Bins:
    """Evolve one island from its elites and fresh best-fit solutions, and
    return its best solution.  Ends early when no bin can be saved."""
    rng = np.random.default_rng(seed)
    values = np.array(lengths, dtype=np.float64)
    least = -(-sum(lengths) // capacity)
    solutions = list(elites)
    while len(solutions) < population:
        noise = 1 + 0.1 * rng.random(len(lengths)) * (len(solutions) > 0)
        solutions.append(best_fit(np.argsort(-values * noise, kind="stable").tolist(), lengths, capacity, []))
    ranked = sorted(((fitness(s, lengths), k, s) for k, s in enumerate(solutions)), key=lambda t: t[:2])
    for generation in range(generations):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[min(a, b)][2], ranked[max(a, b)][2], lengths, capacity, rng)
        ranked.append((fitness(child, lengths), population + generation, child))
        ranked = sorted(ranked, key=lambda t: t[:2])[:population]
    return ranked[0][2]


def to_genome(bins: Bins, n: int) -> list[int]:
    """The bin of each document."""
    genome = np.zeros(n, dtype=np.int32)
    for b, held in enumerate(bins):
        genome[held] = b
    return genome.tolist()


def from_genome(genome: list[int]) -> Bins:
    """The bins behind a genome."""
    bins: Bins = [[] for _ in range(max(genome, default=-1) + 1)]
    for i, b in enumerate(genome):
        bins[b].append(i)
    return bins
