"""An inverted index of one shard that answers many BM25 queries at once.

Words that many documents hold have a row of weights over all documents; all
other words have postings.  Queries are taken in batches.  The postings of their
rarer words are added up first.  Documents stand in blocks, and with the largest
weight that a common word has in a block this bounds every score in it.  Where the
bound reaches the least score that a query still asks for, one matrix product adds
the common words of all such queries.  Documents that come near a query's best are
then scored in full precision.
"""

from __future__ import annotations

import numpy as np

K1, B = 1.2, 0.75
BLOCK = 256
#: A word is common in a shard when this share of its documents hold it.
COMMON = 1 / 32
#: Scores that differ by less count as equal.
DIGITS = 6
#: Postings and scores that a batch of queries holds at once.
_AT_ONCE = 4_000_000


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


class BlockMaxIndex:
    """Index over documents given as (distinct word hashes, their counts,
    length in words)."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray, int]], mean_length: float):
        self.n = len(documents)
        self.size = np.array([len(d[0]) for d in documents], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        words = np.concatenate([d[0] for d in documents] or [np.empty(0, dtype=np.uint64)])
        counts = np.concatenate([d[1] for d in documents] or [np.empty(0)]).astype(np.float64)
        lengths = np.array([d[2] for d in documents], dtype=np.float64)
        owner = np.repeat(np.arange(self.n, dtype=np.int32), self.size)
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        # By document: the weight and the number of each of its words.
        self.weight = counts * (K1 + 1) / (counts + norm[owner])
        order = np.argsort(words, kind="stable")
        found = words[order]
        new = np.append(True, found[1:] != found[:-1])[:len(found)]
        self.start = np.flatnonzero(new)
        self.words, self.count = found[self.start], np.diff(np.append(self.start, len(found)))
        self.word = np.empty(len(found), dtype=np.int32)
        self.word[order] = np.cumsum(new) - 1
        # By word: its documents and its weights there.
        self.owner, self.posted = owner[order], self.weight[order]
        common = np.flatnonzero(self.count >= max(1, COMMON * self.n))
        self.row = np.full(len(self.words), -1, dtype=np.int64)
        self.row[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), self.n), dtype=np.float32)
        held = _ranges(self.start[common], self.count[common])
        self.dense[np.repeat(np.arange(len(common)), self.count[common]), self.owner[held]] = self.posted[held]
        self.blocks = np.arange(0, self.n, BLOCK)
        self.most = np.maximum.reduceat(self.dense, self.blocks, axis=1) if self.n else self.dense
        #: Share by which a sum in single precision may be off.
        self.error = (len(common) + 8) * 2.0 ** -23

    def search(self, vocabulary: np.ndarray, idf: np.ndarray, start: np.ndarray, words: np.ndarray,
               least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents of each query as ``(query, position, score)``,
        of those that score above zero and at least its ``least``; of equal
        scores the smaller position is better.

        The words of query ``i`` are ``words[start[i]:start[i + 1]]``, given by
        their places in the sorted ``vocabulary``, for which ``idf`` has weights.
        """
        none = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
        if not len(self.words) or not len(words):
            return none
        at = np.minimum(np.searchsorted(self.words, vocabulary), len(self.words) - 1)
        known = self.words[at] == vocabulary
        rare = np.where(known & (self.row[at] < 0), self.count[at], 0)
        cost = np.add.reduceat(rare[words], start[:-1]) + self.n + len(self.dense)
        part = np.cumsum(cost) // _AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        found, held = [none], np.zeros(len(self.words))
        for a, b in zip(edges, edges[1:]):
            asked = words[start[a]:start[b]]
            query = np.repeat(np.arange(b - a), np.diff(start[a:b + 1]))[known[asked]]
            asked = asked[known[asked]]
            terms, weights = at[asked], idf[asked]
            rows, places = self._near_best(query, terms, weights, least[a:b], k)
            ends = np.searchsorted(query, np.arange(b - a + 1))
            names, first = np.unique(rows, return_index=True)
            for q, i, j in zip(names.tolist(), first, np.append(first[1:], len(rows))):
                mine, near = slice(ends[q], ends[q + 1]), places[i:j]
                held[terms[mine]] = weights[mine]
                entries = _ranges(self.first[near], self.size[near])
                size = self.size[near]
                scores = np.round(np.add.reduceat(self.weight[entries] * held[self.word[entries]], np.cumsum(size) - size), DIGITS)
                held[terms[mine]] = 0
                best = np.lexsort((near, -scores))[:k]
                best = best[(scores[best] > 0) & (scores[best] >= least[a + q])]
                found.append((np.full(len(best), a + q), near[best], scores[best]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def _near_best(self, query: np.ndarray, terms: np.ndarray, idf: np.ndarray, least: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
        """Queries and positions of all documents that may be among the best."""
        n, row = len(least), self.row[terms]
        rare, common = row < 0, row >= 0
        count = self.count[terms[rare]]
        postings = _ranges(self.start[terms[rare]], count)
        score = np.bincount(self.owner[postings] + np.repeat(query[rare] * self.n, count), minlength=n * self.n,
                            weights=self.posted[postings] * np.repeat(idf[rare], count)).reshape(n, self.n).astype(float, copy=False)
        factor = np.zeros((n, len(self.dense)), dtype=np.float32)
        factor[query[common], row[common]] = idf[common]
        # What is left out stays below the least score even if all sums are off.
        low = least * (1 - 2 * self.error) - 10.0 ** -DIGITS
        reached = factor @ self.most + np.maximum.reduceat(score, self.blocks, axis=1) >= low[:, None]
        for i, a in enumerate(self.blocks):
            some = np.flatnonzero(reached[:, i])
            if len(some) == n:
                score[:, a:a + BLOCK] += factor @ self.dense[:, a:a + BLOCK]
            elif len(some):
                score[some, a:a + BLOCK] += factor[some] @ self.dense[:, a:a + BLOCK]
        many = np.flatnonzero(np.count_nonzero(score >= low[:, None], axis=1) > 4 * k)
        if len(many) and self.n > k:
            best = np.partition(score[many], self.n - k, axis=1)[:, self.n - k]
            low[many] = np.maximum(low[many], best * (1 - 2 * self.error) - 10.0 ** -DIGITS)
        return np.nonzero((score >= low[:, None]) & (score > 0))
