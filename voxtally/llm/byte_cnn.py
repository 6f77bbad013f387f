"""A small convolutional network over the bytes of a text, in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over each chunk's bytes; the strongest answer of each filter describes
the chunk.  Mean and maximum over the chunks describe the text, and a
logistic layer turns them into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK, OVERLAP = 512, 64
WIDTH, STEP, FILTERS = 8, 4, 16
_LEAST_STEPS = 300
_PLACES = (CHUNK - WIDTH) // STEP + 1


def chunks_of(text: str | None) -> np.ndarray:
    """All bytes of a text as rows of ``CHUNK`` bytes, each sharing
    ``OVERLAP`` bytes with the next; zeros fill the last one.  A null text
    reads as an empty one, which has one chunk of zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    rows = max(1, -(-(len(data) - OVERLAP) // (CHUNK - OVERLAP)))
    padded = np.zeros(rows * (CHUNK - OVERLAP) + OVERLAP, dtype=np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::CHUNK - OVERLAP]


@dataclass
class ByteNetwork:
    """Weights: one table of filter answers per byte value at each place of
    the window (``filters``), their offsets, and the logistic layer."""

    filters: np.ndarray
    offset: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls) -> ByteNetwork:
        """A network that knows nothing and scores every text 0.5."""
        return cls(np.zeros((WIDTH, 256, FILTERS), dtype=np.float32), np.zeros(FILTERS, dtype=np.float32),
                   np.zeros(2 * FILTERS), np.zeros(1))

    def _strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        answers = np.zeros((len(chunks), _PLACES, self.filters.shape[2]), dtype=np.float32)
        for w in range(WIDTH):
            answers += self.filters[w][chunks[:, w:w + (_PLACES - 1) * STEP + 1:STEP]]
        at = answers.argmax(axis=1)
        best = np.take_along_axis(answers, at[:, None, :], axis=1)[:, 0] + self.offset
        return np.maximum(best, 0), at

    def score(self, text: str | None, block: int = 256) -> float:
        """Probability of label 1; the whole text counts, in bounded memory."""
        chunks = chunks_of(text)
        total = np.zeros(len(self.offset), dtype=np.float64)
        most = np.zeros(len(self.offset), dtype=np.float64)
        for i in range(0, len(chunks), block):
            found = self._strongest(chunks[i:i + block])[0]
            total += found.sum(axis=0)
            most = np.maximum(most, found.max(axis=0))
        z = np.concatenate([total / len(chunks), most]) @ self.out + self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[np.ndarray], labels: list[int], epochs: int = 12, batch: int = 64,
          chunks_per_text: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network to the chunks of labelled texts by gradient steps (Adam)
    on the log loss.

    In each epoch a text stands in the sum with at most ``chunks_per_text``
    of its chunks, drawn anew, so long texts cost no more than others;
    scoring always uses all chunks.  Small training sets get more epochs, so
    that about ``_LEAST_STEPS`` steps are taken.
    """
    epochs = max(epochs, -(-_LEAST_STEPS * batch // len(texts)))
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=np.float64)
    net = ByteNetwork((rng.normal(size=(WIDTH, 256, FILTERS)) * 0.1).astype(np.float32),
                      np.zeros(FILTERS, dtype=np.float32), rng.normal(size=2 * FILTERS) * 0.1, np.zeros(1))
    weights = [net.filters, net.offset, net.out, net.bias]
    slope = [np.zeros(w.shape) for w in weights]
    square = [np.zeros(w.shape) for w in weights]
    steps = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start:start + batch]
            rows, owner = [], []
            for k, i in enumerate(picked):
                chunks = texts[i]
                if len(chunks) > chunks_per_text:
                    chunks = chunks[rng.choice(len(chunks), chunks_per_text, replace=False)]
                rows.append(chunks)
                owner += [k] * len(chunks)
            chunks, owner = np.concatenate(rows), np.array(owner)
            n = np.bincount(owner, minlength=len(picked))
            found, at = net._strongest(chunks)
            starts = np.concatenate([[0], np.cumsum(n)[:-1]])
            mean = np.add.reduceat(found, starts) / n[:, None]
            most = np.maximum.reduceat(found, starts)
            features = np.concatenate([mean, most], axis=1)
            p = 1 / (1 + np.exp(-np.clip(features @ net.out + net.bias[0], -30, 30)))
            error = (p - y[picked]) / len(picked)
            back = error[:, None] * net.out[None, :]
            per_chunk = back[owner, :FILTERS] / n[owner, None] + back[owner, FILTERS:] * (found == most[owner])
            per_chunk = np.where(found > 0, per_chunk, 0)
            table = np.zeros(net.filters.shape)
            row, column = np.nonzero(per_chunk)
            for w in range(WIDTH):
                value = chunks[row, at[row, column] * STEP + w]
                np.add.at(table[w], (value, column), per_chunk[row, column])
            gradients = [table, per_chunk.sum(axis=0), features.T @ error + 1e-4 * net.out, np.array([error.sum()])]
            steps += 1
            for weight, g, m, v in zip(weights, gradients, slope, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                step = rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
                weight -= step.astype(weight.dtype)
    return net
