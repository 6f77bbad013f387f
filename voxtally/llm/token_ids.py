"""Token ids of whole texts by a tokenizer file, with a memory of words.

The vocabularies used here never join text across a single space, so a text's
ids are those of its space-separated words, each taken with the space before
it.  Each distinct word of some megabytes of text is looked up once, and words
are kept with their ids between texts.  Where white space counts and stands
next to such a space the rule does not hold, and the text is encoded as a
whole.
"""

from __future__ import annotations

import json
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split into words at once.
_AT_ONCE = 8_000_000
#: Letters that stay one letter in lower case and composed form; and words that
#: end with one of them or a digit before their punctuation, where every split
#: pattern parts them.
_LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_LETTERS = f"^[{_LETTER}]+$"
_PLAIN = f"[0-9{_LETTER}][!-/:-@\\[-`{{-~]*$"
_BODY = f"(?s)^.*[0-9{_LETTER}]"


def _strings(values: pa.Array) -> list[str]:
    """Much faster than ``to_pylist`` for many short strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many of them each entry has."""
    return np.frombuffer(b"".join(ids), dtype="<u4"), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4


def _taken(ids: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries in ``index``, one after another, and where each
    of them stops."""
    n = sizes[index]
    stop = np.cumsum(n)
    start = np.cumsum(sizes) - sizes
    return ids[np.arange(stop[-1]) + np.repeat(start[index] - stop + n, n)], stop


class TokenEncoder:
    """Encodes texts by a tokenizer's JSON definition, to the ids that the
    tokenizer gives for the whole text.

    Known words live in two generations of about ``limit`` words each: when
    the newer one is full it becomes the older one, and words that are met
    again move back, so frequent words stay and memory is bounded.
    """

    def __init__(self, definition: str, end: int, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        #: Strings that are one token wherever they stand.
        self.special = [t["content"] for t in parsed["added_tokens"]]
        #: Whether the tokenizer drops case and white space.
        self.loose = "Lowercase" in json.dumps(parsed["normalizer"])
        vocabulary = self.tokenizer.get_vocab()
        #: Tokens that end a word, or begin one where white space counts.
        self.edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edge[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.loose else t[0] == "Ġ")]] = True
        self.end = np.array([end], dtype="<u4").tobytes()
        self.limit = limit
        self.words: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Ids of words that are parted from their neighbours wherever a single
        space stands between them.  They are encoded many at a time, as the
        vocabulary tells where each of them begins or ends."""
        if not words:
            return []
        joined = [" " + " ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in found])
        edges = 4 * np.nonzero(self.edge[ids])[0]
        edges = [0, *(edges + 4).tolist()] if self.loose else [*edges.tolist(), 4 * len(ids)]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def _look_up(self, words: pa.Array) -> list[bytes | None]:
        """Ids of distinct words, each with the space before it.  Where white
        space counts, words with white space at an edge have none."""
        if len(self.words) > self.limit:
            self.older, self.words = self.words, {}
        known, older = self.words, self.older
        names = _strings(words)
        new = []
        for w in [w for w in names if w not in known]:
            if w in older:
                known[w] = older[w]
            else:
                new.append(w)
        if self.loose:
            letters = pc.match_substring_regex(pa.array(new, pa.string()), _LETTERS).to_pylist()
            other = [w for w, plain in zip(new, letters) if not plain]
            known.update(zip(other, self._encode(other)))
            new = [w for w, plain in zip(new, letters) if plain]
        else:
            odd = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
            known.update(dict.fromkeys(odd))
            new = [w for w in new if w not in known]
        known.update(zip(new, self._encode_joined(new)))
        return list(map(known.__getitem__, names))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit integers.
        A null text counts as empty."""
        texts = pc.fill_null(texts, "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // _AT_ONCE
        edges = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), len(texts)] if len(texts) else []
        out = [ids for a, b in zip(edges, edges[1:]) for ids in self._encode_some(texts[a:b])]
        # Few texts hold special tokens.  They part words, so these texts are encoded as a whole.
        for token in self.special:
            places = pc.indices_nonzero(pc.match_substring(texts, token))
            for i, ids in zip(places.to_pylist(), self._encode(_strings(texts.take(places)))):
                out[i] = ids + self.end
        return out

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        if self.loose:  # leaves fewer distinct words
            texts = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, index = coded.dictionary, coded.indices.to_numpy()
        # A word is its body and the punctuation behind it.
        plain = pc.match_substring_regex(words, _PLAIN)
        bodies = pc.if_else(plain, pc.ascii_rtrim(words, characters=string.punctuation), words).dictionary_encode()
        marks = pc.if_else(plain, pc.replace_substring_regex(words, _BODY, ""), "").dictionary_encode()
        ids = self._look_up(bodies.dictionary)
        odd = np.fromiter((i is None for i in ids), dtype=bool, count=len(ids))[bodies.indices.to_numpy()]
        parts = np.stack([bodies.indices.to_numpy(), marks.indices.to_numpy() + len(ids)], axis=1)
        ids, sizes = _joined([i or b"" for i in ids] + self._encode(_strings(marks.dictionary)))
        ids, stop = _taken(ids, sizes, parts.ravel())
        sizes = np.diff(stop[1::2], prepend=0)

        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        whole: dict[int, bytes] = {}
        if not self.loose:
            # A text's first word has no space before it.
            first = np.append(0, ends[:-1])
            heads = _strings(words.take(pa.array(index[first])))
            index = index.copy()
            index[first] = np.arange(len(heads)) + len(words)
            odd = np.append(odd, [h[-1:].isspace() for h in heads])
            more, more_sizes = _joined(self._encode(heads))
            ids, sizes = np.append(ids, more), np.append(sizes, more_sizes)
            places = np.nonzero(np.logical_or.reduceat(odd[index], first))[0]
            whole = dict(zip(places.tolist(), self._encode(_strings(texts.take(pa.array(places))))))
        ids, stop = _taken(ids, sizes, index)
        edges = [0, *stop[ends - 1].tolist()]
        return [(whole[i] if i in whole else ids[a:b].tobytes()) + self.end
                for i, (a, b) in enumerate(zip(edges, edges[1:]))]


_ENCODERS: dict[tuple[int, int], TokenEncoder] = {}


def encoder(definition: str, end: int) -> TokenEncoder:
    """The worker's encoder for a definition, kept between tasks."""
    key = (hash(definition), end)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TokenEncoder(definition, end)
    return _ENCODERS[key]


def read_definition(file: str, folder: str | None = None) -> str:
    """A tokenizer file's text; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()
