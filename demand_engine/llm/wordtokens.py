"""Token ids of whole text columns for tokenizers that drop white space.

Where white space always ends a token, a text's ids are those of its words one after
another. Each distinct word is encoded once per worker process and then looked up by
hash, which takes the tokenizer out of the cost per word.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from demand_engine.llm.textarrays import Words, words

#: Words whose ids a process keeps; beyond it, it starts anew.
KEPT_WORDS = 3_000_000
JOINED_WORDS = 256

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.divider = min(added.items())
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_new(self, spelled: list[str]) -> list[list[int]]:
        """Ids of each word; most words go to the tokenizer many at a time, with a special token between."""
        number, mark = self.divider[0], self.divider[1].content
        found: list[list[int]] = []
        special = [i for i, s in enumerate(spelled) if "<|" in s]
        plain = ["" if "<|" in s else s for s in spelled] if special else spelled
        for ids in self.encode_texts([mark.join(plain[i : i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]):
            flat = np.array(ids, np.int64)
            cuts = [-1, *np.flatnonzero(flat == number).tolist(), len(ids)]
            found += [ids[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:])]
        for i, ids in zip(special, self.encode_texts([spelled[i] for i in special]) if special else []):
            found[i] = ids
        return found

    def look_up(self, data: np.ndarray, w: Words) -> np.ndarray:
        """The place of every word of ``w`` among the kept words."""
        distinct, where, index = np.unique(w.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        if new.any():
            raw = data.tobytes()
            spans = zip(w.start[where[new]].tolist(), w.end[where[new]].tolist())
            ids = self.encode_new([raw[a:b].decode("utf-8", "replace") for a, b in spans])
            places = len(self.first) - 1 + np.arange(len(ids))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in ids])])
            self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.places = hashes[order], np.concatenate([self.places, places])[order]
            at = np.searchsorted(self.hashes, distinct)
        return self.places[at][index]

    def counts(self, data: np.ndarray, w: Words) -> np.ndarray:
        """Number of tokens of every word."""
        place = self.look_up(data, w)
        return self.first[place + 1] - self.first[place]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts laid out by ``offsets``, and where each text's ids begin."""
        w = words(data, offsets)
        place = self.look_up(data, w)
        begin, size = self.first[place], self.first[place + 1] - self.first[place]
        before = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        return flat, before[w.first]


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
