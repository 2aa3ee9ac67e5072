"""Token ids of many texts by a public tokenizer file, encoding each distinct word once.

Both supported vocabularies split a text at white space before they merge
characters, so the ids of a text are those of its words in order. A worker
keeps the ids of words it has met; the words are looked up as an Arrow
dictionary, and numpy puts the ids of whole batches together.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pressroom.llm import batches

# Words whose ids a worker remembers; beyond it, the half that was needed least often goes.
REMEMBERED_WORDS = 800_000

# Bytes of text whose words are looked up at once.
SLICE_BYTES = 6_000_000

# Parts of words that it remembers while it learns new ones.
REMEMBERED_PARTS = 100_000

# Longer words are encoded but not remembered.
LONGEST_REMEMBERED = 64


# A word of letters below U+0100, after a space or not, with or without end marks. Every supported
# vocabulary splits it into the letters and the marks.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# How byte-level vocabularies write bytes: visible ones as themselves, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WRITTEN = {b: chr(b) for b in _VISIBLE}
_WRITTEN |= {b: chr(0x100 + n) for n, b in enumerate(b for b in range(0x100) if b not in _WRITTEN)}
_AS_BYTES = {c: "".join(_WRITTEN[b] for b in chr(c).encode()) for c in range(0x100)}


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a ``.json`` file, one per worker, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer:
    """Encodes texts word by word.

    ``spaced`` says that white space belongs to the word after it, as in
    byte-level vocabularies; otherwise the vocabulary ignores white space.
    """

    def __init__(self, path: str, spaced: bool):
        self.tokenizer = load(path)
        self.spaced = spaced
        self.split = batches.spaced_words if spaced else batches.words
        self.known: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {"": []}
        self.ids = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)
        self.first = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.uses = np.zeros(1 << 16, np.int32)
        self.n_words = self.n_ids = 0

    def _forget(self) -> None:
        """Keeps the more often needed half of the words."""
        kept = np.sort(np.argsort(-self.uses[: self.n_words], kind="stable")[: REMEMBERED_WORDS // 2])
        place = np.full(self.n_words, -1)
        place[kept] = np.arange(len(kept))
        self.known = {w: p for w, p in zip(self.known, place[list(self.known.values())].tolist()) if p >= 0}
        ids, length = self.ids[batches.ranges(self.first[kept], self.length[kept])], self.length[kept]
        self.n_words, self.n_ids = len(kept), len(ids)
        self.ids[: len(ids)] = ids
        self.length[: len(kept)] = length
        self.first[: len(kept)] = np.cumsum(length) - length
        # older uses count less and less
        self.uses[: len(kept)] = self.uses[kept] // 2

    def _plain(self, word: str) -> list[int] | None:
        """The ids of a plain word straight from the merge rules, or None for any other word."""
        match = _PLAIN.fullmatch(word)
        if not match:
            return None
        out = []
        for part in match.groups():
            ids = self.parts.get(part)
            if ids is None:
                text = part if self.spaced else part.lower()
                ids = self.parts[part] = [t.id for t in self.tokenizer.model.tokenize(text.translate(_AS_BYTES))]
            out += ids
        return out

    def _learn(self, new: list[str]) -> None:
        """Encodes words and appends their ids."""
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts = {"": []}
        encoded = [self._plain(w) for w in new]
        others = [i for i, ids in enumerate(encoded) if ids is None]
        batch = self.tokenizer.encode_batch_fast([new[i] for i in others], add_special_tokens=False)
        for i, x in zip(others, batch):
            encoded[i] = x.ids
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), self.ids.dtype, int(length.sum()))
        words, ids = self.n_words + len(new), self.n_ids + len(flat)
        if words > len(self.first):
            self.first = np.resize(self.first, 2 * words)
            self.length = np.resize(self.length, 2 * words)
            self.uses = np.resize(self.uses, 2 * words)
        if ids > len(self.ids):
            self.ids = np.resize(self.ids, 2 * ids)
        self.ids[self.n_ids : ids] = flat
        self.length[self.n_words : words] = length
        self.first[self.n_words : words] = self.n_ids + np.cumsum(length) - length
        self.uses[self.n_words : words] = 0
        self.n_words, self.n_ids = words, ids

    def _places(self, distinct: np.ndarray) -> np.ndarray:
        """Where the ids of each word are kept."""
        if self.n_words > REMEMBERED_WORDS:
            self._forget()
        places = np.fromiter((self.known.get(w, -1) for w in distinct), np.int64, len(distinct))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [distinct[i] for i in missing]
            places[missing] = np.arange(self.n_words, self.n_words + len(new))
            self.known.update((w, p) for w, p in zip(new, places[missing].tolist()) if len(w) <= LONGEST_REMEMBERED)
            self._learn(new)
        self.uses[places] += 1
        return places

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word of the texts, and where each text's words start."""
        words, starts = self.split(*batches.text_bytes(texts))
        coded = words.dictionary_encode()
        places = self._places(coded.dictionary.to_numpy(zero_copy_only=False))
        return places[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else places, starts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        out = [np.zeros(0, np.int64)]
        for first, last in batches.slices(texts, SLICE_BYTES):
            places, starts = self._words(texts.slice(first, last - first))
            out.append(batches.sums(self.length[places], starts))
        return np.concatenate(out)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start, with the end as last entry."""
        places, starts = self._words(texts)
        length = self.length[places]
        ids = self.ids[batches.ranges(self.first[places], length)]
        return ids, np.concatenate([[0], np.cumsum(length)])[starts]


@lru_cache(maxsize=4)
def word_tokenizer(path: str, spaced: bool) -> WordTokenizer:
    """The worker's encoder of a tokenizer file, with the words it remembers."""
    return WordTokenizer(path, spaced)
