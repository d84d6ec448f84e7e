"""Token ids of many texts, encoding each distinct word about once per worker.

Tokenizers that mark word ends and drop white space never let a token cross a
space, nor the border between an ASCII letter and ASCII punctuation.  Texts are
cut there, and the ``tokenizers`` library encodes only pieces it has not seen
lately.  The result equals encoding the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm import text

#: Distinct words a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[~text.NOT_SPACE] = _SPACE
_KINDS[33:127] = _MARK
_KINDS[48:58] = _OTHER
_KINDS[ord("'")] = _OTHER  # an apostrophe can belong to the letters after it
_KINDS[65:91] = _KINDS[97:123] = _LETTER


def default_tokenizer() -> str:
    """Path of the word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks (a few megabytes)."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    if not json.loads(definition)["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path}: only tokenizers that mark word ends are supported")
    normalizer = Tokenizer.from_str(definition).normalizer
    if normalizer is None or normalizer.normalize_str(ascii_uppercase) != ascii_lowercase:
        raise ValueError(f"{path}: only tokenizers that ignore letter case are supported")
    return definition


class WordTokenizer:
    """Encodes words with the library, and finds the words of a block of texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added = self._library.get_added_tokens_decoder().values()
        self._special = [t.content.encode() for t in added]

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [e.ids for e in found]

    def words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the words, and each text's range in them.

        A text that holds a special token's string is one word, for the library
        looks for those strings in the text as it is, letter case included.
        """
        kinds = _KINDS[data]
        inside = np.zeros(len(data) + 1, bool)
        if len(data):
            before, after = kinds[:-1], kinds[1:]
            meet = (before ^ after) == (_LETTER ^ _MARK)
            inside[1:-1] = (before != _SPACE) & (after != _SPACE) & ~meet
        inside[offsets] = False
        word = kinds != _SPACE
        raw = data.tobytes()
        whole = set()
        for s in self._special:
            at = raw.find(s)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                lo, hi = offsets[row], offsets[row + 1]
                if at + len(s) <= hi:
                    whole.add(int(lo))
                    word[lo:hi] = True
                    inside[lo + 1 : hi] = True
                at = raw.find(s, max(int(hi), at + 1))
        starts = np.flatnonzero(word & ~inside[:-1])
        ends = np.flatnonzero(word & ~inside[1:]) + 1
        hashes = text.span_hashes(data, starts, ends)
        for lo in whole:
            i = int(np.searchsorted(starts, lo))
            digest = hashlib.blake2b(raw[lo : ends[i]], digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return starts, ends, hashes, np.searchsorted(starts, offsets)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return [raw[a:b].decode("utf-8", "replace") for a, b in spans]


class WordCache:
    """What ``make`` gives for a word, by the word's hash.

    Two words share one 64-bit hash with a probability of about 1e-8 for a
    million distinct words on a worker.
    """

    def __init__(self, make):
        self._make = make
        self._known: dict[int, object] = {}

    def __call__(self, data, starts, ends, hashes) -> list:
        keys = hashes.tolist()
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        missing = {k: i for i, k in enumerate(keys) if k not in known}
        if missing:
            at = np.fromiter(missing.values(), np.int64, len(missing))
            made = self._make(strings(data, starts[at], ends[at]))
            known.update(zip(missing, made, strict=True))
        return [known[k] for k in keys]


class TokenCache:
    """Token ids of words, by the word's hash, in flat sorted arrays.

    Each distinct word of a block is looked up once, and the ids of all its words
    are then gathered together.  A remembered word takes about 30 bytes.
    """

    def __init__(self, encode):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._words = np.zeros(0, np.int32)  # each hash's word
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)  # word i has the ids from ends[i] to ends[i + 1]

    def __call__(self, data, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's begin and end."""
        if len(self._hashes) > CACHED_WORDS:
            self._forget()
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        distinct = ordered[new]
        place = np.searchsorted(self._hashes, distinct)
        words = np.full(len(distinct), -1, np.int32)
        inside = place < len(self._hashes)
        found = np.flatnonzero(inside)[self._hashes[place[inside]] == distinct[inside]]
        words[found] = self._words[place[found]]
        missing = np.flatnonzero(words < 0)
        if len(missing):
            some = order[new][missing]
            self._add(self._encode(strings(data, starts[some], ends[some])))
            words[missing] = len(self._hashes) + np.arange(len(missing))
            self._words = np.insert(self._words, place[missing], words[missing])
            self._hashes = np.insert(self._hashes, place[missing], distinct[missing])
        word = np.empty(len(hashes), np.int32)
        word[order] = words[np.cumsum(new) - 1]
        lo, hi = self._ends[word], self._ends[word + 1]
        return self._ids[text.ranges(lo, hi)[0]], np.concatenate([[0], np.cumsum(hi - lo)])

    def _add(self, found: list[list[int]]) -> None:
        n = len(self._hashes)
        ends = self._ends[n] + np.cumsum([len(ids) for ids in found])
        self._ends = _room(self._ends, n + len(found) + 1)
        self._ids = _room(self._ids, int(ends[-1]))
        self._ids[self._ends[n] : ends[-1]] = [i for ids in found for i in ids]
        self._ends[n + 1 : n + len(found) + 1] = ends


def _room(values: np.ndarray, n: int) -> np.ndarray:
    """``values`` with room for ``n`` of them at least."""
    return values if len(values) >= n else np.resize(values, max(n, 3 * len(values) // 2))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> tuple[WordTokenizer, TokenCache]:
    """A tokenizer and a cache of token ids that a worker keeps from task to task."""
    tokenizer = WordTokenizer(definition)
    return tokenizer, TokenCache(tokenizer.encode)


@lru_cache(maxsize=1)
def word_lengths(definition: str) -> tuple[WordTokenizer, WordCache]:
    """Like :func:`word_ids`, with the number of tokens of each word instead of their ids."""
    tokenizer = WordTokenizer(definition)
    return tokenizer, WordCache(lambda words: [len(ids) for ids in tokenizer.encode(words)])
