"""Token ids of whole texts, with each distinct word encoded once per worker.

Words repeat so often that looking one up is far cheaper than encoding it
again.  A text is cut where its vocabulary always cuts as well: at blanks, and
between a letter and the marks after it.  The ids of a text are then the ids of
its pieces, one after another.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from whitespark.llm.words import word_windows

# Pieces a worker remembers before it starts afresh, and the places to look them up (a power of two).
REMEMBERED = 500_000
PLACES = 1 << 20

_PIECE = np.ones(256, bool)
_PIECE[[ord(" "), ord("\n")]] = False
_MARK = np.zeros(256, bool)
_MARK[[ord(x) for x in ".,!?;:"]] = True

_encoders: dict[str, "PieceEncoder"] = {}


def default_tokenizer() -> str:
    """Path of the word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> "PieceEncoder":
    """The encoder of this worker for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


class PieceEncoder:
    """Encodes texts with a vocabulary that ignores case and separates letters, marks and blanks."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._remembered = remembered
        self.largest_id = self._tokenizer.get_vocab_size() - 1
        whole, *parts = self._plain(["Ab?! cd.\nab", "ab", "?!", "cd", ".", "ab"])
        if whole != [*chain.from_iterable(parts)] or [t.id for t in self._tokenizer.model.tokenize("ab")] != parts[0]:
            raise ValueError(f"{path}: tokens of this vocabulary depend on case or on neighbouring words")
        self._forget()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._key = np.zeros(PLACES, np.uint64)
        self._place = np.zeros(PLACES, np.int32)
        self._ids = np.zeros(1024, np.uint16 if self.largest_id < 1 << 16 else np.uint32)
        self._ends = np.zeros(1024, np.int64)
        self._known = 0

    def _learn(self, pieces: list[bytes]) -> int:
        """Encode new pieces; they get the places from the returned one on."""
        tokenize, found, others = self._tokenizer.model.tokenize, [], []
        for i, piece in enumerate(pieces):
            text = piece.decode()
            if text.isascii() and text.isalpha():
                found.append([t.id for t in tokenize(text)])
            else:
                found.append(None)
                others.append((i, text))
        for (i, _), ids in zip(others, self._plain([text for _, text in others])):
            found[i] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        first, used = self._known + 1, int(self._ends[self._known])
        self._known += len(found)
        self._ends = _room(self._ends, self._known + 1)
        self._ends[first : self._known + 1] = used + np.cumsum(lengths)
        total = int(self._ends[self._known])
        self._ids = _room(self._ids, total)
        self._ids[used:total] = np.fromiter(chain.from_iterable(found), self._ids.dtype, total - used)
        return first

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column in one array, and the number of ids of each text.

        Null and empty texts have no ids.
        """
        parts, counts = [self._ids[:0]], np.zeros(len(column), np.int64)
        for words in word_windows(column, _PIECE, _MARK):
            if self._known > self._remembered:
                self._forget()
            slot = (words.hash & np.uint64(PLACES - 1)).astype(np.int64)
            place = self._place[slot].astype(np.int64)
            unseen = np.flatnonzero(self._key[slot] != words.hash)
            if len(unseen):
                new, first, which = np.unique(words.hash[unseen], return_index=True, return_inverse=True)
                data, at = words.data.tobytes(), unseen[first]
                places = self._learn([data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]) + np.arange(len(new))
                place[unseen] = places[which]
                self._key[slot[at]], self._place[slot[at]] = new, places
            start = self._ends[place - 1]
            length = self._ends[place] - start
            end = np.cumsum(length)
            total = int(end[-1]) if len(end) else 0
            parts.append(self._ids[np.repeat(start - end + length, length) + np.arange(total)])
            counts += np.bincount(words.row, length, len(column)).astype(np.int64)
        return np.concatenate(parts), counts


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    grown = np.zeros(max(size, 2 * len(array)), array.dtype)
    grown[: len(array)] = array
    return grown
