"""Byte-pair encoding and decoding of whole texts as streams.

A merge can be undone only by text that follows closely: a token loses its right
part to a merge of higher priority, that one in turn to a merge of still higher
priority, and so on.  The longest such chain in the list of merges bounds how many
bytes beyond a token decide about it.  The encoder therefore merges a window of
bytes, emits the tokens that end this far before its end, and goes on behind them:
its memory does not grow with a text or a word.  The decoder is a byte-to-text
state machine that keeps at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import annotated, lists, read_documents

# Where byte-level vocabularies cut a text before merging: endings after an apostrophe, words,
# numbers and other marks with the blank before them, and white space.
CUTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters of a text handled at a time.
PART = 1 << 16
# Words up to this length are remembered, so many at most.
SHORT = 64
REMEMBERED = 300_000


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token that can decide whether it stays; ``merges`` begin with the highest priority."""
    lost: dict[bytes, int] = {}  # reach of the merges so far that take a token from its left neighbour
    inside: dict[bytes, int] = {}  # the same for the right parts of a token while they wait to be merged
    for left, right in merges:
        reach = max(lost.get(right, 0), inside.get(right, 0))
        inside[left + right] = max(inside.get(left + right, 0), reach)
        lost[left] = max(lost.get(left, 0), len(right) + reach)
    return max([0, *lost.values(), *inside.values()])


class Vocabulary:
    """A byte-level vocabulary with its merges, read from a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = file.read()
        described = json.loads(content)
        model, cutter, added = described["model"], described["pre_tokenizer"] or {}, described["added_tokens"]
        plain = not (described["normalizer"] or described["post_processor"] or model["dropout"] or model.get("ignore_merges"))
        plain &= cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError(f"{path}: not a plain byte-level vocabulary")
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {to_bytes(token): i for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(to_bytes(left), to_bytes(right)) for left, right in merges]
        self.bytes_of = {i: token for token, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        self.added = {t["content"]: t["id"] for t in added}
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self._single = [ids[bytes([b])] for b in range(256)]
        self._rank = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self._merged = [ids[left + right] for left, right in merges]
        self._size = {i: len(token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, ids)))
        self._known: dict[str, bytes] = {}
        self._content = content
        self._library = None

    def merged(self, data: bytes) -> list[int]:
        """Ids of some bytes after all merges, the highest priority and leftmost first."""
        single, rank, none = self._single, self._rank.get, len(self._merged)
        ids = [single[b] for b in data]
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) < none:
            at = ranks.index(first)
            ids[at] = self._merged[first]
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), none)
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), none)
        return ids

    def settled(self, data: bytes, last: bool) -> tuple[bytes, bytes]:
        """Packed ids that no further bytes can change, and the bytes whose tokens are open."""
        found, at = array("i"), 0
        while len(data) - at > (0 if last else self.window):
            part = data[at : at + self.window]
            until = at + len(part) - (0 if last and at + len(part) == len(data) else self.lookahead)
            for token in self.merged(part):
                if at + self._size[token] > until:
                    break
                found.append(token)
                at += self._size[token]
        return found.tobytes(), data[at:]

    def word(self, text: str) -> bytes:
        """Packed ids of one piece between cuts."""
        found = self.settled(text.encode(), True)[0]
        if len(text) <= SHORT:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[text] = found
        return found

    def words(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        return [known.get(piece) or self.word(piece) for piece in pieces]

    def cut(self, text: str) -> list[str]:
        """A text cut into the pieces within which bytes are merged."""
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return CUTS.findall(text)
        # Libraries disagree about the kind of recently added characters; the vocabulary's own decides.
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(self._content).pre_tokenizer
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def find_added(self, text: str) -> Iterator[regex.Match]:
        return self._added.finditer(text)

    def begun(self, text: str) -> int:
        """Length of the longest end of ``text`` that could be the start of an added token."""
        return max((n for t in self.added for n in range(1, len(t)) if text.endswith(t[:n])), default=0)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of this worker."""
    return Vocabulary(path)


class Encoder:
    """Encodes a text that arrives in parts; each call returns the packed ids that have become final."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._open = ""  # text whose cuts the next characters may change
        self._long: bytes | None = None  # open bytes of a piece that is too long to be held whole

    def feed(self, text: str, last: bool = False) -> bytes:
        text, at, found = self._open + text, 0, []
        for match in self._vocabulary.find_added(text):
            found += self._pieces(text[at : match.start()], True)
            found.append(array("i", [self._vocabulary.added[match.group()]]).tobytes())
            at = match.end()
        until = len(text) if last else len(text) - self._vocabulary.begun(text[at:])
        found += self._pieces(text[at:until], last)
        self._open += text[until:]
        return b"".join(found)

    def _pieces(self, text: str, last: bool) -> list[bytes]:
        """Packed ids of the pieces of ``text`` that are complete; the rest stays open."""
        pieces, held, found = self._vocabulary.cut(text), [], []
        while pieces and not last and sum(map(len, held)) < 2:  # two characters decide where a piece ends
            held.insert(0, pieces.pop())
        if self._long is not None and (pieces or last):
            found.append(self._vocabulary.settled(self._long + "".join(pieces[:1]).encode(), True)[0])
            pieces, self._long = pieces[1:], None
        found += self._vocabulary.words(pieces)
        if held and len(held[0]) > self._vocabulary.window:
            # Some characters stay, so that the rest is cut as if the whole piece were there.
            ids, self._long = self._vocabulary.settled((self._long or b"") + held[0][:-4].encode(), False)
            found.append(ids)
            held[0] = held[0][-4:]
        self._open = "".join(held)
        return found


def encode(text: str, vocabulary: Vocabulary, part: int = PART) -> np.ndarray:
    """Token ids of a text, read ``part`` characters at a time."""
    encoder = Encoder(vocabulary)
    found = [encoder.feed(text[at : at + part], at + part >= len(text)) for at in range(0, len(text), part)]
    return np.frombuffer(b"".join(found), np.int32)


def decode(ids: np.ndarray, vocabulary: Vocabulary, part: int = PART) -> str:
    """Text of token ids, read ``part`` at a time; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
    decoder, bytes_of = codecs.getincrementaldecoder("utf-8")("replace"), vocabulary.bytes_of
    found = [decoder.decode(b"".join([bytes_of.get(i, b"") for i in ids[at : at + part].tolist()])) for at in range(0, len(ids), part)]
    return "".join([*found, decoder.decode(b"", True)])


def with_token_ids(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text``, as the tokenizers library gives them
    without the tokens it adds around a text.

    ``tokenizer`` is the path of a byte-level vocabulary, the same on all executors.  A null or
    empty text has no ids.  Added tokens that occur in a text count as such.  All other
    columns pass through; one called ``token_ids`` gives way.
    """
    path = tokenizer or default_tokenizer()

    def ids(texts: pa.Array) -> pa.Array:
        found = [encode(text or "", vocabulary(path)) for text in texts.to_pylist()]
        return lists(np.concatenate(found), np.repeat(np.arange(len(found)), [*map(len, found)]), len(found), pa.int32())

    return annotated(docs, "token_ids", "array<int>", ids, 256)


def with_decoded_text(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the column ``token_ids``; null ids give an empty text."""
    path = tokenizer or default_tokenizer()

    def texts(column: pa.Array) -> pa.Array:
        values = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        return pa.array([decode(values[end - size : end], vocabulary(path)) for end, size in zip(ends, sizes)], pa.string())

    return annotated(rows, "decoded", "string", texts, 256, source="token_ids")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text decoded from them."""
    tokens = with_decoded_text(with_token_ids(read_documents(spark, data_dir)).drop("text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
