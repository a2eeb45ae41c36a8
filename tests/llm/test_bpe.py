"""Token streams against the tokenizers library, on made-up texts."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from whitespark.llm.bpe import (Vocabulary, byte_letters, decode, default_tokenizer, document_token_digests, encode,
                                sufficient_lookahead, with_decoded_text, with_token_ids)

PIECES = ["a", "  ", " ", "\n", "'s", "'", "'re", "é", "漢字", "١٢", "12", " the", "tion", "!!", "<|endoftext|>", "<|end", "|>", "՘",
          "\x85", "　", "🙂", "é", "=", "\x1c", "\x00"]
LONG = ["a" * 20_000, " " * 9_000 + "x", "'" * 5_000 + "s", "!" * 5_000 + "'s", "漢字仮名" * 3_000, "-" * 3_000 + "\n" * 3_000 + "b",
        "!" * 4_090 + "<|endoftext|>x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_tokenizer())


def ids_of(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_streams_give_the_ids_and_texts_of_the_library(library, vocabulary):
    rng = random.Random(1)
    for _ in range(400):
        text = "".join(rng.choice(PIECES) * rng.choice([1, 1, 1, 2, 40]) for _ in range(rng.randint(0, 30)))
        expected = ids_of(library, text)
        for part in (1, 7, 1 << 16):
            assert encode(text, vocabulary, part).tolist() == expected
        assert decode(np.array(expected, np.int32), vocabulary, 3) == text


def test_long_words_are_encoded_window_by_window(library, vocabulary):
    rng = random.Random(2)
    for text in [*LONG, "".join(rng.choice("aehtin") for _ in range(30_000))]:
        for part in (997, 1 << 16):
            assert encode(text, vocabulary, part).tolist() == ids_of(library, text)


def test_bytes_that_are_no_text_decode_like_the_library(library, vocabulary):
    rng = random.Random(3)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(20)]
        assert decode(np.array(ids, np.int32), vocabulary, 4) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_suffices_for_random_merges(tmp_path):
    """Windows just longer than the lookahead must not change a token, whatever the merges."""
    letter = {b: c for c, b in byte_letters().items()}
    rng, longest = random.Random(4), 0
    for case in range(60):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 25:
            left, right = rng.choice(tokens), rng.choice(tokens)
            if left + right not in tokens and len(left + right) < 9:
                tokens.append(left + right)
                merges.append([left, right])
        vocab = {letter[b]: b for b in range(256)} | {t: 256 + i for i, t in enumerate(tokens[3:])}
        path = tmp_path / f"{case}.json"
        path.write_text(json.dumps({
            "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                      "fuse_unk": False, "byte_fallback": False, "ignore_merges": False, "vocab": vocab, "merges": merges}}))
        library, small = Tokenizer.from_file(str(path)), Vocabulary(str(path))
        small.window = small.lookahead + 9
        longest = max(longest, small.lookahead)
        for _ in range(20):
            text = "".join(rng.choice("abc") for _ in range(200))
            assert encode(text, small).tolist() == ids_of(library, text)
    assert longest > 10


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([]) == 0
    assert sufficient_lookahead([(b"a", b"b")]) == 1
    # c d comes first and can take c from b c, which could have taken b from a b.
    assert sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3


def test_odd_rows_and_clashing_columns(spark, library):
    texts = [None, "", "a b", "a b", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, "c", "old")], "doc_id int, text string, Token_IDs string")
    rows = with_decoded_text(with_token_ids(docs)).collect()
    assert {(r.doc_id, r.text or "", tuple(r.token_ids)) for r in rows} == {
        (i, t or "", tuple(ids_of(library, t or ""))) for i, t in [*enumerate(texts), (None, "c")]}
    assert all(r.decoded == (r.text or "") for r in rows)
    assert with_decoded_text(with_token_ids(docs.where("false"))).count() == 0


def test_every_document_has_its_digests(spark, sf0001):
    found = document_token_digests(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    assert found.count() == documents.count()
    assert found.join(documents, "doc_id").where("decoded_sha256 != own").count() == 0
