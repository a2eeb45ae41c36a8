"""Shards, token files, packed sequences and chat examples against direct computations."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from whitespark.llm import chat, packing, sharding, token_files, tokens

SCHEMA = "doc_id long, text string, shard string, Size int, part int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: null ids, null, empty, repeated and long texts, columns named like the results."""
    texts = ["one two", "one two", "", None, "Σοφία ΣΑΣ. a ́b", "x" * 5000, "word " * 9000, "we'll <|endoftext|> 12.5!\t\r\n?", " \n "]
    rows = [(i if i != 4 else None, t, "s", 1, 2) for i, t in enumerate(texts)] + [(0, "one two", "s", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_ids(text):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(sf001, spark):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()] + [None, "", "a..b I.D. İstanbul ΣΑΣ"]
    ids, counts = tokens.PieceEncoder(tokens.default_tokenizer(), remembered=50).encode(pa.array(texts))
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts):
        assert ids[end - count : end].tolist() == plain_ids(text)


def test_shards_are_contiguous_and_even(spark, odd_docs):
    from pyspark.sql import functions as F

    rows = odd_docs.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    got = sorted(sharding.shard_by_size(rows, 3, F.col("bytes"), ["doc_id"]).collect(), key=lambda r: (r.shard, r.slot))
    assert [(-1 if r.doc_id is None else r.doc_id) for r in got] == sorted(-1 if r.doc_id is None else r.doc_id for r in odd_docs.collect())
    total, before, slots = sum(r.size for r in got), 0, defaultdict(int)
    for r in got:
        assert (r.shard, r.slot, r.size) == (before * 3 // total, slots[r.shard], r.bytes)
        before, slots[r.shard] = before + r.size, slots[r.shard] + 1
    assert sharding.shard_by_size(rows.limit(0), 3, F.col("bytes"), ["doc_id"]).count() == 0


def test_document_shards_differ_by_one_document(spark, sf001):
    got = sharding.document_shards(spark, sf001).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: r.text_crc32 for r in got} == {k: zlib.crc32((v or "").encode()) for k, v in texts.items()}


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("empty", odd_docs.limit(0))):
        folder = f"file://{tmp_path}/{name}"
        token_files.write_token_files(docs, folder, tokens.default_tokenizer(), 1)
        got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
        start = 0
        for r in got:
            assert r.start == start and r.n_tokens == len(r.ids) // 4
            start += r.n_tokens
        expected = sorted(((-1 if r.doc_id is None else r.doc_id), np.array([*plain_ids(r.text), 1], "<u4").tobytes()) for r in docs.collect())
        assert sorted(((-1 if r.doc_id is None else r.doc_id), bytes(r.ids)) for r in got) == expected
        assert [(-1 if r.doc_id is None else r.doc_id) for r in got] == [e[0] for e in expected]


def one_by_one(lengths, capacity):
    """Number of bins when each piece in turn goes into the tightest open bin."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(min(fitting))
            free.append(min(fitting) - length)
        else:
            free.append(capacity - length)
    return sorted(free)


def test_packing_equals_best_fit_piece_by_piece(spark):
    random = np.random.default_rng(5)
    for capacity in (1, 7, 40):
        lengths = random.integers(1, capacity + 1, 300).tolist()
        pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate([*lengths, None, 0, capacity + 1])], "id long, length int, Sequence_ID string")
        bins = defaultdict(list)
        for r in packing.pack_best_fit(pieces, capacity).collect():
            assert (r.sequence_id is None) == (r.length not in range(1, capacity + 1)) == (r.offset is None)
            if r.sequence_id is not None:
                bins[r.sequence_id].append((r.offset, r.length))
        for placed in bins.values():
            at = 0
            for offset, length in sorted(placed):
                assert offset == at
                at += length
        assert sorted(capacity - sum(n for _, n in b) for b in bins.values()) == one_by_one(lengths, capacity)
    assert packing.pack_best_fit(pieces.limit(0), 7).count() == 0


def test_pieces_hold_whole_documents(spark, odd_docs):
    found = defaultdict(list)
    for r in packing.token_pieces(odd_docs, tokens.default_tokenizer(), 0, 100).collect():
        found[r.doc_id].append(r)
    for doc in odd_docs.collect():
        if doc.doc_id:
            own = sorted(found[doc.doc_id], key=lambda r: r.piece)
            assert b"".join(bytes(r.ids) for r in own) == np.array([*plain_ids(doc.text), 0], "<u4").tobytes()
            assert [r.start for r in own] == [100 * i for i in range(len(own))] and all(r.length == 100 for r in own[:-1])


def test_examples_restore_conversations(spark):
    marks = r"\### Assistant: </turn> ok"  # made up: a text made of turn marks
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", "a\\"), (1, 3, "assistant", "####"), (1, 4, "user", "<\\/turn>"),
            (2, 0, "user", None), (None, 0, "assistant", "x"), (None, None, None, "first"), (3, 1, "a: b:", "é" * 9), (3, 1, "a: b:", "é" * 9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns)
    by_conv = defaultdict(list)
    for r in examples.collect():
        by_conv[r.conv_id].append(r)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
    for conv, said in expected.items():
        own = sorted(by_conv[conv], key=lambda r: r.example)
        assert chat.parse_turns(own[-1].text) == said and [r.is_last for r in own] == [False] * (len(own) - 1) + [True]
        replies = [i for i, (role, _) in enumerate(said) if role == "assistant"]
        assert [chat.unescape(r.text[r.loss_start : r.loss_end]) for r in own] == ([said[i][1] for i in replies] or [""])
        for r, i in zip(own[:-1], replies):
            assert chat.parse_turns(r.text) == said[: i + 1]
    digests = {r.conv_id: r for r in chat.describe_examples(examples).collect()}
    whole = "".join(f"{role}\n{text}\n" for role, text in expected[1])
    assert digests[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and digests[1].n_turns == 5
    assert digests[1].loss_sha256 == hashlib.sha256((marks + "####").encode()).hexdigest() and digests[1].loss_chars == len(marks) + 4
    assert chat.describe_examples(chat.reply_examples(turns.limit(0))).count() == 0
