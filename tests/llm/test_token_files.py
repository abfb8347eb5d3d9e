"""Token files against the plain tokenizer, and random access to their sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillstar.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def texts(n: int = 300) -> list:
    rng = random.Random(4)
    parts = ["the ", "river", " ", "  ", "\n", "\t ", "don't", "12.5", "é", "日本", "😀", "\x1c", "\x1f ", " ", "　", "\x85", "...", "\x00", "<|endoftext|>", "A", "'s"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_words_encode_as_whole_texts_do(vocabulary, monkeypatch):
    plain = Tokenizer.from_file(vocabulary)
    rows = texts(3000) + ["a b  c   d ", " a", "  a", "a \nb", "a\n \nb", ""]
    want = [e.ids for e in plain.encode_batch(rows, add_special_tokens=False)]
    assert [ids.tolist() for ids in token_files.Encoder(vocabulary).encode(rows)] == want
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)  # words are forgotten again and again
    few = token_files.Encoder(vocabulary)
    assert [ids.tolist() for k in range(0, len(rows), 40) for ids in few.encode(rows[k : k + 40])] == want


def test_long_texts_are_encoded_in_pieces(vocabulary):
    text = " ".join(texts(200))
    found = list(token_files.pieces([text, "short"], 50))
    assert len(found) > 20 and "".join(p for p, _ in found) == text + "short" and [last for _, last in found].count(True) == 2
    plain = Tokenizer.from_file(vocabulary)
    joined = [i for piece, _ in found[:-1] for i in plain.encode(piece, add_special_tokens=False).ids]
    assert joined == plain.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, scratch, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    rows = [(k * 7 % 1000, t) for k, t in enumerate(texts())] + [(2000, None), (2001, ""), (2002, "river stone " * 20_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int").repartition(5)
    files = token_files.write_token_files(docs, vocabulary, f"{scratch}/ids", length=16)
    want, start = {}, 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.read_token_files(files).collect()} == want

    stream = []
    for f in files.orderBy("part").collect():
        reader = token_files.SequenceReader(f.path)
        sequences = [reader.sequence(k) for k in range(-(-f.n_ids // 16))]
        assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
        used = np.concatenate([mask.to_numpy(zero_copy_only=False) for _, mask in sequences])
        assert used.sum() == f.n_ids and used[: f.n_ids].all()
        stream.append(np.concatenate([ids for ids, _ in sequences])[used])
        assert not reader.sequence(0)[0].flags.owndata  # a view of the mapped file
    assert zlib.crc32(np.concatenate(stream)[: want[None][1]].astype("<u4").tobytes()) == want[None][2]
    assert len(np.concatenate(stream)) == start


def test_repeated_keys_and_empty_table(spark, scratch, vocabulary):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (1, "two")], "doc_id long, text string")
    found = token_files.read_token_files(token_files.write_token_files(docs, vocabulary, f"{scratch}/a")).collect()
    assert sorted(r.start for r in found) == [0, 2, 4]
    none = token_files.write_token_files(docs.limit(0), vocabulary, f"{scratch}/b")
    assert none.count() == 0 and token_files.read_token_files(none).count() == 0


def test_documents_of_a_folder(spark, scratch):
    spark.createDataFrame([(5, "b"), (3, "a a")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = token_files.document_tokens(spark, scratch)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(tuple(r)[:3] for r in found.collect()) == [(3, 0, 3), (5, 3, 2)]
