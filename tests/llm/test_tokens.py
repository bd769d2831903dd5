"""Token ids, packing and the token store: exact round trips against direct encoding."""

import random
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweave.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from riskweave.llm.token_ids import encoder, tokenizer_file
from riskweave.llm.token_store import read_token_store, restore_ids, shuffle_planes, write_token_store

TEXTS = ["", None, "a", "a  b", "a\n\nb", " a ", "\n", "x\ty", "It's o'k THEY'RE (well) 'tis", "éa ́b é",
         "ΑΣ Σ", "İstanbul", "12345 a1b2 3.5%", "<|endoftext|> hi<|startoftext|>", "a <|EndOfText|> b", "a b", "a \n b", "漢字 かな",
         "a\x1cb", "😀 x😀y.", "ﬁne ǅ", "word,*** word!!", "the cat sat\non the mat. " * 3000]


@lru_cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


def direct(name, text, end=2):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(name):
    encode, pick = encoder(tokenizer_file(name)), random.Random(3)
    alphabet = ["a", "B", "é", " ", " ", " ", "\n", "'", "s", ".", "!", "7", "ß", "\t", "́"]
    texts = [t or "" for t in TEXTS] + ["".join(pick.choices(alphabet, k=40)) for _ in range(300)]
    for text in texts * 2:
        assert np.frombuffer(encode(text), "<u4").tolist() == direct(name, text)[:-1], repr(text)


def test_every_id_is_packed_once_without_padding(documents):
    ids = {7 * i: t for i, t in enumerate(TEXTS * 4)}
    rows = pack_documents(documents(ids), tokenizer_file("word_bpe_49k.json")).collect()
    want = {i: direct("word_bpe_49k.json", t) for i, t in ids.items()}
    sequences, pieces = {}, {}
    for r in rows:
        piece = want[r.doc_id][r.start:r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(np.array(piece, "<u4").tobytes()), len(want[r.doc_id]))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.sequence_tokens))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for there, total in [*((p, len(want[i])) for i, p in pieces.items()),
                         *(([x[:2] for x in s], s[0][2]) for s in sequences.values())]:
        at = 0
        for start, length in sorted(there):
            assert start == at and length > 0
            at += length
        assert at == total
    assert set(pieces) == set(ids)
    assert all(n[0][2] == 4096 or n[0][2] & (n[0][2] - 1) == 0 and n[0][2] < 4096 for n in sequences.values())
    assert pack_documents(documents([]), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_documents_go_where_squared_counts_grow_least():
    pick, packer = random.Random(2), SumOfSquaresPacker(16)
    for i in range(400):
        length = pick.randint(1, 15)
        counts = packer.counts.copy()

        def total(level):
            after = counts.copy()
            after[level] -= bool(level)
            after[level + length] += 1
            return (after[:16] ** 2).sum()

        best = min(total(h) for h in range(17 - length) if h == 0 or counts[h])
        assert total(packer.level_for(length)) == best
        list(packer.add(Piece(i, 0, bytes(4 * length), length)))
        assert [len(w) for w in packer.open_at] == packer.counts[:16].tolist()


def test_store_gives_back_every_document(spark, documents, scratch, monkeypatch):
    for record_ids in (1 << 20, 50):
        monkeypatch.setattr("riskweave.llm.token_store.RECORD_IDS", record_ids)
        path = f"{scratch}/{uuid.uuid4().hex}"
        write_token_store(documents({90 - i: t for i, t in enumerate(TEXTS)}), path, tokenizer_file("byte_bpe_50k.json"))
        got = sorted(read_token_store(spark, path).collect())
        start = 0
        for row, text in zip(got, reversed(TEXTS), strict=True):
            want = direct("byte_bpe_50k.json", text)
            assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
            start += len(want)
    write_token_store(documents([]), f"{scratch}/empty", tokenizer_file("byte_bpe_50k.json"))
    assert read_token_store(spark, f"{scratch}/empty").count() == 0


def test_planes_round_trip_by_block():
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 150_000, dtype=np.uint32)
    sizes, planes = shuffle_planes(ids)
    assert len(sizes) == 12 and (restore_ids(sizes, planes) == ids).all()
    assert (restore_ids(sizes, planes, slice(1, 2)) == ids[65536:131072]).all()
    assert len(restore_ids(*shuffle_planes(ids[:0]))) == 0
