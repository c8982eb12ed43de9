"""Packing: every id in one piece, sequences without gaps, neighbours along the curve."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableforge.llm.packing import TOKENIZER_FILE, Encoder, hilbert_keys, pack, packed_documents
from tableforge.sources.retail import read_table


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def check_sequences(pieces, length):
    """No gap or overlap in any sequence, and no length that needs padding but full ones and powers of two."""
    spans = defaultdict(list)
    for piece in pieces:
        spans[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans) == list(range(len(spans)))
    for own in spans.values():
        end = 0
        for offset, size in sorted(own):
            assert offset == end and size > 0
            end += size
        assert end == length or (end < length and end & (end - 1) == 0)
    return len(spans)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_id_is_packed_once(spark, sf01, size, tokenizer):
    folder = sf01.replace("sf0.01", size)
    pieces = packed_documents(spark, folder).collect()
    check_sequences(pieces, 2048)
    model, own = Tokenizer.from_str(tokenizer), defaultdict(list)
    for piece in pieces:
        own[piece.doc_id].append(piece)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    assert own.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 1], "<u4")
        start = 0
        for piece in sorted(own[doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[start:start + piece.length].tobytes())
            start += piece.length
        assert start == len(ids)


def test_odd_documents(spark, documents, tokenizer):
    long = "word " * 40_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, long), (5, "same text"), (6, "same text"), (6, "same text"), (7, "x" * 3000)]
    pieces = pack(documents(rows), tokenizer, length=64).collect()
    check_sequences(pieces, 64)
    assert sum(p.length for p in pieces if p.doc_id == 4) == 40_001
    assert {p.doc_id: p.doc_tokens for p in pieces if p.doc_id < 4} == {1: 1, 2: 1, 3: 1}
    assert sum(p.start == 0 for p in pieces if p.doc_id == 6) == 2
    assert pack(documents(rows).limit(0), tokenizer).collect() == []


@pytest.mark.parametrize("special", ["", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"])
def test_long_texts_encode_as_a_whole(tokenizer, special):
    text = (" \u0301Ça coûte  12'50\u00a0€,\tDON'T you?!'Still a1B2\n\u2028Ελληνικός ΣΑΣ 漢字 e\u0301 H\u0331 x'S.\x00y "
            + special) * 12_000
    data = np.frombuffer(text.encode(), np.uint8)
    ids, sizes = Encoder(tokenizer).encode(data, np.array([0, len(data)]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    assert sizes.tolist() == [len(ids)]


def test_plain_words_take_only_the_model(tokenizer):
    class Recorded:
        """Passes everything on to a tokenizer and keeps the runs that it encodes itself."""
        runs = []

        def __init__(self, own):
            self._own = own

        def __getattr__(self, name):
            return getattr(self._own, name)

        def encode_batch(self, inputs, **options):
            self.runs += inputs[0]
            return self._own.encode_batch(inputs, **options)

    text = "Plain words, café au lait: it's 2024 zzyzx unbelievable WORDS plain " * 3
    own = Tokenizer.from_str(tokenizer)
    encoder = Encoder(tokenizer)
    encoder._tokenizer = Recorded(own)
    data = np.frombuffer(text.encode(), np.uint8)
    ids, _ = encoder.encode(data, np.array([0, len(data)]))
    assert ids.tolist() == own.encode(text, add_special_tokens=False).ids
    assert sorted(Recorded.runs) == [",", "2024", ":", "café", "it's"]


def test_copies_and_topics_stay_together(spark, documents, tokenizer):
    topics = ["iron steel furnace ore", "violin cello concert score", "rain cloud storm wind"]
    draw = np.random.default_rng(2)
    rows = [(i, " ".join(draw.choice(topics[i % 3].split(), 60))) for i in range(600)]
    pieces = sorted(pack(documents(rows), tokenizer).collect(), key=lambda p: (p.sequence_id, p.offset))
    order = [p.doc_id % 3 for p in pieces if p.start == 0]
    changes = sum(a != b for a, b in zip(order, order[1:]))
    assert changes < len(order) / 6


@pytest.mark.parametrize("axes", [2, 3, 4])
def test_curve_visits_touching_cells(axes):
    bits = 3
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
