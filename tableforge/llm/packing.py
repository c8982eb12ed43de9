"""Pack tokenised documents into sequences of fixed length, similar documents next to each other.

Every document gets a hashed vector of its tokens, projected to a few dimensions.  A Hilbert
curve through that space puts all documents in one order in which neighbours are alike.  The
order is made by a range sort of short rows, without the tokens: each part of the range adds up
its own lengths, and the totals of the parts give every document its place in one long row of
tokens.  Sequences are equal cuts of that row, so only its end can be left over.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import BLOCK_BYTES, SpanHash, lower_ascii, text_blocks
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH = 2048
END_ID = 1
BUCKET_BITS = 10
DIMENSIONS = 4
BITS = 8
VECTOR_ROWS = 256
# about the memory of a few blocks of text
REMEMBERED_IDS = 1 << 22


# kinds of bytes: letters, digits, marks, white space.  All others, and the marks of contractions and special tokens, are 0.
_KINDS = np.zeros(256, np.int8)
_KINDS[33:127] = 3
_KINDS[list(b"'<|>")] = 0
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 4


class Encoder:
    """Ids of texts by a tokenizer that lowers case, drops white space, and joins no letters with digits or marks.

    A text then encodes to the ids of its runs of letters, digits and marks one after the other, so each distinct run
    is encoded once and found again by its 64-bit hash.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        letters = "abcdefghijklmnopqrstuvwxyz"
        before = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        kept = before[0].normalize_str(letters) if before[0] else letters
        # whether lower-case letters reach the model as they are
        self._as_they_are = (before[1].pre_tokenize_str(kept) if before[1] else [(kept, (0, 26))]) == [(letters, (0, 26))]
        self._hash = SpanHash(29)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _ids_of(self, runs: list[str]) -> list[list[int]]:
        """The ids of each run; those of lower-case letters alone need only the tokenizer's model."""
        plain = [self._as_they_are and run.isascii() and run.isalpha() and run.islower() for run in runs]
        tokenize = self._tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(run)] if alone else [] for run, alone in zip(runs, plain)]
        others = [i for i, alone in enumerate(plain) if not alone]
        if others:
            found = self._tokenizer.encode_batch([[runs[i] for i in others]], is_pretokenized=True, add_special_tokens=False)[0]
            for word, token in zip(found.word_ids, found.ids):
                ids[others[word]].append(token)
        return ids

    def _learn(self, keys: np.ndarray, runs: list[str]) -> None:
        found = self._ids_of(runs)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        keys = np.concatenate([self._keys, keys])
        # both parts are sorted, which a stable sort merges in one pass
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._starts, self._sizes = (np.concatenate(both)[order] for both in ((self._starts, starts), (self._sizes, sizes)))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is remembered."""
        if not len(self._keys):
            return np.zeros(len(keys), bool)
        return self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)] == keys

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = _KINDS[data]
        left, right = kinds[:-1], kinds[1:]
        border = np.zeros(len(data) + 1, bool)
        border[1:-1] = (left != right) & ((left * right > 0) | (left == 4) | (right == 4))
        border[offsets] = True
        edges = np.flatnonzero(border)
        solid = kinds[edges[:-1]] != 4
        starts, ends = edges[:-1][solid], edges[1:][solid]
        if b"<|" not in data.tobytes():
            # a letter before a combining mark keeps its case, as both may be one character
            data = np.where(np.append(data[1:], 0) < 128, lower_ascii(data), data)
        # most runs of a block repeat others of it: each distinct one is looked up once
        coded = pa.array(self._hash.spans(self._hash.prefix(data), starts, ends)).dictionary_encode()
        order = np.argsort(coded.dictionary.to_numpy())
        keys, place = coded.dictionary.to_numpy()[order], np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        which = place[coded.indices.to_numpy()]
        fresh = np.flatnonzero(~self._known(keys))
        if len(fresh):
            if len(self._ids) > REMEMBERED_IDS:
                self._forget()
                fresh = np.arange(len(keys))
            at = np.zeros(len(keys), np.int64)
            at[which] = np.arange(len(which))
            whole = data.tobytes()
            self._learn(keys[fresh], [whole[start:end].decode() for start, end in zip(starts[at[fresh]].tolist(), ends[at[fresh]].tolist())])
        run = np.searchsorted(self._keys, keys)[which]
        sizes = self._sizes[run]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[run] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each) for UTF-8 bytes and the offsets of the texts in them."""
        if len(data) <= 2 * BLOCK_BYTES or len(offsets) > 2:
            return self._encode(data, offsets)
        # a giant text comes alone: it is cut at white space, so that its length doesn't set the memory
        found, start = [], 0
        while start < len(data):
            end = start + BLOCK_BYTES
            while end < len(data) and _KINDS[data[end]] != 4:
                end += 1
            part = data[start:end]
            found.append(self._encode(part, np.array([0, len(part)]))[0])
            start = end
        ids = np.concatenate(found)
        return ids, np.array([len(ids)])


def _tokens(shared, end_id: int):
    directions = np.random.default_rng(13).normal(size=(1 << BUCKET_BITS, DIMENSIONS))

    def places(ids: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """The hashed, damped and normalised token counts of each document, projected."""
        bucket = (ids * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        counts = np.bincount(row << BUCKET_BITS | bucket, minlength=rows << BUCKET_BITS).reshape(rows, -1)
        vectors = np.log1p(counts)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(shared.value)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                ids, sizes = encoder.encode(data, offsets)
                row = np.repeat(np.arange(len(sizes)), sizes)
                whole = np.full(len(ids) + len(sizes), end_id, np.dtype("<u4"))
                whole[np.arange(len(ids)) + row] = ids
                ends = np.concatenate([[0], np.cumsum(sizes + 1)])
                binary = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(whole)])
                where = np.concatenate([
                    places(whole[ends[at]:ends[to]], np.repeat(np.arange(to - at), np.diff(ends[at:to + 1])), to - at)
                    for at, to in ((at, min(at + VECTOR_ROWS, len(sizes))) for at in range(0, len(sizes), VECTOR_ROWS))])
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), binary, pa.array(sizes + 1), *(pa.array(axis) for axis in where.T)],
                    names=["row", "doc_id", "ids", "size", *(f"x{i}" for i in range(DIMENSIONS))])
    return tokens


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position along the Hilbert curve of each row of cell numbers, which are below 2^bits.

    The curve visits every cell once, and cells that follow each other on it touch.
    """
    axes = cells.astype(np.int64).T.copy()
    # undo the turns and mirrorings of each level, from the coarsest to the finest
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            mirrored = (axes[i] & bit) > 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(mirrored, below, swapped)
            axes[i] ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level & 1)
    return key


def _curve(cuts: list[np.ndarray]):
    def curve(*axes: pa.Array) -> pa.Array:
        cells = np.stack([np.searchsorted(cut, axis.to_numpy(zero_copy_only=False), "right") for cut, axis in zip(cuts, axes)], 1)
        return pa.array(hilbert_keys(cells, BITS))
    return curve


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the range's part and add up the sizes before each row in it."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = before + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.full(len(batch), part, np.int32)), pa.array(ends - sizes),
                                          batch.column("size")], names=["row", "part", "before", "size"])
        before = int(ends[-1]) if len(ends) else before


def _pieces(length: int, tails: np.ndarray):
    """Cut each document at the borders of the sequences; ``tails`` are the starts of the last, shorter ones."""
    whole = int(tails[0]) // length

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("ids"), batch.column("place").to_pylist())
            out = []
            for doc_id, ids, place in rows:
                ids = ids.as_buffer()
                size = ids.size // 4
                last = tails[(tails > place) & (tails < place + size)].tolist()
                inner = range((place // length + 1) * length, min(place + size, int(tails[0])), length)
                borders = sorted({place, *inner, *last, place + size})
                for start, end in zip(borders, borders[1:]):
                    late = int(np.searchsorted(tails, start, "right")) - 1
                    sequence, first = (whole + late, int(tails[late])) if late >= 0 else (start // length, start // length * length)
                    out.append((doc_id, start - place, end - start, ids[4 * (start - place):4 * (end - place)].to_pybytes(), size,
                                sequence, start - first))
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*out) if out else [()] * 7, [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return pieces


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents (doc_id, text), placed in sequences of ``length`` tokens.

    ``tokenizer`` is the JSON of a tokenizer that drops white space.  A document is its text's ids and then ``end_id``; a null
    text is an empty one.  Returns doc_id, start (ids of the document before the piece), length, ids (unsigned 32-bit, little
    end first), doc_tokens (ids of the document), sequence_id and offset in the sequence.  Every id lies in one piece.
    All sequences are full but the last few: what is left over is cut into lengths that are powers of two, which need no
    padding.  Repeated rows are packed each time; other columns are ignored; no documents give no pieces.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    coded = staged(numbered.mapInArrow(_tokens(shared, end_id), "row bigint, doc_id bigint, ids binary, size bigint, "
                                       + ", ".join(f"{axis} double" for axis in axes)), "document-tokens")
    # equally many documents on each side of every border between cells
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = [np.array(cut) for cut in coded.approxQuantile(axes, shares, 0.001)]
    curve = F.arrow_udf(_curve(cuts), "bigint")(*axes)
    # copies of one text share a key; their row numbers let the range sort split them
    ordered = coded.select("row", "size", curve.alias("key")).repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    places = staged(ordered.mapInArrow(_running, "row bigint, part int, before bigint, size bigint"), "document-places")
    # one row per part of the range
    totals = dict(sorted(tuple(row) for row in places.groupBy("part").agg(F.sum("size")).collect()))
    starts = dict(zip(totals, accumulate(totals.values(), initial=0)))
    tokens = sum(totals.values())
    rest = tokens % length
    sizes = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    tails = np.array([*accumulate(sizes, initial=tokens - rest)])
    parts = spark.createDataFrame(list(starts.items()), "part int, first bigint")
    known = places.join(F.broadcast(parts), "part").select("row", (F.col("first") + F.col("before")).alias("place"))
    return coded.select("row", "doc_id", "ids").join(broadcast_if_small(known, bound=places.count()), "row").select("doc_id", "ids", "place").mapInArrow(
        _pieces(length, tails),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; a checksum stands for the ids of each piece."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    return pack(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
