"""Repeated passages by a distributed, sparse suffix array.

A passage of ``length`` bytes that occurs twice must be found wherever it starts,
yet sorting every suffix of the corpus would multiply its size.  Each passage
therefore elects an anchor, the smallest of the hashes of the short strings in it;
equal passages elect the same anchor at the same place, so only one suffix in about
eighty has to be compared:

1. Neighbouring passages with one anchor form a stretch.  An anchor string that
   occurs once in the corpus rules out all passages of its stretch.
2. A stretch that occurs twice as a whole repeats all its passages.
3. The remaining stretches hold the ends of repeated regions.  Their suffixes,
   starting at the anchor, are range-partitioned by leading bytes with sampled
   splitters.  Each bucket sorts its suffixes by multikey quicksort and compares the
   passages of suffixes that share an anchor string.
4. Where such a group runs across a boundary between buckets, a passage can only occur
   beyond it if the suffix at the boundary goes on like the passage does.  These passages
   are sorted and compared once more by the bytes before their anchor, and the few that
   could again occur beyond a boundary are compared by digest.

Large groups are counted before they are shuffled, and split between buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.spans import keyed, without_spans
from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import SpanHash, text_blocks
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

PASSAGE_BYTES = 200
ANCHOR_BYTES = 32

_ANCHORS, _FIRST, _SECOND = SpanHash(21), SpanHash(22), SpanHash(23)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first start, last start, anchor) of every stretch: passages of ``length`` bytes that elect one anchor."""
    window = length - ANCHOR_BYTES + 1
    places = len(data) - ANCHOR_BYTES + 1
    empty = np.zeros(0, np.int64)
    if places < window:
        return empty, empty, empty, empty
    starts = np.arange(places)
    prefix = _ANCHORS.prefix(data)
    bits = np.uint64(max(20, int(len(data)).bit_length()))
    # the position in the low bits makes the leftmost of equal hashes the smallest
    least = (_ANCHORS.spans(prefix, starts, starts + ANCHOR_BYTES) >> bits << bits) | starts.astype(np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = np.searchsorted(offsets, np.arange(len(anchors)), "right") - 1
    inside = np.arange(len(anchors)) + length <= offsets[rows + 1]
    at = np.flatnonzero(inside)
    if not len(at):
        return empty, empty, empty, empty
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchors[at][1:] != anchors[at][:-1]) | (rows[at][1:] != rows[at][:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return rows[at[first]], at[first], at[last], anchors[at[first]]


def _stretch_rows(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row")
            for first, _, data, offsets in text_blocks(batch.column("text")):
                rows, low, high, anchor = stretches(data, offsets, length)
                anchors = _ANCHORS.spans(_ANCHORS.prefix(data), anchor, anchor + ANCHOR_BYTES)
                whole = _FIRST.spans(_FIRST.prefix(data), low, high + length)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + rows)), pa.array((low - offsets[rows]).astype(np.int32)),
                     pa.array((high - low + 1).astype(np.int16)), pa.array((anchor - low).astype(np.int16)),
                     pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["row", "start", "passages", "lead", "anchor", "whole"])
    return describe


def multikey_order(keys: np.ndarray, rows: np.ndarray | None = None, depth: int = 0) -> np.ndarray:
    """Order of the rows of ``keys`` (one column per leading token) by three-way multikey quicksort."""
    rows = np.arange(len(keys)) if rows is None else rows
    if len(rows) <= 1 or depth == keys.shape[1]:
        return rows
    if len(rows) <= 256:
        return rows[np.lexsort(keys[rows, depth:].T[::-1])]
    column = keys[rows, depth]
    pivot = np.partition(column, len(column) // 2)[len(column) // 2]
    return np.concatenate([multikey_order(keys, rows[column < pivot], depth),
                           multikey_order(keys, rows[column == pivot], depth + 1),
                           multikey_order(keys, rows[column > pivot], depth)])


def _repeated(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mark the 128-bit digests that occur more than once."""
    order = np.argsort(low)
    same = low[order[1:]] == low[order[:-1]]
    out = np.zeros(len(low), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    again = np.flatnonzero(out)
    order = again[np.lexsort((high[again], low[again]))]
    same = (low[order[1:]] == low[order[:-1]]) & (high[order[1:]] == high[order[:-1]])
    out[:] = False
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _blocks(texts: list[bytes], size: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Sort the suffixes of a bucket by ``texts`` and yield (members, whether their group may go on elsewhere).

    A block holds whole groups of one anchor string, or one group or part of it that may go on: the first and the
    last of the bucket, and those over ``size``, which are split.
    """
    tokens = np.frombuffer(b"".join(text[:ANCHOR_BYTES] for text in texts), ">u8").reshape(len(texts), -1)
    order = multikey_order(tokens)
    ordered = tokens[order]
    cuts = np.flatnonzero((ordered[1:] != ordered[:-1]).any(axis=1)) + 1
    bounds = [0, *cuts.tolist(), len(order)]
    first = 0
    for begin, end in zip(bounds[:-1], bounds[1:]):
        goes_on = begin == 0 or end == len(order) or end - begin > size
        if begin > first and (goes_on or end - first > size):
            yield order[first:begin], False
            first = begin
        if goes_on:
            group = np.array(sorted(order[begin:end].tolist(), key=texts.__getitem__))
            for first in range(0, len(group), size):
                yield group[first:first + size], True
            first = end
    if first < len(order):
        yield order[first:], False


def _shared_with_ends(texts: list[bytes], width: int) -> np.ndarray:
    """How many of its first ``width`` bytes each text shares with the first or the last one, at most."""
    data = np.frombuffer(b"".join(text[:width].ljust(width, b"\0") for text in texts), np.uint8).reshape(len(texts), width)
    other = [np.append(data != data[end], np.ones((len(texts), 1), dtype=bool), axis=1) for end in (0, -1)]
    return np.maximum(*(differs.argmax(axis=1) for differs in other))


def _compare_bucket(length: int, backwards: bool = False, block: int = 2000):
    """Compare the passages of the suffixes in one bucket by digest.

    Rows with nulls at the end are runs of passages found repeated here.  The others may occur in another bucket or
    block: stretches of passages with the bytes before their anchor reversed, in which order ``backwards`` takes them,
    or from there single passages with their digests.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        keys, starts = table.column("row").to_numpy(), table.column("start").to_numpy()
        sizes = table.column("passages").to_numpy().astype(np.int64)
        left, right = table.column("left").to_pylist(), table.column("right").to_pylist()
        sorted_by = right
        if backwards:
            sorted_by = [after[:ANCHOR_BYTES] + before for before, after in zip(left, right)]
            left = [before[::-1] for before in left]
        for part, goes_on in _blocks(sorted_by, block):
            texts = [left[m] + right[m] for m in part]
            data = np.frombuffer(b"".join(texts), np.uint8)
            begins = np.cumsum([0, *map(len, texts)])[:-1]
            count = sizes[part]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(begins, count) + place
            low, high = (hasher.spans(hasher.prefix(data), at, at + length) for hasher in (_FIRST, _SECOND))
            owner = np.repeat(part, count)
            hit = np.flatnonzero(_repeated(low, high))
            if len(hit):
                first, last = _runs(hit, owner)
                yield _passages(keys[owner[first]], starts[owner[first]] + place[first], last - first + 1, backwards)
            if not goes_on:
                continue
            # equal passages have equal bytes on either side of the anchor, so those of a boundary too if they lie beyond it
            before = np.repeat([len(left[m]) for m in part], count) - place
            needed = ANCHOR_BYTES + before if backwards else length - before
            more = np.flatnonzero(needed <= np.repeat(_shared_with_ends([sorted_by[m] for m in part], length), count))
            digests = np.stack([low[more], high[more]], axis=1)
            one = np.sort(more[np.unique(digests, axis=0, return_index=True)[1]])
            if backwards:
                yield _passages(keys[owner[one]], starts[owner[one]] + place[one], np.ones(len(one)), backwards,
                                low[one].view(np.int64), high[one].view(np.int64))
            elif len(one):
                first, last = _runs(one, owner)
                ends = place[last] + length
                yield _passages(keys[owner[first]], starts[owner[first]] + place[first], last - first + 1, backwards,
                                [left[m][begin:][::-1] for m, begin in zip(owner[first], place[first])],
                                [right[m][:end - len(left[m])] for m, end in zip(owner[first], ends)])
    return compare


def _runs(chosen: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbours with one owner among the ``chosen`` passages."""
    gap = (np.diff(chosen) > 1) | (np.diff(owner[chosen]) != 0)
    return chosen[np.append(True, gap)], chosen[np.append(gap, True)]


def _passages(rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, backwards: bool, *more) -> pa.RecordBatch:
    kind, names = (pa.int64(), ["low", "high"]) if backwards else (pa.binary(), ["left", "right"])
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)),
                                       *([pa.array(column, kind) for column in more] or [pa.nulls(len(rows), kind)] * 2)],
                                      names=["row", "start", "passages", *names])


def _suffixes(length: int):
    """Cut the stretches listed with each text out of it, split at the anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for row, text, own in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("own").to_pylist()):
                data = text.as_buffer().to_pybytes()
                for stretch in own:
                    start, passages = stretch >> 20, stretch >> 10 & 1023
                    anchor = start + (stretch & 1023)
                    values = row, start, passages, data[start:anchor], data[anchor:start + passages - 1 + length]
                    for column, value in zip(out, values):
                        column.append(value)
            kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, kinds)],
                                             names=["row", "start", "passages", "left", "right"])
    return cut


def repeated_passages(texts: DataFrame, length: int = PASSAGE_BYTES, bucket: int = 20_000) -> DataFrame:
    """(row, start, length): spans covering exactly the bytes of passages of ``length`` bytes that occur twice.

    ``texts`` holds row and text.  Matches stay within a text but may lie in the same one and overlap.
    """
    found = staged(texts.select("row", "text").mapInArrow(_stretch_rows(length), "row bigint, start int, passages smallint, "
                                                          "lead smallint, anchor bigint, whole bigint"), "stretches")
    often = staged(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    seen = staged(found.join(broadcast_if_small(often), "anchor"), "repeated-anchors")
    same = ["anchor", "whole", "lead", "passages"]
    kinds = staged(seen.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start")).alias("first")),
                   "stretch-kinds")
    wholes = seen.join(broadcast_if_small(kinds.where("n > 1").select(*same)), same).select("row", "start", "passages")

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    # start, passages and lead in one number: a list of them may travel to all texts
    own = F.col("first.start").cast("bigint") * (1 << 20) + F.col("passages") * 1024 + F.col("lead")
    lists = staged(kinds.join(several, "anchor").groupBy(F.col("first.row").alias("row")).agg(F.collect_list(own).alias("own")),
                   "edges-by-text")
    once = texts.select("row", "text").join(broadcast_if_small(lists), "row")
    edges = staged(once.mapInArrow(_suffixes(length), "row bigint, start int, passages int, left binary, right binary"), "edges")
    compared = staged(edges.repartitionByRange(edges.count() // bucket + 1, "right", "left").mapInArrow(
        _compare_bucket(length), "row bigint, start int, passages int, left binary, right binary"), "compared")
    going_on = compared.where("left IS NOT NULL")
    backwards = staged(going_on.repartitionByRange(going_on.count() // bucket + 1, F.substring("right", 1, ANCHOR_BYTES), "left")
                       .mapInArrow(_compare_bucket(length, backwards=True), "row bigint, start int, passages int, low bigint, high bigint"),
                       "compared-backwards")
    across = backwards.where("low IS NOT NULL")
    twice = staged(across.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("low", "high"),
                   "repeated-across")
    found_runs = compared.where("left IS NULL").unionByName(backwards.where("low IS NULL"), allowMissingColumns=True)
    parts = [wholes, found_runs.select("row", "start", "passages"),
             across.join(broadcast_if_small(twice), ["low", "high"]).select("row", "start", "passages")]
    return parts[0].union(parts[1]).union(parts[2]).select(
        "row", "start", (F.col("passages") + F.lit(length - 1)).alias("length"))


def remove_repeated_text(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Removes every byte covered by a string of ``length`` bytes that also starts anywhere else in the
    table.  ``kept`` holds the remaining bytes, which may split a character.  A null text is empty;
    other columns are ignored.
    """
    texts = keyed(docs)
    return without_spans(texts, repeated_passages(texts, length)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every text of the ``documents`` table, as a digest."""
    cut = remove_repeated_text(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
