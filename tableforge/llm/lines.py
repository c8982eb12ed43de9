"""Line deduplication by winnowing.

Of every ``RUN`` consecutive lines the one with the smallest hash is a fingerprint, so
any repeated run of that many lines has a fingerprint at the same place in each copy.
Fingerprints that occur once rule out the runs around them.  The positions of the
others are joined through the runs that contain them; overlapping matches extend one
another in both directions, and all but the first copy of a repeated run are deleted.
Blank lines are passed over when runs are formed.

A line of ``LONG_LINE`` bytes or more is a run and a fingerprint by itself, so long lines
go wherever they are repeated, while short ones go only together with a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.spans import keyed, repeats, without_spans
from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import SpanHash, mixed, text_blocks, word_spans
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

RUN = 2
# about eight words, or sixteen characters of a script without spaces
LONG_LINE = 48

_LOW, _HIGH = SpanHash(41), SpanHash(42)


def filled_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, end, first, last) of lines with a word: the whole line with its line feed, and its trimmed part."""
    words, word_ends, _ = word_spans(data, offsets)
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    line = np.searchsorted(breaks, words, "right") - 1
    new = np.append(True, line[1:] != line[:-1])[:len(line)]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(line))[:len(firsts)] - 1
    line = line[firsts]
    return (np.searchsorted(offsets, breaks[line], "right") - 1, breaks[line], breaks[line + 1] if len(line) else breaks[line],
            words[firsts], word_ends[lasts])


def _runs(run: int, long_line: int):
    """One row for each run of lines and each long line: its span, digest and fingerprint."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column("text")):
                row, start, end, left, right = filled_lines(data, offsets)
                low = _LOW.spans(_LOW.prefix(data), left, right)
                high = _HIGH.spans(_HIGH.prefix(data), left, right)
                count = max(0, len(row) - run + 1)
                both = [np.zeros(count, np.uint64), np.zeros(count, np.uint64)]
                for step in range(run):
                    for total, lines in zip(both, (low, high)):
                        total += mixed(lines[step:step + count] + np.uint64(step))
                window = np.stack([low[step:step + count] for step in range(run)])
                chosen = window.argmin(axis=0) + np.arange(count)
                at = np.flatnonzero(row[:count] == row[run - 1:run - 1 + count])
                alone = np.flatnonzero(right - left >= long_line)
                # the first and last line of each run, its fingerprint's line and its digest
                begin, finish = np.append(at, alone), np.append(at + run - 1, alone)
                chosen = np.append(chosen[at], alone)
                digests = [np.append(total[at], mixed(lines[alone])) for total, lines in zip(both, (low, high))]
                rows = pa.array(first + row[begin])
                keys = batch.column("row").take(rows)
                place = keys.to_numpy().view(np.uint64) + mixed((start[chosen] - offsets[row[begin]]).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [keys, batch.column("doc_id").take(rows),
                     pa.array((start[begin] - offsets[row[begin]]).astype(np.int32)),
                     pa.array((end[finish] - start[begin]).astype(np.int32)), *(pa.array(d.view(np.int64)) for d in digests),
                     pa.array(low[chosen].view(np.int64)), pa.array(place.view(np.int64))],
                    names=["row", "doc_id", "start", "length", "low", "high", "fingerprint", "place"])
    return describe


def remove_repeated_lines(docs: DataFrame, run: int = RUN, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from text, plus n_removed (bytes) and n_spans.

    A line goes if it lies in ``run`` consecutive non-blank lines that occur earlier, by doc_id and
    position, or has ``long_line`` bytes or more and occurs earlier itself; white space at the ends of
    lines does not count.  A null text stays null.  Rows equal in id and text count as one document.  All
    other columns pass through unchanged, but for earlier ones named n_removed or n_spans, which are replaced.
    """
    texts = keyed(docs)
    runs = staged(texts.mapInArrow(_runs(run, long_line), "row bigint, doc_id bigint, start int, length int, low bigint, high bigint, "
                                               "fingerprint bigint, place bigint"), "line-runs")
    # neighbouring runs often share one fingerprint; only one that is selected in two places makes a match
    often = staged(runs.groupBy("fingerprint").agg(F.min("place").alias("one"), F.max("place").alias("other"))
                   .where("one != other").select("fingerprint"), "fingerprints")
    matched = runs.join(broadcast_if_small(often), "fingerprint").drop("fingerprint", "place")
    whole = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    cut = without_spans(whole, repeats(matched).where("later"))
    text = F.when(F.col("_doc.text").isNotNull(), F.col("kept").cast("string"))
    return cut.select(*(text.alias("text") if name == "text" else F.col("_doc")[name].alias(name) 
                        for name in docs.columns if name not in ("n_removed", "n_spans")),
                      "n_removed", "n_spans")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, n_removed, n_spans) of the whole ``documents`` table after line deduplication."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
