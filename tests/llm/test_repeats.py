"""Repeated passages, chunks and lines against brute force over small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tableforge.llm.chunks import chunk_ends, remove_repeated_chunks
from tableforge.llm.lines import remove_repeated_lines
from tableforge.llm.repeated_text import _compare_bucket, multikey_order, remove_repeated_text, repeated_passages
from tableforge.llm.spans import keyed, without_spans


def prose(draw, size):
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 8))) for _ in range(size))


def passages_removed(rows, length=200):
    seen = Counter(t[i:i + length] for t in rows for i in range(len(t) - length + 1))
    out = []
    for text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def test_passages_match_brute_force(documents):
    draw = random.Random(5)
    shared = [prose(draw, n) for n in (30, 45, 60, 200)]
    rows = []
    for _ in range(60):
        rows.append(" ".join([prose(draw, draw.randint(0, 60)), draw.choice(shared), prose(draw, draw.randint(0, 40))]))
    copy = rows[3]
    rows += [copy, copy[:300] + "X" + copy[300:], copy[50:], None, "", "a" * 450, "ab" * 200, "x" * 199, shared[0] * 3]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeated_text(documents(list(enumerate(rows)))).collect())
    want = passages_removed([(t or "").encode() for t in rows])
    assert [g[1:] for g in got] == want


@pytest.mark.parametrize("bucket", [7, 60])
def test_groups_that_run_across_buckets_match_brute_force(documents, bucket):
    draw = random.Random(8)
    passage, ends = prose(draw, 80), [prose(draw, 12) for _ in range(6)]
    rows = [" ".join([prose(draw, 30), draw.choice(ends)[-draw.randint(1, 40):]]) + passage + draw.choice(ends)[:draw.randint(0, 40)]
            + prose(draw, 30) for _ in range(150)]
    texts = keyed(documents(list(enumerate(rows))))
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in without_spans(texts, repeated_passages(texts, bucket=bucket)).collect())
    assert [g[1:] for g in got] == passages_removed([t.encode() for t in rows])


def test_a_common_passage_leaves_few_rows_to_compare_again():
    draw = np.random.default_rng(9)
    # the passage ends 100 bytes after the anchor, and each text goes on in its own way
    before, after = bytes(draw.integers(0, 256, 150, dtype=np.uint8)), bytes(draw.integers(0, 256, 100, dtype=np.uint8))
    size = 3000
    table = pa.table({"row": range(size), "start": pa.array([0] * size, pa.int32()), "passages": pa.array([120] * size, pa.int32()),
                      "left": [before] * size, "right": [after + bytes(draw.integers(0, 256, 69, dtype=np.uint8)) for _ in range(size)]})
    assert sum(len(batch) for batch in _compare_bucket(200)(table.to_batches())) < 2 * size


def test_multikey_order_sorts_by_all_tokens():
    keys = np.random.default_rng(1).integers(0, 4, (5000, 4), dtype=np.uint64)
    assert keys[multikey_order(keys)].tolist() == sorted(keys.tolist())


def test_chunks_resist_insertions_and_first_copy_stays(documents):
    draw = random.Random(6)
    text = prose(draw, 400)
    other = text[:700] + " inserted words " + text[700:]
    cuts, moved = ([data[a:b] for a, b in zip([0, *ends], ends)]
                   for data in (text.encode(), other.encode())
                   for ends in [chunk_ends(np.frombuffer(data, np.uint8)).tolist()])
    assert len(set(cuts) & set(moved)) >= 0.85 * len(cuts)
    rows = [(1, text), (2, other), (3, prose(draw, 300)), (4, None), (5, ""), (6, "tiny"), (7, "tiny"), (8, "z" * 5000)]
    rows += [(20 + n, prose(draw, 40)[:n]) for n in range(60, 100)]
    got = {r.doc_id: r for r in remove_repeated_chunks(documents(rows)).collect()}
    assert got[1].n_removed == 0 and got[1].n_shared > 0.8 * len(text)
    assert got[2].n_removed == got[1].n_shared and got[2].n_bytes - got[2].n_removed == len(got[2].kept)
    assert all(got[i].n_shared == 0 for i in (3, 4, 5, 8))
    # copies of a short text go like those of a long one
    assert [(got[i].n_shared, got[i].n_removed, bytes(got[i].kept)) for i in (6, 7)] == [(4, 0, b"tiny"), (4, 4, b"")]
    assert remove_repeated_chunks(documents([])).collect() == []


def lines_kept(rows, run=2):
    first = {}
    runs = []
    for i, text in rows:
        lines = [(n, line.strip()) for n, line in enumerate((text or "").split("\n")) if line.strip()]
        for at in range(len(lines) - run + 1):
            part = lines[at:at + run]
            key = tuple(line for _, line in part)
            first.setdefault(key, (i, at))
            runs.append((i, at, key, range(part[0][0], part[-1][0] + 1)))
    gone = {(i, n) for i, at, key, span in runs if first[key] != (i, at) for n in span}
    return {i: None if text is None else "".join(
        line for n, line in enumerate(text.splitlines(keepends=True)) if (i, n) not in gone) for i, text in rows}


def test_lines_match_brute_force(documents):
    draw = random.Random(7)
    pool = [prose(draw, 6).replace("é", "e") for _ in range(40)] + ["", "  "]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 12)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "same\nsame\nsame\nsame\n"), (104, rows[0][1])]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == lines_kept(rows)
    assert remove_repeated_lines(documents([])).columns == ["doc_id", "text", "lang", "component", "n_removed", "n_spans"]


def test_long_lines_go_between_different_neighbours(documents):
    footer = "all rights reserved by the owners of this page and its texts"
    rows = [(1, f"one\n{footer}\ntwo\n"), (2, f"three\n  {footer} \nfour\n"), (3, footer), (4, f"five\n{footer}"),
            (5, "one\nshort line\nsix"), (6, "seven\nshort line\neight"), (7, f"{footer}\nnine\n{footer}\n")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == dict(rows) | {2: "three\nfour\n", 3: "", 4: "five\n", 7: "nine\n"}


def test_long_lines_without_spaces_go_too(documents):
    footer = "本网站所有文章和图片的版权均归原作者所有未经书面许可不得转载"
    rows = [(1, f"one\n{footer}\ntwo"), (2, f"three\n{footer}\nfour"), (3, "five\n短行\nsix"), (4, "seven\n短行\neight")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == dict(rows) | {2: "three\nfour"}
