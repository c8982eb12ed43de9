"""Near-duplicate groups equal a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from tableforge.llm.near_duplicates import near_duplicates


def brute_force(rows):
    def shingles(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_matches_brute_force_with_odd_rows(documents):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(40):
        words = draw.choices(vocabulary, k=draw.randint(1, 120))
        for _ in range(draw.randint(1, 5)):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    crowd = draw.choices(vocabulary, k=150)
    for i in range(150):  # more near copies than one node may hold
        rows.append((len(rows), " ".join([*crowd[:i], "new", *crowd[i + 1:]])))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one  TWO"), (1005, "É two"),
             (1006, "é two"), (1007, " ".join(vocabulary * 30))]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_missing_ids(documents):
    assert near_duplicates(documents([])).collect() == []
    got = near_duplicates(documents([(None, "a b c d e f"), (None, None), (3, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (3, 3, True)]


def templated(size, pairs, own, common):
    """``size`` documents with one passage of 100 shingles and ``own`` more; the first ``pairs`` couples share ``common`` of these."""
    passage = " ".join(f"p{i}" for i in range(104))
    return [(i, " ".join([passage, *(f"c{i // 2}x{n}" if i < 2 * pairs and n < common else f"d{i}x{n}" for n in range(own))]))
            for i in range(size)]


def test_pairs_in_a_crowd_that_shares_a_passage(documents):
    # couples have a similarity of 0.76, all others 0.67
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(templated(3000, 100, 25, 8))).collect()}
    assert got == {i: i - i % 2 if i < 200 else i for i in range(3000)}


def test_pairs_among_few_documents_of_one_template(documents):
    # couples have a similarity of 0.76, all others 0.74
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(templated(60, 20, 18, 2))).collect()}
    assert got == {i: i - i % 2 if i < 40 else i for i in range(60)}
