"""Near-duplicate documents by chosen-path set similarity join over word shingles.

1. Every document becomes a set of five-word shingles and a minwise signature.
   Documents with equal sets collapse to one representative first, so a group
   of exact copies costs one row from here on.
2. Each of several independent trees branches the representatives by ``FIRST_TOKENS`` of their
   minwise tokens.  Nodes of at most ``NODE_SIZE`` documents are compared by signature;
   larger ones branch again by twice as many tokens, after each member has been
   compared with the node's smallest document.  A large group of near copies thus
   costs links in proportion to its members, never all pairs.
3. Candidate links are confirmed on the full shingle sets, and confirmed links
   give the connected components.
4. These quick links may leave true pairs apart.  So many more trees branch the documents, and
   every node that still holds several components, whatever its size, is compared
   exhaustively across them: by signature, then on the full shingle sets.

A pair at similarity 0.75 shares a given tree's first node with probability 0.18, so 48 trees
miss one such pair in ten thousand, and a few in a thousand for the chance in signatures.  Documents
that share a passage but little else, at similarity 0.2, meet with probability 0.003 in all trees together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.components import components
from tableforge.llm.shingles import SIGNATURE, set_digest, shingle_sets, signature
from tableforge.llm.staging import staged
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

TREES = 48
# trees that look for quick links; the others are only needed where these leave documents apart
QUICK_TREES = 12
FIRST_TOKENS = 6
NODE_SIZE = 64
LEVELS = 4
SPANNING_FORESTS = 3
BLOCK = 256
SHINGLE_COLUMNS = 4096


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, lows, highs, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            low, high = set_digest(shingles)
            sizes.append(len(shingles))
            lows.append(low)
            highs.append(high)
            signatures.append(signature(shingles).view(np.int32) if len(shingles) else np.zeros(0, np.int32))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in signatures])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.int32), *signatures])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(lows, pa.int64()),
             pa.array(highs, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            names=["doc_id", "n_shingles", "set_low", "set_high", "signature"])


# the order in which each tree chooses tokens of the signature
_ORDERS = np.random.default_rng(14).permuted(np.tile(np.arange(SIGNATURE), (TREES, 1)), axis=1)


def _node_key(level: int, trees: int):
    """The path of a document through its tree down to ``level``: a hash of all minwise tokens chosen so far."""
    def path(tree: int):
        tokens = [F.col("signature")[int(place)] for place in _ORDERS[tree, :FIRST_TOKENS << level]]
        return F.xxhash64(F.lit(tree), F.lit(level), *tokens)
    return F.array(*(path(tree) for tree in range(trees)))


def _forest(similarity: np.ndarray, floor: float) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over pairs of at least ``floor``."""
    size = len(similarity)
    best, parent = np.full(size, -1.0), np.zeros(size, np.int64)
    waiting, edges = np.ones(size, dtype=bool), []
    for _ in range(size):
        node = int(np.argmax(np.where(waiting, best, -2.0)))
        if best[node] >= floor:
            edges.append((int(parent[node]), node))
        waiting[node] = False
        closer = similarity[node] > best
        best[closer], parent[closer] = similarity[node][closer], node
    return edges


def node_links(signatures: np.ndarray, floor: float) -> list[tuple[int, int]]:
    """Links worth confirming among the documents of one small node, by estimated similarity.

    Up to eight documents: every pair of at least ``floor``.  More: edge-disjoint maximum
    spanning forests, which keep components together even where some estimates mislead.
    """
    similarity = (signatures[:, None, :] == signatures[None, :, :]).mean(axis=2)
    np.fill_diagonal(similarity, -1.0)
    if len(signatures) <= 8:
        return list(zip(*(side.tolist() for side in np.nonzero(np.triu(similarity >= floor, 1)))))
    found = []
    for _ in range(SPANNING_FORESTS):
        edges = _forest(similarity, floor)
        found += edges
        for a, b in edges:
            similarity[a, b] = similarity[b, a] = -1.0
    return found


def _whole_nodes(work: Callable[[pa.Table], pa.RecordBatch]):
    """Apply ``work`` to tables that hold all rows of their keys, from rows sorted by key."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            cuts = _bounds(table)[1:-1]
            whole = cuts[-1] if cuts else 0
            yield work(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None:
            yield work(rest)
    return apply


def _bounds(table: pa.Table) -> list[int]:
    """Where each key of a sorted table begins, and the end of the table."""
    return [0, *(np.flatnonzero(np.diff(table.column("key").to_numpy())) + 1).tolist(), len(table)] if len(table) else [0]


def _signatures(table: pa.Table) -> np.ndarray:
    return table.column("signature").combine_chunks().flatten().to_numpy().reshape(len(table), SIGNATURE)


def _linked(table: pa.Table, floor: float) -> pa.RecordBatch:
    left, right = [], []
    if len(table):
        ids, signatures, cuts = table.column("doc_id").to_numpy(), _signatures(table), _bounds(table)
        for first, end in zip(cuts[:-1], cuts[1:]):
            for a, b in node_links(signatures[first:end], floor):
                left.append(ids[first + a])
                right.append(ids[first + b])
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _candidates(sets: DataFrame, floor: float) -> DataFrame:
    """Pairs (a, b), a < b, of representatives that share a node and look similar."""
    found = None
    rows = sets.select("doc_id", F.posexplode(_node_key(0, QUICK_TREES)).alias("tree", "key"))
    for level in range(LEVELS):
        nodes = staged(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
                       .where("n > 1"), "tree-nodes")
        # trees often separate the same documents: compare each group of members once
        small = nodes.where(F.col("n") <= NODE_SIZE).groupBy("members", "n").agg(F.min("key").alias("key"))
        chosen = nodes.where(F.col("n") > NODE_SIZE).select("key", "n").union(small.select("key", "n"))
        # most documents share no node: from here on only those that do are carried
        shared = staged(rows.join(chosen, "key").join(sets, "doc_id"), "tree-members")
        members = shared.where(F.col("n") <= NODE_SIZE).select("key", "doc_id", "signature")
        pairs = members.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
            _whole_nodes(lambda table: _linked(table, floor)), "a bigint, b bigint")
        crowd = shared.where(F.col("n") > NODE_SIZE)
        more = not crowd.isEmpty()
        if more:
            pivots = crowd.groupBy("key").agg(F.min(F.struct("doc_id", "signature")).alias("pivot"))
            same = F.aggregate(F.zip_with("signature", "pivot.signature", lambda x, y: (x == y).cast("int")),
                               F.lit(0), lambda total, x: total + x)
            pairs = pairs.union(crowd.join(pivots, "key").where(F.col("doc_id") != F.col("pivot.doc_id"))
                                .where(same >= floor * SIGNATURE).select("pivot.doc_id", "doc_id"))
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       "candidate-links")
        found = pairs if found is None else found.union(pairs)
        if not more:
            break
        sets = crowd.select("doc_id", "signature").dropDuplicates(["doc_id"])
        rows = crowd.select("tree", "doc_id", _node_key(level + 1, QUICK_TREES)[F.col("tree")].alias("key"))
    return found.distinct()


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _apart(table: pa.Table, floor: float) -> pa.RecordBatch:
    """Members of each block pair that look similar to one of another component."""
    found = [np.zeros(0, np.int64)]
    if len(table):
        signatures, component, tree = _signatures(table), table.column("component").to_numpy(), table.column("tree").to_numpy()
        for first, end in zip((cuts := _bounds(table))[:-1], cuts[1:]):
            own = component[first:end]
            equal = signatures[first:end, None, :] == signatures[None, first:end, :]
            similar = (np.count_nonzero(equal, axis=2) >= floor * SIGNATURE) & (own[:, None] != own[None, :])
            for earlier in range(tree[first]):
                if not similar.any():
                    break
                # a pair that already met in an earlier tree was compared there
                similar &= ~equal[:, :, _ORDERS[earlier, :FIRST_TOKENS]].all(axis=2)
            found.append(first + np.flatnonzero(similar.any(axis=1)))
    rows = table.take(pa.array(np.concatenate(found))).select(["key", "doc_id", "component"]).combine_chunks()
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in rows.columns],
                                      names=rows.column_names)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of ``sets`` has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    owner, codes = owner[shared], (np.cumsum(counts > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for column in range(0, int((counts > 1).sum()), SHINGLE_COLUMNS):
        first, end = np.searchsorted(codes, [column, column + SHINGLE_COLUMNS])
        holds = np.zeros((len(sets), SHINGLE_COLUMNS), np.float32)
        holds[owner[first:end], codes[first:end] - column] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def _joined(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Links on the full shingle sets that tie components of a block pair together."""
    left, right = [], []
    ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
    for first, end in zip((cuts := _bounds(table))[:-1], cuts[1:]):
        sets = [s for chunk in table.column("text").slice(first, end - first).chunks for s in shingle_sets(chunk)]
        sizes, common, own = np.array([len(s) for s in sets]), common_shingles(sets), component[first:end]
        true = (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (own[:, None] != own[None, :])
        for a, b in _forest(np.where(true, 1.0, -1.0), 1.0) if true.any() else []:
            left.append(ids[first + a])
            right.append(ids[first + b])
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _missed_links(sets: DataFrame, texts: DataFrame, floor: float, percent: int) -> DataFrame:
    """Links (a, b) between components of ``sets`` (doc_id, signature, component) that share a first node."""
    rows = sets.select("doc_id", "component", F.posexplode(_node_key(0, TREES)).alias("tree", "key"))
    parts = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    nodes = staged(parts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"),
                                            F.count(F.lit(1)).alias("parts")).where("parts > 1"), "open-nodes")
    # members of a large component need no comparison with one another, so their blocks meet only those of the rest
    large = F.col("most.n") > BLOCK
    blocks = nodes.select("key", F.when(large, F.col("most.component")).alias("largest"),
                          F.ceil((F.col("n") - F.when(large, F.col("most.n")).otherwise(0)) / BLOCK).alias("others"),
                          F.when(large, F.ceil(F.col("most.n") / BLOCK)).otherwise(0).alias("inner"))
    inside = F.col("component").eqNullSafe(F.col("largest"))
    place = F.xxhash64("doc_id")
    members = rows.join(broadcast_if_small(blocks), "key").withColumns({
        "block": F.when(inside, F.col("others") + F.pmod(place, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(place, "others")),
        "meets": F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("inner"))})
    met = members.select("doc_id", "component", "tree", "key", "block",
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("meets") - 1)).alias("other"))
    pairs = met.select("doc_id", "component", "tree", F.xxhash64(
        "key", F.least("block", "other"), F.greatest("block", "other")).alias("key")).join(sets.select("doc_id", "signature"), "doc_id")
    apart = staged(pairs.repartition("key").sortWithinPartitions("key").mapInArrow(
        _whole_nodes(lambda table: _apart(table.select(["key", "doc_id", "component", "tree", "signature"]), floor)),
        "key bigint, doc_id bigint, component bigint"), "open-members")
    return apart.join(texts, "doc_id").select("key", "doc_id", "component", "text").repartition("key").sortWithinPartitions(
        "key").mapInArrow(_whole_nodes(lambda table: _joined(table, percent)), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100.  ``component_id`` is the smallest doc_id reachable by links and
    ``kept`` marks that document.  A document without words is linked with nothing; a row
    without a doc_id has no component and is kept.  Rows that repeat a doc_id count as
    one document.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, set_low bigint, set_high bigint, "
                                                  "signature array<int>"), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = staged(filled.groupBy("set_low", "set_high").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                  .select("set_low", "set_high", "first.doc_id", "first.signature"), "shingle-sets")
    margin = 3 * (percent / 100 * (1 - percent / 100) / SIGNATURE) ** 0.5
    candidates = staged(_candidates(sets.select("doc_id", "signature"), percent / 100 - margin), "candidates")
    ends = candidates.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    # a short link table travels to the texts; a long one meets them in a shuffled join
    pairs = texts.join(broadcast_if_small(ends), "doc_id").groupBy("a", "b").agg(
        F.min(F.struct("doc_id", "text")).alias("one"), F.max(F.struct("doc_id", "text")).alias("other"))
    links = staged(pairs.select("a", "b", F.col("one.text").alias("text_a"), F.col("other.text").alias("text_b")).mapInArrow(
        _confirm(percent), "a bigint, b bigint"), "links")
    linked = components(links).withColumnRenamed("node", "doc_id")
    known = staged(sets.join(linked, "doc_id", "left").select("doc_id", "signature", F.coalesce("component", "doc_id").alias("component")),
                   "linked-sets")
    missed = staged(_missed_links(known, texts, percent / 100 - margin, percent), "missed-links")
    # rows that repeat a doc_id with another text tie their sets together through that id
    groups = components(links.union(missed)).withColumnRenamed("node", "doc_id")
    labelled = sets.join(groups, "doc_id", "left").select(
        "set_low", "set_high", F.coalesce("component", "doc_id").alias("_component"))
    own = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return sketches.join(labelled, ["set_low", "set_high"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
