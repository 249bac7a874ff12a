"""Near copies: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

A set's shingles are hashed into groups, and the counts by group are a point.
Two sets cannot share more shingles than the summed minima of their points, and
a tree of boxes over the points rules out most pairs at once.

1. Documents with the same set become one node. Every node is filed under its
   rarest fifth of shingles; similar sets meet under at least one of them.
2. Under each shingle the points are compared. What passes the bound forms
   candidate groups, of which only spanning links are passed on.
3. In each candidate group the surviving pairs are verified on the whole sets.

Groups above ``TILE`` nodes are compared in tiles, each in a task of its own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalut.llm.components import components, labels
from chalut.llm.textblocks import Block, blocks, mix
from chalut.session import scratch_dir

WIDTH, PERCENT = 5, 80
GROUPS, LEAF, TILE = 64, 16, 4096
#: Sets up to this size have GROUPS groups; each doubling of the size doubles them. With six shingles or fewer in a group,
#: hardly one in 10^7 unrelated pairs passes the bound; with twelve it would be one in a hundred.
SMALL = 384
#: Counts are stored in four bits; the highest stands for any count from there on, and is read as what the
#: set's size leaves for it, or MANY.
FULL, MANY = 15, 1 << 12
#: A shingle that this share of all documents is filed under counts as common, and is used last.
COMMON = 0.0005


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words has its whole sequence as one."""
    words, firsts = block.word_hashes()
    runs = mix(words)
    for after in range(1, WIDTH):
        runs = mix(runs[:-1] + words[after:])
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= WIDTH:
            yield np.unique(runs[first:last - WIDTH + 1])
        elif last > first:
            places = mix(np.arange(last - first, dtype=np.uint64))
            yield mix(np.bitwise_xor.reduce(mix(words[first:last] + places), keepdims=True) + np.uint64(last - first))
        else:
            yield words[:0]


def node_of(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(77))), len(shingles)], np.uint64)).sum().astype(np.int64))


def filed_under(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """So many of the set's shingles, rare ones first, that a similar set has one of them among its own."""
    n = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    if len(common):
        often = np.isin(shingles, common)
        shingles = np.concatenate([shingles[~often], shingles[often]])
    return shingles[:n]


def enough(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether that many common shingles suffice for two sets with ``sizes`` in total."""
    return (100 + PERCENT) * shared >= PERCENT * sizes


def points(sets: list[np.ndarray]) -> np.ndarray:
    groups = min(16 * GROUPS, GROUPS << max(1, size_class(int(np.median([len(s) for s in sets])))))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (np.concatenate(sets) >> np.uint64(20)) % np.uint64(groups) if sets else owner
    return np.bincount(owner * groups + group.astype(np.int64), minlength=len(sets) * groups).reshape(-1, groups)


def size_class(n: int) -> int:
    return max(0, math.ceil(math.log2(n / SMALL))) if n else 0


def packed_point(shingles: np.ndarray) -> bytes:
    groups = GROUPS << size_class(len(shingles))
    counts = np.minimum(np.bincount(((shingles >> np.uint64(20)) % np.uint64(groups)).astype(np.int64), minlength=groups), FULL).astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def unpacked_points(packed: list[bytes], n: np.ndarray, groups: int) -> np.ndarray:
    """Points of sets of ``n`` shingles with ``groups`` groups; finer ones are added up."""
    out = np.zeros((len(packed), groups), np.int16)
    sizes = np.array([len(p) for p in packed])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        pairs = np.frombuffer(b"".join(packed[i] for i in rows), np.uint8)
        fine = np.stack([pairs & FULL, pairs >> 4], axis=1).astype(np.int16).reshape(len(rows), -1)
        full = fine == FULL
        left = np.minimum(n[rows] - np.where(full, 0, fine).sum(1), MANY)
        fine[full] = np.repeat(left, full.sum(1))
        out[rows] = fine.reshape(len(rows), -1, groups).sum(1)
    return out


def box_pairs(vectors: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, that the bound lets pass; ``sizes`` ascend. One leaf's pairs at a time."""
    cuts = np.arange(0, len(sizes), LEAF)
    tops, low, high = np.maximum.reduceat(vectors, cuts), sizes[cuts], sizes[np.append(cuts[1:], len(sizes)) - 1]
    for leaf, start in enumerate(cuts):
        near = enough(np.minimum(tops[leaf], tops[leaf:]).sum(1), low[leaf] + low[leaf:]) & (100 * high[leaf] >= PERCENT * low[leaf:])
        others = (cuts[leaf:][near][:, None] + np.arange(LEAF)).ravel()
        others = others[others < len(sizes)]
        own = np.arange(start, min(start + LEAF, len(sizes)))
        for part in np.array_split(others, len(others) // 4096 + 1):
            shared = np.minimum(vectors[own][:, None], vectors[part][None]).sum(2)
            i, j = np.nonzero(enough(shared, sizes[own][:, None] + sizes[part][None]) & (own[:, None] < part[None]))
            yield own[i], part[j]


def in_tiles(rows: DataFrame, key: str) -> DataFrame:
    """Add ``tile``: rows of a key with more than TILE rows go to several tiles, so that any two meet in one."""
    large = rows.groupBy(key).count().where(F.col("count") > TILE).select(key, F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    return (rows.join(large, key, "left").withColumn("tile", F.explode(F.coalesce(tiles, F.array(F.lit(0))))).drop("parts"))


def candidate_links(table: pa.Table) -> pa.Table:
    """Links that hold together what passes the bound under each shingle. Rows: key, tile, size_class, node, n, point."""
    classes = table.column("size_class").to_numpy()
    links = [links_in_class(table.filter(pa.array(classes == c)), GROUPS << int(c)) for c in np.unique(classes)]
    pairs = np.unique(np.concatenate(links, axis=1), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def links_in_class(table: pa.Table, groups: int) -> np.ndarray:
    key, tile, node, n = (table.column(c).to_numpy() for c in ("key", "tile", "node", "n"))
    order = np.lexsort((n, tile, key))
    key, tile, node, n = key[order], tile[order], node[order], n[order]
    vectors = unpacked_points(table.column("point").to_pylist(), table.column("n").to_numpy(), groups)[order]
    same = (key[1:] == key[:-1]) & (tile[1:] == tile[:-1])
    starts = np.flatnonzero(np.append(True, ~same)) if len(key) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(key)))
    links = []
    left = np.repeat(starts + lengths, lengths) - np.arange(len(key)) - 1  # rows of the same group that follow
    small = np.repeat(lengths <= LEAF, lengths)
    for step in range(1, LEAF):
        i = np.flatnonzero(small & (left >= step))
        i = i[enough(np.minimum(vectors[i], vectors[i + step]).sum(1), n[i] + n[i + step])]
        links.append((node[i], node[i + step]))
    for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF]):
        root = np.arange(length)
        for i, j in box_pairs(vectors[start:start + length], n[start:start + length]):
            if (root[i] != root[j]).any():
                root = labels(length, np.append(np.arange(length), i), np.append(root, j))
        links.append((node[start:start + length], node[start + root]))
    a, b = (np.concatenate(x) for x in zip(*links))
    return np.stack([np.maximum(a, b), np.minimum(a, b)])[:, a != b]


def spanning_links(sets: list[np.ndarray], node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together the sets that are similar; ``sets`` ascend in size."""
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    if len(sets) > 2:
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        bounds, first = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(np.bincount(code)))
        holders = np.repeat(root, sizes)[np.argsort(code, kind="stable")]
    pairs = box_pairs(points(sets), sizes) if len(sets) > 2 else [(np.array([0]), np.array([1]))][:len(sets) - 1]
    for i, j in pairs:
        for one in np.unique(i):
            others = j[(i == one) & (root[j] != root[one])]
            if len(others) < 8:
                shared = np.array([len(np.intersect1d(sets[one], sets[o], assume_unique=True)) for o in others], np.int64)
            else:
                own = code[bounds[one]:bounds[one + 1]]
                shared = np.bincount(np.concatenate([holders[first[c]:first[c + 1]] for c in own]), minlength=len(sets))[others]
            similar = others[enough(shared, sizes[one] + sizes[others])]
            if len(similar):
                joined = np.append(root[similar], root[one])
                root[np.isin(root, joined)] = joined.min()
    linked = root != np.arange(len(root))
    return node[linked], node[root[linked]]


def verified_links(table: pa.Table) -> pa.Table:
    """Links between similar sets of the same candidate group. Rows: root, tile, node, shingles."""
    root, tile, node = (table.column(c).to_numpy() for c in ("root", "tile", "node"))
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    order = np.lexsort(([len(s) for s in sets], tile, root))
    cuts = np.flatnonzero((np.diff(root[order]) != 0) | (np.diff(tile[order]) != 0)) + 1
    links = [spanning_links([sets[i] for i in part], node[part]) for part in np.split(order, cuts)]
    a, b = (np.concatenate(x) for x in zip(*links))
    return pa.table({"a": a, "b": b})


def link_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    Words are runs without white space, A-Z lower-cased; a set holds the distinct
    runs of five words. Two documents link when 100 * intersection >= 80 * union;
    component_id is the smallest doc_id reachable by links. A document without
    words, a NULL text among them, links with nothing. A NULL doc_id is no
    component's smallest unless all its ids are NULL.
    """
    spark, home = docs.sparkSession, scratch_dir(docs.sparkSession, "near-copies")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(os.path.join(home, name))
        return spark.read.parquet(os.path.join(home, name))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, n, where = [], [], []
            for block in blocks(batch.column("text")):
                sets = list(shingle_sets(block))
                node += [node_of(s) if len(s) else None for s in sets]
                n += map(len, sets)
                where += map(packed_point, sets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(where, pa.binary())],
                                             ["doc_id", "node", "n", "point"])

    def each_set(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        """Every distinct set of a task once."""
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column("text")):
                for shingles in shingle_sets(block):
                    if len(shingles) and (node := node_of(shingles)) not in seen:
                        seen.add(node)
                        yield node, shingles

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [filed_under(s, np.zeros(0)) for _, s in each_set(batches)]
        key, count = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(key[count > 1].view(np.int64)), pa.array(count[count > 1])], ["key", "n"])

    texts = docs.select("text")
    described = stored(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, node long, n long, point binary"), "described")
    nodes = described.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point"))
    least = max(20, int(COMMON * described.count()))
    common = texts.mapInArrow(repeated, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")
    common = spark.sparkContext.broadcast(common.toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for node, shingles in each_set(batches):
            keys.append(filed_under(shingles, common.value).view(np.int64))
            owners.append(np.full(len(keys[-1]), node))
            if len(keys) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "node"])
                keys, owners = [], []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "node"])

    together = Window.partitionBy("key")
    filed = (texts.mapInArrow(file, "key long, node long")
             .withColumns({"least": F.min("node").over(together), "most": F.max("node").over(together)}))
    shared = stored(filed.where("least < most").select("key", "node").distinct(), "shared")
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def bucket(*columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(buckets))

    def class_from(share: float) -> Column:  # that of the smallest similar set, at 0.8, to its own, at 1
        return F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") * share / SMALL))).cast("int")

    rows = (in_tiles(shared, "key").join(nodes, "node").withColumn("size_class", F.explode(F.sequence(class_from(PERCENT / 100 - 1e-6), class_from(1.0))))
            .withColumn("bucket", bucket("key", "tile", "size_class")))
    candidates = components(stored(rows.groupBy("bucket").applyInArrow(candidate_links, "a long, b long"), "candidates"))
    candidates = stored(candidates, "groups")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = each_set(batches)
        while part := list(islice(found, 500)):
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in part]), pa.array([s.tobytes() for _, s in part])], ["node", "shingles"])

    ids = described.join(candidates.select("node"), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    needed = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    sets = needed.mapInArrow(whole, "node long, shingles binary").dropDuplicates(["node"])
    tiled = in_tiles(candidates, "root").withColumn("bucket", bucket("root", "tile")).join(sets, "node")
    links = tiled.groupBy("bucket").applyInArrow(verified_links, "a long, b long")
    roots = stored(components(stored(links, "links")), "roots")
    placed = described.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
