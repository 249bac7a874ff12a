"""Repeated passages: remove each byte that a string of 100 bytes covers which also starts earlier.

Sorting every suffix of a corpus moves it many times over. Here only passages
that have a counterpart are sorted:

1. In every string of 100 bytes one of its 51 seeds (strings of 50 bytes) has the
   smallest hash. Equal strings have the same seed at the same place, so the
   seeds chosen this way, one in about 26 bytes, meet wherever texts repeat.
2. A seed's surroundings are the 100-byte strings around it. Where they are the
   same as those of an earlier seed, all of these strings repeat.
3. Where only a part agrees, the surroundings go into suffix arrays, built by
   induced sorting, in which neighbours with a common prefix of 100 bytes are
   equal strings. A seed with very many different surroundings, such as a line
   that a large share of all texts has, would fill one suffix array; there each
   string of 100 bytes is filed by its own hash instead.

Documents are dealt into chunks by ranges of doc_id, so chunk and place in it
say which of two positions comes first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.suffixes import same_prefix, suffix_array
from chalut.llm.textblocks import Block, blocks, mix

LENGTH, SEED = 100, 50
REACH = LENGTH - SEED
CHUNK_BYTES = 1 << 20
#: Text for each bucket of seeds and passages. A task holds one bucket, so their number follows the corpus.
BUCKET_BYTES = 8 << 20
#: A seed with more different surroundings than this has its strings compared by hash.
MOST_AROUND = 4096
FULL = np.uint64(2**64 - 1)

#: A chosen seed: hash of its string, hash of its surroundings, chunk, document in the chunk, start of the seed.
SEEDS = np.dtype([("seed", "u8"), ("around", "u8"), ("chunk", "u4"), ("doc", "u4"), ("at", "u4")])
#: Bytes start to end of a document repeat. With ``seed``, that is still to be found out,
#: and before the surroundings are cut out, ``end`` tells whether to do it by the hash of each string.
PLACES = np.dtype([("seed", "u8"), ("doc", "u4"), ("start", "u4"), ("end", "u4")])


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    have, out = 1, values
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[:len(out) - (width - have)], out[width - have:]) if width > have else out


def chosen_seeds(block: Block) -> tuple[np.ndarray, ...]:
    """Document, start, string hash and surroundings hash of every chosen seed, in text order."""
    n = len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    running = block.prefix_hashes()
    starts = np.arange(n - SEED + 1)
    key = (block.substring_hashes(running, starts, starts + SEED) & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    least = (least_of(key, REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(block.starts)), block.ends - block.starts)
    least = least[doc[:n - LENGTH + 1] == doc[LENGTH - 1:]]
    at = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    doc = doc[at]
    low, high = np.maximum(at - REACH, block.starts[doc]), np.minimum(at + LENGTH, block.ends[doc])
    around = mix(block.substring_hashes(running, low, high) + ((at - low) * 1000 + high - at).astype(np.uint64))
    return doc, at - block.starts[doc], block.substring_hashes(running, at, at + SEED), around


def in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def packed(rows: list[tuple], names: tuple[str, ...], kinds: tuple[pa.DataType, ...]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=list(names))


def file_seeds(table: pa.Table, buckets: int) -> pa.Table:
    """A chunk's chosen seeds by bucket. Those whose surroundings the chunk had before are left to its own count."""
    chunk = table.column("chunk")[0].as_py()
    parts = []
    for block in blocks(in_order(table).column("text")):
        doc, at, seed, around = chosen_seeds(block)
        rows = np.empty(len(doc), SEEDS)
        rows["seed"], rows["around"], rows["chunk"], rows["doc"], rows["at"] = seed, around, chunk, doc + block.first, at
        parts.append(rows)
    rows = np.concatenate(parts)
    rows = rows[np.sort(np.unique(rows["around"] ^ mix(rows["seed"]), return_index=True)[1])]
    bucket = (rows["seed"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return packed([(b, rows[order[cuts[b]:cuts[b + 1]]].tobytes()) for b in range(buckets) if cuts[b] < cuts[b + 1]],
                  ("bucket", "seeds"), (pa.int32(), pa.binary()))


def compare_seeds(table: pa.Table, most_around: int = MOST_AROUND) -> pa.Table:
    """Of one bucket's seeds: what repeats for sure, and what to look at closely, by chunk."""
    rows = np.concatenate([np.frombuffer(s, SEEDS) for s in table.column("seeds").to_pylist()])
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["chunk"], rows["around"], rows["seed"]))]
    same_seed = rows["seed"][1:] == rows["seed"][:-1]
    repeats = np.append(False, same_seed & (rows["around"][1:] == rows["around"][:-1]))
    first = np.flatnonzero(~repeats)
    partner = rows["seed"][first][1:] == rows["seed"][first][:-1]
    close = first[np.append(False, partner) | np.append(partner, False)]
    _, which, sizes = np.unique(rows["seed"][close], return_inverse=True, return_counts=True)
    places = np.empty(repeats.sum() + len(close), PLACES)
    chosen = np.append(np.flatnonzero(repeats), close)
    places["seed"], places["doc"] = rows["seed"][chosen], rows["doc"][chosen]
    places["start"], places["end"] = rows["at"][chosen], 0
    places["seed"][:repeats.sum()] = 0
    places["end"][repeats.sum():] = sizes[which] > most_around
    chunk = rows["chunk"][chosen]
    order = np.argsort(chunk, kind="stable")
    return packed([(int(chunk[part[0]]), places[part].tobytes()) for part in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1) if len(part)],
                  ("chunk", "places"), (pa.int32(), pa.binary()))


def gathered(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, PLACES), *(np.frombuffer(p, PLACES) for p in table.column("places").to_pylist())])


def dealt(places: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Each bucket that has places, by ``seed``, and their indices."""
    bucket = (places["seed"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return [(int(bucket[part[0]]), part) for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)]


def strings_around(block: Block, places: np.ndarray) -> np.ndarray:
    """Every string of 100 bytes around the seeds at ``places``, with its hash as ``seed`` and half of the seed's hash as ``end``."""
    doc = places["doc"] - block.first
    at = places["start"].astype(np.int64)
    low, high = np.maximum(at - REACH, 0), np.minimum(at, (block.ends - block.starts)[doc] - LENGTH)
    counts = np.maximum(high - low + 1, 0)
    owner = np.repeat(np.arange(len(places)), counts)
    start = low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = block.starts[doc[owner]] + start
    out = np.empty(len(owner), PLACES)
    out["seed"], out["end"] = block.substring_hashes(block.prefix_hashes(), begin, begin + LENGTH), places["seed"][owner] >> np.uint64(32)
    out["doc"], out["start"] = places["doc"][owner], start
    return out


def cut_out(texts: pa.Table, found: pa.Table, buckets: int) -> pa.Table:
    """The surroundings of the seeds to look at closely, by bucket; rows without passages hold hashed strings."""
    places = gathered(found)
    places = places[places["seed"] > 0]
    if not len(places) or not len(texts):
        return packed([], ("bucket", "chunk", "places", "passages"), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))
    chunk, column = texts.column("chunk")[0].as_py(), in_order(texts).column("text")
    places.sort(order="doc")
    hashed, places = places[places["end"] > 0], places[places["end"] == 0]
    passages, strings = [], []
    for block in blocks(column):
        if len(hashed):
            strings.append(strings_around(block, hashed[slice(*np.searchsorted(hashed["doc"], [block.first, block.first + len(block.starts)]))]))
        own = slice(*np.searchsorted(places["doc"], [block.first, block.first + len(block.starts)]))
        here = places[own]
        doc = here["doc"] - block.first
        at = here["start"].astype(np.int64)
        low, high = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, (block.ends - block.starts)[doc])
        here["start"], here["end"] = low, high
        base = block.starts[doc]
        passages += [block.data[s:e].tobytes() for s, e in zip(base + low, base + high)]
    rows = [(bucket, chunk, places[part].tobytes(), b"".join(passages[i] for i in part)) for bucket, part in dealt(places, buckets)]
    if strings:
        strings = np.concatenate(strings)
        rows += [(bucket, chunk, strings[part].tobytes(), b"") for bucket, part in dealt(strings, buckets)]
    return packed(rows, ("bucket", "chunk", "places", "passages"), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))


def chunks_of(table: pa.Table) -> np.ndarray:
    """The chunk of each of the places that ``gathered`` gives."""
    return np.repeat(table.column("chunk").to_numpy(), [len(p) // PLACES.itemsize for p in table.column("places").to_pylist()])


def find_repeats(table: pa.Table) -> pa.Table:
    """Strings of one bucket that also start earlier."""
    hashed = pc.equal(pc.binary_length(table.column("passages")), 0)
    return pa.concat_tables([match(part) for match, part in ((match_strings, table.filter(hashed)), (sort_passages, table.filter(pc.invert(hashed))))
                             if len(part)])


def match_strings(table: pa.Table) -> pa.Table:
    """Hashed strings that also start earlier."""
    places, chunk = gathered(table), chunks_of(table)
    order = np.lexsort((places["start"], places["doc"], chunk, places["end"], places["seed"]))
    places, chunk = places[order], chunk[order]
    fresh = np.append(True, (places["seed"][1:] != places["seed"][:-1]) | (places["end"][1:] != places["end"][:-1]))
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    again = (chunk != chunk[first]) | (places["doc"] != places["doc"][first]) | (places["start"] != places["start"][first])
    out = places[again]
    out["seed"], out["end"] = 0, out["start"] + LENGTH
    return joined(out, chunk[again])


def sort_passages(table: pa.Table) -> pa.Table:
    """Strings of the passages that also start earlier, found in their suffix array."""
    places, chunk = gathered(table), chunks_of(table)
    text = np.frombuffer(b"".join(table.column("passages").to_pylist()), np.uint8)
    sizes = (places["end"] - places["start"]).astype(np.int64)
    owner = np.repeat(np.arange(len(places)), sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = inside + LENGTH <= sizes[owner]
    start = places["start"][owner] + inside
    # where a string starts, as a number that grows with document order
    rank = np.full(len(text), FULL)
    spot = np.lexsort((start, places["doc"][owner], chunk[owner]))
    moved = np.append(False, (np.diff(start[spot]) != 0) | (np.diff(places["doc"][owner][spot].astype(np.int64)) != 0) | (np.diff(chunk[owner][spot]) != 0))
    rank[spot] = np.cumsum(moved)
    rank[~usable] = FULL
    order = suffix_array(text)
    runs = np.flatnonzero(~same_prefix(text, order, LENGTH)[order])
    earliest = np.repeat(np.minimum.reduceat(rank[order], runs), np.diff(np.append(runs, len(order))))
    again = order[(rank[order] > earliest) & usable[order]]
    out = np.zeros(len(again), PLACES)
    out["doc"], out["start"], out["end"] = places["doc"][owner[again]], start[again], start[again] + LENGTH
    return joined(out, chunk[owner[again]])


def joined(out: np.ndarray, chunk: np.ndarray) -> pa.Table:
    """Places by chunk, those that touch or overlap as one."""
    by = np.lexsort((out["start"], out["doc"], chunk))
    out, chunk = out[by], chunk[by]
    joins = (chunk[1:] == chunk[:-1]) & (out["doc"][1:] == out["doc"][:-1]) & (out["start"][1:] <= out["end"][:-1])
    firsts = np.flatnonzero(np.append(True, ~joins)[:len(out)])
    merged, chunk = out[firsts], chunk[firsts]
    if len(out):
        merged["end"] = out["end"][np.append(firsts[1:], len(out)) - 1]
    cuts = np.flatnonzero(np.diff(chunk)) + 1
    return packed([(int(chunk[part[0]]), merged[part].tobytes()) for part in np.split(np.arange(len(merged)), cuts) if len(part)],
                  ("chunk", "places"), (pa.int32(), pa.binary()))


def remove_places(texts: pa.Table, found: pa.Table) -> pa.Table:
    """What is left of each text of a chunk, and how much went."""
    texts, places = in_order(texts), gathered(found)
    places = np.sort(places[places["seed"] == 0], order="doc")
    seen: set[int] = set()
    kept, counts = [], []
    for block in blocks(texts.column("text")):
        change = np.zeros(len(block.data) + 1, np.int64)
        here = places[slice(*np.searchsorted(places["doc"], [block.first, block.first + len(block.starts)]))]
        doc = here["doc"].astype(np.int64) - block.first
        base, at = block.starts[doc], here["start"].astype(np.int64)
        whole = here["end"] == 0
        low = base + np.where(whole, np.maximum(at - REACH, 0), at)
        high = np.where(whole, np.minimum(base + at + LENGTH, block.ends[doc]), base + here["end"])
        doc, at, seed, around = chosen_seeds(block)
        key = around ^ mix(seed)  # surroundings that this chunk had before
        _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
        again = first[inverse] < np.arange(len(key))
        again |= np.fromiter((k in seen for k in key.tolist()), bool, len(key)) if seen else False
        if len(block.starts) + block.first < len(texts):
            seen.update(key.tolist())
        doc, at = doc[again], at[again]
        low = np.append(low, block.starts[doc] + np.maximum(at - REACH, 0))
        high = np.append(high, np.minimum(block.starts[doc] + at + LENGTH, block.ends[doc]))
        np.add.at(change, low, 1)
        np.add.at(change, high, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        full = block.ends > block.starts
        begins[block.starts[full]] = gone[block.starts[full]]
        for start, end in zip(block.starts, block.ends):
            left = gone[start:end]
            data = block.data[start:end]
            counts.append((end - start, np.count_nonzero(left), np.count_nonzero(begins[start:end])))
            kept.append((data[~left] if counts[-1][1] else data).tobytes())
    n_bytes, n_removed, n_spans = zip(*counts)
    return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def bucket_count(size: int, partitions: int) -> int:
    """Buckets for a corpus of ``size`` bytes: enough for every task, and none with much more text than BUCKET_BYTES."""
    return max(2 * partitions, -(-size // BUCKET_BYTES))


def remove_repeats(docs: DataFrame, most_around: int = MOST_AROUND) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each document; ``kept`` are the bytes that stay.

    Texts are compared as UTF-8 bytes; NULL counts as empty, and no match crosses
    a document's end. Of equal strings the one in the document with the smallest
    doc_id stays, in one document the first. doc_id is an integer; NULL ids come
    last, and rows that share an id follow one another in the order of their texts.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = 1 + size // CHUNK_BYTES
    bounds = docs.agg(F.percentile_approx("doc_id", [i / chunks for i in range(chunks)], 20 * chunks)).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right"))

    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = bucket_count(size, partitions)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", chunk_of(known).alias("chunk")).repartition(partitions, "chunk")
    seeds = texts.groupBy("chunk").applyInArrow(lambda t: file_seeds(t, buckets), "bucket int, seeds binary")
    places = seeds.groupBy("bucket").applyInArrow(lambda t: compare_seeds(t, most_around), "chunk int, places binary")
    passages = (texts.groupBy("chunk").cogroup(places.groupBy("chunk"))
                .applyInArrow(lambda t, p: cut_out(t, p, buckets), "bucket int, chunk int, places binary, passages binary"))
    closer = passages.groupBy("bucket").applyInArrow(find_repeats, "chunk int, places binary")
    return (texts.groupBy("chunk").cogroup(places.unionByName(closer).groupBy("chunk"))
            .applyInArrow(remove_places, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
