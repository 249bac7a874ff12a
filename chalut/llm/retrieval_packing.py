"""Packing documents into training sequences, next to documents that share their vocabulary.

Documents are dealt into shards by a sketch of their words, so that similar ones
tend to meet. A shard builds an inverted index with BM25 weights. The document that
opens a window is its seed; the best unused neighbours that the index returns for it
fill the rest of the window. What does not fit opens the next one, so windows are
full up to the last tokens of a shard.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chalut.llm.textblocks import blocks, mix
from chalut.llm.worker_memory import held

SHARD_BYTES = 4 << 20
QUERY_TERMS = 16
SATURATION, LENGTH_SHARE = 1.2, 0.75
CACHED_WORDS = 500_000


class WordIds:
    """Token ids of texts, for tokenizers that drop spaces and line ends; each distinct word between them is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("I", found.ids).tobytes()
        last = np.uint32(end).tobytes()
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, w), last]), np.uint32) for w in words]


def word_ids(definition: str) -> WordIds:
    return held(("word ids", definition), lambda: WordIds(definition))


class Index:
    """BM25 weights of a shard's documents, by document and by term."""

    def __init__(self, ids: list[np.ndarray]):
        lengths = np.array([len(i) for i in ids])
        terms = np.concatenate(ids).astype(np.int64)
        space = int(terms.max()) + 1
        code, count = np.unique(np.repeat(np.arange(len(ids)), lengths) * space + terms, return_counts=True)
        self.doc, self.term = code // space, code % space
        holders = np.bincount(self.term, minlength=space)
        rarity = np.log(1 + (len(ids) - holders + 0.5) / (holders + 0.5))
        long = 1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean()
        self.weight = rarity[self.term] * count * (SATURATION + 1) / (count + SATURATION * long[self.doc])
        self.of_doc = np.searchsorted(self.doc, np.arange(len(ids) + 1))
        by_term = np.argsort(self.term, kind="stable")
        self.holders, self.holder_weight = self.doc[by_term], self.weight[by_term]
        self.of_term = np.append(0, np.cumsum(holders))
        self.shared = holders > 1

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share a telling term with ``seed``, best first."""
        own = slice(self.of_doc[seed], self.of_doc[seed + 1])
        terms, weight = self.term[own], self.weight[own] * self.shared[self.term[own]]
        terms = terms[np.argsort(-weight, kind="stable")[:QUERY_TERMS]]
        parts = [slice(self.of_term[t], self.of_term[t + 1]) for t in terms]
        scores = np.bincount(np.concatenate([self.holders[p] for p in parts]), np.concatenate([self.holder_weight[p] for p in parts]))
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack(ids: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset); every token is in one, and only sequences that end a
    shard are shorter than ``window``: their lengths are powers of two, which need no padding."""
    index = Index(ids)
    unused = np.ones(len(ids), bool)
    left = sum(map(len, ids))
    size = window if left >= window else 1 << (left.bit_length() - 1)
    sequence, offset, following, neighbours = 0, 0, 0, iter(())
    seed = None  # a document whose neighbours have not been asked for yet
    while left:
        if seed is not None:
            neighbours, seed = iter(index.neighbours(seed)), None
        doc = next((n for n in neighbours if unused[n]), None)
        if doc is None:
            while not unused[following]:
                following += 1
            doc = seed = following
        unused[doc] = False
        start = 0
        while start < len(ids[doc]):
            length = min(len(ids[doc]) - start, size - offset)
            yield doc, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == size:
                sequence, offset = sequence + 1, 0
                size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
                # the rest of this document opens the next window
                seed, neighbours = (doc if start < len(ids[doc]) else None), iter(())


def pack_documents(docs: DataFrame, tokenizer: str, end: int, window: int = 4096) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of each piece of a document in a sequence.

    ``tokenizer`` is the path of the JSON file of a tokenizer that has no tokens for
    or across spaces and line ends; ``end`` follows each document. ``ids`` are little-endian 32-bit
    numbers. A NULL or empty text is its end alone. ``window`` is a power of two.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the smallest hash among a text's words; texts share it as often as they share words."""
        for batch in batches:
            out = np.zeros(len(batch), np.int64)
            for block in blocks(batch.column("text")):
                words, firsts = block.word_hashes()
                some = np.flatnonzero(np.diff(firsts))
                if len(some):
                    out[block.first + some] = (np.minimum.reduceat(mix(words), firsts[some]) >> np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "sketch"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base = word_ids(definition.value), TaskContext.get().partitionId() << 32
        for doc_ids, texts in shards(batches):
            ids, done = encoder.encode(texts, end), 0
            pieces = list(pack(ids, window))
            for part in range(0, len(pieces), 2000):
                doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces[part:part + 2000]))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array([ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                     pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + base), pa.array(offset)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                done = int(sequence[-1]) + 1
            base += done

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // (2 * SHARD_BYTES)
    dealt = (docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, text string, sketch long")
             .repartitionByRange(int(parts), "sketch", "doc_id").sortWithinPartitions("sketch", "doc_id"))
    return dealt.mapInArrow(fill, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Consecutive documents with about SHARD_BYTES of text."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py() or "")
            doc_ids.append(batch.column("doc_id")[i])
            size += len(texts[-1])
            if size >= SHARD_BYTES:
                yield pa.array([d.as_py() for d in doc_ids], batch.schema.field("doc_id").type), texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield pa.array([d.as_py() for d in doc_ids], batch.schema.field("doc_id").type), texts
