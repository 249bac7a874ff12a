"""Language identification by prediction by partial matching.

For each language, counts of symbol runs form context trees of up to three
preceding symbols. A symbol that a context has not seen is coded by an escape to
the next shorter context, down to a uniform guess. A text's language is the one
whose frozen tree codes the whole text in the fewest bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.llm.symbols import Alphabet, Scorer, count_runs, spoken
from chalut.llm.textblocks import blocks

UNDETERMINED = "und"


def code_lengths(counts: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Bits for the last symbol of every run. Escapes take the share of the distinct symbols seen
    (method C), and a shorter context spreads it over the symbols that the longer one lacks."""
    size = alphabet.size
    shorter = np.full(size, 1 / size, np.float32)
    for length in range(1, alphabet.order + 1):
        seen = counts.reshape(-1, size ** length).sum(0).reshape(-1, size)
        if length > 1:
            shorter = np.tile(shorter, size)
        below = shorter.reshape(-1, size)
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True, dtype=np.float32)
        left = np.where(seen > 0, 0, below).sum(1, keepdims=True)
        escape = np.divide(distinct, (total + distinct) * left, out=np.ones_like(total), where=(total > 0) & (left > 1e-12))
        shorter = np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * below).ravel()
    return -np.log2(shorter)


def train(docs: DataFrame, lang: str = "lang", alphabet: Alphabet | None = None) -> Scorer:
    """Context trees of every language in ``lang``, from all texts of ``docs`` with one."""
    alphabet = alphabet or spoken()
    counts = count_runs(docs, lang, alphabet)
    return Scorer(counts, alphabet, code_lengths, uuid.uuid4().hex)


def predict(docs: DataFrame, model: Scorer, keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` of each row (default: doc_id), with lang_pred, score and bits_per_byte.

    The text alone decides. ``score`` is the language's share when each is
    weighted by the probability it gives the text. A NULL text, a text without a
    letter, or a model without languages gives ``und`` with score 0. Equal code
    lengths go to the first language by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNDETERMINED], object)
        for batch in batches:
            best, share, rate = np.full(len(batch), len(model.names)), np.zeros(len(batch)), np.zeros(len(batch))
            if model.names:
                for block in blocks(batch.column(0)):
                    rows = slice(block.first, block.first + len(block.starts))
                    bits = model.text_costs(block)
                    best[rows] = bits.argmin(1)
                    least = bits.min(1, keepdims=True)
                    share[rows] = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(1)
                    rate[rows] = least[:, 0] / np.maximum(block.ends - block.starts, 1)
            mute = ~np.asarray(batch.column(1).to_pandas(), bool)
            best[mute], share[mute] = len(model.names), 0
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(names[best], pa.string()), pa.array(share), pa.array(rate)],
                                             [*batch.schema.names[2:], "lang_pred", "score", "bits_per_byte"])

    kept = docs.select(*(keep or ["doc_id"]))
    rows = docs.select(F.col("text").alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"), *(keep or ["doc_id"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInArrow(score, f"{schema}, lang_pred string, score double, bits_per_byte double")
