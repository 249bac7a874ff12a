"""Texts as codes of short symbol runs, the common ground of the byte-level models.

A small alphabet of ``size`` symbols makes every run of ``order`` symbols a
number below size ** order. Counts and log-probabilities of all runs are then
plain arrays with a size that no corpus can exceed, and scoring a text is one
array lookup per byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.textblocks import Block, IS_SPACE, blocks
from chalut.llm.worker_memory import held


@dataclass(frozen=True)
class Alphabet:
    """``symbol_of`` gives each byte's symbol; 0 also stands before a text's first byte."""

    symbol_of: np.ndarray
    size: int
    order: int = 4

    @property
    def runs(self) -> int:
        return self.size ** self.order


def _letters(table: np.ndarray, first: int) -> None:
    table[97:123] = np.arange(first, first + 26)


def spoken() -> Alphabet:
    """Letters without case, for telling languages apart: spaces, digits, other ASCII, 26 letters, and
    the lead (4) and continuation (16) bytes of other characters."""
    table = np.full(256, 2, np.uint8)
    table[IS_SPACE] = 0
    table[48:58] = 1
    _letters(table, 3)
    table[65:91] = table[97:123]
    table[0xC0:0xC4], table[0xC4:0xD0], table[0xD0:0xE0], table[0xE0:] = 29, 30, 31, 32
    table[0x80:0xC0] = 33 + np.arange(64) % 16
    return Alphabet(table, 49)


def written() -> Alphabet:
    """Case, line ends and punctuation kept apart, for telling prose from junk."""
    table = np.full(256, 2, np.uint8)  # control characters and rare punctuation
    table[IS_SPACE] = 0
    table[10] = 1
    table[48:58] = 3
    table[65:91] = 4
    _letters(table, 5)
    table[ord(".")], table[ord(",")], table[ord("!")] = 31, 32, 33
    table[[ord(c) for c in "#*$%&|<>"]] = 34
    table[[ord(c) for c in "'\"()-:;?/"]] = 35
    table[0xC0:] = 36
    table[0x80:0xC0] = 37 + np.arange(64) % 8
    return Alphabet(table, 45)


def run_codes(block: Block, alphabet: Alphabet) -> np.ndarray:
    """For each byte, the code of the run of symbols that ends there."""
    symbols = alphabet.symbol_of[block.data].astype(np.int32)
    full = block.ends > block.starts
    inside = np.arange(len(symbols)) - np.repeat(block.starts[full], (block.ends - block.starts)[full])
    codes, scale = symbols.copy(), 1
    for back in range(1, alphabet.order):
        scale *= alphabet.size
        codes[back:] += np.where(inside[back:] >= back, symbols[:-back], 0) * np.int32(scale)
    return codes


def count_runs(docs: DataFrame, group: str, alphabet: Alphabet) -> pd.DataFrame:
    """Run counts (group, code, n) over all texts whose ``group`` is not NULL.

    Each task adds up its own texts before anything is shuffled, so the rows
    sent are bounded by the number of runs, whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            groups, names = pd.factorize(np.asarray(batch.column(1).to_pandas(), object))
            for block in blocks(batch.column(0)):
                codes = run_codes(block, alphabet)
                owner = np.repeat(groups[block.first:block.first + len(block.starts)], block.ends - block.starts)
                for g in np.unique(owner):
                    total = totals.setdefault(names[g], np.zeros(alphabet.runs, np.int64))
                    total += np.bincount(codes[owner == g], minlength=alphabet.runs)
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                                             ["name", "code", "n"])

    rows = docs.where(F.col(group).isNotNull()).select("text", F.col(group).cast("string"))
    return (rows.mapInArrow(count, "name string, code long, n long").groupBy("name", "code").agg(F.sum("n").alias("n")).toArrow().to_pandas())


def dense(counts: pd.DataFrame, alphabet: Alphabet) -> np.ndarray:
    out = np.zeros(alphabet.runs)
    out[counts.code.to_numpy(np.int64)] = counts.n
    return out


class Scorer:
    """Costs of every run under several models, built once in each Python worker from their counts.

    ``model`` turns one group's counts (an array over all runs) into the cost of
    the last symbol of each run, given the symbols before it.
    """

    def __init__(self, counts: pd.DataFrame, alphabet: Alphabet, model: Callable[[np.ndarray, Alphabet], np.ndarray], key: str):
        self.names = sorted(counts.name.unique())
        self.counts = {n: (c.code.to_numpy(np.int32), c.n.to_numpy(np.int64)) for n, c in counts.groupby("name")}
        self.alphabet, self.model, self.key = alphabet, model, key

    def costs(self) -> np.ndarray:
        """Array [run, model]."""
        def build() -> np.ndarray:
            table = np.zeros((self.alphabet.runs, len(self.names)), np.float32)
            for i, name in enumerate(self.names):
                counts = np.zeros(self.alphabet.runs, np.float32)
                counts[self.counts[name][0]] = self.counts[name][1]
                table[:, i] = self.model(counts, self.alphabet)
            return table

        return held(self.key, build)

    def text_costs(self, block: Block) -> np.ndarray:
        """Array [text, model]: summed cost of each text."""
        out = np.zeros((len(block.starts), len(self.names)))
        full = block.ends > block.starts
        if full.any():
            out[full] = np.add.reduceat(self.costs()[run_codes(block, self.alphabet)], block.starts[full], axis=0, dtype=np.float64)
        return out
