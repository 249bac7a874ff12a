"""Corpus counts of the interpolated word model, from made-up parts of a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chalut.llm.interpolated_lm import PAIR_BYTES, from_planes, planes, total_bucket


def test_counts_beyond_32_bits():
    """Two chunks with three thousand million occurrences of one word and pair each."""
    many = planes(np.array([3_000_000_000], np.uint32))
    pair = np.array([7], np.uint64).view(np.uint8).reshape(1, 8)[:, :PAIR_BYTES]
    part = {"bucket": 0, "words": planes(np.array([5], np.uint64)), "word_counts": many, "pairs": planes(np.ascontiguousarray(pair)), "pair_counts": many}
    found = total_bucket(pa.Table.from_pylist([{"chunk": c, **part} for c in (0, 1)])).to_pylist()
    for row in found[:2]:
        assert all(from_planes(row[c], 8).view(np.uint64)[0, 0] == 6_000_000_000 for c in ("words", "pairs"))
    assert np.frombuffer(found[2]["words"], np.int64).tolist() == [6_000_000_000, 1]
