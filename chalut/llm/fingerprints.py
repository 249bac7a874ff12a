"""Fingerprints of texts by prefix polynomial hashes.

The hash of every prefix of a text is kept modulo a prime, for two bases. The
difference of two of them is the hash of the characters between, so any two spans
can be compared without reading them again, and the longest common extension of
two places is found by binary search.

A fingerprint is a short excerpt of that array: the hashes of the prefixes that
end at a few cuts. The cuts are where the spans of a few characters with the
smallest hashes begin, so they move along with the text around them. Between the
cuts of two fingerprints spans can still be compared and extended, which tells how
much of the texts is common without having the texts.
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_664_525_013)
INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
CUTS, WINDOW = 16, 12
#: A cut: hash of the characters from there on, its place, and both hashes of what lies before it.
CUT = np.dtype([("window", "<u4"), ("at", "<u4"), ("first", "<u4"), ("second", "<u4")])


def reduced(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**62 modulo the prime."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


class Powers:
    """Powers of the bases and of their inverses, as far as the longest text so far needs them."""

    tables = [np.ones(1, np.uint32) for _ in range(4)]

    @classmethod
    def up_to(cls, n: int) -> list[np.ndarray]:
        while len(cls.tables[0]) <= n:
            size = len(cls.tables[0])
            cls.tables = [np.append(t, reduced(t * np.uint64(pow(base, size, PRIME))).astype(np.uint32))
                          for t, base in zip(cls.tables, (*BASES, *INVERSES))]
        return cls.tables


class PrefixHashes:
    """Hashes of all prefixes of a text, by characters (code points)."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.running = []
        for powers in Powers.up_to(self.size)[:2]:
            total = np.zeros(self.size + 1, np.uint64)
            np.cumsum(reduced(codes * powers[:self.size]), out=total[1:])
            self.running.append(total)

    def spans(self, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
        """Hash of each span for one of the bases, the same wherever the span stands."""
        total = self.running[base]
        return reduced(reduced(total[ends] - total[starts]) * Powers.up_to(self.size)[2 + base][starts])

    def same(self, at: int, other: PrefixHashes, there: int, length: int) -> bool:
        """Whether ``length`` characters from ``at`` on equal those of the other text from ``there`` on."""
        return all(self.spans(np.array([at]), np.array([at + length]), b) == other.spans(np.array([there]), np.array([there + length]), b) for b in (0, 1))

    def common_extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """How many characters are the same from these places on."""
        return bisect_left(range(1, min(self.size - at, other.size - there) + 1), True, key=lambda n: not self.same(at, other, there, n))

    def cuts(self, most: int = CUTS) -> np.ndarray:
        """The places where the ``most`` smallest hashes of ``WINDOW`` characters first occur, and the text's end."""
        # windows that the text's end cuts short count in the shortest texts only, where every place is a cut
        places = np.arange(self.size if self.size <= most else max(self.size - WINDOW, 0) + 1)
        key = self.spans(places, np.minimum(places + WINDOW, self.size), 0) << np.uint64(32) | places.astype(np.uint64)
        least = np.sort(np.partition(key, 4 * most)[:4 * most] if len(key) > 4 * most else key)
        windows, first = np.unique(least >> np.uint64(32), return_index=True)
        if len(windows) < most and len(least) < len(key):  # the text repeats itself
            least = np.sort(key)
            windows, first = np.unique(least >> np.uint64(32), return_index=True)
        out = np.zeros(min(len(windows), most) + 1, CUT)
        out["window"][:-1], out["at"][:-1] = windows[:most], least[first[:most]] & np.uint64(2**32 - 1)
        out["at"][-1] = self.size
        out[:-1].sort(order="at")
        out["first"], out["second"] = (reduced(total[out["at"]]) for total in self.running)
        return out


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text; NULL counts as empty."""
    return base64.b64encode(PrefixHashes(text or "").cuts().tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """Share of the longer text that is known to be common to both, from their fingerprints alone.

    From the texts' beginnings, and from every window that both were cut at, the
    common part is extended over the cuts that both have at the same distance.
    Equal texts have 1; texts that share nothing, or only spans between two cuts, 0.
    """
    if one == other:
        return 1.0
    here, there = (list(struct.iter_unpack("<4I", base64.b64decode(f))) for f in (one, other))
    longest = max(here[-1][1], there[-1][1])
    begin = (0, 0, 0, 0)
    windows = {cut[0]: cut for cut in there[:-1]}
    anchors = [(begin, begin), *((cut, windows[cut[0]]) for cut in here[:-1] if cut[0] in windows)]
    places = {cut[1]: cut for cut in there}
    covered, end = 0, 0
    for a, b in anchors:
        if a[1] < end:
            continue
        ahead = [(cut, places[cut[1] - a[1] + b[1]]) for cut in here if cut[1] > a[1] and cut[1] - a[1] + b[1] in places]
        shift = [pow(base, abs(b[1] - a[1]), PRIME) for base in BASES]

        def differ(pair: tuple) -> bool:
            for i, move in enumerate(shift, 2):
                left, right = pair[0][i] - a[i], pair[1][i] - b[i]
                left, right = (left * move, right) if b[1] > a[1] else (left, right * move)
                if (left - right) % PRIME:
                    return True
            return False

        same = bisect_left(ahead, True, key=differ)
        if same:
            end = ahead[same - 1][0][1]
            covered += end - a[1]
    return covered / longest


def with_fingerprints(rows: DataFrame, likenesses: dict[str, tuple[str, str]] | None = None, **columns: str) -> DataFrame:
    """``rows`` with a fingerprint for each text column: ``with_fingerprints(docs, print="text")`` adds ``print``.

    ``likenesses`` names columns to add for how alike two of these fingerprints
    are. The text columns themselves go. Equal texts have equal fingerprints; a NULL
    text counts as empty. Other columns stay as they are.
    """
    kept, count, likenesses = rows.drop(*columns.values()), len(columns), likenesses or {}
    texts = [F.col(f"`{text}`").alias(f"_text{i}") for i, text in enumerate(columns.values())]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                known: dict[str | None, str] = {}  # one text can stand in several rows and columns
                found: dict[str, list] = {}
                for name, column in zip(columns, part.columns[:count]):
                    values = column.to_pylist()
                    for text in values:
                        if text not in known:
                            known[text] = fingerprint(text)
                    found[name] = [known[text] for text in values]
                near = [pa.array([likeness(*pair) for pair in zip(found[a], found[b])], pa.float64()) for a, b in likenesses.values()]
                yield pa.RecordBatch.from_arrays([*part.columns[count:], *(pa.array(f, pa.string()) for f in found.values()), *near],
                                                 [*part.schema.names[count:], *found, *likenesses])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"`{name}` string" for name in columns),
                        *(f"`{name}` double" for name in likenesses)])
    return rows.select(*texts, *(F.col(f"`{c}`") for c in kept.columns)).mapInArrow(add, schema)
