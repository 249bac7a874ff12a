"""Prefix hashes against the texts themselves, and fingerprints of edited texts. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from chalut.llm.fingerprints import PrefixHashes, fingerprint, likeness, with_fingerprints


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("aeinrstöé漢", k=draw.randint(2, 8))) for _ in range(n))


def test_spans_and_extensions():
    draw = random.Random(1)
    for _ in range(200):
        one, other = ("".join(draw.choices("ab😀", k=draw.randint(0, 40))) for _ in range(2))
        a, b = PrefixHashes(one), PrefixHashes(other)
        at, there = draw.randint(0, len(one)), draw.randint(0, len(other))
        common = len(os.path.commonprefix([one[at:], other[there:]]))
        assert a.common_extension(at, b, there) == common
        length = draw.randint(0, min(len(one) - at, len(other) - there))
        assert a.same(at, b, there, length) == (length <= common)


def test_likeness_follows_what_is_common():
    draw = random.Random(2)
    for n in (60, 400, 5000):
        text, strange = prose(draw, n), prose(draw, n)
        words = text.split(" ")
        words[n // 3] = "other"
        print_ = fingerprint(text)
        assert likeness(print_, fingerprint(text)) == 1
        assert likeness(print_, fingerprint(strange)) == 0
        assert 0.6 <= likeness(print_, fingerprint(" ".join(words))) < 1
        half = len(text) // 2
        assert 0.3 <= likeness(print_, fingerprint(text[:half] + strange[half:])) <= 0.51
        assert 0.3 <= likeness(print_, fingerprint(strange[:half] + " and " + text[half:])) <= 0.51


def test_short_texts_are_compared_exactly():
    assert likeness(fingerprint("abcdef"), fingerprint("abcxyz")) in (0, 0.5)
    assert likeness(fingerprint(""), fingerprint("a")) == 0
    assert likeness(fingerprint(None), fingerprint("")) == 1


def test_never_more_than_is_common():
    """The likeness never exceeds what two texts share, repeated passages included."""
    draw = random.Random(3)
    for _ in range(100):
        text = "".join(draw.choices(["ab", "abc", "line of a song\n"], k=60))
        cut = draw.randint(0, len(text))
        new = text[:cut] + "#" * (len(text) - cut)
        assert likeness(fingerprint(text), fingerprint(new)) <= cut / len(text) + 1e-9


def test_columns(spark):
    long = "x" * 3_000_000
    rows = [(1, None, ""), (2, "same", "same"), (3, long, long + "y"), (2, "same", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string").withColumn("score", F.lit(1))
    found = with_fingerprints(table, {"near": ("a", "b")}, a="text", b="other")
    assert found.columns == ["doc_id", "score", "a", "b", "near"]
    got = sorted((r.doc_id, r.near, r.a == r.b) for r in found.collect())
    assert [g[2] for g in got] == [True, False, True, False] and got[0][1] == got[2][1] == 1
    assert with_fingerprints(table.limit(0), a="text").count() == 0


@pytest.mark.parametrize("text", ["", "a", "漢字 é 😀", "ab " * 900])
def test_equal_texts_have_equal_fingerprints(text):
    assert fingerprint(text) == fingerprint("".join(list(text))) and len(fingerprint(text)) <= 364
