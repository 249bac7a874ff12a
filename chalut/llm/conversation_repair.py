"""Repair of damaged conversations: which rows to keep, relabel, delete or insert so that the roles alternate.

A repaired conversation is empty, or an optional system row followed by pairs of
a user and an assistant row. The cheapest edits come from a dynamic programme
over the rows, with the Four-Russians method: what a block of rows does to the
programme's cost vector depends only on the kinds of its rows and on how the
vector's entries differ, and both are few. All blocks are tabulated once, so a
conversation takes one lookup a block. The vectors between blocks are costs of
what follows, so the edits can be read off from the front, where the first of
equally cheap edits is certain: each block is expanded row by row from the vector
behind it.

A conversation's rows are sorted by Spark and streamed through one task. The
task holds one byte for each row, never the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chalut.session import scratch_dir

WHITE_SPACE = " \t\n\v\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, RELABEL, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5

#: Where a repaired conversation can stand: before its first row, or after a system, user or assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The place after a row that is inserted or relabelled; its role is thereby given.
GIVEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Kinds of rows: four roles, finished or truncated; rows that must go; and none, which fills the first block.
INITIALS = "sua"
GONE, NONE = 8, 9
KINDS = 10
WIDTH = 4


def kind(initial: str, fault: int) -> int:
    if fault in (BLANK, DUPLICATE):
        return GONE
    return 2 * (INITIALS.find(initial) if initial else -1) % 8 + (fault == TRUNCATED)


def choices(place: int, row: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next place) of the edits that use up a row of this kind."""
    if row == NONE:
        yield "", 0, place
        return
    yield "D", DELETE, place
    if row != GONE:
        extra, role = UNFINISHED * (row % 2), (INITIALS + " ")[row // 2]
        if role in FOLLOWING[place]:
            yield "K", KEEP + extra, FOLLOWING[place][role]
        yield "R", RELABEL + extra, GIVEN[place]


def before(row: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each place to the end, given the costs after the row."""
    costs = [min(cost + after[to] for _, cost, to in choices(place, row)) for place in range(4)]
    for _ in range(2):  # rows inserted before it, two at most
        costs = [min(costs[place], INSERT + costs[GIVEN[place]]) for place in range(4)]
    return tuple(costs)


class BlockTables:
    """Cost vectors less their least entry, and what every block of ``WIDTH`` rows makes of each."""

    def __init__(self):
        self.vectors, number, steps = [AT_END], {AT_END: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            for row in range(KINDS):
                costs = before(row, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps.append((number[costs], least))
        self.step = np.array(steps, np.int64).reshape(-1, KINDS, 2)
        to, cost = self.step[:, :, 0], self.step[:, :, 1]
        for _ in range(WIDTH - 1):  # one more row in front
            more = self.step[to]
            to, cost = (np.swapaxes(x, 1, 2).reshape(len(self.vectors), -1) for x in (more[..., 0], cost[..., None] + more[..., 1]))
        self.to, self.cost = to, cost
        self.expanded: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _expand(self, vector: int, block: int, place: int) -> tuple[str, int]:
        """Edits of a block from ``place`` on, and where they lead; ``vector`` stands behind the block."""
        rows = [block // KINDS ** i % KINDS for i in reversed(range(WIDTH))]
        behind = [self.vectors[vector]]
        for row in reversed(rows):
            behind.append(before(row, behind[-1]))
        edits = ""
        for row, here, after in zip(rows, behind[:0:-1], behind[-2::-1]):
            while True:
                cheapest = [(edit, to) for edit, cost, to in choices(place, row) if cost + after[to] == here[place]]
                if INSERT + here[GIVEN[place]] == here[place]:
                    cheapest.append(("I", GIVEN[place]))
                edit, place = min(cheapest)
                edits += edit
                if edit != "I":
                    break
        return edits, place

    def repair(self, rows: bytes) -> tuple[int, str]:
        """Least cost of repairing rows of these kinds, and the cheapest edits, the first in ASCII order among equals:
        K(eep), R(elabel), D(elete) for each row, and I(nsert)."""
        kinds = np.frombuffer(bytes([NONE]) * (-len(rows) % WIDTH) + rows, np.uint8).reshape(-1, WIDTH)
        blocks = (kinds @ KINDS ** np.arange(WIDTH)[::-1]).tolist()
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            total += int(self.cost[vector, block])
            vector = int(self.to[vector, block])
        total += self.vectors[vector][START]
        place, edits = START, []
        for block, vector in zip(blocks, reversed(behind)):
            key = (vector, block, place)
            if key not in self.expanded:
                self.expanded[key] = self._expand(*key)
            part, place = self.expanded[key]
            edits.append(part)
        return total, "".join(edits) + "I" * (AT_END[place] // INSERT)


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batched(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 5000, most_characters: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(part) == most_rows or size > most_characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def filled(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with one space for a NULL role or text."""
    return rows.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def in_order() -> list[Column]:
    """A conversation's rows by turn, NULL first, those of one turn by role and text."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


def key_type(rows: DataFrame) -> tuple[str, pa.DataType]:
    return rows.schema["conv_id"].dataType.simpleString(), to_arrow_type(rows.schema["conv_id"].dataType)


def inspect(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and the cheapest repair.

    A row counts under its first fault: ``blank`` (white space only), ``duplicate``
    (role and text of an earlier row) or ``truncated`` (no ``.``, ``!`` or ``?``
    at the end). ``gaps`` counts the turns missing between the first and the last,
    ``illegal`` the neighbours whose roles cannot follow one another. ``audit`` has
    the initial of each edit: Keep is free, Relabel as user or assistant costs 1,
    Delete 2, Insert 5, and a truncated row that stays 5 more; blank and duplicate
    rows must go. A role counts by its first letter; a NULL role or text is one
    space. Other columns are ignored, and rows that are repeated are duplicates.
    """
    sql_type, arrow_type = key_type(rows)
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", arrow_type), *((n, pa.int64()) for n in numbers), ("audit", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conversation, own in groupby(streamed(batches), itemgetter(0)):
                kinds, faults, illegal = bytearray(), [0, 0, 0, 0], 0
                first = last = earlier = None
                turns = 0
                for _, turn, initial, fault in own:
                    kinds.append(kind(initial, fault))
                    faults[fault] += 1
                    illegal += earlier is not None and earlier + initial not in ("su", "ua", "au")
                    earlier = initial
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                cost, audit = tables().repair(bytes(kinds))
                yield conversation, last - first + 1 - turns if turns else 0, *faults[1:], illegal, cost, audit

        yield from batched(conversations(), schema)

    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(said == "", BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    return (filled(rows).repartition("conv_id").withColumn("again", again).sortWithinPartitions("conv_id", *in_order())
            .select("conv_id", F.col("turn").cast("long"), F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
            .mapInArrow(judge, f"conv_id {sql_type}, " + ", ".join(f"{n} long" for n in numbers) + ", audit string"))


def apply_edits(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of each row after the edits."""
    place = START
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        place = FOLLOWING[place][role[0]] if edit == "K" else GIVEN[place]
        yield role if edit == "K" else ROLES[place], text


def repair(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text), from what ``inspect`` says about the same rows.

    Positions count from 0; inserted rows have an empty text. All rows of a
    conversation are in one partition, in order. A conversation of which nothing
    is left has no rows.
    """
    sql_type, arrow_type = key_type(rows)
    schema = pa.schema([("conv_id", arrow_type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conversation, own in groupby(streamed(batches), itemgetter(0)):
                audit = next(own)[2]
                for position, (role, text) in enumerate(apply_edits(audit, (row[1:] for row in own))):
                    yield conversation, position, role, text

        yield from batched(repaired(), schema)

    edits = report.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    texts = filled(rows).select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), "role", "text")
    return (edits.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "part", *in_order())
            .select("conv_id", "role", "text").mapInArrow(edit, f"conv_id {sql_type}, position long, role string, text string"))


def stored_report(rows: DataFrame) -> DataFrame:
    """``inspect``, stored under the shared checkpoint folder, for a report that is read more than once."""
    to = os.path.join(scratch_dir(rows.sparkSession, "conversations"), "report")
    inspect(rows).write.parquet(to)
    return rows.sparkSession.read.parquet(to)
