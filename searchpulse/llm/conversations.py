"""Repair the turn structure of chat conversations at the least cost.

A conversation should alternate between user and assistant, from a user's turn to
an assistant's, after at most one system turn. Turns can be kept, given the other
role, deleted, or inserted empty. The cheapest edits are found by dynamic
programming over the turns, with what stands last in the repaired conversation
as the state.

All turns of a conversation go to one partition, sorted, and stream through in
two passes. The first goes from the last turn to the first. It carries the cost
of finishing from each state across batches, and leaves the best edit for each
state on the turn, in one byte. Spark sorts the turns the other way round, on
disk where they are many, and the second pass follows those bytes from the first
turn on. Memory does not grow with the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: States: what stands last in the repaired conversation.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each state, as a turn that is inserted or given another role.
FOLLOWS = ("user", "user", "assistant", "user")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The cost of ending in each state: an unanswered turn still needs what follows it.
ENDS = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
#: Edits in ASCII order. Where several are cheapest, the first one is made; a turn's byte holds their numbers, two bits for each state.
EDITS = DELETE + INSERT + KEEP + REROLE


@lru_cache(maxsize=100_000)
def edits_before(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs of finishing from each state before a turn, given those after it, and
    the best edit for each state."""
    more = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        ways = {DELETE: COSTS[DELETE] + costs[state]}
        if fault not in ("blank", "duplicate"):
            following = FOLLOWS[state][0]
            ways[REROLE] = COSTS[REROLE] + more + costs[AFTER[following]]
            if initial == following or (initial == "s" and state == NOTHING):
                ways[KEEP] = more + costs[AFTER[initial]]
        options.append(ways)
    least = [min(ways.values()) for ways in options]
    for _ in range(4):  # a turn inserted here leads to another state before the same turn
        least = [min(c, COSTS[INSERT] + least[AFTER[FOLLOWS[state][0]]]) for state, c in enumerate(least)]
    packed = 0
    for state, ways in enumerate(options):
        ways[INSERT] = COSTS[INSERT] + least[AFTER[FOLLOWS[state][0]]]
        packed |= EDITS.index(min(e for e, c in ways.items() if c == least[state])) << 2 * state
    return tuple(least), packed


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, with all turns of a conversation in one partition.

    The first fault that applies counts: ``blank`` (nothing but white space),
    ``duplicate`` (an earlier turn has the same role and text), ``truncated`` (the
    last character ends no sentence). A NULL role or text is one space; a NULL
    ``turn`` comes before all others, and equal ones go by role, then text.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), space("role"), space("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return turns.withColumn("fault", F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(*SENTENCE_ENDS), "truncated"))


def _stream(rows: DataFrame, fields: str, start: Callable[[], Callable[..., list[tuple]]]) -> DataFrame:
    """Run a function over the sorted rows of each partition, a batch at a time.

    ``start`` makes the function for a task. It gets the columns of a batch and
    returns rows of ``conv_id`` and ``fields``; after the last batch it gets None.
    Ids and turn numbers travel as text, since pandas holds whole numbers with
    NULLs as floats.
    """
    out = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(fields)])
    as_text = lambda schema: T.StructType([T.StructField(f.name, T.StringType() if f.name in ("conv_id", "turn") else f.dataType) for f in schema])
    cast = lambda df, schema: df.select(*(F.col(f.name).cast(f.dataType) for f in schema))
    names = out.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = start()
        for batch in batches:
            yield pd.DataFrame(each(zip(*(batch[c] for c in batch.columns))), columns=names)
        yield pd.DataFrame(each(None), columns=names)

    return cast(cast(rows, as_text(rows.schema)).mapInPandas(run, as_text(out)), out)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation alternate properly.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Keeping a turn costs
    0, another role 2, deleting 3 and inserting 2; a truncated turn that stays costs 1.
    Blank and duplicate turns are deleted. Of equally cheap repairs, the one whose
    edits spell the least word wins.

    Returns the turns with ``fault`` (see :func:`find_faults`), ``edit`` (K, R, D or
    I) and ``new_role`` (NULL if deleted). Inserted turns have an empty text and no
    ``turn`` or ``role``. Rows of a conversation stand together and in order. Repeated
    rows are duplicate turns; a NULL ``conv_id`` is a conversation of its own.
    """
    fields = "turn long, role string, text string, fault string"
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    backwards = [F.col("conv_id").asc_nulls_first(), *(F.col(c).desc_nulls_last() for c in ("turn", "role", "text"))]

    def costs():
        of, after = None, ENDS

        def each(rows):
            nonlocal of, after
            done = []
            for conv_id, turn, role, text, fault in rows or ():
                if conv_id != of:
                    of, after = conv_id, ENDS
                after, packed = edits_before(after, role[:1], fault)
                low = min(after)
                after = tuple(c - low for c in after)  # only differences matter, so few cases occur
                done.append((conv_id, turn, role, text, fault, packed))
            return done

        return each

    def edits():
        of, state = None, NOTHING

        def insertion():
            nonlocal state
            role = FOLLOWS[state]
            state = AFTER[role[0]]
            return of, None, None, "", None, INSERT, role

        def each(rows):
            nonlocal of, state
            done = []
            for conv_id, turn, role, text, fault, packed in rows or ():
                if conv_id != of:
                    while state in (SYSTEM, USER):
                        done.append(insertion())
                    of, state = conv_id, NOTHING
                while (edit := EDITS[packed >> 2 * state & 3]) == INSERT:
                    done.append(insertion())
                new = {DELETE: None, KEEP: role, REROLE: FOLLOWS[state]}[edit]
                if new is not None:
                    state = AFTER[new[0]]
                done.append((conv_id, turn, role, text, fault, edit, new))
            while rows is None and state in (SYSTEM, USER):
                done.append(insertion())
            return done

        return each

    with_ways = _stream(find_faults(turns).sortWithinPartitions(*backwards), fields + ", edits int", costs)
    return _stream(with_ways.sortWithinPartitions(*order), fields + ", edit string, new_role string", edits)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The conversations after :func:`repair_conversations`: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return repaired.where("edit <> 'D'").select("conv_id", "turn", F.col("new_role").alias("role"), "text")


@dataclass
class Report:
    """What :func:`repair_report` says of a conversation, turn by turn."""

    conv_id: str | None
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    faults: Counter = field(default_factory=Counter)
    initial: str | None = None
    illegal: int = 0
    cost: int = 0
    audit: bytearray = field(default_factory=bytearray)
    repaired: object = field(default_factory=hashlib.sha256)
    line: str = ""

    def add(self, turn: str | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if turn is not None and (number := int(turn)) != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.distinct += 1
        if edit != INSERT:
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        self.audit += edit.encode()
        if new_role is not None:
            self.repaired.update(f"{self.line}{new_role}:{text}".encode())
            self.line = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        faults = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        return self.conv_id, gaps, *faults, self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose order of rows it needs.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` neighbouring turns whose
    roles can't follow each other, all before the repair. ``cost`` and ``audit`` (the
    edits' letters) tell what was done. ``repaired_sha256`` is the hash of the repaired
    conversation with one ``role:text`` per line.
    """

    def start():
        current = None

        def each(rows):
            nonlocal current
            done = []
            for conv_id, *turn in rows or ():
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = Report(conv_id)
                current.add(*turn)
            if rows is None and current:
                done.append(current.row())
            return done

        return each

    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _stream(repaired, fields, start)
