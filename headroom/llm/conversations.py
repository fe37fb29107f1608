"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A repaired conversation is empty, or alternates between user and assistant from a
user's turn to an assistant's, after a system turn if it has one. Its turns are
kept, given another role or deleted, and empty turns are inserted, at least cost.

A Viterbi search follows the cheapest way to each state of that pattern. The edits
form a tree of back pointers; as soon as all survivors descend from one edit,
everything up to it is settled and handed on. So a task reads a conversation
of any length in order and holds only what is still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.llm.storage import Scratch

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# State after a turn of each role, by initial, and from each state; other turns fit nowhere.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
ROWS_AT_ONCE = 2_000

FAULTS = "blank", "duplicate", "truncated"


def faults(conversation: str, order: list[Column]) -> Column:
    """The first fault of a turn: no visible character, role and text seen earlier, or no final punctuation."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy(conversation, "role", "text").orderBy(*order)) > 1
    return F.when(last == "", "blank").when(copy, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


class Edit:
    """A step of the search: an edit, the one before it, and what still depends on it."""

    __slots__ = ("before", "after", "survives", "letter", "cost", "role", "row")

    def __init__(self, before: Edit | None, letter: str, cost: int, role: str | None, row: tuple):
        self.before, self.letter, self.cost, self.role, self.row = before, letter, cost, role, row
        self.after: list[Edit] = []
        self.survives = 0  # states whose cheapest way ends here


class Search:
    """The open part of one conversation's cheapest repair."""

    def __init__(self):
        self.settled = Edit(None, "", 0, None, ())
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.settled)}
        self.settled.survives = 1
        self._insert()

    def _letters(self, edit: Edit, last: str) -> str:
        """The edits since the last settled one, in order, and one more."""
        letters = [last]
        while edit is not self.settled:
            letters.append(edit.letter)
            edit = edit.before
        return "".join(reversed(letters))

    def _better(self, new: tuple, old: tuple | None) -> bool:
        """Whether a way is cheaper; of equally cheap ones the first in ASCII order of its edits wins.

        No such way begins with all edits of another: the rest would be insertions, which cost.
        """
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        return self._letters(new[1], new[2]) < self._letters(old[1], old[2])

    def _extend(self, total: int, before: Edit, letter: str, cost: int, role: str | None, row: tuple) -> tuple[int, Edit]:
        edit = Edit(before, letter, cost, role, row)
        before.after.append(edit)
        edit.survives = 1
        return total, edit

    def _release(self, edit: Edit) -> None:
        """Forget a survivor and the edits that led only to it."""
        edit.survives -= 1
        while edit is not self.settled and not edit.survives and not edit.after:
            edit.before.after.remove(edit)
            edit = edit.before

    def _insert(self) -> None:
        """Let an inserted turn replace the way to a state where that is better; two in a row may be."""
        for to, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            old = self.best.get(to)
            found = old and (old[0], old[1].before, old[1].letter) if old and old[1] is not self.settled else None
            chosen = None
            for state in sources:
                if state in self.best:
                    total, edit = self.best[state]
                    way = (total + INSERT_COST, edit, INSERT)
                    if self._better(way, found):
                        found = chosen = way
            if chosen:
                self.best[to] = self._extend(*chosen, INSERT_COST, ROLES["u" if to == USER else "a"], ())
                if old:
                    self._release(old[1])

    def add(self, row: tuple) -> None:
        """Take the next turn: ``(turn, role, text, fault)``."""
        role, fault = row[1], row[3]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        ways: dict[int, tuple] = {}
        for state, (total, edit) in self.best.items():
            options = [(state, DELETE, DELETE_COST, None)]
            if fault not in ("blank", "duplicate"):
                to = MOVES[state].get(role[:1])
                if to is not None:
                    options.append((to, KEEP, extra, role))
                given = ROLE_NEXT[state]
                options.append((MOVES[state][given], REROLE, REROLE_COST + extra, ROLES[given]))
            for to, letter, cost, becomes in options:
                way = (total + cost, edit, letter, cost, becomes, row)
                if self._better(way, ways.get(to)):
                    ways[to] = way
        old, self.best = self.best, {to: self._extend(*way) for to, way in ways.items()}
        for _, edit in old.values():
            self._release(edit)
        self._insert()
        self._prune()

    def _prune(self) -> None:
        """Give up states that can never win again, or ways that delete everything would stay open for ever.

        After an assistant's turn all that may follow the start or a system turn may
        follow too, but for a system turn, which can be deleted.
        """
        total = self.best[ASSISTANT][0]
        for state, ahead in ((START, DELETE_COST), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > total + ahead:
                self._release(self.best.pop(state)[1])

    def settle(self) -> Iterator[Edit]:
        """Edits that every survivor shares and that were not handed out yet."""
        while not self.settled.survives and len(self.settled.after) == 1:
            self.settled = self.settled.after[0]
            self.settled.before = None
            yield self.settled

    def finish(self) -> Iterator[Edit]:
        """The remaining edits of the cheapest complete repair."""
        found = None
        for state in COMPLETE:
            if state in self.best:
                total, edit = self.best[state]
                way = (total, edit, "")
                if self._better(way, found):
                    found = way
        rest, edit = [], found[1]
        while edit is not self.settled:
            rest.append(edit)
            edit = edit.before
        yield from reversed(rest)


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of conversations whose turns ``(conversation, turn, role, text, fault)`` come together and in order.

    Yields ``(conversation, place, edit, cost, turn, old role, fault, role, text)``; a
    deleted turn has no new role, an inserted one no turn, old role or fault.
    """
    search, now, place = None, None, 0

    def told(edits: Iterator[Edit]) -> Iterator[tuple]:
        nonlocal place
        for e in edits:
            turn, role, text, fault = e.row or (None, None, "", None)
            yield now, place, e.letter, e.cost, turn, role, fault, e.role, text
            place += 1

    for conversation, *row in turns:
        if search is None or conversation != now:
            if search:
                yield from told(search.finish())
            search, now, place = Search(), conversation, 0
        search.add(tuple(row))
        yield from told(search.settle())
    if search:
        yield from told(search.finish())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The cheapest edits that repair each conversation, one row per edit.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by ``turn``, nulls first, ties by role and text. Repeated
    rows are duplicates, a null text is blank, and a null or unknown role fits
    nowhere. Blank and duplicate turns have to be deleted; a truncated one that stays
    costs extra. Of equally cheap repairs the one whose edits come first in ASCII
    order is chosen.

    Returns the id, ``place`` (from 0), ``edit`` (K, R, D or I), ``cost``, ``turn``,
    ``old_role`` and ``fault`` of the turn, and its new ``role`` and ``text``. A conversation's
    rows lie together and in order within a partition. One task follows a conversation
    from end to end; it holds the open edits only, whatever the length.
    """
    Scratch(turns.sparkSession)  # bounds the size of Arrow batches
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(F.col(conversation).alias("_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = (rows.repartition("_id").withColumn("fault", faults("_id", order[:1]))
            .sortWithinPartitions(F.col("_id"), *order))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = (f"_id {kind['_id']}, place long, edit string, cost long, turn {kind['turn']}, old_role string, "
              "fault string, role string, text string")
    out = turns.sparkSession.createDataFrame([], schema)
    arrow = out.toArrow().schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(repair(_rows(batches)), arrow)

    return rows.mapInArrow(search, schema).withColumnRenamed("_id", conversation)


def _summaries(edits: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from its edits in order, in memory that grows by a letter for each edit only."""
    now, seen = None, False

    def told() -> tuple:
        gaps = last - first + 1 - distinct if distinct else 0
        return now, gaps, *(found[f] for f in FAULTS), illegal, total, "".join(letters), text_hash.hexdigest()

    for conversation, _, edit, cost, turn, old_role, fault, role, text in edits:
        if not seen or conversation != now:
            if seen:
                yield told()
            now, seen, text_hash, letters, found = conversation, True, hashlib.sha256(), [], dict.fromkeys(FAULTS, 0)
            first = last = previous = None
            distinct = illegal = total = 0
            joint = b""
        letters.append(edit)
        total += cost
        if edit != INSERT:
            if fault:
                found[fault] += 1
            illegal += previous is not None and previous + old_role[:1] not in LEGAL_PAIRS
            previous = old_role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != DELETE:
            text_hash.update(joint + f"{role}:{text}".encode())
            joint = b"\n"
    if seen:
        yield told()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """Faults, cost, edits and a checksum of the repaired text of each conversation.

    ``edits`` come straight from :func:`repair_conversations`, whose order within
    partitions this relies on. ``gaps`` counts turn numbers missing between the first and
    the last, ``illegal`` neighbouring turns whose roles may not follow each other.
    """
    name, kind = edits.dtypes[0]
    schema = (f"_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    arrow = edits.sparkSession.createDataFrame([], schema).toArrow().schema

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_summaries(_rows(batches)), arrow)

    return edits.mapInArrow(summarise, schema).withColumnRenamed("_id", name)
