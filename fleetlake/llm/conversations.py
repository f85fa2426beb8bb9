"""Repairs the structure of conversations: which turns to keep, rename, delete or add.

A repaired conversation starts with at most one system turn and goes on with pairs of
a user and an assistant turn.  Among all cheapest ways to get there, that with the
smallest audit string is taken.  An audit string has one letter for each edit:
``K`` keeps a turn, ``R`` gives it the role that the order asks for, ``D`` deletes it,
``I`` inserts an empty turn.

The search keeps one best edit string for each place in the order of roles.  These
strings share their beginnings as linked nodes; each node knows its ancestors at
powers of two and a rolling hash of its string, so two strings are compared by a
search for their longest common beginning.  Turns stream through in order.  What all
best strings share is settled and written out, so memory doesn't grow with a
conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stored
from .arrays import small_batches

RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANK = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
# Places in the order of roles: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Unsettled edit strings and texts that are held before what they share is settled.
MOST_NODES, MOST_CHARACTERS = 1 << 14, 1 << 22
PRIME = (1 << 61) - 1

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by
    number (none first), then role and text.  Each counts under its first fault: ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (no ``.``, ``!``
    or ``?`` at its end).  ``gaps`` counts missing numbers, ``illegal`` neighbours out of order.
    A null role or text counts as empty, rows without an id form one conversation.
    ``repaired_sha256`` digests the lines ``role:text`` of :func:`repaired_turns`.
    """
    return _in_order(conversations).mapInArrow(_reports, REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0, with the edit that each one took."""
    return _in_order(conversations).mapInArrow(_turns, TURNS)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns in order, each conversation in one partition, with ``seen``: whether an earlier number has the same role and text."""
    small_batches(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"a": F.xxhash64("conv_id", "role", "text"), "b": F.xxhash64("text", "role", "conv_id")})
    repeated = stored(rows.groupBy("a", "b").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated-turns")
    rows = rows.join(repeated, ["a", "b"], "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("seen"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


class EditStrings:
    """Strings that share their beginnings: each is a node, one letter longer than its parent."""

    def __init__(self):
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [[]]

    def longer(self, node: int, letter: str) -> int:
        above, ancestors, k = [node], self.ancestors, 0
        while k < len(ancestors[above[k]]):
            above.append(ancestors[above[k]][k])
            k += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % PRIME)
        ancestors.append(above)
        return len(ancestors) - 1

    def cut(self, node: int, depth: int) -> int:
        """The beginning of length ``depth``."""
        steps, k = self.depths[node] - depth, 0
        while steps:
            if steps & 1:
                node = self.ancestors[node][k]
            steps, k = steps >> 1, k + 1
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``."""
        shorter = self.depths[a] < self.depths[b]
        depth = min(self.depths[a], self.depths[b])
        a, b = self.cut(a, depth), self.cut(b, depth)
        hashes, ancestors, letters = self.hashes, self.ancestors, self.letters
        order = 0
        if hashes[a] != hashes[b]:
            for k in reversed(range(len(ancestors[a]))):
                if k < len(ancestors[a]) and hashes[ancestors[a][k]] != hashes[ancestors[b][k]]:
                    a, b = ancestors[a][k], ancestors[b][k]
        # Equal hashes are verified letter by letter up to the node that both share; the first difference decides.
        while a != b:
            if letters[a] != letters[b]:
                order = -1 if letters[a] < letters[b] else 1
            a, b = ancestors[a][0], ancestors[b][0]
        return order < 0 or not order and shorter

    def shared(self, nodes: list[int]) -> int:
        """The longest string that all ``nodes`` begin with as one node."""
        common = nodes[0]
        for node in nodes[1:]:
            depth = min(self.depths[common], self.depths[node])
            common, node = self.cut(common, depth), self.cut(node, depth)
            for k in reversed(range(len(self.ancestors[common]))):
                if k < len(self.ancestors[common]) and self.ancestors[common][k] != self.ancestors[node][k]:
                    common, node = self.ancestors[common][k], self.ancestors[node][k]
            if common != node:
                common = self.ancestors[common][0]
        return common

    def text(self, node: int, since: int = 0) -> str:
        """The letters of ``node`` after those of its beginning ``since``."""
        letters = []
        while node != since:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


class Repair:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.edits = EditStrings()
        self.best: list[tuple[int, int] | None] = [(0, 0), None, None, None]
        self.waiting: list[tuple[str, str]] = []
        self.characters, self.most, self.place = 0, MOST_NODES, START
        self._insert()

    def _offer(self, best: list, place: int, cost: int, node: int, letter: str) -> None:
        now = best[place]
        if now is None or cost < now[0]:
            best[place] = cost, self.edits.longer(node, letter)
        elif cost == now[0]:
            node = self.edits.longer(node, letter)
            if self.edits.less(node, now[1]):
                best[place] = cost, node

    def _insert(self) -> None:
        for place, before in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for old in before:
                if self.best[old]:
                    cost, node = self.best[old]
                    self._offer(self.best, place, cost + INSERT, node, "I")

    def add(self, role: str, text: str, useless: bool, truncated: bool) -> None:
        """Take the next turn; a ``useless`` one has to go."""
        best: list[tuple[int, int] | None] = [None] * 4
        more, first = TRUNCATED * truncated, role[:1]
        for place, state in enumerate(self.best):
            if not state:
                continue
            cost, node = state
            self._offer(best, place, cost + DELETE, node, "D")
            if useless:
                continue
            due = ASSISTANT if place == USER else USER
            if first == "s" and place == START:
                self._offer(best, SYSTEM, cost + more, node, "K")
            if first == ("a" if due == ASSISTANT else "u"):
                self._offer(best, due, cost + more, node, "K")
            else:
                self._offer(best, due, cost + RENAME + more, node, "R")
        self.best = best
        self._insert()
        self.waiting.append((role, text))
        self.characters += len(text)

    def settled(self) -> Iterator[tuple[str, str | None, str]]:
        """Edit, role and text of turns whose edits no later turn can change, once enough are held."""
        if len(self.edits.letters) < self.most and self.characters < MOST_CHARACTERS * self.most // MOST_NODES:
            return
        live = [state[1] for state in self.best if state]
        common = self.edits.shared(live)
        letters, tails = self.edits.text(common), [self.edits.text(node, common) for node in live]
        self.edits, known = EditStrings(), {"": 0}
        for tail in tails:
            for n in range(1, len(tail) + 1):
                if tail[:n] not in known:
                    known[tail[:n]] = self.edits.longer(known[tail[:n - 1]], tail[n - 1])
        nodes = iter(known[tail] for tail in tails)
        self.best = [state and (state[0], next(nodes)) for state in self.best]
        yield from self._applied(letters)
        # Strings that still differ from early on are left to grow before the next attempt.
        self.most = max(MOST_NODES, 4 * len(known))

    def end(self) -> tuple[int, str, list[tuple[str, str | None, str]]]:
        """The whole cost, and the letters and turns not settled yet."""
        (cost, node), full = self.best[START], self.best[ASSISTANT]
        if full and (full[0] < cost or full[0] == cost and self.edits.less(full[1], node)):
            cost, node = full
        letters = self.edits.text(node)
        return cost, letters, list(self._applied(letters))

    def _applied(self, letters: str) -> Iterator[tuple[str, str | None, str]]:
        taken = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.waiting[taken]
            taken += letter != "I"
            self.characters -= len(text)
            if letter == "D":
                yield "D", None, ""
                continue
            if letter == "K":
                self.place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            else:
                self.place = ASSISTANT if self.place == USER else USER
                role = "assistant" if self.place == ASSISTANT else "user"
            yield letter, role, text
        del self.waiting[:taken]


class Conversation:
    """Counts the faults of one conversation and repairs it."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        words = text.rstrip(BLANK)
        repeated = seen or self.before == (turn, role, text)
        blank, truncated = not words, words[-1:] not in (".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        truncated = truncated and not repeated and not blank
        self.truncated += truncated
        self.illegal += self.before is not None and self.before[1][:1] + role[:1] not in LEGAL
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.before = turn, role, text
        self.repair.add(role, text, blank or repeated, truncated)

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int | None, list[tuple[str, str | None, str]]]]:
    """Each conversation with its edited turns as they settle; the last part comes with the cost."""
    now = None
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    cost, _, turns = now.repair.end()
                    yield now, cost, turns
                now = Conversation(conv_id)
            now.add(*row)
            turns = list(now.repair.settled())
            if turns:
                yield now, None, turns
    if now is not None:
        cost, _, turns = now.repair.end()
        yield now, cost, turns


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    fields = [field.split() for field in names.split(", ")]
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, digest, audit = [], hashlib.sha256(), []
    begun = False
    for one, cost, turns in _repaired(batches):
        audit.append("".join(edit for edit, _, _ in turns))
        for _, role, text in turns:
            if role is not None:
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
        if cost is not None:
            rows.append((one.conv_id, one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, cost, "".join(audit), digest.hexdigest()))
            digest, audit, begun = hashlib.sha256(), [], False
            if len(rows) == 1000:
                yield _batch(rows, REPORT)
                rows = []
    if rows:
        yield _batch(rows, REPORT)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, place = [], 0
    for one, cost, turns in _repaired(batches):
        for edit, role, text in turns:
            if role is not None:
                rows.append((one.conv_id, place, edit, role, text))
                place += 1
        if cost is not None:
            place = 0
        if len(rows) >= 1000:
            yield _batch(rows, TURNS)
            rows = []
    if rows:
        yield _batch(rows, TURNS)
