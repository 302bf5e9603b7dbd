"""Repair of chat conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is a system turn at most, then user and assistant turns in strict
alternation, ending with the assistant: ``s?(ua)+`` by first letters of the roles, or nothing.
The cheapest edits that reach this form are found by dynamic programming over (turn, last role).
Of equally cheap edits the alphabetically least row of edit letters is taken: nodes are ranked by
the least audits of 1, 2, 4, ... letters that leave them, and doubled pointers lead along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import share_package

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = np.frombuffer(b" DIKR", np.uint8)

# roles are 0 system, 1 user, 2 assistant, 3 other; faults are 0 none, 1 truncated, 2 to be deleted
# states are 0 nothing kept so far, and 1, 2 and 3 after a system, user and assistant turn
_NONE = 1 << 40
_DUE = np.array([2, 2, 3, 2])
"""The state after the turn that is due in each state."""
_LEGAL_PAIR = np.zeros((4, 4), bool)
_LEGAL_PAIR[[0, 1, 2], [1, 2, 1]] = True
_BLOCK = 1024
_WHITE = " \t\n\x0b\f\r"


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By turn code (3 * role + fault) and state: cost of keeping, state after keeping, cost of a new role."""
    cost, state = np.full((4, 3, 4), _NONE), np.zeros((4, 3, 4), np.int64)
    for role, before in ((0, [0]), (1, [0, 1, 3]), (2, [2])):
        for fault in (0, 1):
            cost[role, fault, before] = fault
            state[role, fault, before] = role + 1
    rerole = np.broadcast_to(np.array([2, 3, _NONE])[None, :, None], (4, 3, 4))
    return cost.reshape(12, 4), state.reshape(12, 4), rerole.reshape(12, 4)


_KEEP_COST, _KEEP_STATE, _REROLE_COST = _tables()


def _costs(codes: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least cost from every node to the end, by turn, conversation and state; ``codes`` has a row for each turn."""
    out = np.empty((len(codes) + 1, *end.shape), np.int64)
    for i in range(len(codes), -1, -1):
        if i == len(codes):
            best = end.copy()
        else:
            after, code = out[i + 1], codes[i]
            best = np.minimum(3 + after, _KEEP_COST[code] + np.take_along_axis(after, _KEEP_STATE[code], 1))
            best = np.minimum(best, _REROLE_COST[code] + after[:, _DUE])
        both = 2 + best[:, [3, 2]]
        best[:, 2:] = np.minimum(best[:, 2:], both)
        best[:, :2] = np.minimum(best[:, :2], 2 + best[:, 2:3])
        out[i] = np.minimum(best, _NONE)
    return out


def _arcs(codes: np.ndarray, costs: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least letter among each node's optimal arcs, and the node to which that arc leads.

    Arcs that leave one node have different letters. A node where the audit ends leads to itself.
    """
    turns, many = codes.shape
    node = np.arange(costs.size).reshape(costs.shape)
    letter, target = np.zeros(costs.shape, np.int64), node.copy()
    below = node[1:] - node[1:] % 4
    after, here = costs[1:], costs[:-1]
    kept = _KEEP_STATE[codes]
    row_arcs = (
        (REROLE, here == _REROLE_COST[codes] + after[:, :, _DUE], below + _DUE),
        (KEEP, here == _KEEP_COST[codes] + np.take_along_axis(after, kept, 2), below + kept),
    )
    for name, optimal, to in row_arcs:
        letter[:-1][optimal], target[:-1][optimal] = name, to[optimal]
    inserts = costs == 2 + costs[:, :, _DUE]
    inserts[-1] &= costs[-1] != end
    letter[inserts], target[inserts] = INSERT, (node - node % 4 + _DUE)[inserts]
    deletes = (here == 3 + after) & (here < _NONE)
    letter[:-1][deletes], target[:-1][deletes] = DELETE, node[1:][deletes]
    return letter.ravel(), target.ravel()


def _follow(letter: np.ndarray, target: np.ndarray, start: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The least audit from each start node, and the node where it ends.

    Each pass doubles the length of the audits by which nodes are ranked, and of the pointers.
    Start nodes of equal rank have equal audits, so each distinct audit is followed once.
    """
    rank, jumps = letter, [target]
    while (target[jumps[-1][start]] != jumps[-1][start]).any():
        jump = jumps[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    _, first, same = np.unique(rank[start], return_index=True, return_inverse=True)
    path = start[first][:, None]
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], 2).reshape(len(path), -1)
    audits = [LETTERS[row[row > 0]].tobytes() for row in letter[path]]
    return [audits[k] for k in same], jumps[-1][start]


def least_edits(conversations: list[np.ndarray]) -> list[tuple[int, bytes]]:
    """Cost and audit of each conversation, given as its turns' codes.

    Conversations of similar length are solved together. Longer ones than a block are solved block
    by block: costs from the last block to the first, then edits from the first to the last.
    """
    final = np.array([[0, _NONE, _NONE, 0]])
    out: list[tuple[int, bytes]] = [(0, b"")] * len(conversations)
    sizes: dict[int, list[int]] = {}
    for k, codes in enumerate(conversations):
        if len(codes) <= _BLOCK:
            sizes.setdefault(1 << max(3, (len(codes) - 1).bit_length()), []).append(k)
            continue
        blocks = [codes[a : a + _BLOCK, None] for a in range(0, len(codes), _BLOCK)]
        ends = [final]
        for block in reversed(blocks):
            ends.append(_costs(block, ends[-1])[0])
        cost, state, audit = int(ends.pop()[0, 0]), 0, []
        for block in blocks:
            end = ends.pop()
            letters, last = _follow(*_arcs(block, _costs(block, end), end), np.array([state]))
            audit.append(letters[0])
            state = int(last[0]) % 4
        out[k] = (cost, b"".join(audit))
    for size, members in sizes.items():
        codes = np.zeros((size, len(members)), np.int64)  # shorter ones begin in a later row
        for column, k in enumerate(members):
            codes[size - len(conversations[k]) :, column] = conversations[k]
        end = np.repeat(final, len(members), 0)
        costs = _costs(codes, end)
        begin = size - np.array([len(conversations[k]) for k in members])
        audits, _ = _follow(*_arcs(codes, costs, end), (begin * len(members) + np.arange(len(members))) * 4)
        for k, cost, audit in zip(members, costs[begin, np.arange(len(members)), 0].tolist(), audits, strict=True):
            out[k] = (cost, audit)
    return out


@dataclass
class _Conversation:
    """What is known of a conversation while its turns pass: one byte for each, and counts."""

    key: object
    codes: list[np.ndarray] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(3, np.int64))
    illegal: int = 0
    turns: int = 0
    first: int | None = None
    last: int | None = None

    def add(self, role: np.ndarray, fault: np.ndarray, turn: np.ndarray) -> None:
        before = self.codes[-1][-1:] // 3 if self.codes else role[:0]
        roles = np.concatenate([before, role])
        self.illegal += int(np.count_nonzero(~_LEGAL_PAIR[roles[:-1], roles[1:]]))
        self.counts += np.bincount(fault, minlength=4)[1:4]
        self.codes.append((3 * role + np.array([0, 2, 2, 1])[fault]).astype(np.int8))
        if len(turn):
            self.turns += int(np.count_nonzero(np.diff(turn))) + (self.last != turn[0])
            self.first = int(turn[0]) if self.first is None else self.first
            self.last = int(turn[-1])


def _runs(keys: list) -> Iterator[tuple[int, int]]:
    begin = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[begin]:
            yield begin, i
            begin = i


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def finished(done: list[_Conversation]) -> pa.RecordBatch:
        edits = least_edits([np.concatenate(c.codes) for c in done])
        rows = [
            (c.key, c.last - c.first + 1 - c.turns if c.turns else 0, *c.counts.tolist(), c.illegal, cost, audit.decode())
            for c, (cost, audit) in zip(done, edits, strict=True)
        ]
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    done: list[_Conversation] = []
    held = 0
    for batch in batches:
        keys = batch.column("id").to_pylist()
        role, fault = (batch.column(c).to_numpy() for c in ("role", "fault"))
        turn = batch.column("turn")
        for a, b in _runs(keys):
            if not done or done[-1].key != keys[a]:
                if held > 1 << 16:
                    yield finished(done)
                    done, held = [], 0
                done.append(_Conversation(keys[a]))
            done[-1].add(role[a:b], fault[a:b], turn.slice(a, b - a).drop_null().to_numpy())
            held += b - a
    if done:
        yield finished(done)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns as ``id``, ``turn``, ``role``, ``text`` and ``tie``, a digest that orders those with equal numbers."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("tie", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and the cheapest edits that repair it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns follow their numbers, those without one
    first, and those with equal numbers in a fixed order. A turn is ``blank``, else a ``duplicate`` (its
    role and text came before), else ``truncated`` (no mark of ``.!?`` ends it). Edits are Keep (cost 0),
    Rerole to user or assistant (2), Delete (3; blank and duplicate turns must go) and Insert an empty turn
    (2); truncated turns that stay cost 1 each. Returns ``conv_id``, ``gaps`` (numbers missing between the
    first and the last), the number of turns with each fault, ``illegal`` (neighbouring roles that do not
    follow each other in a sound conversation), ``cost``, and ``audit``: the edits' initials in order.

    A null role or text counts as one blank, and turns without a conversation form one. Repeated rows are
    duplicates. An empty table gives an empty result; other columns are left out. Only an edit letter and
    a few counts for each turn are held in memory, never texts.
    """
    share_package(turns.sparkSession)
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(3)
    rows = _in_order(turns).select("id", "turn", "tie", role.alias("role"), fault.alias("fault")).repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "tie").orderBy(F.col("turn").asc_nulls_first())) > 1
    judged = rows.withColumn("fault", F.when(seen & (F.col("fault") != 1), 2).otherwise(F.col("fault")))
    ordered = judged.sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "tie").select("id", "turn", "role", "fault")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInArrow(_plan, f"id long, {counts}, audit string").withColumnRenamed("id", "conv_id")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, roles = ["conv_id", "place", "edit", "role", "text"], {2: "user", 3: "assistant"}
    key, audit, at, end, state, place = None, "", 0, 0, 0, 0
    out: list[tuple] = []

    def put(edit: str, role: str, text: str) -> None:
        nonlocal place
        out.append((key, place, edit, role, text))
        place += 1

    def inserts() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state = int(_DUE[state])
            put("I", roles[state], "")
            at += 1

    def table() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    for batch in batches:
        for new_key, new_audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text")), strict=True):
            if new_audit is not None:
                key, audit, at, end, state, place = new_key, new_audit, 0, len(new_audit.rstrip("I")), 0, 0
                continue
            inserts()
            edit = audit[at]
            at += 1
            if edit != "D":
                state = "sua".index(role[0]) + 1 if edit == "K" else int(_DUE[state])
                put(edit, role if edit == "K" else roles[state], text)
            if at == end:  # no turn follows
                inserts()
        if out:
            yield table()
            out = []


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit`` letter, ``role``, ``text``.

    ``plans`` comes from ``plan_repairs`` over the same turns. The turns of a conversation lie in one
    partition, in order; texts stream through and are never held together.
    """
    texts = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col("conv_id").alias("id"), "audit")
    both = texts.unionByName(edits, allowMissingColumns=True).repartition("id")
    ordered = both.sortWithinPartitions("id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "tie")
    return ordered.select("id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, expected, state = None, 0, None
    for batch in batches:
        done = []
        for new_key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if state:
                    done.append((key, state.hexdigest()))
                key, expected, state = new_key, 0, hashlib.sha256()
            if place != expected or new_key != key:
                raise ValueError("the turns of a conversation must arrive in order")
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            expected += 1
        if done:
            yield pa.RecordBatch.from_pylist([{"conv_id": k, "sha256": h} for k, h in done])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns`` as they lie in its partitions."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
