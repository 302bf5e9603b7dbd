"""Packing of tokenized documents into training sequences by bin completion.

Only the number of pieces of each length matters to the plan, and there are no more lengths
than tokens in a sequence. The plan is therefore made on that small histogram. Two whole solutions
are the incumbents: best fit for pieces in falling length, and the longest piece left with its
least wasteful filling, repeated as often as the pieces last. Unless the better one is known to be
the best possible, branch and bound packs its last sequences anew: the longest piece left opens a
sequence, every undominated filling is a branch, and branches that waste too much to win are cut.
Spark then gives every piece its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import partitions, saved
from meterflow.llm.tokens import encoder
from meterflow.llm.words import slices
from meterflow.session import share_package


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).column, np.array([end_id], np.uint32)
        for part in slices(batches):
            rows = []
            ids, bounds = encode(part.column("text"))
            for doc, a, b in zip(part.column("id").to_pylist(), bounds, bounds[1:], strict=False):
                own = np.concatenate([ids[a:b], end])
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The filling that always takes the longest piece that still fits; as many of a length at once as fit and are left."""
    filling: list[int] = []
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        copies = min(counts[length], room // length)
        filling += [length] * copies
        room -= copies * length
        at = bisect_right(lengths, room, 0, at - 1)
    return filling


def complete_bin(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The lengths that fill ``room`` with the least waste, longest first; ``lengths`` is sorted and has those left.

    Best fit (always the longest piece that still fits) often leaves no waste. Otherwise the sums
    that the shorter lengths can reach bound the waste of every branch exactly, so the search only
    enters branches that end in a best filling. No unused piece fits there in place of a shorter one.
    """
    best = best_fit(lengths, counts, room)
    if sum(best) == room:
        return best
    reach, within = [1], (2 << room) - 1  # bit s of reach[k]: pieces of the k shortest lengths can add up to s
    for length in lengths[: bisect_right(lengths, room)]:
        sums, left, copies = reach[-1], min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            sums |= sums << copies * length & within
            left, copies = left - copies, 2 * copies
        reach.append(sums)
    goal, best = reach[-1].bit_length() - 1, []
    for k in range(len(reach) - 1, 0, -1):
        length = lengths[k - 1]
        copies = min(counts[length], goal // length)
        while not reach[k - 1] >> goal - copies * length & 1:
            copies -= 1
        best += [length] * copies
        goal -= copies * length
    return best


Plan = list[tuple[int, list[int]]]
"""Fillings that use up all pieces: how many sequences, and the lengths in each."""


def sequences(plan: Plan) -> int:
    return sum(times for times, _ in plan)


def completed_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The longest piece left opens a sequence, which is filled with the least waste, until no piece is left."""
    counts = dict(counts)
    lengths = sorted(counts)
    plan = []
    while lengths:
        opener = lengths[-1]
        counts[opener] -= 1
        filling = [opener, *complete_bin(lengths, counts, capacity - opener)]
        counts[opener] += 1
        need = Counter(filling)
        times = min(counts[x] // n for x, n in need.items())
        for x, n in need.items():
            counts[x] -= n * times
            if not counts[x]:
                lengths.remove(x)
        plan.append((times, filling))
    return plan


def best_fit_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Every piece, in falling length, goes to the fullest sequence that still has room for it."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, list[int]]]] = {}

    def put(times: int, filling: list[int], room: int) -> None:
        if times and room not in open_:
            insort(rooms, room)
        if times:
            open_.setdefault(room, []).append((times, filling))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            times, filling = open_[room].pop() if at < len(rooms) else (left, [])
            if at < len(rooms) and not open_[room]:
                del open_[room], rooms[at]
            copies = min(left, room // length)
            used = min(times, left // copies)
            put(used, filling + [length] * copies, room - copies * length)
            if filling:
                put(times - used, filling, room)
            left -= used * copies
    return [x for group in open_.values() for x in group]


def undominated_fillings(pieces: list[int], room: int, most_waste: int, effort: Iterator[int]) -> Iterator[list[int]]:
    """Fillings from ``pieces`` (falling) that no other beats piece by piece: no piece left fits, alone or for a shorter one.

    Each choice takes one step of ``effort``; the search ends when there are none left.
    """

    def extend(at: int, room: int, chosen: list[int], left: list[int]) -> Iterator[list[int]]:
        if next(effort, None) is None:
            return
        if at == len(pieces):
            if room <= most_waste and not any(y <= room or any(x < y <= x + room for x in chosen) for y in left):
                yield chosen
            return
        length = pieces[at]
        if length <= room:
            yield from extend(at + 1, room - length, [*chosen, length], left)
        while at < len(pieces) and pieces[at] == length:  # equal pieces are left together
            left = [*left, length]
            at += 1
        if room - sum(pieces[at:]) <= most_waste:
            yield from extend(at, room, chosen, left)

    return extend(0, room, [], [])


def branch_and_bound(pieces: list[int], capacity: int, incumbent: int, effort: int = 300_000) -> Plan | None:
    """A plan with fewer sequences than the incumbent, as good as can be found in ``effort`` steps."""
    total, best, steps = sum(pieces), None, iter(range(effort))

    def search(left: list[int], waste: int, plan: Plan) -> None:
        nonlocal incumbent, best
        if not left:
            incumbent, best = len(plan), plan
            return
        opener, rest = left[0], left[1:]
        slack = (incumbent - 1) * capacity - total - waste
        found = undominated_fillings(rest, capacity - opener, slack, steps)
        for filling in sorted(found, key=sum, reverse=True):
            more = waste + capacity - opener - sum(filling)
            if more <= (incumbent - 1) * capacity - total:
                search(sorted((Counter(rest) - Counter(filling)).elements(), reverse=True), more, [*plan, (1, [opener, *filling])])

    search(sorted(pieces, reverse=True), 0, [])
    return best


def packing_plan(counts: dict[int, int], capacity: int, searched: int = 40) -> Plan:
    """The best plan found. Up to ``searched`` pieces, those of the last sequences, are packed anew by branch and bound."""
    plan = min(completed_plan(counts, capacity), best_fit_plan(counts, capacity), key=sequences)
    least = max(-(-sum(x * n for x, n in counts.items()) // capacity), sum(n for x, n in counts.items() if 2 * x > capacity))
    if sequences(plan) == least:
        return plan
    plan = sorted(plan, key=lambda p: sum(p[1]))  # the emptiest first
    tail: list[int] = []
    rest, taken = [], 0
    for times, filling in plan:
        again = min(times, (searched - len(tail)) // len(filling))
        tail += filling * again
        taken += again
        rest.append((times - again, filling))
    better = branch_and_bound(tail, capacity, taken) if tail else None
    return [p for p in rest if p[0]] + better if better else plan


def _slots(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, copies in a sequence, first sequence, offset), sorted."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length, copies in Counter(filling).items():
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.append(slots[:, 0], np.iinfo(np.int64).max)
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.zeros(len(batch), np.int64)
            for x in np.unique(length):
                a, b = np.searchsorted(lengths, [x, x + 1])
                here = length == x
                slot[here] = a + np.searchsorted(slots[a:b, 1], rank[here], "right") - 1
            _, first, copies, sequence, offset = slots[slot].T if len(batch) else np.zeros((5, 0), np.int64)
            turn, place = np.divmod(rank - first, copies) if len(batch) else (rank, rank)
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence + turn), pa.array(offset + place * length)], [*kept.schema.names, "sequence_id", "offset"]
            )

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences of ``capacity`` tokens as found.

    Each document is its ids and ``end_id``. Documents longer than a sequence are cut into full
    pieces after a first, possibly shorter one. Returns one row for each piece: the document's id,
    ``piece`` (from 0), ``start`` (its document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` in that sequence.

    Null and empty texts are documents of the end id alone. Repeated rows and rows without an id
    are packed like any others. An empty table gives an empty result. ``tokenizer`` is the path
    of a tokenizer file on every worker.
    """
    share_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = saved(texts.mapInArrow(_pieces(tokenizer, capacity, end_id), "id long, piece int, start long, length long, ids_crc32 long"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = _slots(packing_plan(counts, capacity))
    # rank within a length: within shards first, so that a very common length is not one task's work
    shard = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(4 * partitions(documents.sparkSession))).alias("shard")
    dealt = pieces.withColumn("shard", shard)
    before = dealt.groupBy("length", "shard").count().select(
        "length", "shard", (F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("length", "shard").orderBy("id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("inside", inside).join(before, ["length", "shard"]).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("inside") - 1).alias("rank")
    )
    schema = f"`{id_column}` long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_place(slots), schema)
