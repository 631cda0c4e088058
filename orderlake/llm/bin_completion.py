"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut: their last pieces fill one
sequence each, and the shorter first piece is packed like a whole document.
How the pieces combine depends only on how many there are of each length, so
the plan is made once from that table, which has at most one row per length.

The plan is a branch and bound by bin completion.  A sequence starts with the
longest piece left; its fillings are listed from the least waste on, without
those that another filling dominates (a piece left out could take the place of
pieces that are together no longer, and still fit).  A filling is repeated
while its lengths last.  A branch ends when its waste shows that it can't beat
the best plan known, which is at first that of best-fit decreasing.  The
search stops at a proven optimum, or after ``effort`` steps with the best plan
found so far.

Null texts count as empty and yield only the end id.  Every row is packed, so
repeated rows are packed once each.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import numbered, stored
from orderlake.llm.tokens import TEXTS, encoder, slices, text_list

# Steps of the search after which the best plan so far is taken.
EFFORT = 5_000

Plan = list[tuple[int, dict[int, int]]]  # (sequences, pieces of each length in one)


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below."""
    total = sum(n * c for n, c in counts.items())
    best = -(-total // capacity)
    for least in [0, *(n for n in counts if 2 * n <= capacity)]:
        alone = sum(c for n, c in counts.items() if n > capacity - least)
        large = {n: c for n, c in counts.items() if capacity < 2 * n and n <= capacity - least}
        small = sum(n * c for n, c in counts.items() if least <= n and 2 * n <= capacity)
        room = sum((capacity - n) * c for n, c in large.items())
        best = max(best, alone + sum(large.values()) + max(0, -(-(small - room) // capacity)))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: every piece, longest first, goes where least room is left.
    Sequences with equal room are handled together."""
    opened: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        opened[capacity].append((left, Counter()))  # as many empty sequences as could be needed
        for room in sorted(r for r in opened if r >= length):
            groups, opened[room] = opened[room], []
            for times, pattern in groups:
                each = room // length
                full = min(times, left // each)
                last = left - full * each if full < times and left < times * each else 0
                for n, copies in ((full, each), (bool(last), last)):
                    if n:
                        opened[room - copies * length].append((n, pattern + Counter({length: copies})))
                left -= full * each + last
                rest = times - full - bool(last)
                if rest and pattern:
                    opened[room].append((rest, pattern))
    return [(times, dict(pattern)) for groups in opened.values() for times, pattern in groups]


def _reachable(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Bit sets of the sums that the first 0, 1, 2, ... lengths can make."""
    sums, mask, out = 1, (1 << room + 1) - 1, [1]
    for n in lengths:
        left, part = min(counts[n], room // n), 1
        while left > 0:
            part = min(part, left)
            sums |= sums << n * part & mask
            left, part = left - part, part * 2
        out.append(sums)
    return out


def _exact(lengths: list[int], counts: dict[int, int], sums: list[int], target: int, top: int) -> Iterator[dict[int, int]]:
    """All choices from the first ``top`` lengths that make ``target``, long pieces first."""
    if target == 0:
        yield {}
        return
    for at in range(top - 1, -1, -1):
        n = lengths[at]
        for copies in range(min(counts[n], target // n), 0, -1):
            if sums[at] >> target - copies * n & 1:
                for rest in _exact(lengths, counts, sums, target - copies * n, at):
                    yield {n: copies} | rest


def _dominated(filling: dict[int, int], lengths: list[int], counts: dict[int, int], slack: int) -> bool:
    """Whether a piece left out could replace shorter ones of the filling, or be added."""
    within = 1  # sums of the filling's pieces that are shorter than n
    for n in lengths:
        if counts[n] > filling.get(n, 0) and within >> max(0, n - slack) & (1 << min(n, slack) + 1) - 1:
            return True
        for _ in range(filling.get(n, 0)):
            within |= within << n
    return False


def fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(waste, pieces) of the undominated fillings of ``room``, least waste first."""
    lengths = sorted(n for n, c in counts.items() if c and n <= room)
    sums = _reachable(lengths, counts, room)
    for waste in range(room + 1):
        if sums[-1] >> room - waste & 1:
            for filling in _exact(lengths, counts, sums, room - waste, len(lengths)):
                if not _dominated(filling, lengths, counts, waste):
                    yield waste, filling


def complete_bins(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> Plan:
    """A plan with as few sequences as the search finds; see the module text."""
    total, least = sum(n * c for n, c in counts.items()), fewest_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    used = sum(times for times, _ in best)
    # Each entry: pieces left, waste so far, the step that led there, fillings still to try.
    path: list[tuple[dict[int, int], int, tuple[int, dict[int, int]] | None, Iterator]] = []

    def enter(left: dict[int, int], waste: int, step: tuple[int, dict[int, int]] | None) -> None:
        path.append((left, waste, step, fillings(left | {max(left): left[max(left)] - 1}, capacity - max(left))))

    if counts:
        enter(dict(counts), 0, None)
    while path and used > least and effort:
        effort -= 1
        left, waste, _, choices = path[-1]
        slack, filling = next(choices, (None, None))
        if slack is None or waste + slack > (used - 1) * capacity - total:
            path.pop()
            continue
        filling = Counter(filling) + Counter([max(left)])
        times = min(left[n] // c for n, c in filling.items())
        if slack:  # repeat only as far as the waste allows
            times = min(times, ((used - 1) * capacity - total - waste) // slack)
        rest = {n: c - times * filling[n] for n, c in left.items() if c > times * filling[n]}
        step = (times, dict(filling))
        if rest:
            enter(rest, waste + times * slack, step)
        else:
            best = [s for _, _, s, _ in path if s] + [step]
            used = sum(n for n, _ in best)
    return best


class Placement:
    """Sequence and offset of every piece, by its length and its rank among pieces of this length."""

    def __init__(self, plan: Plan):
        self.sequences = 0
        starts: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        ranks: Counter = Counter()
        for times, pattern in plan:
            offset = 0
            for n, copies in pattern.items():
                starts[n].append((ranks[n], self.sequences, copies, offset))
                ranks[n] += times * copies
                offset += n * copies
            self.sequences += times
        self.runs = {n: np.array(runs).T for n, runs in starts.items()}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
        for n in np.unique(length):
            here = length == n
            firsts, sequences, copies, offsets = self.runs[int(n)]
            at = np.searchsorted(firsts, rank[here], side="right") - 1
            nth = rank[here] - firsts[at]
            sequence[here] = sequences[at] + nth // copies[at]
            offset[here] = offsets[at] + nth % copies[at] * n
        return sequence, offset


def _cut(tokenizer_path: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenize documents and cut those that are longer than a sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, TEXTS):
            rows, pieces = [], []
            for nth, raw in enumerate(encode(text_list(batch.column(1)))):
                raw += end
                ends = [*range((len(raw) // 4 - 1) % capacity + 1, len(raw) // 4, capacity), len(raw) // 4]
                for piece, (start, stop) in enumerate(zip([0, *ends], ends)):
                    ids = raw[4 * start:4 * stop]
                    rows.append((nth, piece, start, stop - start, zlib.crc32(ids)))
                    pieces.append(ids)
            nth, piece, start, length, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(nth)), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (start, length, crc)), pa.array(pieces, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def _place(placement: Placement) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = placement.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])
    return run


def pack_whole(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, effort: int = EFFORT,
               with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id``, ``offset`` in the
    sequence and, ``with_ids``, the ``ids`` themselves.

    Sequence numbers are unique but may have gaps.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                        .mapInArrow(_cut(tokenizer_path, end_id, capacity), f"{columns}, ids binary")
                        .withColumn("row", F.monotonically_increasing_id()), "pieces")
    known = pieces.drop("ids")
    short = known.where(F.col("length") < capacity)
    counts = {r[0]: r[1] for r in short.groupBy("length").count().collect()}  # one row for each length
    placement = Placement(complete_bins(counts, capacity, effort))
    placed = numbered(short, ["length"], ["row"], "rank").mapInArrow(
        _place(placement), f"{columns}, row bigint, sequence_id bigint, offset bigint")
    full = known.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("row") + placement.sequences, "offset": F.lit(0).cast("bigint")})
    placed = placed.unionByName(full)
    if with_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.drop("row")
