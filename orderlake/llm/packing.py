"""Pack tokenized documents into fixed-length training sequences.

A document's ids (its text's, then an end id) are cut into full sequences and
a remainder.  Remainders are packed by minimum bin slack: only how many there
are of each length matters, so the plan is made once from that small table.
Each window starts with the longest remaining length; a subset-sum dynamic
programme over a bitset finds the lengths that fill it exactly or, once none
do, come closest, and the pattern is repeated while its lengths last.  The last
remainders are laid end to end and cut: they fill the gaps of those windows,
then further sequences, the last ones at powers of two, so no padding is left.

Null texts count as empty and yield only the end id.  Rows are told apart by
position, so repeated rows are packed once each.  An empty table gives no pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import running_total, stored
from orderlake.llm.tokens import TEXTS, encoder, slices, text_list


def fill_closest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length, using at most ``counts`` of each, sum to
    ``capacity`` or as closely below it as any choice does."""
    reach, mask, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted(n for n in counts if n <= capacity):
        left, part = min(counts[length], capacity // length), 1
        while left > 0:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= (reach << length * part) & mask
            left, part = left - part, part * 2
        if reach >> capacity & 1:
            break
    at = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += part
            at -= length * part
    return dict(chosen)


@dataclass
class PackingPlan:
    """Where the remainder of each length and rank goes.

    ``runs[length]`` lists (first rank, first sequence, copies per sequence,
    offset); ranks from ``loose[length][0]`` on lie in the stream that is cut
    freely, from position ``loose[length][1]``.  The stream fills ``gaps``
    first: (first position, first sequence, size, offset), of equal sequences
    together.
    """

    capacity: int
    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=lambda: defaultdict(list))
    loose: dict[int, tuple[int, int]] = field(default_factory=dict)
    gaps: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    gap_total: int = 0
    loose_total: int = 0

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, length) of the pieces of one remainder."""
        first, position = self.loose[length]
        if rank < first:
            runs = self.runs[length]
            at = np.searchsorted([r[0] for r in runs], rank, side="right") - 1
            start, sequence, copies, offset = runs[at]
            return [(sequence + (rank - start) // copies, offset + (rank - start) % copies * length, length)]
        position += (rank - first) * length
        pieces = []
        while length:
            sequence, offset, begin, size = self._window(position)
            take = min(length, begin + size - position)
            pieces.append((sequence, offset + position - begin, take))
            position, length = position + take, length - take
        return pieces

    def _window(self, position: int) -> tuple[int, int, int, int]:
        """The window that holds a position of the free stream: its sequence and
        offset there, its start in the stream and its size."""
        if position < self.gap_total:
            start, sequence, size, offset = self.gaps[bisect_right(self.gaps, position, key=itemgetter(0)) - 1]
            nth = (position - start) // size
            return sequence + nth, offset, start + nth * size, size
        whole, rest = divmod(self.loose_total - self.gap_total, self.capacity)
        at = (position - self.gap_total) // self.capacity
        if at < whole:
            return self.sequences + at, 0, self.gap_total + at * self.capacity, self.capacity
        begin, number = self.gap_total + whole * self.capacity, self.sequences + whole
        while True:
            size = 1 << rest.bit_length() - 1
            if position < begin + size:
                return number, 0, begin, size
            begin, number, rest = begin + size, number + 1, rest - size


def plan_remainders(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan all remainders from the number of each length (below ``capacity``):
    first the windows that can be filled exactly, then the closest fillings."""
    plan, used, left = PackingPlan(capacity), defaultdict(int), dict(counts)
    total = sum(n * c for n, c in counts.items())
    for exact in (True, False):
        for longest in sorted(counts, reverse=True):
            while left[longest]:
                others = {n: c - (n == longest) for n, c in left.items() if c}
                pattern = fill_closest(others, capacity - longest)
                pattern[longest] = pattern.get(longest, 0) + 1
                size = sum(n * c for n, c in pattern.items())
                # What is left must be enough to fill all gaps.
                times = min((total - plan.gap_total) // capacity, *(left[n] // c for n, c in pattern.items()))
                if not times or exact and size < capacity:
                    break
                offset = 0
                for n, c in pattern.items():
                    plan.runs[n].append((used[n], plan.sequences, c, offset))
                    used[n], left[n], offset = used[n] + c * times, left[n] - c * times, offset + c * n
                if size < capacity:
                    plan.gaps.append((plan.gap_total, plan.sequences, capacity - size, size))
                    plan.gap_total += times * (capacity - size)
                plan.sequences += times
                total -= times * size
    for n in counts:
        plan.loose[n] = (used[n], plan.loose_total)
        plan.loose_total += left[n] * n
    return plan


def _tokenize(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        narrow = encoder(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        for batch in slices(batches, TEXTS):
            ids = [x + end for x in encode(text_list(batch.column(1)))]
            sizes = [len(x) // 4 for x in ids]
            if narrow:  # half the bytes to store and shuffle
                ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "tokens", "ids"])
    return run


def _cut(plan: PackingPlan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    capacity = plan.capacity
    first_full = plan.sequences + -(-plan.loose_total // capacity) + capacity.bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, ids = [], []
            for doc, tokens, raw, full, rank in zip(*(batch.column(c).to_pylist() for c in range(5))):
                wide = np.frombuffer(raw, "<u2" if len(raw) == 2 * tokens else "<u4").astype("<u4", copy=False)
                places = [(first_full + full + i, 0, capacity) for i in range(tokens // capacity)]
                if tokens % capacity:
                    places += plan.place(tokens % capacity, rank)
                start = 0
                for sequence, offset, length in places:
                    rows.append((doc, start, length, tokens, sequence, offset))
                    ids.append(wide[start:start + length].tobytes())
                    start += length
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), *(pa.array(c, pa.int64()) for c in columns[1:]),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (little-endian unsigned 32-bit).

    ``capacity`` must be a power of two.  Sequence numbers are unique but may
    have gaps.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    tokens = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                        .mapInArrow(_tokenize(tokenizer_path, end_id), f"doc_id {kind}, tokens bigint, ids binary")
                        .withColumn("row", F.monotonically_increasing_id()), "tokens")
    lengths = tokens.select("row", "tokens", (F.col("tokens") % capacity).alias("rest"))
    # One row for each length below the capacity.
    alike = lengths.groupBy("rest").agg(F.count(F.lit(1)).alias("alike"))
    counts = {r.rest: r.alike for r in alike.collect()}
    rows = sum(counts.values())
    counts.pop(0, None)
    ranked = running_total(lengths.join(alike, "rest"), ["rest"], F.lit(1), ["row"], "rank", F.col("alike"))
    ranked = running_total(ranked, [], F.floor(F.col("tokens") / capacity), ["row"], "full", rows)
    return (tokens.join(ranked.select("row", "full", "rank"), "row")
                  .select("doc_id", "tokens", "ids", "full", "rank")
                  .mapInArrow(_cut(plan_remainders(counts, capacity)),
                              f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, "
                              "sequence_id bigint, offset bigint, ids binary"))
