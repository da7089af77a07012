"""Packing documents into fixed-length token sequences by linear grouping.

The plan is made on the histogram of piece lengths, which has at most ``capacity`` entries
however many documents there are:

1. Large lengths are put in groups of equal cardinality and rounded up to their group's
   longest, which leaves a few sizes.
2. Configurations of those sizes (which of them share a sequence) are optimised as a linear
   programme by column generation, and their counts rounded down.
3. The actual pieces take their groups' places, longest first. Each configuration's last
   place stays open: the rounding left more room there than the group's pieces need.
4. All other pieces, longest first, go where they leave the least room (best fit).

Equal bins are never listed one by one: the plan says "the r-th to s-th piece of length l
fill bins b, b+1, ... at offset o". Spark then numbers the pieces of each length and looks
their places up.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.llm.common import running_total
from finguard.session import materialize

CAPACITY = 2048
#: Lengths over this share of the capacity count as large.
LARGE = 1 / 3
GROUPS = 32
#: Ends every document.
END_OF_DOCUMENT = 0
RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's added token, whose id follows those of the ranks.
SPECIAL = "<|endoftext|>"
_SPLIT = (
    r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+",
    # The same for texts without successive white space, where no look-ahead is needed.
    r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+",
)
_DOUBLE_SPACE = re.compile(r"\s\s")


# --- the plan ---------------------------------------------------------------------------


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """(pieces of each size in one bin, number of such bins): the optimal fractional packing.

    Column generation: start from bins of one size each; while some bin is worth more than
    1 at the current prices of the sizes (an unbounded knapsack), let it enter the basis.
    """
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    amount = demand / np.diag(basis)
    for _ in range(40 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        best = np.zeros(capacity + 1)
        last = np.full(capacity + 1, -1)
        order = np.argsort(sizes)
        by_size = sizes[order]
        for room in range(int(by_size[0]), capacity + 1):
            fits = int(np.searchsorted(by_size, room, side="right"))
            value = best[room - by_size[:fits]] + prices[order[:fits]]
            i = int(value.argmax())
            if value[i] > best[room - 1] + 1e-12:
                best[room], last[room] = value[i], order[i]
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, j].astype(int), float(amount[j])) for j in range(k)]


class _Plan:
    """Places of pieces, and the bins' free room, both in runs of equal bins."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.taken = dict.fromkeys(self.left, 0)
        self.capacity = capacity
        self.bins = 0
        self.room: dict[int, list[tuple[int, int]]] = {}
        self.rows: list[tuple[int, int, int, int, int, int]] = []

    def place(self, length: int, first_bin: int, n_bins: int, offset: int, each: int = 1) -> None:
        """The next ``n_bins * each`` pieces of ``length`` go to successive bins, ``each`` a bin."""
        begin = self.taken[length]
        self.rows.append((length, begin, begin + n_bins * each, first_bin, each, offset))
        self.taken[length] += n_bins * each
        self.left[length] -= n_bins * each

    def free(self, room: int, first_bin: int, n_bins: int) -> None:
        if room > 0 and n_bins > 0:
            self.room.setdefault(room, []).append((first_bin, n_bins))

    def best_fit(self) -> None:
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                fitting = [r for r in self.room if r >= length]
                if not fitting:
                    each = self.capacity // length
                    first, n_bins, room = self.bins, -(-self.left[length] // each), self.capacity
                    self.bins += n_bins
                else:
                    room = min(fitting)
                    first, n_bins = self.room[room].pop()
                    if not self.room[room]:
                        del self.room[room]
                    each = room // length
                full = min(n_bins, self.left[length] // each)
                offset = self.capacity - room
                if full:
                    self.place(length, first, full, offset, each)
                    self.free(room - each * length, first, full)
                rest = self.left[length] if full < n_bins else 0
                if rest:
                    self.place(length, first + full, 1, offset, rest)
                    self.free(room - rest * length, first + full, 1)
                    full += 1
                self.free(room, first + full, n_bins - full)


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS, large: float = LARGE) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length up to ``capacity``.

    Columns length, rank_from, rank_to, bin, each, start: the pieces of that length numbered
    rank_from to rank_to - 1 go to bins bin, bin + 1, ..., ``each`` successive ones a bin,
    from position ``start`` of the bin on.
    """
    todo = _Plan(counts, capacity)
    lengths = sorted((x for x in todo.left if capacity * large < x < capacity), reverse=True)
    total = sum(todo.left[x] for x in lengths)
    if total > groups:
        # Group borders fall between lengths, near equal numbers of pieces.
        members: list[list[int]] = []
        seen = 0
        for x in lengths:
            if not members or seen * groups >= len(members) * total:
                members.append([])
            members[-1].append(x)
            seen += todo.left[x]
        sizes = np.array([g[0] for g in members])
        demand = np.array([sum(todo.left[x] for x in g) for g in members], dtype=float)
        for pieces, amount in configurations(sizes, demand, capacity):
            n_bins = int(amount + 1e-6)
            slots = [g for g, n in enumerate(pieces) for _ in range(n)][:-1]
            if not n_bins or not slots:
                continue
            first = todo.bins
            todo.bins += n_bins
            # Bins that hold the same lengths so far: (first bin, bins, tokens used).
            runs = [(first, n_bins, 0)]
            for g in slots:
                after = []
                for begin, n, used in runs:
                    while n:
                        length = next((x for x in members[g] if todo.left[x]), None)
                        if length is None:
                            after.append((begin, n, used))
                            break
                        m = min(n, todo.left[length])
                        todo.place(length, begin, m, used)
                        after.append((begin, m, used + length))
                        begin, n = begin + m, n - m
                runs = after
            for begin, n, used in runs:
                todo.free(capacity - used, begin, n)
    todo.best_fit()
    return pd.DataFrame(todo.rows, columns=["length", "rank_from", "rank_to", "bin", "each", "start"]).astype("int64")


# --- tokens -----------------------------------------------------------------------------


@lru_cache(maxsize=2)
def _encoders(folder: str) -> list:
    """Encoders of the byte-level vocabulary in ``folder``, one for each split pattern."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return [
        tiktoken.Encoding(f"{RANKS}-{i}", pat_str=pattern, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        for i, pattern in enumerate(_SPLIT)
    ]


def encode(text: str | None, folder: str) -> array:
    """Token ids of a whole text; the added token's string gives its one id."""
    careful, simple = _encoders(folder)
    text = text or ""
    if SPECIAL in text:
        return array("I", careful.encode(text, allowed_special={SPECIAL}))
    return array("I", (careful if _DOUBLE_SPACE.search(text) else simple).encode_ordinary(text))


def cut(text: str | None, folder: str, capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32 of its ids) of a document; the first piece takes the remainder."""
    ids = encode(text, folder)
    ids.append(END_OF_DOCUMENT)
    data = memoryview(ids.tobytes())
    first = len(ids) % capacity or capacity
    ends = range(first, len(ids) + 1, capacity)
    return [(i, max(0, end - capacity), min(capacity, end), zlib.crc32(data[4 * max(0, end - capacity) : 4 * end]))
            for i, end in enumerate(ends)]


def pieces(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
           key: str = "doc_id") -> DataFrame:
    """``key``, piece, start, length, ids_crc32: every document's tokens in pieces."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            cuts = [cut(text, folder, capacity) for text in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            table = np.array([row for c in cuts for row in c], dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(table[:, 0].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (1, 2, 3))],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        tokenize, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
         key: str = "doc_id") -> DataFrame:
    """Places of all documents' tokens in as few sequences of ``capacity`` tokens as the plan finds.

    Returns ``key``, piece (from 0), start (the document's tokens before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), sequence_id and offset.
    A null or empty text is its end token alone; repeated rows are packed each by itself.
    Texts are tokenized once: their pieces are stored, without the ids.
    """
    spark = documents.sparkSession
    cut_up = materialize(pieces(documents, tokenizer_dir, capacity, key))
    counts = {r["length"]: r["count"] for r in cut_up.groupBy("length").count().collect()}
    if not counts:
        return cut_up.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # At most ``capacity`` rows, each with the few runs of places of one length.
    places = [
        (int(length), [tuple(map(int, row)) for row in runs[["rank_from", "bin", "each", "start"]].sort_values("rank_from").values])
        for length, runs in plan(counts, capacity).groupby("length")
    ]
    by_length = spark.createDataFrame(
        places, "length long, runs array<struct<rank_from: long, bin: long, each: long, place: long>>"
    )
    ranked = running_total(cut_up.withColumn("_one", F.lit(1).cast("long")), "length", "_one", [key, "piece"], "_rank",
                           sum(counts.values()))
    nth = F.col("_rank") - F.col("_run.rank_from")
    return (
        ranked.join(F.broadcast(by_length), "length")
        .withColumn("_run", F.element_at(F.filter("runs", lambda run: run["rank_from"] <= F.col("_rank")), -1))
        .select(
            key, "piece", "start", "length", "ids_crc32",
            (F.col("_run.bin") + F.floor(nth / F.col("_run.each"))).cast("long").alias("sequence_id"),
            (F.col("_run.place") + F.pmod(nth, F.col("_run.each")) * F.col("length")).cast("long").alias("offset"),
        )
    )
