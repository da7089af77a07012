"""Spelling variants: frequent words and the rare words one edit away from them.

The vocabulary is an acceptor: a minimised automaton that accepts exactly the words. Composed
with a transducer that makes one edit, and with the acceptor again, it accepts exactly the
pairs of words that differ by one inserted, deleted or replaced character. The composition is
cut by its initial state: a part holds the words that share the text before and after a window
in which they may differ, so it starts where the shared text has led. Parts that hold too many
words are cut into two narrower windows; a window of one character holds no more words than
there are letters. No part sees the whole vocabulary, and none misses a pair.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.session import materialize

#: Words have at least this many letters and are seen at least this often.
SHORTEST, SEEN = 6, 5
# Runs of letters in lower case. Slips only drop characters, so shorter runs don't matter.
_RUN = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")
#: A word is a variant of a near word that is at least this many times as frequent.
TIMES = 5
#: One in this many (document, word) pairs loses a character, which plants known misspellings.
DROP_ONE_IN = 199
PART_WORDS = 20_000
_HELD = 200_000


def words_of(doc_id: int | None, text: str | None) -> Counter:
    """How often each word occurs in a document, in lower case (A-Z only), with planted slips.

    All occurrences of a word in one document are changed alike; a null doc_id counts as empty.
    """
    # Bytes in lower case: of UTF-8 text, only A-Z change.
    out = Counter(_RUN.findall((text or "").encode().lower().decode()))
    slips: list[tuple[str, int]] = []
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word in [w for w in out if zlib.crc32(w.encode(), start) % DROP_ONE_IN == 0]:
        n = out.pop(word)
        at = zlib.crc32(word.encode(), start) % len(word)
        if len(word) > SHORTEST:
            slips.append((word[:at] + word[at + 1 :], n))
    for word, n in slips:
        out[word] += n
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            held.update(words_of(doc_id.as_py(), text.as_py()))
            if len(held) > _HELD:
                yield _counted(held)
                held.clear()
    yield _counted(held)


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])


def vocabulary(documents: DataFrame, seen: int = SEEN) -> DataFrame:
    """word and n, its occurrences in all documents, of the words seen often enough."""
    counts = documents.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= seen)


class Acceptor:
    """The minimal automaton of a set of words; states with equal continuations are one.

    ``arcs[state]`` maps a character to the next state, ``final`` holds the accepting states.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        self._known: dict[tuple, int] = {}
        path: list[dict[str, int]] = [{}]  # the last word's states, not minimised yet
        ends = [False]
        before = ""
        for word in sorted(set(words)):
            shared = 0
            while shared < len(before) and before[shared] == word[shared]:
                shared += 1
            self._close(path, ends, before, shared)
            path += [{} for _ in word[shared:]]
            ends += [False] * (len(word) - shared)
            ends[-1] = True
            before = word
        self._close(path, ends, before, 0)
        self.start = self._state(path[0], ends[0])

    def _close(self, path: list[dict[str, int]], ends: list[bool], word: str, keep: int) -> None:
        while len(path) > keep + 1:
            state = self._state(path.pop(), ends.pop())
            path[-1][word[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], end: bool) -> int:
        key = (end, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            if end:
                self.final.add(len(self.arcs) - 1)
        return self._known[key]

    def common(self, p: int, q: int) -> Iterator[str]:
        """The texts that lead from both states to accepting ones."""
        open_ = [(p, q, "")]
        while open_:
            p, q, text = open_.pop()
            if p in self.final and q in self.final:
                yield text
            other = self.arcs[q]
            open_ += [(r, other[c], text + c) for c, r in self.arcs[p].items() if c in other]


def one_edit_pairs(words: list[str], after: str = "", longest: int = 0) -> Iterator[tuple[str, str]]:
    """All pairs of ``words`` that one edit turns into each other, each once.

    The longer word of a pair comes first; it has at least ``longest`` characters.

    ``after`` is the text that follows all of the words. The edit stands at the first character
    in which the two differ, so pairs that differ first in that text are left out.
    """
    acceptor = Acceptor(words)
    edits: dict[int, list[tuple[str, str]]] = {}
    open_ = [(acceptor.start, "")]
    while open_:
        state, before = open_.pop()
        arcs = acceptor.arcs[state]
        if state not in edits:
            found = edits[state] = []
            for a, p in arcs.items():
                for b, q in arcs.items():
                    if a < b:  # replaced
                        found += [(a + rest, b + rest) for rest in acceptor.common(p, q)]
                # deleted
                found += [(a + rest, rest) for rest in acceptor.common(p, state) if (rest or after)[:1] != a]
        yield from ((before + one, before + other) for one, other in edits[state] if len(before) + len(one) >= longest)
        open_ += [(p, before + c) for c, p in arcs.items()]


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in each of a task's parts, and the most frequent of them."""
    parts: dict[tuple, dict[str, int]] = defaultdict(dict)
    for longest, low, high, word, n in zip(*(rows[c] for c in ("longest", "low", "high", "word", "n")), strict=True):
        end = len(word) - (longest - 1 - high)
        parts[longest, low, high, word[:low], word[end:]][word[low:end]] = n
    out = []
    for (_, low, high, before, after), counts in parts.items():
        near: dict[str, int] = defaultdict(int)
        best: dict[str, tuple[int, str]] = {}
        # Pairs of two shorter words belong to the part in which these are the longest.
        for pair in one_edit_pairs(list(counts), after, high - low + 1):
            for word, other in (pair, pair[::-1]):
                near[word] += 1
                best[word] = min(best.get(word, (0, "")), (-counts[other], other + after))
        out += [(before + w + after, n, -best[w][0], before + best[w][1]) for w, n in near.items()]
    return pd.DataFrame(out, columns=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """word, n_near, best_n and best (the most frequent near word, ties to the smallest).

    ``words`` has distinct, non-empty words and their n; those without a near word are left out.
    """
    # The longer word of a pair has ``longest`` characters; the edit stands at low to high.
    size = F.length("word")
    wide = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest")).select(
        "*", F.lit(0).alias("low"), (F.col("longest") - 1).alias("high"))
    key = ["longest", "low", "high", "before", "after"]
    done: list[DataFrame] = []
    while True:
        keyed = wide.withColumn("before", F.expr("left(word, low)")).withColumn("after", F.expr("right(word, longest - 1 - high)"))
        sizes = materialize(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        parts = keyed.join(sizes, key)
        fits = (F.col("size") <= part_words) | (F.col("low") == F.col("high"))
        held, over = sizes.agg(F.sum(F.when(fits, F.col("size"))), F.count_if(~fits)).first()
        # Small parts share a task, which holds about ``part_words`` words as well.
        task = F.pmod(F.xxhash64(*key), F.lit(-(-(held or 1) // part_words)))
        done.append(parts.where(fits).groupBy(task.alias("task")).applyInPandas(_near, "word string, n_near long, best_n long, best string"))
        if not over:
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        wide = materialize(parts.where(~fits).select("word", "n", "longest", F.explode(halves).alias("half")).select(
            "word", "n", "longest", "half.low", "half.high"))
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain word -> form -> its form. Chains have no circles.

    Every round doubles the distance that each word has come, and is stored.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = materialize(reached.join(ahead, "root", "left"))
        if further.where("further IS NOT NULL").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("further", "root").alias("root"))


def variants(documents: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """word, n, form, form_n, n_near and root of every word of the documents' vocabulary.

    ``form`` is the most frequent near word, if it is at least five times as frequent; ``root``
    is where following forms ends (the word itself without one). Null and empty texts have no
    words; repeated rows count again.
    """
    words = materialize(vocabulary(documents))
    near = materialize(words.join(near_words(words, part_words), "word", "left"))
    is_variant = F.col("best_n") >= TIMES * F.col("n")
    formed = near.select(
        "word", "n", F.when(is_variant, F.col("best")).alias("form"), F.when(is_variant, F.col("best_n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"))
    return formed.join(roots(formed.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
