"""Document fingerprints: Merkle trees over sections, paragraphs and their pieces.

Lines are paragraphs. A section is a run of paragraphs that ends at a blank line or where a
paragraph's hash says so, and long paragraphs are cut into pieces of a few words in the same
way, so an insertion moves no later border. A node's hash covers its children's hashes:
equal roots mean equal texts, and where roots differ only differing branches are searched.

A fingerprint is text: the root's hash, then a short hash of each piece followed by a mark that
says what ends with it (``.`` nothing, ``/`` a paragraph, ``;`` a section). The root is built from
cryptographic hashes of the paragraphs; the short ones only tell how alike two texts are, and where.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.llm.common import range_borders, range_part, sha256_hex
from finguard.llm.shingles import ByteHashes, groups

#: Mean words in a piece and mean paragraphs in a section; powers of two.
PIECE_WORDS = 8
SECTION_PARAGRAPHS = 4
#: A text's first words are pieces by themselves, which lets short texts be compared.
FIRST_WORDS = 16
LONGEST_PIECE = 64
ROWS_PER_TASK = 8192
_WIDTH = 7
#: Hexadecimal digits of a root.
_ROOT = 32
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)
_FIRST = -(2**63)


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each whole text; null counts as empty."""
    return [f for part in groups(texts) for f in _fingerprints(texts[part])]


def _fingerprints(texts: list[str | None]) -> list[str]:
    # Every text ends with one more line end, so no piece is empty or spans two texts.
    parts = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    data = ByteHashes(b"".join(parts))
    borders = _borders(data, begin)
    first, last = borders[:-1], borders[1:]
    hashes = data.of(first, last)
    ends_text = np.isin(last, begin)
    ends_line = ends_text | (data.raw[last - 1] == 10)
    blank = ends_line & (last - first == 1)
    ends_section = ends_text | blank | (ends_line & (hashes % np.uint64(8 * SECTION_PARAGRAPHS) < 8))
    marked = np.empty((len(first), _WIDTH), np.uint8)
    shifts = np.arange(64 - 6 * (_WIDTH - 1), 64, 6, dtype=np.uint64)
    marked[:, :-1] = _DIGITS[((hashes[:, None] >> shifts) & np.uint64(63)).astype(np.intp)]
    marked[:, -1] = np.where(ends_section, ord(";"), np.where(ends_line, ord("/"), ord(".")))
    body = marked.tobytes().decode("ascii")
    roots = _roots(data.raw.tobytes(), last[ends_line].tolist(), ends_section[ends_line].tolist(), ends_text[ends_line].tolist())
    at = np.searchsorted(first, begin).tolist()
    return [root + body[_WIDTH * a : _WIDTH * b] for root, a, b in zip(roots, at[:-1], at[1:], strict=True)]


def _roots(data: bytes, ends: list[int], end_section: list[bool], end_text: list[bool]) -> list[str]:
    """Each text's root, from where its paragraphs end and which of them end a section or the text."""
    roots, sections, paragraphs, start = [], [], [], 0
    for end, section, text in zip(ends, end_section, end_text, strict=True):
        paragraphs.append(_node(data[start:end], b"paragraph"))
        start = end
        if section:
            sections.append(_node(b"".join(paragraphs), b"section"))
            paragraphs = []
        if text:
            roots.append(_node(b"".join(sections), b"text").hex())
            sections = []
    return roots


def _node(content: bytes, kind: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=_ROOT // 2, person=kind).digest()


def _borders(data: ByteHashes, begin: np.ndarray) -> np.ndarray:
    """Where pieces start: with a text, a line, each of a text's first words, after each
    word whose hash says so, and after ``LONGEST_PIECE`` words without any of these."""
    starts, ends = data.words()
    if not len(starts):
        return np.unique(np.concatenate([begin, np.flatnonzero(data.raw == 10) + 1]))
    text = np.searchsorted(begin, starts, side="right") - 1
    word = np.arange(len(starts))
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    in_text = word - np.maximum.accumulate(np.where(new_text, word, 0))
    new_line = np.concatenate([[True], np.diff(np.cumsum(data.raw == 10)[starts]) > 0])
    chosen = data.of(starts, ends) % np.uint64(PIECE_WORDS) == 0
    border = new_line | (in_text < FIRST_WORDS) | np.concatenate([[True], chosen[:-1]])
    border |= (word - np.maximum.accumulate(np.where(border, word, 0))) % LONGEST_PIECE == 0
    return np.unique(np.concatenate([begin, np.flatnonzero(data.raw == 10) + 1, starts[border]]))


def _sections(body: str) -> list[str]:
    return [s for s in body.split(";") if s]


def likeness(a: str, b: str) -> float:
    """Share of two texts' pieces that are equal: 1 for equal roots, 0 when none is."""
    if a[:_ROOT] == b[:_ROOT]:
        return 1.0
    mine, other = _pieces(a), _pieces(b)
    if not mine or not other:
        return 0.0
    shared = sum(min(n, other[x]) for x, n in mine.items() if x in other)
    return 2 * shared / (sum(mine.values()) + sum(other.values()))


def _pieces(fingerprint: str) -> Counter:
    return Counter([fingerprint[i : i + _WIDTH - 1] for i in range(_ROOT, len(fingerprint), _WIDTH)])


def differences(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of ``a`` that ``b`` lacks, both from 0, found from the root down."""
    if a[:_ROOT] == b[:_ROOT]:
        return []
    other_sections = _sections(b[_ROOT:])
    known = set(other_sections)
    paragraphs = {p.rstrip(".") for s in other_sections for p in s.split("/")}
    return [
        (i, j)
        for i, section in enumerate(_sections(a[_ROOT:])) if section not in known
        for j, paragraph in enumerate(section.split("/")) if paragraph not in paragraphs
    ]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following text."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _in_order(documents: DataFrame, rows_per_task: int) -> DataFrame:
    """The documents by ascending doc_id over the tasks, each task ending with its follower.

    Borders between tasks are doc_ids that begin one, so the first document of a task also
    goes to the task before it (marked ``extra``), and the first of all also to the last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    n = documents.count()
    parts = max(1, -(-n // rows_per_task))
    lowest, borders = range_borders(documents, key, parts)
    places = F.array(F.struct(F.col("_task").alias("task"), F.lit(0).alias("extra")))
    before = F.array(F.struct((F.col("_task") - 1).alias("task"), F.lit(1).alias("extra")))
    around = F.array(F.struct(F.lit(len(borders)).alias("task"), F.lit(2).alias("extra")))
    places = F.when(F.col("_key") == F.lit(lowest), F.concat(places, around)).when(
        F.col("_key").isin(borders), F.concat(places, before)).otherwise(places)
    return (
        documents.select("doc_id", "text", key.alias("_key"))
        .withColumn("_task", range_part(F.col("_key"), borders))
        .select("doc_id", "text", "_key", F.explode(places).alias("_place"))
        .select("doc_id", "text", "_key", F.col("_place.task").alias("_task"), F.col("_place.extra").alias("_extra"))
        .repartitionById(len(borders) + 1, F.col("_task"))
        .sortWithinPartitions("_extra", "_key", F.xxhash64("text"))
    )


def fingerprint(documents: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, compared with each other.

    The edited text ends like the document that follows by ascending doc_id (after the last:
    the first). Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited (likeness to the edited text) and near_next (to the following document).
    Null texts count as empty, null doc_ids come first and repeated rows follow each other;
    a single document follows itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: tuple | None = None
        for batch in batches:
            ids, texts, extra = (batch.column(i).to_pylist() for i in range(3))
            rows = [(i, t or "", x) for i, t, x in zip(ids, texts, extra, strict=True)]
            rows = [pending, *rows] if pending else rows
            for part in groups([t for _, t, _ in rows[:-1]]):
                yield _compare(rows[part.start : part.stop + 1], schema)
            pending = rows[-1] if rows else pending

    ids = documents.schema["doc_id"].dataType.simpleString()
    schema = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _in_order(documents, rows_per_task).select("doc_id", "text", "_extra").mapInArrow(
        run, f"doc_id {ids}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double"
    )


def _compare(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Result rows of all but the last of ``rows``, each compared with the one after it."""
    prints = fingerprints([t for _, t, _ in rows])
    changed = [edited(a[1], b[1]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    out = [
        (row[0], len(row[1]), sha256_hex(new), mine, other, likeness(mine, other), likeness(mine, following))
        for row, new, mine, other, following in zip(rows[:-1], changed, prints[:-1], fingerprints(changed), prints[1:], strict=True)
        if not row[2]
    ]
    columns = list(zip(*out, strict=True)) if out else [[] for _ in names]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
