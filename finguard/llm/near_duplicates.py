"""Near duplicates: a Jaccard join on word shingles with Bayesian candidate pruning.

Each text is a set of five-word shingles. Texts with equal sets are one class. MinHash values
of the classes' representatives are cut into bands; two that agree on a band are candidates.
Candidates compare their MinHash values a few at a time: with m of n equal, the similarity's
posterior (uniform prior) says how likely it still reaches the threshold, and a pair whose
chance falls below the tolerance is dropped. The rest are verified on the shingle sets.

Pairs are compared inside tiles of bounded size and never written out. Each tile returns, for
each of its texts, how many it is linked to and the smallest id it is joined with; these few
rows are enough for the groups of linked texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.functions.components import connected_components
from finguard.llm.shingles import groups, groups_by_size, mix, shingle_hashes
from finguard.session import materialize

WIDTH = 5
SIMILARITY = 0.8
#: 25 bands of 4 values: a pair of similarity 0.8 shares none with a chance of 2 in a million.
BANDS, BAND_VALUES = 25, 4
HASHES = BANDS * BAND_VALUES
COMPARE = 20
TOLERANCE = 1e-6
#: Characters and texts in one side of a tile, about. A task holds all pairs of a tile at once.
TILE_CHARS = 4_000_000
TILE_TEXTS = 1000
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def fewest_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(n, fewest equal values among the first n that keep a candidate), every ``COMPARE`` values.

    With a uniform prior, P(similarity >= t | m of n equal) = P(Binomial(n + 1, t) <= m).
    """
    out = []
    for n in range(COMPARE, HASHES + 1, COMPARE):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if chance >= tolerance:
                out.append((n, m))
                break
    return out


def signatures(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """MinHash values (text, hash) and sorted distinct shingles of each text."""
    parts = [_signatures(texts[part]) for part in groups(texts)]
    return np.concatenate([np.zeros((0, HASHES), np.uint32), *(v for v, _ in parts)]), [s for _, sets in parts for s in sets]


def _signatures(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    values = np.zeros((len(texts), HASHES), np.uint32)
    hashes, offsets = shingle_hashes(texts, WIDTH)
    some = np.flatnonzero(np.diff(offsets))
    if some.size:
        for k, a in enumerate(_MULTIPLIERS):
            low = np.minimum.reduceat((hashes * a) >> np.uint64(32), offsets[:-1][some])
            values[some, k] = low.astype(np.uint32)
    return values, [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def bands(values: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values."""
    wide = values.astype(np.uint64).reshape(len(values), BANDS, BAND_VALUES)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), BANDS))
    for i in range(BAND_VALUES):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, i])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """place, doc_id, chars, copy_key (null without words) and bands of each text.

    Only one group of texts is held decoded at a time, besides the batch itself.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_pylist()
        for part in groups_by_size(sizes):
            rows = batch.slice(part.start, part.stop - part.start)
            texts = rows.column(2).to_pylist()
            values, sets = _signatures(texts)
            keys = [f"{len(s)}-{int(s.sum()):x}-{int(np.bitwise_xor.reduce(mix(s))):x}" if s.size else None for s in sets]
            flat = pa.array(bands(values).astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([len(t or "") for t in texts], pa.int64()), pa.array(keys, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), flat)],
                names=["place", "doc_id", "chars", "copy_key", "bands"])


def similar_pairs(values: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  band: int, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (one of ``left``, one of ``right``) of at least ``similarity``.

    Only pairs whose first common band is ``band`` count, so that none is found twice.
    """
    keys = bands(values)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, 500_000 // max(len(right), 1))
    for begin in range(0, len(left), step):
        rows = left[begin : begin + step]
        first = keys[rows, band][:, None] == keys[right, band][None, :]
        for b in range(band):
            first &= keys[rows, b][:, None] != keys[right, b][None, :]
        i, j = np.nonzero(first)
        i, j = rows[i], right[j]
        equal, before = np.zeros(len(i), int), 0
        for n, fewest in fewest_matches(similarity):
            equal += (values[i, before:n] == values[j, before:n]).sum(axis=1)
            i, j, equal, before = *(x[equal >= fewest] for x in (i, j, equal)), n
        found.append((i, j))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))
    return _verify(sets, i, j, similarity)


def _verify(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose sets' exact Jaccard similarity reaches the threshold."""
    if not len(i):
        return i, j
    used = np.unique(np.concatenate([i, j]))
    sizes = np.array([len(s) for s in sets])
    every, code, n = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    # Shingles of one text only add to no intersection.
    column = np.cumsum(n > 1) - 1
    width = int((n > 1).sum())
    rows = np.repeat(np.arange(len(used)), sizes[used])
    shared = n[code] > 1
    rows, columns = rows[shared], column[code[shared]]
    a, b = np.searchsorted(used, i), np.searchsorted(used, j)
    common = np.zeros(len(i), np.float32)
    for begin in range(0, width, step := max(1, 4_000_000 // len(used))):
        part = (columns >= begin) & (columns < begin + step)
        table = np.zeros((len(used), min(step, width - begin)), np.float32)
        table[rows[part], columns[part] - begin] = 1
        if len(i) * 4 > len(used) ** 2 // 8:
            common += (table @ table.T)[a, b]
        else:
            for low in range(0, len(i), size := max(1, 2_000_000 // table.shape[1])):
                common[low : low + size] += np.einsum("ij,ij->i", table[a[low : low + size]], table[b[low : low + size]])
    # Compared in whole numbers: common / (|A| + |B| - common) >= similarity.
    good = common * (1 + similarity) + 1e-3 >= similarity * (sizes[i] + sizes[j])
    return i[good], j[good]


def _compare(tile: pd.DataFrame) -> pd.DataFrame:
    """Link counts and joined texts of the texts of one tile."""
    values, sets = signatures(tile["text"].tolist())
    side, own = tile["side"].to_numpy(), np.arange(len(tile))
    ids, copies = tile["n"].to_numpy(), tile["copies"].to_numpy()
    low, high = tile["low"].iloc[0], tile["high"].iloc[0]
    i, j = similar_pairs(values, sets, own[side == low], own[side == high], int(tile["band"].iloc[0]))
    if low == high:
        i, j = i[i < j], j[i < j]
    links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
    root = own.copy()
    while True:  # the smallest text each is joined with, by pointer jumping
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            break
        root = new
    some = links > 0
    return pd.DataFrame({"n": ids[some], "links": links[some].astype("int64"), "joined": ids[root[some]]})


def placed(documents: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns) and ``place``, the file and position it is read from.

    The place tells rows apart whose ids repeat or are missing. Rows that don't come straight
    from files are stored first.
    """
    whole = F.struct(*documents.columns).alias("row")
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    if "_metadata" not in documents.columns:
        try:
            return documents.select(whole, place)
        except AnalysisException:
            pass  # no files, or more than a plain read of them
    return materialize(documents.select(whole)).select("row", place)


def near_duplicates(documents: DataFrame, tile_chars: int = TILE_CHARS, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """doc_id, class_id, copy_of and n_links of every row.

    class_id is the smallest doc_id of the rows joined by links (similarity 0.8 or more),
    directly or through others; copy_of the smallest with the same shingles; n_links how many
    other rows are that similar, copies included. Repeated rows and rows that share an id are
    rows of their own. Rows without a doc_id take part, and both ids are null where no row
    they stand for has one. Texts without words (null, empty, white space) are linked to none.
    """
    return groups_of(placed(documents), tile_chars, tile_texts).select(
        "doc_id", "class_id", "copy_of", "n_links")


def groups_of(rows: DataFrame, tile_chars: int = TILE_CHARS, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """What ``near_duplicates`` returns for every row of ``placed``, with place and group.

    Linked rows share ``group``, a number (null for texts without words).
    """
    described = materialize(rows.select("place", "row.doc_id", "row.text").mapInArrow(
        _describe, f"place struct<file_path: string, row_index: long>, doc_id {rows.select('row.doc_id').dtypes[0][1]}, chars long, copy_key string, bands array<long>"))
    worded = described.where(F.col("copy_key").isNotNull())
    classes = materialize(worded.groupBy("copy_key").agg(
        F.min("place").alias("place"), F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("copies"), F.min("chars").alias("chars"), F.first("bands").alias("bands")).withColumn("n", F.monotonically_increasing_id()))
    keyed = classes.select("n", "chars", F.posexplode("bands").alias("band", "key"))
    # Buckets of one text have no candidates, and buckets of the same texts are one: the first
    # band that two texts share is always among those kept.
    member = F.xxhash64("n").cast("decimal(20,0)")
    buckets = keyed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(member).alias("members"), F.bit_xor(F.xxhash64("n", F.lit(1))).alias("mixed"), F.sum("chars").alias("chars")
    ).where("texts > 1").groupBy("texts", "members", "mixed", "chars").agg(F.min(F.struct("band", "key")).alias("b")).select(
        "b.*", F.ceil(F.greatest(F.col("chars") / tile_chars, F.col("texts") / tile_texts)).cast("int").alias("sides"))
    # A bucket of several sides has a tile for each pair of sides, itself included.
    side = F.pmod(F.xxhash64("n", F.lit(2)), F.col("sides")).cast("int")
    tiles = (
        keyed.drop("chars").join(buckets, ["band", "key"]).withColumn("side", side)
        .select("n", "band", "key", "side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
        .select("n", "band", "key", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    one_text = rows.select("place", "row.text").join(classes.select("place", "n", "copies"), "place").drop("place")
    linked = materialize(
        tiles.join(one_text, "n").groupBy("band", "key", "low", "high")
        .applyInPandas(_compare, "n long, links long, joined long"))
    joins = linked.where("n != joined").select(F.col("n").alias("a"), F.col("joined").alias("b"))
    joined = connected_components(joins).withColumnRenamed("node", "n")
    links = linked.groupBy("n").agg(F.sum("links").alias("links"))
    known = classes.select("copy_key", "n", "copy_of", "copies").join(links, "n", "left").join(joined, "n", "left").select(
        "copy_key", "copy_of", F.coalesce("root", "n").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = known.join(known.groupBy("group").agg(F.min("copy_of").alias("class_id")), "group").withColumn("worded", F.lit(True))
    itself = {name: F.when(F.col("worded"), F.col(name)).otherwise(F.col("doc_id")).alias(name) for name in ("class_id", "copy_of")}
    return described.select("place", "doc_id", "copy_key").join(named, "copy_key", "left").select(
        "place", "group", "doc_id", *itself.values(), F.coalesce("n_links", F.lit(0)).alias("n_links"))
