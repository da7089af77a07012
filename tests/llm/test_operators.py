"""Exact operators against brute force, on small rows that hold odd cases. All made up."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finguard.llm import common, merkle, mixing, near_duplicates, packing, private_data, topk

SCHEMA = "doc_id long, text string, source string, size string, row string"
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


def _documents(spark, texts, ids=None):
    """Rows with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, [None, "a", "b"][n % 3], "x", "y") for n, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


def _prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    out = [None, "", " \n", "one", "one", "Zwölf Öfen", "x" * 30_000]
    for seed in range(8):
        words = _prose(seed, 120)
        out += [" ".join(words), " ".join(words), " ".join([*words[:-2], "changed", "end"]), " ".join(words[:60])]
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", "1", "255", "256", ".", " ", "-", "x@y.com", "é"]), max_size=14))
def test_formats_match_plain_expressions(parts):
    text = "".join(parts)
    found = private_data.by_format(text)
    for kind, pattern in FORMATS.items():
        matches = [(m.start(), m.end()) for m in re.finditer(pattern, text)
                   if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s, e) for k, s, e in found if k == kind] == matches


def test_cards_and_phones_are_checked():
    # Made-up numbers; the first passes the card check.
    found = private_data.by_format("4539 5787 6362 1486, 4539 5787 6362 1487, +1 (408) 555-7800, +12")
    assert found == [("card", 0, 19), ("phone", 42, 59)]


def test_patterns_discover_unknown_identifiers(spark):
    known = [f"please write to user{i}@mail.example for help" for i in range(12)]
    found = private_data.find_private(_documents(spark, [*known, "please write to user_at_99 for help", "room abc-1234 is free", None]))
    spans = {r.row.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert spans[12] == [("other", 16, 26)] and spans[13] == [] and spans[14] == []
    assert private_data._redact("a b@c.de", [{"kind": "email", "start": 2, "end": 8}]) == "a [EMAIL]"


def _others(spark, texts):
    """The parts of each text that are reported as identifiers of unknown format."""
    found = private_data.find_private(_documents(spark, texts)).collect()
    return {texts[r.row.doc_id]: [texts[r.row.doc_id][s.start : s.end] for s in r.spans if s.kind == "other"] for r in found}


#: Made-up addresses that make "write to" a pattern of identifiers.
ADDRESSES = [f"please write to user{i}@mail.example for help" for i in range(12)]


def test_odd_numbers_and_access_tokens(spark):
    # Made-up tokens; the long words and numbers around them are none.
    tokens = ["9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "9c8b45435718dcc700c184a7e303cdc64c6a8f7f", "ghp_a1B2c3D4e5F6g7H8i9J0kLmNoP"]
    others = ["1" * 40, "Donaudampfschifffahrtsgesellschaft", "decade" * 8]
    found = _others(spark, [*(f'x token = "{t}" y' for t in tokens), *others])
    assert found == {f'x token = "{t}" y': [t] for t in tokens} | {t: [] for t in others}
    assert private_data.by_format("0" * 5000 + ".1.2.3") == [("ip", 0, 5006)]
    assert private_data.by_format("1" * 5000 + ".1.2.3") == []


def test_discovered_identifiers_lead_to_new_patterns(spark):
    # Made-up passport numbers: six are also written to, the last is only ever a passport number.
    shared = [text for i in range(6) for text in (f"please write to X10000{i} for help", f"her passport number X10000{i} expired")]
    found = _others(spark, [*ADDRESSES, *shared, "his passport number Y777777 expired", "the serial code Z888888 expired"])
    assert found["his passport number Y777777 expired"] == ["Y777777"]
    assert found["the serial code Z888888 expired"] == []


def test_identifiers_in_groups_and_short_ones_are_found(spark):
    # Made-up account, phone and badge numbers.
    wanted = ["DE89 3704 0044 0532 0130 00", "(408) 555-7800", "555 123 4567", "A1234"]
    numbers = ["please write to 5 people", *(f"there were {w} 5 people" for w in ("only", "about", "nearly"))]
    found = _others(spark, [*ADDRESSES, *(f"please write to {w} for help" for w in wanted), *numbers])
    assert [found[f"please write to {w} for help"] for w in wanted] == [[w] for w in wanted]
    assert not any(found[t] for t in numbers[1:])


def test_identifiers_are_found_wherever_they_stand(spark):
    # Made-up identifiers, accepted after "write to" and mentioned again without two words before.
    told = [f"please write to {w} for help" for w in ("user_at_99", "X123456", "K777777 2")]
    found = _others(spark, [*ADDRESSES, *told, "user_at_99 wrote", "ID: X123456", "ID: X123456 5", "K777777", "ID: Z888888"])
    assert (found["user_at_99 wrote"], found["ID: X123456"], found["ID: X123456 5"]) == (["user_at_99"], ["X123456"], ["X123456"])
    assert (found["K777777"], found["ID: Z888888"], found[told[2]]) == (["K777777"], [], ["K777777 2"])


def test_fingerprints_follow_the_next_document(spark, texts):
    rows = merkle.fingerprint(_documents(spark, texts), rows_per_task=7).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    changed = [merkle.edited(a, b) for a, b in zip(plain, plain[1:] + plain[:1], strict=True)]
    assert [r.fingerprint for r in rows] == merkle.fingerprints(plain)
    assert [r.edited_fingerprint for r in rows] == merkle.fingerprints(changed)
    assert len({r.fingerprint for r in rows}) == len(set(plain))
    assert merkle.fingerprint(_documents(spark, [])).count() == 0


def test_roots_differ_where_shortened_hashes_agree():
    a, b = merkle.fingerprints(["n34421", "n403930"])
    assert a[32:] == b[32:] and a[:32] != b[:32]


def test_roots_tell_texts_apart_that_plain_polynomial_hashes_confuse():
    # Made-up words: the Thue-Morse sequence and its complement agree in every sum of
    # letter * base**position modulo 2**64.
    order = [bin(i).count("1") % 2 for i in range(4096)]
    a, b = merkle.fingerprints(["".join("ab"[bit ^ flip] for bit in order) for flip in (0, 1)])
    assert a[:32] != b[:32]


def test_differing_branches_locate_edits():
    lines = [" ".join(_prose(i, 12)) for i in range(20)]
    a, b = merkle.fingerprints(["\n".join(lines), "\n".join([*lines[:9], "new words here", *lines[10:]])])
    assert len(merkle.differences(b, a)) == 1 and merkle.differences(a, a) == []
    assert 0.8 < merkle.likeness(a, b) < 1


def test_mix_reaches_targets(spark, texts):
    documents = _documents(spark, texts)
    rows = mixing.mix(documents, documents.count()).collect()
    total = sum(r.size for r in rows)
    assert len(rows) == len(texts) and total == sum(len((t or "").split()) for t in texts)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) <= 3
    assert all(r.taken <= 2 * r.size for r in rows)
    kept = mixing.mix(documents, documents.count(), keep=documents.columns).collect()
    assert sorted((r.row.doc_id, r.taken) for r in kept) == sorted((r.row.doc_id, r.taken) for r in rows)


def test_near_duplicates_match_all_pairs(spark, texts):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(_documents(spark, texts), tile_chars=900).collect()}
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links = [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            assert found[i].class_id == found[j].class_id
    assert [found[i].n_links for i in range(len(texts))] == links


def test_near_duplicates_count_rows_not_ids(spark):
    a = " ".join(_prose(1, 80))
    b = a + " end"
    rows = [(1, a), (1, a), (2, b), (2, "other words"), (None, b), (None, None), (3, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), tile_texts=1).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, 1, 3), (1, 1, 1, 3), (2, 1, 2, 3), (2, 2, 2, 0), (None, 1, 2, 3), (None, None, None, 0), (3, 3, 3, 0)], key=str)


def test_tiles_of_near_copies_stay_small():
    """Working memory of the largest tile a task may get, full of texts alike."""
    import tracemalloc

    import pandas as pd

    words = _prose(5, 330)
    texts = [" ".join([*words, f"n{i}"]) for i in range(2 * near_duplicates.TILE_TEXTS)]
    tile = pd.DataFrame({"n": range(len(texts)), "text": texts, "copies": 1, "band": 0, "low": 0, "high": 1})
    tile["side"] = tile["n"] % 2
    values, _ = near_duplicates.signatures(texts)
    tile = tile[near_duplicates.bands(values)[:, 0] == near_duplicates.bands(values[:1])[0, 0]]
    tracemalloc.start()
    found = near_duplicates._compare(tile.reset_index(drop=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    left, right = (tile["side"] == 0).sum(), (tile["side"] == 1).sum()
    assert found["links"].sum() == 2 * left * right and peak < 150e6


def test_ranges_are_found_by_their_borders(spark):
    keys = spark.range(-3, 40)
    for borders in ([], [5], [0, 1], list(range(1, 30, 3)), list(range(0, 34, 2))):
        found = keys.select("id", common.range_part(F.col("id"), borders).alias("part")).collect()
        assert [r.part for r in found] == [sum(b <= r.id for b in borders) for r in found]


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(200)]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = topk.top_k(frame, frame["vec_id"] % 20 == 0, k=5, query_tile=4, candidate_tile=64).collect()
    x = np.floor(np.array([v for _, v in vectors]) * 64).astype(int)
    for q in range(0, 200, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(200) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 90), min_size=1, max_size=40))
def test_plans_place_every_piece_once(counts):
    places, used = packing.plan(counts, capacity=100, groups=6), {}
    for p in places.itertuples():
        for n in range(p.rank_to - p.rank_from):
            used.setdefault(p.bin + n // p.each, []).append((p.start + n % p.each * p.length, p.length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for pieces in used.values():
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at <= 100


def test_pieces_hold_all_tokens(texts):
    import os
    import zlib

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [*texts, "two  spaces \n\n and\ttabs ", "it's <|endoftext|> 12½", "a  <|endoftext|><|endoftext|>\n b <|endoftext|"]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = packing.cut(text, folder, 50)
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 50 for p in pieces[1:])
        assert all(zlib.crc32(ids[start : start + n].tobytes()) == crc for _, start, n, crc in pieces)


def test_pipeline_on_odd_and_empty_tables(spark, texts, tmp_path):
    import corpus_pipeline

    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in (("odd", [(i, t, "xx", "a", len(t or "")) for i, t in enumerate(texts)]), ("empty", [])):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(packed) == bool(rows)


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark):
    import corpus_pipeline

    rows = [(1, "some words", None), (2, "12 34 !", None), (3, None, None), (4, "Öl", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_pipeline_tells_documents_with_equal_ids_apart(spark):
    import corpus_pipeline

    a, b, c = (" ".join(_prose(seed, 60)) for seed in (1, 2, 3))
    rows = [(5, a), (1, a), (5, b), (5, c), (None, c), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (5, b), (5, c), (None, "no id")], key=str)
