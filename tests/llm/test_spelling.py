"""Spelling variants against plain edits of every word. All texts are made up."""

import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finguard.llm import spelling


def _one_edit(word, known):
    letters = {c for w in known for c in w}
    edits = {word[:i] + c + word[i + drop :] for i in range(len(word) + 1) for drop in (0, 1) for c in (*letters, "")}
    return (edits & known) - {word}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=5), max_size=20))
def test_composition_accepts_exactly_the_pairs_one_edit_apart(words):
    found = [tuple(sorted(p)) for p in spelling.one_edit_pairs(list(words))]
    assert len(found) == len(set(found))
    assert set(found) == {tuple(sorted((a, b))) for a in words for b in _one_edit(a, words)}


def test_equal_continuations_share_states():
    assert len(spelling.Acceptor(["walking", "talking", "walked", "talked"]).arcs) == 9


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    stems = ["".join(rng.choice("abé") for _ in range(rng.choice((6, 7, 8)))) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(stems[: rng.randrange(1, 60)]) for _ in range(60)), "x", "y") for i in range(80)]
    return [*rows, rows[0], (900, None, "x", "y"), (901, "", "x", "y"), (902, "Long" * 3000 + " 1 2", "x", "y"), (None, "ABCDEFÀ abcdefà×", "x", "y")]


@pytest.mark.parametrize("part_words", [3, 100_000])
def test_variants_match_plain_edits(spark, documents, part_words):
    rows = spelling.variants(spark.createDataFrame(documents, "doc_id long, text string, word string, n string"), part_words).collect()
    counts = Counter()
    for doc_id, text, *_ in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms = {}
    for word, n in known.items():
        best = min(((-known[w], w) for w in _one_edit(word, set(known))), default=(0, None))
        forms[word] = best[1] if best[1] and -best[0] >= 5 * n else None
    assert len(rows) == len(known) and any(forms.values())
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            known[r.word], len(_one_edit(r.word, set(known))), forms[r.word], known.get(forms[r.word]), root)


def test_ties_go_to_the_smallest_word_however_parts_are_cut(spark):
    words = ["aabbbb", "aabbb", "aabbba", "babbbb", "aaabbb", "abbbb", "aabbbbb", "aabbab"]
    rows = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    for part_words in (1, 3, 100):
        found = {r.word: (r.n_near, r.best) for r in spelling.near_words(rows, part_words).collect()}
        near = {w: _one_edit(w, set(words)) for w in words}
        assert found == {w: (len(x), min(x)) for w, x in near.items() if x}


def test_chains_of_forms_end_at_their_root(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(9)]
    found = spelling.roots(spark.createDataFrame([*chain, ("v", "w8")], "word string, form string")).collect()
    assert len(found) == 10 and {r.root for r in found} == {"w9"}


def test_tables_without_words_give_no_rows(spark):
    for rows in ([], [(1, None), (2, "a b c")]):
        assert spelling.variants(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
