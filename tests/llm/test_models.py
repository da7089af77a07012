"""Fitted operators: held-out accuracy and odd texts. All texts are made up for the tests."""

import random
import time

import numpy as np

from finguard.llm import html_text, language_id, quality, toxicity

VOCABULARY = {"xx": "kama tolu wipo rena suka".split(), "yy": "größ ächt über schön flüß".split()}


def _texts(language, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(VOCABULARY[language]) for _ in range(rng.randrange(5, 40))) for _ in range(n)]


def test_languages_of_unseen_texts():
    texts = _texts("xx", 60, 1) + _texts("yy", 60, 2)
    net = language_id.fit(texts, ["xx"] * 60 + ["yy"] * 60, steps=60)
    found = language_id.predict(net, _texts("xx", 20, 3) + _texts("yy", 20, 4) + [None, "", "12 34 !"])
    assert [lang for lang, _ in found] == ["xx"] * 20 + ["yy"] * 20 + ["und"] * 3
    assert all(0 <= score <= 1 for _, score in found)


def test_gradients_match_finite_differences():
    net = language_id.Network(["a", "b"], hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    codes, truth = np.random.default_rng(0).integers(0, 257, (6, 5)), np.array([0, 1, 0, 1, 1])
    grads, _ = net.gradients(codes, truth)
    for name in ("rec_f", "out_b", "bias"):
        old = net.weights[name][0, 0]
        losses = []
        for step in (1e-2, -1e-2):
            net.weights[name][0, 0] = old + step
            losses.append(net.gradients(codes, truth)[1])
        net.weights[name][0, 0] = old
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][0, 0]) < 2e-3


def test_no_labelled_document_means_no_language():
    assert language_id.predict(language_id.fit([], []), ["some words"]) == [("und", 0.0)]


def test_quality_rules_separate_repeated_words():
    rng = random.Random(5)
    good = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(80)]
    bad = [" ".join(["same"] * 50 + [f"w{rng.randrange(900)}"] * 9) for _ in range(80)]
    x, y = quality.measures(good + bad), np.array([1.0] * 80 + [0.0] * 80)
    model = quality.fit(x[::2], y[::2], list(quality.MEASURES))
    holds = [[all((row[f] > b) == above for f, above, b in rule) for rule in model.rules] for row in x[1::2]]
    score = 1 / (1 + np.exp(-(np.array(holds) @ np.array(model.weights) + model.bias)))
    assert ((score >= 0.5) == (y[1::2] == 1)).all()


def test_measures_of_known_texts():
    found = dict(zip(quality.MEASURES, quality.measures(["AB | cd\nAB"])[0], strict=True))
    assert (found["words"], found["distinct_words"], found["bars"], found["distinct_lines"]) == (4, 0.75, 0.25, 1.0)
    assert np.isfinite(quality.measures([None, "", " \n "])).all()


def test_severity_grows_with_marked_words():
    rng = random.Random(9)
    plain = [" ".join(f"w{rng.randrange(50)}" for _ in range(30)) for _ in range(120)]
    toxic = [t + " blarg" * n for n, t in zip([1, 4, 12] * 20, plain, strict=False)]  # a made-up insult
    model = toxicity.fit(plain[60:] + toxic, np.array([False] * 60 + [True] * 60))
    severity = model.probabilities(["w1 w2 w3", "w1 blarg", "Blarg! " * 12, None, ""]).sum(axis=1)
    assert severity[0] < 0.5 < severity[1] < severity[2]
    assert severity[3] == severity[4] == severity[0]


def test_main_text_of_pages():
    model = html_text.train()
    page = """<html><head><title>T</title></head><body><div class="cookie-notice">We use cookies <button>OK</button></div>
    <nav><a href="/">Home</a></nav><article><h1>Title</h1><p>Salt &amp; <b>pepper</b>   taste<p>good.<script>var x = "<p>";</script>
    <aside>See also</aside><form><label>Name</label></form></article>
    <div class="comments"><div class="comment"><p>I read it all and liked it.</p></div></div><footer>(c)</footer></body></html>"""
    assert html_text.main_text(page, model) == "Title\nSalt & pepper taste\ngood."
    around = "".join(f'<div class="{c}"><p>many other words</p></div>' for c in ("menu", "ad", "related", "share", "banner", "footer") * 4)
    assert html_text.main_text(f"<div>{around}<div class=post><p>The article.</p></div>{around}</div>", model) == "The article."
    assert [html_text.main_text(t, model) for t in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


def test_formulas_and_pages_without_optional_tags_keep_their_text():
    model = html_text.train()
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>"
    assert html_text.main_text(f"<article><p>So {formula} holds.</p></article>", model) == "So x=2 holds."
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><noscript><link href=a></noscript><script>f()</script>\n"
    assert html_text.main_text(f"{head}<article><p>The article.</p></article>", model) == "The article."
    assert html_text.main_text(f"{head}Plain words.", model) == "Plain words."
    assert html_text.main_text(f"{head}</head><body><p>The article.</p></body></html>", model) == "The article."


def test_marginals_match_enumeration():
    model = html_text.Model()
    model.weights, model.ties = {"a": 0.7, "b": -1.1}, [[0.5, -0.2], [0.1, 0.9]]
    parents, given = [-1, 0, 0, 1], [("a",), ("b",), ("a", "b"), ("a",)]
    total, yes = 0.0, np.zeros(4)
    for code in range(8):
        x = [1, *((code >> i) & 1 for i in range(3))]  # the root is given
        p = np.exp(sum(model.weights[f] * x[i] for i, fs in enumerate(given) for f in fs)
                   + sum(model.ties[x[parents[i]]][x[i]] for i in range(1, 4)))
        total, yes = total + p, yes + p * np.array(x)
    assert np.allclose(model.marginals(parents, given)[0], yes / total)


def test_only_letters_have_a_language():
    net = language_id.fit(["some words here", "quelques mots ici"], ["en", "fr"], steps=1)
    assert [lang == "und" for lang, _ in language_id.predict(net, ["½ ² 12", "_", None, "", "1 a", "ª"])] == [True] * 4 + [False] * 2


def test_malformed_and_deep_pages_are_read_in_linear_time():
    # Made-up damage of every kind the parser knows, repeated and nested.
    assert [t for _, t in html_text.Page("a<![foo[x]]>b<![ ]>c<p>d<!-- e").blocks] == ["abc", "d"]
    start = time.perf_counter()
    for page in ("<div>" * 20_000 + "x", '<a href="x ' * 20_000, "<!--" * 20_000, "<div>" * 20_000 + "<li>a</li></p>" * 20_000):
        html_text.Page(page)
    assert time.perf_counter() - start < 10
