"""Personal data: formats as seeds, and bootstrapped contextual extraction for the rest.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their formats.
So are access tokens, as long random-looking strings. They seed a graph: the words before an identifier are a pattern, and every string that looks
like an identifier (it holds a digit or an @) is an instance. A pattern is as good as the
share of its instances that are known identifiers, and an instance as good as its patterns.
Spark scores both in turn over the whole corpus. Instances of unknown format that end above
the acceptance score are reported as ``other``, and count as known when the search starts
again: so they lead to new patterns, and these to further instances, until none is new.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.session import materialize

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
ROUNDS = 3
#: A pattern must have been seen with this many different known or accepted identifiers, and
#: an instance is accepted from this score on.
SUPPORT = 5
ACCEPT = 0.8
#: Shorter strings than this, such as ``5``, also occur where they identify nobody.
DISTINCTIVE = 6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\w")
# One group of an identifier, and what may stand between two groups of the same one.
_LOOKALIKE = re.compile(r"(?<![^\s,;:!?\"'()<>=])[^\s,;:!?\"'()<>=0-9@]*+[0-9@][^\s,;:!?\"'()<>=]*+")
# An access token: long, and digits all through, as hexadecimal or in letters of both cases.
_TOKEN = re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]{32,}|[0-9A-F]{32,})|(?=.*[a-z])(?=.*[A-Z])(?:[A-Za-z_-]{0,12}[0-9]){3}[0-9A-Za-z_-]{12,}")
_BETWEEN = re.compile(r"(?:\x20?[()-])*+\x20?")
_WORDS_BEFORE = re.compile(r"(\w+)\W+(\w+)\W*$")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def by_format(text: str | None) -> list[Span]:
    """(kind, start, end) of each identifier of a known format, by kind, then start.

    Matches of a kind don't overlap and are taken from the left; one that fails its check
    (parts over 255, digit count, Luhn) is dropped with its text.
    """
    spans: list[Span] = []
    if not text or not _TELLING.search(text):
        return spans
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name and (domain := _DOMAIN.match(text, at)):
            spans.append(("email", at - name, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = re.sub(r"[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", m.start(), m.end()))
    spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def mentions(text: str | None) -> list[tuple[str | None, int, int, str, str]]:
    """(kind or None, start, end, pattern, instance) of everything that looks like an identifier.

    Access tokens are of the kind ``other``.
    The pattern is the two words before it, in lower case; without them it is empty. Groups
    that hold digits and follow each other across single spaces, brackets and hyphens are one
    mention. Each of them is also a mention by itself, without a pattern, because the groups
    may be identifiers of their own.
    """
    known = by_format(text)
    found: list[tuple[str | None, int, int]] = list(known)
    parts: list[tuple[int, int]] = []
    if text and _TELLING.search(text):
        for groups in _grouped(text, sorted((s, e) for _, s, e in known)):
            kind = OTHER if _TOKEN.fullmatch(text, *groups[0]) else None
            found.append((kind, *_with_brackets(text, groups[0][0], groups[-1][1])))
            parts += groups if len(groups) > 1 else []
    out = []
    for kind, start, end in found:
        words = _WORDS_BEFORE.search(text, max(0, start - 60), start)
        out.append((kind, start, end, " ".join(words.groups()).lower() if words else "", text[start:end]))
    return out + [(None, start, end, "", text[start:end]) for start, end in parts]


def _grouped(text: str, covered: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The groups (start, end) of each identifier outside the spans ``covered``."""
    out: list[list[tuple[int, int]]] = []
    i, digits = 0, None
    for m in _LOOKALIKE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".-"))
        while i < len(covered) and covered[i][1] <= start:
            i += 1
        if i < len(covered) and covered[i][0] < end or not _WORD.search(text, start, end):
            continue
        token = _TOKEN.fullmatch(text, start, end)
        if digits and not token and _BETWEEN.fullmatch(text, out[-1][-1][1], start) and _DIGIT.search(text, start, end):
            out[-1].append((start, end))
        else:
            out.append([(start, end)])
            digits = not token and _DIGIT.search(text, start, end)
    return out


def _with_brackets(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the bracket just outside it whose other half is inside."""
    more = text.count("(", start, end) - text.count(")", start, end)
    return start - (more < 0 and text[start - 1 : start] == "("), end + (more > 0 and text[end : end + 1] == ")")


def _mentions_of(text: str | Column) -> Column:
    kind = "array<struct<kind: string, start: int, end: int, pattern: string, instance: string>>"

    @F.pandas_udf(kind)
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([mentions(t) for t in text], dtype=object)

    return find(text)


def discoveries(found: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, accept: float = ACCEPT) -> DataFrame:
    """instance and pattern of the mentions of unknown format that good patterns vouch for.

    With an empty pattern the instance counts wherever it stands. Short instances that mostly
    follow other patterns count only after those that vouch for them.
    ``found`` has kind, pattern and instance, one row a mention. Accepted instances count as
    known from then on and may lend their other patterns support, until no new one is accepted.
    Both sides are aggregated before they meet, so a frequent pattern or a much copied
    identifier is one row a task.
    """
    edges = materialize(
        found.where("pattern != ''").groupBy("pattern", "instance").agg(F.max(F.col("kind").isNotNull()).alias("known"))
        .withColumn("accepted", F.lit(False)))
    while True:
        # Only patterns that known identifiers support can vouch for anything.
        supported = edges.groupBy("pattern").agg(F.count_if("known").alias("n_known"), F.count(F.lit(1)).alias("n")).where(F.col("n_known") >= support)
        patterns = supported.select("pattern", (F.col("n_known") / F.col("n")).alias("trust"))
        for _ in range(rounds - 1):
            instances = _vouched(edges, patterns)
            patterns = materialize(
                edges.join(supported.select("pattern"), "pattern").join(instances, "instance", "left")
                .groupBy("pattern").agg(F.avg(F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))).alias("trust")))
        new = materialize(_vouched(edges, patterns).where(F.col("score") >= accept).select("instance", F.lit(True).alias("new")))
        if new.isEmpty():
            break
        is_new = F.coalesce("new", F.lit(False))
        edges = materialize(edges.join(new, "instance", "left").select(
            "pattern", "instance", (F.col("known") | is_new).alias("known"), (F.col("accepted") | is_new).alias("accepted")))
    seen = edges.where("accepted").join(supported.select("pattern", F.lit(True).alias("good")), "pattern", "left")
    distinctive = F.length("instance") >= DISTINCTIVE
    anywhere = seen.groupBy("instance").agg((2 * F.count_if("good") >= F.count(F.lit(1))).alias("mostly")).where(distinctive | F.col("mostly"))
    # The first group is what follows the pattern, so it identifies without the others as well.
    first = F.split("instance", r"[\s()]+")[0]
    names = F.array("instance", F.when(F.length(first) >= DISTINCTIVE, first).otherwise(F.col("instance")))
    return anywhere.select(F.explode(names).alias("instance"), F.lit("").alias("pattern")).union(seen.where(F.col("good") & ~distinctive).select("instance", "pattern"))


def _vouched(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Each unknown instance's score: the chance that not all of its patterns are wrong."""
    return edges.where(~F.col("known")).join(patterns, "pattern").groupBy("instance").agg(
        (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))).alias("score"))


def find_private(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns ``keep``, doc_id if not given) and the spans of every document.

    ``spans`` is an array of (kind, start, end), in code points, ordered by kind (email, ip,
    card, phone, other), then start. Null and empty texts have none; repeated rows each have
    theirs.
    """
    read = materialize(documents.select(
        F.struct(*(keep or ["doc_id"])).alias("row"), F.monotonically_increasing_id().alias("n"), _mentions_of("text").alias("m")))
    new = discoveries(read.select(F.explode("m").alias("m")).select("m.*"))
    unknown = read.select("n", F.explode(F.filter("m", lambda m: m["kind"].isNull())).alias("m"))
    places = F.explode(F.array(F.lit(""), F.col("m.pattern"))).alias("pattern")
    earlier = Window.partitionBy("n").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    more = (
        unknown.select("n", "m.start", "m.end", "m.instance", places).join(new, ["instance", "pattern"], "left_semi")
        # Neither a mention that was found twice nor a group inside a longer mention counts again.
        .withColumn("covered", F.max("end").over(earlier)).where("covered IS NULL OR covered < end")
        .groupBy("n").agg(F.sort_array(F.collect_list(F.struct(F.lit(OTHER).alias("kind"), "start", "end"))).alias("more"))
    )
    known = F.transform(F.filter("m", lambda m: m["kind"].isNotNull()),
                        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    # Tokens and discovered identifiers are one kind, in one order.
    others = F.sort_array(F.concat(F.filter(known, lambda m: m["kind"] == OTHER), "more"))
    spans = F.when(F.col("more").isNull(), known).otherwise(F.concat(F.filter(known, lambda m: m["kind"] != OTHER), others))
    return read.join(more, "n", "left").select("row", spans.alias("spans"))


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def redact(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_redact(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    return redact(text, spans)


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if text is None or not len(spans):
        return text
    out, done = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
