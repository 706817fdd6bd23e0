"""Collocations against a count of every phrase, and on odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from meterlake.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, n string, words string"


def expected(rows, longest, at_least, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + m]) for i in range(len(words)) for m in range(1, longest + 1) if i + m <= len(words))
    out = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        found = []
        for p, a in often.items():
            inside = any(len(q) > len(p) and 2 * b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items())
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def compare(spark, rows, longest=3, at_least=4, top=2000):
    docs = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in C.collocations(docs, longest, at_least, top).collect())
    assert got == expected(rows, longest, at_least, top)
    return got


def test_phrases_equal_a_count_of_all_phrases(spark):
    rng = random.Random(8)
    words = ["the", "The", "of", "New", "York", "city", "ÉTÉ", "été", "a b", "\x1c", "zu", "x-y", "𝔘"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ; ", "!?"]
    text = lambda n: "".join(rng.choice(words[: rng.choice((4, 13))]) + rng.choice(gaps) for _ in range(n))
    rows = [(text(rng.randrange(1, 90)), rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [(None, "en"), ("", None), (" . , ", "fr"), (text(9000), "en"), ("ha " * 500, "en"), rows[0], rows[0]]
    assert len(compare(spark, rows)) > 30
    compare(spark, rows, longest=5, at_least=3, top=7)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_037_000_507, 3_037_000_511, 9_007_199_254_740
    row = spark.range(1).select(C.cut_score(*(C.F.lit(x) for x in (a, left, right))).alias("s")).first()
    assert row.s == 1_000_000 * a * a // (left * right)
