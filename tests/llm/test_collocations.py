"""Phrases against a plain count of all of them, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from cellsight.llm.collocations import collocations

DOCS = "lang string, text string, word string, a string"


def plain(docs: list[tuple], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text, *_ in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own.update(words[i:i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        cover: Counter = Counter()
        for p in candidates:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    cover[p[i:i + n]] = max(cover[p[i:i + n]], f[p])
        rows = []
        for p in candidates:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * cover[p] < 80 * f[p]:
                rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def invented(seed: int, n: int = 400) -> list[tuple]:
    draw = random.Random(seed)
    words = ["the", "of", "ÉTÉ", "New", "york", "city", "Hall", "a-b", "x", "(y)", "rare", "zwölf", "q", "r"]
    phrases = ["new York city hall", "the x of", "rare q r", "ÉTÉ zwölf", "a-b (y)"]
    rows = []
    for i in range(n):
        parts = draw.choices(phrases, k=draw.randint(0, 5)) + draw.choices(words, weights=range(14, 0, -1), k=draw.randint(0, 25))
        draw.shuffle(parts)
        text = "".join(p + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for p in parts)
        rows.append((draw.choice(["en", "en", "fr", None]), text, "clash", "clash"))
    return rows + [("en", None, "", ""), ("de", "", "", ""), ("de", "one", "", ""), ("en", "long " * 50_000, "", "")]


# few places make the search settle above many phrases; many make it go down to the last one
@pytest.mark.parametrize("top, least", [(3, 5), (12, 5), (2000, 3), (40, 30)])
def test_phrases_equal_a_plain_count(spark, top, least):
    docs = invented(top)
    got = collocations(spark.createDataFrame(docs, DOCS).repartition(5), top=top, least=least)
    assert sorted(map(tuple, got.collect())) == plain(docs, top, least)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
