"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter

import pytest

from ridecount.llm import phrases


def brute_force(rows, least, best):
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i : i + n]) for p, b in candidates.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
               if 100 * b >= 80 * f[(p[0], *p[i : i + n])]}
    out = []
    for p, a in candidates.items():
        if p not in covered:
            cuts = [(2_000_000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[(p[0], *p[k + 1 :])]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if best is None or place[lang] <= best:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["Of", "the", "old", "town", "hall", "É", "été", "日本", "a b", "x", "THE", " "]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for _ in range(draw.randrange(60))),
             draw.choice(["en", "fr", None, "und"])) for _ in range(300)]
    return rows + [("new york city " * 3000, "en"), (None, "en"), ("", None), ("only.one;word", "de")] + [("same text again", "en")] * 40


@pytest.mark.parametrize("least, best", [(3, None), (30, 7)])
def test_phrases_match_brute_force(spark, monkeypatch, rows, least, best):
    monkeypatch.setattr(phrases, "TABLE_BITS", 1 << 12)  # chance hits must not matter
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "2 AS word").repartition(4)
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, least, best=best).collect())
    assert found == sorted(brute_force(rows, least, best)) and len(found) > 10
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
