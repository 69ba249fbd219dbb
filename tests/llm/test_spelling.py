"""Spelling variants against a comparison of all words; all texts are made up."""

import random
from collections import Counter

import pytest

from cellmetry.llm import spelling
from tests.llm.helpers import ODD, documents, words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts: Counter) -> dict:
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        top = min(near, key=lambda w: (-counts[w], w), default=None)
        form = top if top and counts[top] >= 5 * n else None
        out[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return out


def test_variants_match_a_comparison_of_all_words(spark):
    chance = random.Random(3)
    pool = [w for w in words(7, 60) if len(w) > 5] + ["élanvital", "Élanvital", "élanvitalÿ", "aaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    texts = []
    for k in range(300):
        line = chance.choices(pool, weights=[5.0 ** -(i % 5) for i in range(len(pool))], k=60)
        for i in range(0, 60, 9):
            at = chance.randrange(len(line[i]))
            line[i] = line[i][:at] + chance.choice(["", "a", line[i][at] + "b"]) + line[i][at + 1 :]
        texts.append(" ".join(line).title() if k % 3 == 0 else "-".join(line))
    rows = list(enumerate([*texts, *ODD, texts[0]]))
    counts = Counter(w.translate(spelling.LOWER) for _, t in rows for w in spelling.RUN.findall(t or ""))
    wanted = variants(Counter({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}))
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.spelling_variants(documents(spark, rows)).collect()}
    assert got == wanted
    assert sum(row[0] is not None for row in got.values()) > 20
    assert any(row[0] not in (None, row[1]) for row in got.values())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_no_words(spark, rows):
    assert spelling.spelling_variants(documents(spark, rows)).collect() == []


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(words(1, 500)) + "é" * 90
    monkeypatch.setattr(spelling, "PIECE", 40)
    assert [w for p in spelling.pieces(text) for w in spelling.RUN.findall(p)] == spelling.RUN.findall(text)
