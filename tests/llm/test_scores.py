"""Classifiers on held-out rows, and licences; all texts are made up, disguised insults included."""

import random
import zlib
from pathlib import Path

from cellmetry.llm import licenses, quality, toxicity
from cellmetry.llm.labelled import held_out, labelled_sample
from tests.llm.helpers import ODD, documents, prose


def labelled(spark, bad):
    """400 documents, every third labelled 1 for `bad`, and odd ones without a label."""
    rows = [(k, bad(prose(k, 60), k) if k % 3 == 0 else prose(k, 60)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0), int(k % 3 == 0)) for k in range(400)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    return documents(spark, rows + [(1000 + k, x) for k, x in enumerate(ODD)]), labels


def accuracy(scored, good):
    own = [r for r in scored.collect() if r.doc_id < 400]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in own)
    held = [r for r in own if r.held_out]
    return sum(r.predicted == good(r.doc_id) for r in held) / len(held)


def test_quality(spark):
    docs, labels = labelled(spark, lambda text, k: text.upper().replace(" ", "!! "))
    network = quality.train(docs, labels)
    scored = quality.score_quality(docs, network)
    assert scored.count() == 400 + len(ODD)
    assert accuracy(scored, lambda k: int(k % 3 != 0)) >= 0.95
    kept = quality.keep_good(docs, network)
    assert kept.columns == docs.columns and 250 <= kept.filter("doc_id < 400").count() <= 290


def test_quality_is_learned_from_texts_beyond_the_first_sample(spark):
    docs, labels = labelled(spark, lambda text, k: text.upper().replace(" ", "!! "))
    first = set(labelled_sample(docs, labels, "quality", 10)["text"])
    known = docs.filter(~held_out("doc_id") & (docs.doc_id < 400)).orderBy("doc_id").collect()
    other = next(r.doc_id for r in known if r.text not in first)
    every, without = (quality.train(x, labels, rows=10).weights for x in (docs, docs.filter(docs.doc_id != other)))
    assert any((every[k] != without[k]).any() for k in every)


def test_without_labels(spark):
    docs, labels = documents(spark, [(k, x) for k, x in enumerate(["Some text.", *ODD])]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()} == {0.5}
    assert {r.predicted for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()} == {0}


def test_toxicity_of_plain_and_disguised_words(spark):
    disguises = ["stupid", "stupid", "stupid", "5tup1d", "s t u p i d", "stuuuupid"]
    docs, labels = labelled(spark, lambda text, k: f"{text} {random.Random(k).choice(disguises)} {prose(k + 1, 9)}")
    judge = toxicity.train(docs, labels)
    scored = toxicity.score_toxicity(docs, judge)
    assert scored.count() == 400 + len(ODD)
    assert accuracy(scored, lambda k: int(k % 3 == 0)) >= 0.95
    kept = toxicity.drop_toxic(docs, judge)
    assert kept.columns == docs.columns and kept.filter("doc_id < 400").count() <= 270


def test_toxicity_is_learned_from_long_texts(spark):
    long = "la lo " * 4000
    docs = documents(spark, [(k, f"{long}{prose(k, 9)} {'stupid' if k % 3 == 0 else ''}") for k in range(120)] + [(1000, "how stupid"), (1001, "how nice")])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(120)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    assert {r.doc_id: r.predicted for r in scored.filter("doc_id >= 1000").collect()} == {1000: 1, 1001: 0}


def test_words_spaced_out_beside_short_ones():
    plain = "what a stupid idea you are a loser this is an old house and it is a good day to read a book".split()
    judge = toxicity.Judge(toxicity.LetterModel(plain), 0.1)
    for text, word in [("what a s t u p i d idea", "stupid"), ("you are a l o s e r.", "loser"), ("$ t u p ! d", "stupid"), ("s-t-u-p-i-d", "stupid")]:
        assert word in judge.tokens(text)
    for gap in ("  ", "\n", "/", "*"):
        assert "stupid" in judge.tokens(f"what a {gap.join('stupid')} idea")
    assert judge.plain("st" + "u" * 60 + "pid") == "stupid"
    assert [judge.plain(x) for x in ("stuupid", "st.upid", "good", "book", "st_uu-p1d")] == ["stupid", "stupid", "good", "book", "stupid"]
    assert "stupid" in {judge.plain(x) for x in judge.tokens("you.are.a.5tup1d.house.and.a.l0ser.forever.more")}


def test_licenses(spark):
    mit = dict(reversed(licenses.KNOWN[:1]))["MIT"]
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{mit.replace(' ', '  ').upper()}"), (2, "text\nReleased under the MIT Licence\nmore"), (3, f"{mit} and more"), (4, "© Somebody\nLicensed under CC BY-NC 4.0."), *((10 + k, x) for k, x in enumerate(ODD))]
    got = {(r.doc_id, r.license_id, r.whole, r.n_lines) for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert got == {(1, "MIT", True, 0), (2, "MIT", False, 1), (4, "CC-BY-NC-4.0", True, 1)}
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_full_license_files(spark):
    mit, bsd = licenses.KNOWN[0][1], dict(licenses.KNOWN)["BSD-3-Clause"]
    named = bsd.replace("the copyright holder nor", "Example Works nor").replace("1. ", "* ").replace("above copyright", "above\n  copyright")
    rows = [(1, f"The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n{mit}"), (2, "MIT License\n\n" + "\n".join(mit.split())), (3, f"BSD 3-Clause License\n\n(c) Somebody\n{named}")]
    wanted = {(1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause")}
    texts = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0"}
    for k, (name, license_id) in enumerate(texts.items()):
        if (path := Path("/usr/share/common-licenses", name)).exists():
            rows.append((10 + k, path.read_text()))
            wanted.add((10 + k, license_id))
    got = {(r.doc_id, r.license_id) for r in licenses.scan_licenses(documents(spark, rows)).filter("whole").collect()}
    assert got == wanted


def test_licenses_beside_endless_lines(spark):
    long = ["0 ", "the ", "3-clause ", "copyright ", "- "]
    rows = [(k, f"{x * 1_000_000}\nLicensed under the MIT License.") for k, x in enumerate(long)]
    got = licenses.scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license_id) for r in got) == [(k, "MIT") for k in range(len(long))]


def test_each_license_has_one_id(spark):
    ids = {r.license_id for r in licenses.known_licenses(spark).collect()}
    assert not {x.removesuffix("-only") for x in ids if x.endswith("-only")} & ids


def test_only_words_that_can_be_telling_are_restored(monkeypatch):
    judge = toxicity.Judge(toxicity.LetterModel(["stupid", "coffee", "happy", "summer"]), 0.1)
    judge.evidence = {"stup-": 0.9}
    restored, restore = [], judge.letters.restore
    monkeypatch.setattr(judge.letters, "restore", lambda signs, **more: restored.append(signs) or restore(signs, **more))
    assert judge.score("coffee in a happy summer") == 0.1 and restored == []
    assert judge.score("sstuupppid coffee") == 0.9 and restored == ["sstuupppid"]
