"""Tokens against the library whose files are read."""

import os

import pytest
from tokenizers import Tokenizer

from cellmetry.llm import bpe, packing, token_counts
from tests.llm.helpers import ODD, documents, prose

TEXTS = [*ODD, *(prose(k, 60) for k in range(5)), ODD[5]]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def library(folder, name):
    return Tokenizer.from_file(f"{folder}/{name}")


def test_ids_and_decoded_texts(spark, folder):
    own = library(folder, "byte_bpe_50k.json")
    got = bpe.encode_decode(documents(spark, enumerate(TEXTS)), f"{folder}/byte_bpe_50k.json").collect()
    assert len(got) == len(TEXTS)
    for row in got:
        ids = own.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_counts(spark, folder):
    own = library(folder, "byte_bpe_50k.json")
    got = token_counts.count_tokens(documents(spark, enumerate(TEXTS)), f"{folder}/byte_bpe_50k.json", limit=100).collect()
    for row in got:
        text = TEXTS[row.doc_id] or ""
        many = len(own.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), many, many > 100)


def test_packing_keeps_every_token_and_wastes_little(spark, folder):
    own = library(folder, "word_bpe_49k.json")
    texts = [*TEXTS, *(prose(k, 3 + 7 * k % 90) for k in range(60))]
    got = packing.pack_documents(documents(spark, enumerate(texts)), f"{folder}/word_bpe_49k.json", 128).toPandas()
    length = {k: len(own.encode(x or "", add_special_tokens=False).ids) + 1 for k, x in enumerate(texts)}
    assert got.groupby("doc_id").length.sum().to_dict() == length
    assert (got.start == got.piece * 128).all()
    for _, own_rows in got.sort_values("offset").groupby("sequence_id"):
        assert own_rows.offset.tolist() == [0, *own_rows.length.cumsum()[:-1]]
        assert own_rows.length.sum() <= 128
    assert got.sequence_id.nunique() <= -(-sum(length.values()) // 128) + 2


def test_empty_tables(spark, folder):
    none = documents(spark, [])
    assert bpe.encode_decode(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert packing.pack_documents(none, f"{folder}/word_bpe_49k.json", 128).count() == 0
