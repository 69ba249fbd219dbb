"""Byte-pair encoding in batched merge rounds, and decoding.

The symbols of many words lie in one flat array. In each round every word merges its
lowest-ranked pair, wherever that pair occurs in it; the ranks of new pairs are found by
binary search over the sorted keys of all merges. A word that has no pair left to merge
leaves the rounds. A word met before isn't encoded again: its ids are copied to every place
where it stands.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.llm import flat

NEVER = np.iinfo(np.int32).max
#: Encoded words that a process remembers at most; beyond this it starts anew.
MOST_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Merges and tokens of a byte-level BPE model in the `tokenizers` JSON format."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = np.int64(max([*ids.values(), *self.added.values()]) + 1)
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([ids[(a.removesuffix(end) if end else a) + b] for a, b in pairs], np.int64)
        keys = left * self.base + right
        order = np.argsort(keys)
        self.left, self.right, self.made = left, right, made.astype(np.int32)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.inner = np.zeros(256, np.int32)
        self.last = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.inner[byte], self.last[byte] = ids[letter], ids[letter + end]
        self.forget()
        self.tokens = [b""] * int(self.base)
        for token, k in ids.items():
            if token not in self.added:
                self.tokens[k] = bytes(letters[c] for c in (token.removesuffix(end) if end else token))
        for token, k in self.added.items():
            self.tokens[k] = token.encode()

    def forget(self) -> None:
        """Drop the words that are remembered."""
        self.known = np.zeros(0, np.uint64)
        self.known_ids = np.zeros(0, np.int32)
        self.known_size = np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NEVER where no merge joins it."""
        key = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def encode_words(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after the other, number of ids of each word); no word is empty."""
        ids = self.inner[data[flat.ranges(begin, length)]]
        end = np.cumsum(length)
        ids[end - 1] = self.last[data[begin + length - 1]]
        stays = np.ones(len(ids), bool)
        place = np.arange(len(ids), dtype=np.int32)
        word = np.repeat(np.arange(len(begin), dtype=np.int32), length)
        symbol = ids.copy()
        rank = np.full(len(ids), NEVER, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.rank(symbol[inside], symbol[inside + 1])
        while len(place):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
            going = np.flatnonzero(np.repeat(lowest != NEVER, size))
            if not len(going):
                break
            lowest = np.repeat(lowest, size)
            if len(going) < len(place):
                lowest, place, word, symbol, rank = (x[going] for x in (lowest, place, word, symbol, rank))
            hit = rank == lowest
            if (hit[1:] & hit[:-1]).any():  # as in "aaa": every other pair of such a run merges
                new = np.concatenate([[True], ~hit[:-1]]) & hit
                run = np.cumsum(new) - 1
                hit &= (np.arange(len(hit)) - np.flatnonzero(new)[np.maximum(run, 0)]) % 2 == 0
            at = np.flatnonzero(hit)
            symbol[at] = self.made[rank[at]]
            ids[place[at]] = symbol[at]
            stays[place[at + 1]] = False
            here = np.ones(len(place), bool)
            here[at + 1] = False
            here = np.flatnonzero(here)
            at -= np.arange(len(at))  # where the merged symbols stand once the others are gone
            place, word, symbol, rank = place[here], word[here], symbol[here], rank[here]
            changed = np.zeros(len(place), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            anew = np.flatnonzero(changed)
            rank[anew] = NEVER
            anew = anew[anew < len(word) - 1]
            anew = anew[word[anew] == word[anew + 1]]
            rank[anew] = self.rank(symbol[anew], symbol[anew + 1])
        return ids[stays], np.add.reduceat(stays, end - length, dtype=np.int64) if len(end) else end

    def encode_all(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `encode_words`, but only words not met before go through the merge rounds."""
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        form, words = pd.factorize(flat.word_hashes(data, begin, length))
        known = pd.Index(self.known).get_indexer(words)
        if (new := np.flatnonzero(known < 0)).size:
            if len(self.known) + len(new) > MOST_WORDS:
                self.forget()
                new = np.arange(len(words))
            one = np.empty(len(words), np.int64)
            one[form] = np.arange(len(form))
            ids, size = self.encode_words(data, begin[one[new]], length[one[new]])
            known[new] = len(self.known) + np.arange(len(new))
            self.known = np.append(self.known, words[new])
            self.known_ids, self.known_size = np.append(self.known_ids, ids), np.append(self.known_size, size)
        size = self.known_size[known]
        first = (np.cumsum(self.known_size) - self.known_size)[known]
        return self.known_ids[flat.ranges(first[form], size[form])], size[form]


def cut_added(data: np.ndarray, offsets: np.ndarray, added: dict[str, int]) -> tuple[np.ndarray, dict[int, int]]:
    """Offsets that also part the added tokens' own strings from the text, and {where one begins: id}."""
    whole, found = data.tobytes(), {}
    for token, k in added.items():
        at = whole.find(token.encode())
        while at >= 0:
            text = np.searchsorted(offsets, at, side="right")
            if at + len(token.encode()) <= offsets[text]:
                found[at] = (k, at + len(token.encode()))
            at = whole.find(token.encode(), at + 1)
    if not found:
        return offsets, {}
    cuts = [x for at, (_, end) in found.items() for x in (at, end)]
    return np.unique(np.concatenate([offsets, np.array(cuts, np.int64)])), {at: k for at, (k, _) in found.items()}


def encode_texts(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts one after the other, number of ids of each text)."""
    parts, special = cut_added(data, offsets, vocabulary.added)
    begin = flat.words_with_space(data, parts)
    length = np.diff(np.append(begin, len(data)))
    if special:
        at = np.array(sorted(special))
        own = parts[np.searchsorted(parts, at) + 1]
        inside = np.searchsorted(at, begin, side="right") - 1
        begin = np.sort(np.append(begin[(inside < 0) | (begin >= own[np.maximum(inside, 0)])], at))
        length = np.diff(np.append(begin, len(data)))
        plain = ~np.isin(begin, at)
        found, size = vocabulary.encode_all(data, begin[plain], length[plain])
        sizes = np.ones(len(begin), np.int64)
        sizes[plain] = size
        ids = np.empty(sizes.sum(), np.int64)
        first = np.cumsum(sizes) - sizes
        ids[flat.ranges(first[plain], size)] = found
        ids[first[~plain]] = [special[int(x)] for x in begin[~plain]]
    else:
        ids, sizes = vocabulary.encode_all(data, begin, length)
    total = np.concatenate([[0], np.cumsum(sizes)])
    return ids, np.diff(total[np.searchsorted(begin, offsets)])


@lru_cache(4)
def vocabulary_of(name: str) -> Vocabulary:
    """The vocabulary in a file that the session has sent to its executors."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def send_file(spark: SparkSession, path: str) -> str:
    """Send a file to every executor, once; returns the name that `vocabulary_of` takes."""
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode it again.

    `vocabulary` is the path of a byte-level BPE file of the `tokenizers` library. Returns
    doc_id, ids (array of int) and decoded (string), a row for each row of `docs`. A null or
    empty text has no ids and decodes to an empty text. Only doc_id and text are read, so
    other columns may have any name.
    """
    name = send_file(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary_of(name)
        for batch in batches:
            for first, end, data, offsets in flat.slices(flat.texts_of(batch.column(1))):
                ids, size = encode_texts(words, data, offsets)
                cut = np.concatenate([[0], np.cumsum(size)])
                back = [decode(words, ids[a:b]) for a, b in zip(cut[:-1], cut[1:])]
                lists = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists, pa.array(back)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")
