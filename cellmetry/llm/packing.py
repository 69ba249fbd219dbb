"""Pack documents into as few token sequences of a fixed length as a genetic search finds.

Documents longer than a sequence are cut; the pieces are items of a bin-packing problem. A
grouping genetic algorithm solves it, whose genes are whole sequences: a child takes its
second parent's well-filled sequences whole, drops those of the first parent that hold the
same pieces, and puts the pieces displaced thereby where they fit best.

Pieces are dealt at random to islands of bounded size, one task each. After an epoch the
filled sequences of an island's best packing are settled. What the others hold migrates to
fewer islands, where it arrives in its sequences, as an elite that competes with new packings.
"""

from __future__ import annotations

import random
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import bpe, flat
from cellmetry.llm.stored import stored

#: Pieces that one island packs, on average.
ISLAND = 4096
#: Epochs; pieces migrate between them.
EPOCHS = 4
#: Packings that live on an island at a time, and children it makes in an epoch.
POPULATION, CHILDREN = 6, 30
#: A sequence with at most this share of its length free is settled before the last epoch.
SLACK = 1 / 512


def normal(text: str) -> str:
    """Composed and lower-cased, letter by letter."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def encode_plain(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text under a lower-case word vocabulary."""
    column = pa.array([normal(x) for x in texts], pa.large_string())
    out = []
    for _, _, data, offsets in flat.slices(column):
        begin, end = flat.words_without_space(data, offsets)
        ids, size = vocabulary.encode_all(data, begin, end - begin)
        total = np.concatenate([[0], np.cumsum(size)])
        cut = total[np.searchsorted(begin, offsets)]
        out += [ids[a:b] for a, b in zip(cut[:-1], cut[1:])]
    return out


def encode(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """As `encode_plain`, with one id for each added token's own string."""
    if not vocabulary.added:
        return encode_plain(vocabulary, texts)
    special = re.compile("(" + "|".join(map(re.escape, vocabulary.added)) + ")")
    parts = [special.split(x) for x in texts]
    plain = iter(encode_plain(vocabulary, [x for own in parts for x in own[::2]]))
    one = {x: np.array([k], np.int32) for x, k in vocabulary.added.items()}
    return [next(plain) if len(own) == 1 else np.concatenate([one[x] if k % 2 else next(plain) for k, x in enumerate(own)]) for own in parts]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32."""
    name = bpe.send_file(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bpe.vocabulary_of(name)
        for batch in batches:
            texts = flat.texts_of(batch.column(1))
            rows: list[tuple[int, int, int, int, int]] = []
            for first, end, _, _ in flat.slices(texts):
                for row, ids in enumerate(encode(words, texts.slice(first, end - first).to_pylist()), first):
                    raw = np.append(ids, 0).astype("<u4").tobytes()
                    for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                        part = raw[start : start + 4 * capacity]
                        rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Sequences, each a list of pieces, with the room that is left in each."""

    def __init__(self, length: list[int], capacity: int, bins: list[list[int]] = ()) -> None:
        self.length, self.capacity = length, capacity
        self.bins = [list(b) for b in bins]
        self.free = [capacity - sum(length[i] for i in b) for b in self.bins]

    def fit(self, pieces: list[int]) -> Packing:
        """Put each piece where the least room stays, in the order given."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_ = 0  # bit r is set if a sequence has room r
        for b, room in enumerate(self.free):
            by_room[room].append(b)
            open_ |= 1 << room
        for i in pieces:
            need = self.length[i]
            if fits := open_ >> need:
                room = need + (fits & -fits).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    open_ ^= 1 << room
            else:
                b, room = len(self.bins), self.capacity
                self.bins.append([])
                self.free.append(room)
            self.bins[b].append(i)
            self.free[b] = room = room - need
            by_room[room].append(b)
            open_ |= 1 << room
        return self

    def worth(self) -> tuple[int, int]:
        """Fewer sequences are better; of as many, those whose room lies together."""
        return -len(self.bins), sum(room * room for room in self.free)


def cross(one: Packing, two: Packing, chance: random.Random) -> Packing:
    """A child of `one` with about half of the well-filled sequences of `two`."""
    limit = sorted(two.free)[len(two.free) // 2]
    taken = [b for b, room in zip(two.bins, two.free) if room <= limit and chance.random() < 0.5]
    held = {i for b in taken for i in b}
    kept, displaced = [], []
    for b in one.bins:
        if held.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in held]
    loose = sorted(range(len(kept)), key=lambda k: sum(one.length[i] for i in kept[k]))[: 1 + len(kept) // 50]
    for k in sorted(loose, reverse=True):  # mutation: the emptiest sequences are dealt out as well
        displaced += kept.pop(k)
    displaced.sort(key=one.length.__getitem__, reverse=True)
    return Packing(one.length, one.capacity, taken + kept).fit(displaced)


def evolve(length: list[int], capacity: int, elite: list[list[int]], seed: int) -> Packing:
    """The best packing found of the pieces, given sequences that hold some of them already."""
    chance = random.Random(seed)
    falling = sorted(range(len(length)), key=length.__getitem__, reverse=True)
    held = {i for b in elite for i in b}
    people = [Packing(length, capacity, elite).fit([i for i in falling if i not in held]), Packing(length, capacity).fit(falling)]
    while len(people) < POPULATION:  # nearly falling order, so that packings differ
        near = sorted(range(len(length)), key=lambda i: length[i] * chance.uniform(0.8, 1), reverse=True)
        people.append(Packing(length, capacity).fit(near))
    fewest = -(-sum(length) // capacity)
    people.sort(key=Packing.worth, reverse=True)
    for _ in range(CHILDREN):
        if len(people[0].bins) == fewest:
            break
        one, two = chance.sample(people, 2)
        people[-1] = cross(one, two, chance)
        people.sort(key=Packing.worth, reverse=True)
    return people[0]


def islander(capacity: int, epoch: int, final: bool) -> Callable[[tuple[int], pd.DataFrame], pd.DataFrame]:
    """What one island does in an epoch with the pieces dealt to it."""

    def island(key: tuple[int], own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["length", "ids_crc32"], kind="stable", ignore_index=True).drop(columns="island")
        length = own["length"].tolist()
        part = [i for i, n in enumerate(length) if n < capacity]
        elite = [b.tolist() for b in own.loc[part].groupby("sequence_id").indices.values()]
        best = evolve([length[i] for i in part], capacity, elite, int(key[0]))
        bins = [[i] for i, n in enumerate(length) if n == capacity] + [[part[k] for k in b] for b in best.bins]
        order = np.array([i for b in bins for i in b])
        size = np.array([len(b) for b in bins])
        before = np.cumsum(own["length"].to_numpy()[order]) - own["length"].to_numpy()[order]
        first = np.cumsum(size) - size
        filled = np.diff(np.append(before[first], sum(length)))
        columns = {
            "sequence_id": (int(key[0]) * EPOCHS + epoch << 24) + np.repeat(np.arange(len(bins)), size),
            "offset": before - np.repeat(before[first], size),
            "settled": np.repeat(final | (capacity - filled <= capacity * SLACK), size),
        }
        for name, values in columns.items():
            own[name] = values[np.argsort(order)]
        return own

    return island


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of at most `capacity` and an `ids_crc32`."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, settled boolean"
    rows = stored(pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long"), "settled": F.lit(False)}))
    done = rows.limit(0)
    for epoch in range(EPOCHS):
        if not (islands := -(-rows.count() // ISLAND)):
            break
        final = islands == 1 or epoch == EPOCHS - 1
        sequence = F.coalesce("sequence_id", F.monotonically_increasing_id())  # what lies together stays together
        dealt = rows.withColumn("island", F.pmod(F.xxhash64(sequence), F.lit(islands)))
        packed = stored(dealt.groupBy("island").applyInPandas(islander(capacity, epoch, final), schema))
        done, rows = done.union(packed.filter("settled")), packed.filter("not settled")
    return done.drop("settled")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    `vocabulary` is the path of a lower-case word BPE file of the `tokenizers` library. A document
    is its ids and a closing id 0, so a null or empty text is that one id. Only documents longer
    than `capacity` are cut, into pieces of that length; the last may be shorter. Returns doc_id,
    piece (from 0), start (ids of the document before it), length, ids_crc32, sequence_id and
    offset (ids of the sequence before it), a row for each piece. Rows that share a doc_id, or
    have none, are documents of their own. Other columns than doc_id and text aren't read.
    """
    return pack(token_pieces(docs, vocabulary, capacity), capacity)
