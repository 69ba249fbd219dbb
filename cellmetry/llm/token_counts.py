"""Token counts by finite-state transducers, without building the tokens.

Two deterministic transducers replace the tokenizer:

* The splitter reads characters and says where a new word begins. Texts are cut into chunks of
  equal width; a chunk's effect is a map from each state it may be entered in to the state it
  is left in. The maps of all chunks are computed side by side and composed by a parallel
  prefix scan, which gives every chunk its true entry state.
* The counter reads the bytes of a word. Each transition says by how much the number of tokens
  of the word so far changes. The last token of a prefix is the only one that ends it and may
  stand after the last token of the rest, so a state holds just what later bytes can still
  need: the starts from which a longer token may yet come, and the last token before each.
  States are compiled from the merges when a word first needs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmetry.llm import bpe, flat

#: Width of a chunk in bytes.
CHUNK = 128
#: The compiled states are dropped and built anew beyond this many, which bounds their memory.
MOST_STATES = 300_000

# What the splitter reads: the character's class, and for white space and apostrophes what follows.
LETTER, NUMBER, OTHER, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD, WHITE_INSIDE, ENDING_1, ENDING_2, NOTHING = range(9)
# Its states: between words, inside each kind of word, after a space that belongs to the next
# word, in a run of white space, and with one or two letters of an ending like 's to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINED, IN_WHITE, ONE_LEFT, TWO_LEFT = range(8)


@lru_cache(1)
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a word begins) for each symbol * 8 + state."""
    to, begins = np.tile(np.arange(8, dtype=np.uint8), 9), np.zeros(72, np.uint8)

    def rule(symbol: int, state: int, new: int, begin: bool) -> None:
        to[symbol * 8 + state], begins[symbol * 8 + state] = new, begin

    for symbol, own in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        for state in range(8):
            rule(symbol, state, own, state not in (own, JOINED))
    rule(LETTER, ONE_LEFT, FREE, False)
    rule(LETTER, TWO_LEFT, ONE_LEFT, False)
    for state in range(8):
        inside = state in (IN_OTHERS, JOINED)  # there an apostrophe is a sign like any other
        rule(ENDING_1, state, IN_OTHERS if inside else ONE_LEFT, not inside)
        rule(ENDING_2, state, IN_OTHERS if inside else TWO_LEFT, not inside)
        rule(SPACE_BEFORE_WORD, state, JOINED, True)
        rule(WHITE_BEFORE_WORD, state, FREE, True)
        rule(WHITE_INSIDE, state, IN_WHITE, state != IN_WHITE)
    return to, begins


def symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What the splitter reads at each byte; only the first byte of a character says something."""
    kind = flat.classes(data)
    out = np.array([OTHER, LETTER, NUMBER, WHITE_INSIDE, WHITE_INSIDE], np.uint8)[kind]
    inner = (data & 0xC0) == 0x80
    out[inner] = NOTHING
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    last = np.flatnonzero((kind[:-1] >= flat.SPACE) & (kind[1:] < flat.SPACE) & ~ends[1:-1])
    space = kind[last] == flat.SPACE
    while (back := inner[last]).any():
        last = last - back
    out[last] = np.where(space, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD)
    mark = np.flatnonzero(data == ord("'"))
    after = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = after[mark + 1], after[mark + 2]
    inside = ~ends[mark + 1]
    both = inside & ~np.append(ends, True)[mark + 2]
    for ending in flat.ENDINGS:
        if len(ending) == 1:
            out[mark[inside & (one == ord(ending))]] = ENDING_1
        else:
            out[mark[both & (one == ord(ending[0])) & (two == ord(ending[1]))]] = ENDING_2
    return out


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, by composing the splitter's chunk maps."""
    to, begins = splitter()
    length = np.diff(offsets)
    chunks = -(-length // CHUNK)
    first = np.cumsum(chunks) - chunks
    number = np.arange(chunks.sum()) - np.repeat(first, chunks)  # of the chunk in its text
    if not len(number):
        return np.zeros(0, np.int64)
    start = np.repeat(offsets[:-1], chunks) + number * CHUNK
    end = np.minimum(start + CHUNK, np.repeat(offsets[1:], chunks))
    read = np.append(symbols(data, offsets), np.uint8(NOTHING))
    steps = np.empty((CHUNK, len(start)), np.uint8)
    for k in range(CHUNK):
        steps[k] = read[np.where(start + k < end, start + k, len(data))] * 8
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], len(start), 1)
    for step in steps:
        maps = to[maps + step]
    reach = 1
    while (at := np.flatnonzero(number >= reach)).size:
        maps[:, at] = maps[maps[:, at - reach], at]  # enter each map where the one `reach` chunks before it leads
        reach *= 2
    state = np.full(len(start), FREE, np.uint8)
    later = np.flatnonzero(number)
    state[later] = maps[FREE, later - 1]
    found = np.zeros(len(data) + 1, np.uint8)
    for k, step in enumerate(steps):
        now = state + step
        hit = np.flatnonzero(begins[now])
        found[start[hit] + k] = 1
        state = to[now]
    return np.flatnonzero(found)


class Counter:
    """The counting transducer of a vocabulary, compiled as words need it."""

    def __init__(self, vocabulary: bpe.Vocabulary) -> None:
        self.merge = {(int(a), int(b)): k for k, (a, b) in enumerate(zip(vocabulary.left, vocabulary.right))}
        self.parts = {int(c): (int(a), int(b), k) for k, (a, b, c) in enumerate(zip(vocabulary.left, vocabulary.right, vocabulary.made))}
        self.ids = {t: k for k, t in enumerate(vocabulary.tokens) if t and k not in set(vocabulary.added.values())}
        self.beginnings = {t[:k] for t in self.ids for k in range(1, len(t))}
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states but the first."""
        self.may_follow: dict[tuple[int, int], bool] = {}
        self.states: list[tuple[bytes, tuple[tuple[int, int, int], ...]]] = [(b"", ((0, -1, 0),))]
        self.numbers = {self.states[0]: 0}
        self.used, self.size = 0, 1 << 16
        self.keys = np.full(self.size, -1, np.int64)
        self.to, self.change = np.zeros(self.size, np.int32), np.zeros(self.size, np.int8)

    def edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The symbols that stand at one end of a token while it is merged, each with the rank that ends it."""
        out, until = [], bpe.NEVER
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out[::-1]
            a, b, until = self.parts[token]
            token = b if right else a

    def follows(self, a: int, b: int) -> bool:
        """Whether the bytes of tokens a and b, encoded together, give just these two.

        They don't if, at some point of the merging, the symbols that meet are merged before
        either is merged with its own neighbour; of equal ranks the left pair goes first.
        """
        if (a, b) not in self.may_follow:
            left, right = self.edge(a, True), self.edge(b, False)
            i = k = 0
            apart = True
            while apart:
                (x, x_until), (y, y_until) = left[i], right[k]
                rank = self.merge.get((x, y), bpe.NEVER)
                apart = not (rank < x_until and rank <= y_until and rank < bpe.NEVER)
                if x_until == y_until == bpe.NEVER:
                    break
                i, k = (i + 1, k) if x_until <= y_until else (i, k + 1)
            self.may_follow[a, b] = apart
        return self.may_follow[a, b]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition from a state on a byte."""
        tail, starts = self.states[state]
        tail += bytes([byte])
        token = gain = -1
        for back, before, behind in starts:
            token = self.ids.get(tail[len(tail) - 1 - back :], -1)
            if token >= 0 and (before < 0 or self.follows(before, token)):
                gain = behind + 1
                break
        new = [(back + 1, before, behind - gain) for back, before, behind in starts if tail[len(tail) - 1 - back :] in self.beginnings]
        longest = new[0][0] if new else 0
        made = (tail[len(tail) - longest :], (*new, (0, token, 0)))
        if made not in self.numbers:
            self.numbers[made] = len(self.states)
            self.states.append(made)
        if 2 * self.used > self.size:
            old = self.keys >= 0
            kept = self.keys[old], self.to[old], self.change[old]
            self.size *= 4
            self.keys = np.full(self.size, -1, np.int64)
            self.to, self.change = np.zeros(self.size, np.int32), np.zeros(self.size, np.int8)
            for key, to, change in zip(*(x.tolist() for x in kept)):
                self.put(key, to, change)
        self.put(state << 8 | byte, self.numbers[made], gain)
        self.used += 1

    def put(self, key: int, to: int, change: int) -> None:
        """Store a transition in the first free place from its own on."""
        at = (key * 0x9E3779B1 >> 7) & self.size - 1
        while self.keys[at] >= 0:
            at = at + 1 & self.size - 1
        self.keys[at], self.to[at], self.change[at] = key, to, change

    def find(self, key: np.ndarray) -> np.ndarray:
        """Where each transition is stored, -1 for those not compiled yet."""
        at = (key * 0x9E3779B1 >> 7) & self.size - 1
        found = self.keys[at]
        open_ = np.flatnonzero((found != key) & (found >= 0))
        while len(open_):
            at[open_] = at[open_] + 1 & self.size - 1
            found[open_] = self.keys[at[open_]]
            open_ = open_[(found[open_] != key[open_]) & (found[open_] >= 0)]
        return np.where(found == key, at, -1)

    def count(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Number of tokens of each word; all words take their next byte together."""
        if len(self.states) > MOST_STATES:
            self.clear()
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        state, total = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        going = len(begin)
        for k in range(int(length[0]) if going else 0):
            while length[going - 1] <= k:
                going = int(np.searchsorted(-length, -k, side="left"))
            key = state[:going] << 8 | data[begin[:going] + k]
            at = self.find(key)
            if (missing := at < 0).any():
                for new in np.unique(key[missing]).tolist():
                    self.compile(new >> 8, new & 255)
                at = self.find(key)
            state[:going] = self.to[at]
            total[:going] += self.change[at]
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(2)
def counter_of(name: str) -> Counter:
    """The counter of a vocabulary file that the session has sent to its executors."""
    return Counter(bpe.vocabulary_of(name))


def count_texts(counter: Counter, added: dict[str, int], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of tokens of each text."""
    parts, special = bpe.cut_added(data, offsets, added)
    begin = word_starts(data, parts)
    length = np.diff(np.append(begin, len(data)))
    if not len(begin):
        return np.zeros(len(offsets) - 1, np.int64)
    form, one = flat.distinct_words(data, begin, length)
    total = np.concatenate([[0], np.cumsum(counter.count(data, begin[one], length[one])[form])])
    part = np.diff(total[np.searchsorted(begin, parts)])
    if special:  # an added token's own string is one token
        part[np.searchsorted(parts, np.array(sorted(special)))] = 1
        total = np.concatenate([[0], np.cumsum(part)])
        return np.diff(total[np.searchsorted(parts, offsets)])
    return part


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every text.

    `vocabulary` is the path of a byte-level BPE file of the `tokenizers` library. Returns
    doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens), a row for each row of
    `docs`. A null text counts as an empty one, with 0 bytes and tokens. Other columns than
    doc_id and text are not read.
    """
    name = bpe.send_file(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, added = counter_of(name), bpe.vocabulary_of(name).added
        for batch in batches:
            found = [(count_texts(counter, added, data, offsets), np.diff(offsets)) for _, _, data, offsets in flat.slices(flat.texts_of(batch.column(1)))]
            tokens, size = (np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
