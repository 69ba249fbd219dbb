"""Spelling variants: words that differ by one letter from a much more common word.

Letters are hashed to a few symbols. Words one edit apart stay at most one edit apart when
written in these symbols, and a short alphabet keeps a word's edits few. So all edits of every
reduced word are joined with the reduced vocabulary, and the words themselves decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import flat
from cellmetry.llm.stored import stored

#: Letters of words: a to z and the Latin-1 range from A with grave accent on.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
BREAK = re.compile(r"[^A-Za-zÀ-ÿ]")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Characters that are split at a time, and words that a task counts before it passes them on.
PIECE, HELD = 1 << 20, 1 << 19


def pieces(text: str) -> Iterator[str]:
    """Parts of a long text that cut no word."""
    begin = 0
    while begin < len(text):
        stop = BREAK.search(text, begin + PIECE)
        end = stop.start() if stop else len(text)
        yield text[begin:end]
        begin = end


def word_counts(docs: DataFrame) -> DataFrame:
    """Each distinct word of the texts and n, how often it occurs; only A to Z are lower-cased.

    Null and empty texts have no words. Only the column text is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lowered: Counter[str] = Counter()
            for word, n in counts.items():
                lowered[word.translate(LOWER)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in flat.texts_of(batch.column(0)):
                for piece in pieces(text.as_py()):
                    counts.update(RUN.findall(piece))
                    if len(counts) > HELD:
                        yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def edits(word: Column, symbols: str) -> Column:
    """The word and all that one inserted, deleted or replaced symbol makes of it."""
    every = F.array(*map(F.lit, symbols))
    length = F.length(word)

    def at(end: Column, change: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(1), end), change)

    def put(i: Column, skipped: int) -> Column:
        return F.transform(every, lambda s: F.concat(F.substring(word, F.lit(1), i - 1), s, F.substring(word, i + skipped, length)))

    deleted = at(length, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length)))
    replaced, inserted = F.flatten(at(length, lambda i: put(i, 1))), F.flatten(at(length + 1, lambda i: put(i, 0)))
    return F.array_distinct(F.concat(deleted, replaced, inserted))


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """word, near and near_n for every two words that are one edit apart; `words` has word and n."""
    alphabet = LETTERS[:symbols]
    reduced = F.translate("word", LETTERS, "".join(alphabet[k % symbols] for k in range(len(LETTERS))))
    known = words.select(reduced.alias("reduced"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    asked = words.select("word", reduced.alias("own")).select("word", F.explode(edits(F.col("own"), alphabet)).alias("reduced"))
    return asked.join(known, "reduced").filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the links from word to form end. Each round doubles the links passed."""
    chains = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = stored(chains.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if chains.filter("moved").isEmpty():
            return chains.select("word", "root")
        chains = chains.drop("moved")


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Groups the texts' words with the common words that they are likely variants of.

    Takes words of at least `letters` letters that occur at least `least` times. Two are near if
    they differ by exactly one inserted, deleted or replaced letter. A word's form is its most
    frequent near word, of equal ones the first by code points, if that is at least `ratio` times as
    frequent as the word; else it has none. Returns word, form, root (where following
    the forms ends; the word itself without a form), n, n_near (number of near words) and form_n.
    """
    words = stored(word_counts(docs).filter((F.length("word") >= letters) & (F.col("n") >= least)))
    # So many symbols that the shortest words have about one reduced form each, and no more edits than that takes.
    symbols = min(max(4, int(words.count() ** (1 / letters))), 26)
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    most = -F.col("best.col1")
    close = most >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, F.col("best.near")).alias("form"), F.when(close, most).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
