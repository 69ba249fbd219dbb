"""Toxicity of documents whose words may be disguised.

Writing `1d10t`, `s t u p i d` or `looooser` is taken as noise on a channel: each sign could
stand for several letters, a mark inside a word for nothing, and a repeated letter for one or two. A language model of
letters, learned from the corpus's plain words, decides: the Viterbi algorithm finds the most
likely word in the lattice of all readings. A gap between single signs is either nothing or the
end of a word there. The restored words are then scored by how often
they and their stems stood in toxic and in other documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.labelled import held_out, labelled_texts
from cellmetry.llm.stored import stored, tidied

#: What a sign can stand for inside a word.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
#: Marks that may part or join words, and hide inside one.
INNER = "._-/"
#: Single letters or signs with gaps between them, at least four: spaced-out words.
SINGLE, GAP = r"(?:[^\W_]|[@$!|+€*])", r"(?:\s{1,3}|[._\-/*])"
SPACED = re.compile(rf"(?<![^\s\"'(\[]){SINGLE}(?:{GAP}{SINGLE}){{3,}}(?=[.,;:!?\"')\]…]*(?:\s|$))")
SINGLES = re.compile(rf"({SINGLE})(?:{GAP}|$)")
#: Marks around a word that are no part of it.
MARKS = ".,;:!?\"'()[]{}<>«»¿¡#%&*$-_|…“”‘’/\\"
RUN, DOUBLE = re.compile(r"(.)\1{2,}"), re.compile(r"(.)\1+")
#: What it costs to read a double letter as a single one, since few writers double letters by mistake.
DOUBLED = 3.0
#: Shortest and longest stem that is scored beside the whole word.
STEMS = (4, 6)
#: Fewest documents that say anything about a stem, and how many usual documents weigh against them: this many or,
#: since copies of a text say the same thing often, this share of all that are learned from.
DOUBT, DOUBT_SHARE = 20, 1 / 300
#: Distinct words whose scores a process remembers at most, and the longest word that can be disguised,
#: where a sign repeated more often counts twice.
MOST_WORDS, LONGEST_WORD = 300_000, 40
#: Words that teach the letter model. Their alphabets are small, and so is the table of what follows what.
PLAIN = rf"^[\p{{IsLatin}}\p{{IsGreek}}\p{{IsCyrillic}}]{{1,{LONGEST_WORD}}}$"


class LetterModel:
    """Probability of each letter after the two before it; `^` begins a word and `$` ends it."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self.three: Counter[str] = Counter()
        self.two: Counter[str] = Counter()
        self.costs: dict[str, float] = {}
        for word in words:
            line = f"^^{word}$"
            for k in range(2, len(line)):
                self.add(line[k - 2 : k + 1], 1)

    def add(self, three: str, many: int) -> None:
        """Count a letter after the two before it."""
        self.costs.clear()
        self.three[three] += many
        self.two[three[:2]] += many

    def cost(self, before: str, letter: str) -> float:
        """Minus the logarithm of the letter's probability."""
        three = before + letter
        if three not in self.costs:
            self.costs[three] = -math.log((self.three.get(three, 0) + 0.1) / (self.two.get(before, 0) + 5))
        return self.costs[three]

    def restore(self, signs: str, gaps: bool = False) -> str:
        """The likeliest word that the signs can stand for, or words if there are `gaps` between all signs."""
        paths = {"^^": (0.0, "")}  # by the last two letters: cost, text so far
        for sign, many in runs(signs):
            letters = [""] if sign in INNER else SIGNS.get(sign, sign)
            readings = [x for letter in letters for x in spellings(letter, many, gaps)]
            new: dict[str, tuple[float, str]] = {}
            for last, (cost, word) in paths.items():
                for reading in readings:
                    state, total = last, cost + DOUBLED * (many == 2 and len(reading) == 1)
                    for letter in reading:
                        total += self.cost(state, "$" if letter == " " else letter)
                        state = "^^" if letter == " " else state[1] + letter
                    if state not in new or total < new[state][0]:
                        new[state] = (total, word + reading)
            paths = new
        return min((cost + self.cost(last, "$"), word) for last, (cost, word) in paths.items())[1]


def spellings(letter: str, many: int, gaps: bool) -> list[str]:
    """What a letter that stands there `many` times can mean; a space ends a word."""
    out = [letter * n for n in range(many if gaps and many < 3 else 1, min(many, 2) + 1)]
    if gaps:
        out += [f"{letter} {letter}"] if many > 1 else []
        out += [f"{x} " for x in out]
    return out


def runs(signs: str) -> Iterator[tuple[str, int]]:
    """Each sign with how often it stands there in a row."""
    start = 0
    for k in range(1, len(signs) + 1):
        if k == len(signs) or signs[k] != signs[start]:
            yield signs[start], k - start
            start = k


def outline(word: str) -> str:
    """How a word begins if each letter counts once, however often it stands there in a row."""
    return DOUBLE.sub(r"\1", word)[:3]


def outlines(stems: Iterable[str]) -> set[str]:
    """The outlines of stems; those of all words that hold one begin with one of these."""
    return {outline(x.rstrip("-")) for x in stems}


class Judge:
    """Scores texts by their restored words."""

    def __init__(self, letters: LetterModel, share: float) -> None:
        self.letters, self.share = letters, share
        self.known: dict[str, float] = {}
        self.evidence = {}

    @property
    def evidence(self) -> dict[str, float]:
        """What each telling stem says: the share of toxic documents among those that hold it."""
        return self._evidence

    @evidence.setter
    def evidence(self, found: dict[str, float]) -> None:
        self._evidence, self.wanted = found, outlines(found)
        self.known.clear()

    def plain(self, token: str, wanted: set[str] | None = None) -> str:
        """The word that a token stands for.

        With `wanted`, some outlines, a word of letters alone that has none of them may keep its repeated letters.
        """
        word = token.strip(MARKS)
        if word.isalpha() and not DOUBLE.search(word):
            return word
        word = token.rstrip(MARKS).lstrip(".,;:?\"'()[]{}<>«»¿¡#%&-_…“”‘’/\\")
        if len(RUN.sub(r"\1\1", word)) > LONGEST_WORD or not any(map(str.isalpha, word)):
            return word
        if wanted is not None and word.isalpha():
            begin = outline(word)
            if not any(begin[:k] in wanted for k in (1, 2, 3)):
                return word
        return self.letters.restore(word)

    def stems(self, token: str, wanted: set[str] | None = None) -> list[str]:
        """The stems of a token's word, marked by a hyphen, and the word itself, each longer than the last.

        With `wanted`, some outlines, only stems that begin with one of them are sure to be right.
        """
        word = self.plain(token, wanted)
        return [*(word[:k] + "-" for k in range(STEMS[0], STEMS[1] + 1) if len(word) >= k), word] if len(word) > 2 else []

    def tokens(self, text: str) -> set[str]:
        """Distinct tokens of a text, the parts of joined ones, and the words that were spaced out."""
        text = text.lower()
        parted = text
        for mark in INNER:
            parted = parted.replace(mark, " ")
        out = {*text.split(), *parted.split()}
        for found in SPACED.findall(text):
            if any(map(str.isalpha, found)):
                out.update(self.letters.restore("".join(SINGLES.findall(found)), gaps=True).split())
        return out

    def word(self, token: str) -> float:
        """The evidence of a token's longest known stem."""
        return next((self.evidence[x] for x in reversed(self.stems(token, self.wanted)) if x in self.evidence), 0.0)

    def score(self, text: str) -> float:
        """Probability that the text is toxic: that of its strongest word, or the usual share."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        most, known = self.share, self.known
        for token in self.tokens(text):
            found = known.get(token)
            if found is None:
                found = known[token] = self.word(token)
            if found > most:
                most = found
        return most


def letter_model(docs: DataFrame) -> LetterModel:
    """Learn from the distinct plain words of all documents."""
    words = docs.select(F.explode(F.split(F.translate(F.lower("text"), "\t\n\r", "   "), " ")).alias("word")).distinct()
    plain = F.col("word").rlike(PLAIN) & ~F.col("word").rlike(RUN.pattern)
    line = F.concat(F.lit("^^"), "word", F.lit("$"))
    three = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda k: F.substring(line, k, F.lit(3)))
    model = LetterModel()
    with tidied(docs.sparkSession):
        counts = words.select(F.explode(F.when(plain, three)).alias("three")).groupBy("three").agg(F.count("*").alias("many")).collect()
    for row in counts:
        model.add(row.three, row.many)
    return model


def stem_counts(texts: DataFrame, judge: Judge, begins: set[str] | None = None) -> DataFrame:
    """How many toxic and how many other documents hold each stem; the empty stem stands for all documents.

    `texts` has text and label (0 or 1). With `begins`, only these stems and longer ones of their words are counted.
    """

    wanted = None if begins is None else outlines(begins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(known) > MOST_WORDS:
                    known.clear()
                held = {""}
                for token in judge.tokens(text):
                    if token not in known:
                        line = judge.stems(token, wanted)
                        first = 0 if begins is None else next((k for k, x in enumerate(line) if x in begins), len(line))
                        known[token] = line[first:]
                    held.update(known[token])
                seen[label].update(held)
            stems = list(seen[0] | seen[1])
            counts = [pa.array([seen[k][x] for x in stems], pa.int64()) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], ["stem", "toxic", "other"])

    found = texts.select("text", "label").mapInArrow(run, "stem string, toxic long, other long")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def evidence(counts: DataFrame, share: float) -> dict[str, float]:
    """Weigh stems by the share of toxic documents among those that hold them.

    Few documents say little, so the share is drawn towards the usual one. Stems that speak for
    toxicity are returned, and all longer ones that begin with such a stem, since these say more.
    """
    total = counts.filter("stem = ''").first()
    if total is None:
        return {}
    many = total.toxic + total.other
    doubt = max(DOUBT, many * DOUBT_SHARE)
    toxic = F.col("toxic") * (many * share / max(1, total.toxic))
    every = toxic + F.col("other") * (many * (1 - share) / max(1, total.other))
    chance = (toxic + doubt * share) / (every + doubt)
    weighed = counts.filter((F.col("stem") != "") & (every >= doubt)).select("stem", chance.alias("chance"))
    telling = weighed.filter(F.col("chance") > 2 * share).select(F.col("stem").alias("begin"))
    letters = F.rtrim("stem", F.lit("-"))
    begins = [F.concat(F.substring(letters, 1, k), F.lit("-")) for k in range(STEMS[0], STEMS[1] + 1)]
    longer = weighed.withColumn("begin", F.explode(F.array("stem", *begins))).join(telling, "begin", "left_semi")
    return {r.stem: r.chance for r in longer.select("stem", "chance").distinct().collect()}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Judge:
    """Learn from all labelled documents that are not held out, and letters from all documents.

    Rows without an id, a text or a label are left out; of rows that share an id, one is taken.
    """
    known = labels.filter(~held_out("doc_id")).select("doc_id", F.col(label).cast("int").alias("label"))
    usual = known.agg(F.avg("label")).first()[0] or 0.0
    judge = Judge(letter_model(docs), float(usual))

    def texts(*wanted: int) -> DataFrame:
        return labelled_texts(docs, known.filter(F.col("label").isin(*wanted)))

    # A stem that speaks for toxicity stands in enough toxic documents, so these tell what to look for in all.
    toxic = stored(stem_counts(texts(1), judge))
    if total := toxic.filter("stem = ''").first():
        often = toxic.filter((F.col("stem") != "") & (F.col("toxic") >= total.toxic * DOUBT_SHARE))
        judge.evidence = evidence(stored(stem_counts(texts(0, 1), judge, {r.stem for r in often.collect()})), judge.share)
    return judge


def score_toxicity(docs: DataFrame, judge: Judge, threshold: float = 0.5) -> DataFrame:
    """Score every whole text.

    Returns doc_id, held_out (whether the row was kept from learning), score (0 to 1, higher for
    toxic texts) and predicted (1 if the score is at least `threshold`), a row for each row of
    `docs`. A null or empty text has the score of a text without any telling word. Other columns
    than doc_id and text aren't read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scores(judge, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def scores(judge: Judge, column: pa.Array) -> np.ndarray:
    """Scores of a column of texts."""
    return np.array([judge.score(x.as_py() or "") for x in column], np.float64)


def drop_toxic(docs: DataFrame, judge: Judge, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below `threshold`, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(judge, batch.column(at)) < threshold))

    return docs.mapInArrow(run, docs.schema)
