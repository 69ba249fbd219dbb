"""Small document tables for the tests; all their texts are made up."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sa", "vor", "ne", "pi", "dul"]


def words(seed: int, many: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices(SYLLABLES, k=chance.randint(2, 5))) for _ in range(many)]


def prose(seed: int, many: int) -> str:
    return " ".join(words(seed, many))


def documents(spark, rows):
    """doc_id and text, with further columns whose names operators use inside."""
    full = [(*row, "x", 1.0, 7) for row in rows]
    return spark.createDataFrame(full, "doc_id long, text string, node string, score double, bits int")


#: Null, empty, blank and odd texts, and one with a very long word.
ODD = [None, "", " \n\t ", "a", "'s'", "it's  we'll\r\n'tis", "é ñ　日本 😀", "x" * 30_000, "<|endoftext|>a<|endoftext|>", "١٢ 3½", "aaaaaaa bb", "ΑΣ İ é"]
