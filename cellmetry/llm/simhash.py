"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's bits are cut into segments, one table each. If two fingerprints differ in at
most `distance` bits, then in at least one segment they differ in no more bits than that
segment's radius. So each fingerprint looks up, in every table, all values within the radius
of its own segment, and whole distances are checked for what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.components import components
from cellmetry.llm.stored import stored

BITS, SEED = 64, 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    begin = np.cumsum([0, *(len(x) + 1 for x in parts)])
    many = max(1, len(parts) - words + 1)
    end = begin[min(words, len(parts)) :][:many] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(begin[:many].tolist(), end.tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, many, BLOCK):
        bits = np.unpackbits(hashes[k : k + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > many, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and `bits`, the fingerprint as a signed long, for each row of `docs`."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            marks = np.array([fingerprint(x.as_py(), words) for x in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def segments(distance: int, parts: int) -> list[tuple[int, int]]:
    """(mask, radius) of each segment.

    The radii add up to distance - parts + 1. Were every segment more than its radius apart,
    the whole distance would be at least distance + 1.
    """
    spare = distance - parts + 1
    if spare < 0:
        raise ValueError("there can be at most distance + 1 segments")
    edges = [round(BITS * k / parts) for k in range(parts + 1)]
    radii = [spare // parts + (k < spare % parts) for k in range(parts)]
    return [((1 << b) - (1 << a), radius) for a, b, radius in zip(edges[:-1], edges[1:], radii)]


def ball(mask: int, radius: int) -> list[int]:
    """All changes of at most `radius` of the mask's bits."""
    bits = [1 << k for k in range(BITS) if mask >> k & 1]
    return [sum(change) for size in range(radius + 1) for change in combinations(bits, size)]


def signed(value: int) -> int:
    """The value that a long with these 64 bits has."""
    return value - (1 << BITS) if value >> BITS - 1 else value


def segment_number(many: int, distance: int) -> int:
    """Two or three segments, whichever makes fewer rows to join among `many` fingerprints.

    Two make larger balls but fewer chance matches, which pays from some ten million on.
    """

    def rows(parts: int) -> float:
        return sum(len(ball(mask, radius)) * (1 + many / 2 ** mask.bit_count()) for mask, radius in segments(distance, parts))

    return min(range(min(3, distance + 1), min(2, distance + 1) - 1, -1), key=rows)


def near_pairs(marks: DataFrame, distance: int = 4, parts: int = 3) -> DataFrame:
    """Pairs (a, b) of `node`s whose distinct `bits` differ in at most `distance` places."""
    cuts = segments(distance, parts)

    def entries(changes: list[tuple[int, int, int]]) -> Column:
        table = F.array(*[F.struct(F.lit(k).alias("segment"), F.lit(signed(mask)).alias("mask"), F.lit(signed(change)).alias("change")) for k, mask, change in changes])
        return F.transform(table, lambda x: F.struct(x["segment"].alias("segment"), F.col("bits").bitwiseAND(x["mask"]).bitwiseXOR(x["change"]).alias("value")))

    table = marks.select(F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.inline(entries([(k, mask, 0) for k, (mask, _) in enumerate(cuts)])))
    looked = marks.select(F.col("node").alias("a"), F.col("bits").alias("a_bits"), F.inline(entries([(k, mask, x) for k, (mask, radius) in enumerate(cuts) for x in ball(mask, radius)])))
    near = (F.col("a_bits") < F.col("b_bits")) & (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= distance)
    return looked.join(table, ["segment", "value"]).filter(near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most `distance` bits, directly or by steps.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    of the group, for each row of `docs`. Texts of fewer than `words` words have their whole
    word sequence as one shingle; null, empty and blank texts have fingerprint 0. Rows without
    a doc_id join no group and have no component_id. Equal fingerprints count as one node, so
    a large group of copies costs no more than one document. Other columns aren't read.
    """
    marks = stored(fingerprints(docs, words))
    nodes = stored(marks.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = components(near_pairs(nodes, distance, segment_number(nodes.count(), distance)))
    known = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return marks.join(known, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), own)


def keep_first(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest doc_id stays.

    Of rows that share that doc_id one stays. Rows without a doc_id all stay.
    """
    first = near_duplicates(docs, words, distance).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))
