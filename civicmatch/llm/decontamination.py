"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is contained in a document if the document holds at least a given share
of the item's word shingles, wherever they stand. Comparing whole signatures
can't show this for a short item in a long document, so an item is known by its
MinHash sketch, the few smallest hashes of its shingles. Items are partitioned
by size, and the sketches of a partition are just long enough that a document
holding the share must hold one of them: no contained item is missed. Partitions
of items too large for a document are skipped. What the sketches find is then
verified by counting the item's shingles in the document, as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.llm.hashing import run_hashes
from civicmatch.session import stage
from civicmatch.sources.tables import read_table

SLOT_BITS = 22
_WORD = re.compile(r"\w+")
_NONE = 127


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _allowed(size: np.ndarray, share: float) -> np.ndarray:
    """How many shingles of an item of this size a document may lack."""
    return size - np.ceil(share * size - 1e-9).astype("i8")


def item_shingles(items: DataFrame, shingle: int, share: float) -> DataFrame:
    """(item_id, length, shingle, size, part, slot, sketched): the distinct word shingles of each item.

    An item of fewer words than a shingle is one run of all its words; one
    without words has none and is found nowhere. part is the binary logarithm
    of the size of the item, rounded down.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch.item_id, batch.text):
                words = words_of(text)
                length = min(shingle, len(words))
                if not length:
                    continue
                hashes, first = np.unique(run_hashes(words, length), return_index=True)
                size, part = len(hashes), len(hashes).bit_length() - 1
                most = _allowed(np.array([(2 << part) - 1]), share)[0]
                yield pd.DataFrame({
                    "item_id": key, "length": length, "shingle": [" ".join(words[i:i + length]) for i in first], "size": size,
                    "part": part, "slot": (hashes >> np.uint64(64 - SLOT_BITS)).astype("i4"), "sketched": np.arange(size) <= most})

    return items.select("item_id", "text").mapInPandas(
        cut, "item_id long, length int, shingle string, size int, part int, slot int, sketched boolean")


def _slots(shingles: DataFrame) -> dict[int, np.ndarray]:
    """For each shingle length, a table of fixed size: the smallest part sketched at a slot, and whether any shingle falls there."""
    tables: dict[int, np.ndarray] = {}
    for row in shingles.groupBy("length", "slot").agg(
            F.min(F.when(F.col("sketched"), F.col("part"))).alias("part")).toLocalIterator(prefetchPartitions=True):
        table = tables.setdefault(row.length, np.full((2, 1 << SLOT_BITS), _NONE, "i1"))
        table[0, row.slot] = _NONE if row.part is None else row.part
        table[1, row.slot] = 0
    return tables


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least `share` of an item's shingles.

    `docs` has doc_id and text, `items` item_id and text; words are compared in
    lower case, without punctuation. Rows with a NULL id or text match nothing.
    Rows that repeat an id count as one text, of which the shingles are united.
    """
    spark = docs.sparkSession
    parts = stage(item_shingles(items.where("item_id IS NOT NULL"), shingle, share), "decontamination", "items")
    shared = spark.sparkContext.broadcast(_slots(parts))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int, str]] = []
            for key, text in zip(batch.doc_id, batch.text):
                words = words_of(text)
                for length, (sketched, known) in shared.value.items():
                    slots = (run_hashes(words, length) >> np.uint64(64 - SLOT_BITS)).astype("i4")
                    # A document with n shingles can hold the share of items of up to n / share only.
                    largest = int(len(slots) / share + 1e-9).bit_length() - 1
                    if len(slots) and (sketched[slots] <= largest).any():
                        hits = np.flatnonzero(known[slots] == 0).tolist()
                        found += [(key, length, s) for s in {" ".join(words[i:i + length]) for i in hits}]
            yield pd.DataFrame(found, columns=["doc_id", "length", "shingle"])

    held = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInPandas(
        search, "doc_id long, length int, shingle string")
    known = parts.groupBy("item_id", "length", "shingle").agg(F.max("size").alias("size"), F.max("sketched").alias("sketched"))
    sizes = known.groupBy("item_id").agg(F.count("*").alias("size"))
    pairs = held.distinct().join(known.drop("size"), ["length", "shingle"]).groupBy("doc_id", "item_id").agg(
        F.count("*").alias("held"), F.max("sketched").alias("sketched"))
    return pairs.where("sketched").join(sizes, "item_id").select(
        "doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment")).where(F.col("containment") >= share - 1e-9)


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows without an id stay."""
    found = contained_items(docs, items, shingle, share).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, docs.doc_id == found.found, "left_anti")


def benchmark_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by documents: 5-word shingles, a share of 0.8 or more."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
