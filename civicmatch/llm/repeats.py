"""Removal of passages that an earlier document holds too, by sorted suffixes.

A passage counts from a minimum number of bytes. Every string of that length is
known by one of its grams, the one with the least hash, so only strings whose
gram stands in several documents need a closer look. Where all text round such a
gram stands in an earlier document too, one comparison settles it. The suffixes
at the first place of every other surrounding are sorted where they stand, which
brings equal strings together, and only one entry for each string and document
leaves a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.llm.hashing import mix, span_hashes
from civicmatch.session import stage
from civicmatch.sources.tables import read_table

GRAM = 24
_SHALLOW = 2  # words of eight bytes
_SORTED = 1 << 20  # characters of text whose suffixes are sorted together


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at `starts` by their first `length` bytes, and the number of the string of each, in that order.

    Deep-shallow sorting: a multikey sort by the first bytes, then blind tries
    for suffixes that still agree. A trie is built a level at a time for all
    groups at once: each suffix branches off the first of its group at the first
    difference, and those that branch off alike form a group of the next level.
    """
    count = -(-length // 8)
    padded = np.r_[data, np.zeros(8 * count, np.uint8)]
    text = np.lib.stride_tricks.sliding_window_view(padded, 8 * count)[starts]
    text[:, length:] = 0
    words = text.view(">u8").astype("u8")
    order = np.lexsort(words[:, _SHALLOW - 1::-1].T) if count >= _SHALLOW else np.argsort(words[:, 0], kind="stable")
    shallow = words[order, :_SHALLOW]
    new = np.r_[True, (shallow[1:] != shallow[:-1]).any(1)] if len(order) else np.zeros(0, bool)
    open_ = np.arange(len(order))
    while len(open_):
        group = np.cumsum(new)[open_]
        heads = open_[np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1]]
        mine, first = words[order[open_]], words[order[heads]][np.unique(group, return_inverse=True)[1]]
        differs = mine != first
        at, rows = differs.argmax(1), np.arange(len(open_))
        value = mine[rows, at]
        side = np.where(differs.any(1), np.where(value < first[rows, at], at - count, count - at), 0)
        value = np.where(side == 0, 0, value)
        turn = np.lexsort((value, side, group))
        order[open_] = order[open_][turn]
        side, value = side[turn], value[turn]
        new[open_[1:]] |= (group[1:] == group[:-1]) & ((side[1:] != side[:-1]) | (value[1:] != value[:-1]))
        open_ = open_[side != 0]
        inner = np.cumsum(new)[open_]
        open_ = open_[np.isin(inner, inner[1:][inner[1:] == inner[:-1]])] if len(open_) else open_
    return order, np.cumsum(new) - 1


def landmarks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start of each run, and hashes of its gram and of all its text.

    Every string of `length` bytes is known by the least hash of its grams. A run
    is a stretch of starts whose strings are known by the same one.
    """
    least, span, most = span_hashes(data, slice(0, len(data) - GRAM + 1), slice(GRAM, None)), 1, length - GRAM + 1
    while 2 * span <= most:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - most + span], least[most - span:])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return first, least[first].view("i8"), span_hashes(data, first, np.r_[first[1:], len(least)] - 1 + length).view("i8")


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _starts(data: np.ndarray, length: int, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All starts in the chosen runs."""
    return np.flatnonzero(np.repeat(chosen, np.diff(np.r_[first, len(data) - length + 1])))


def _among(values: np.ndarray, known) -> np.ndarray:
    return np.isin(values, known) if known is not None and len(known) else np.zeros(len(values), bool)


def _in_several(places: DataFrame, key: str) -> DataFrame:
    """Keys that stand in several documents, and the first of these."""
    return places.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every document.

    A byte goes if a string of `length` bytes over it also starts in a document
    with a smaller id. Strings are judged on the texts as they came. NULL texts
    are empty; documents without an id neither lose text nor make others lose it.
    """
    if length < GRAM + 8:
        raise ValueError(f"passages must have at least {GRAM + 8} bytes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id IS NOT NULL")

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, *landmarks(data, length)[1:]) for key, text in zip(batch.doc_id, batch.text) if len(data := _bytes(text)) >= length]
            if found:
                keys, grams, runs = zip(*found)
                yield pd.DataFrame({"doc_id": np.repeat(keys, [len(g) for g in grams]), "gram": np.concatenate(grams), "run": np.concatenate(runs)})

    def list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Only strings of one document are merged here, so documents may be taken in any portions.
            for _, portion in batch.groupby(batch.text.str.len().cumsum() // _SORTED):
                parts, starts, owners, at = [], [], [], 0
                for key, text, unclear in zip(portion.doc_id, portion.text, portion.unclear):
                    data = _bytes(text)
                    first, _, runs = landmarks(data, length)
                    here = _starts(data, length, first, _among(runs, unclear))
                    parts.append(data)
                    starts.append(here + at)
                    owners.append(np.full(len(here), key))
                    at += len(data)
                data, starts, owners = map(np.concatenate, (parts, starts, owners))
                order, strings = sort_suffixes(data, starts, length)
                pairs = pd.DataFrame({"string": strings, "doc_id": owners[order], "spot": starts[order]}).drop_duplicates(["string", "doc_id"])
                spots = pairs.spot.to_numpy()
                yield pd.DataFrame({"string": span_hashes(data, spots, spots + length).view("i8"), "doc_id": pairs.doc_id.to_numpy()})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, repeated, unclear, seen in zip(*(batch[c] for c in ("doc_id", "text", "repeated", "unclear", "strings"))):
                data = _bytes(text)
                gone = np.zeros(len(data) + 1, "i4")
                if len(data) >= length and repeated is not None:
                    first, _, runs = landmarks(data, length)
                    whole = _among(runs, repeated)
                    gone[first[whole]] += 1
                    gone[(np.r_[first[1:], len(data) - length + 1] - 1 + length)[whole]] -= 1
                    if seen is not None and len(seen):
                        here = _starts(data, length, first, _among(runs, unclear))
                        here = here[_among(span_hashes(data, here, here + length).view("i8"), seen)]
                        gone[here] += 1
                        gone[here + length] -= 1
                removed = np.cumsum(gone)[:-1] > 0
                kept = data[~removed].tobytes()
                spans = int((np.diff(np.r_[False, removed].astype("i1")) == 1).sum())
                rows.append((key, len(data), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})

    runs = known.mapInPandas(list_runs, "doc_id long, gram long, run long")
    # Each step is written on its own, so that no more than one large shuffle is on disk at a time.
    shared = _in_several(runs, "gram").select("gram")
    places = stage(runs.join(stage(shared, "repeats", "shared"), "gram"), "repeats", "places")
    origins = places.groupBy("run").agg(F.min("gram").alias("gram"), F.min("doc_id").alias("first"))
    mixed = origins.groupBy("gram").agg((F.count("*") > 1).alias("mixed"))
    again = F.col("first") < F.col("doc_id")
    marked = stage(places.drop("gram").join(origins.join(mixed, "gram"), "run").where(again | F.col("mixed")).groupBy("doc_id").agg(
        F.collect_set(F.when(again, F.col("run"))).alias("repeated"),
        F.collect_set(F.when(~again, F.col("run"))).alias("unclear")), "repeats", "marked")
    unclear = known.join(marked.where("size(unclear) > 0"), "doc_id").select("doc_id", "text", "unclear")
    strings = stage(unclear.mapInPandas(list_strings, "string long, doc_id long"), "repeats", "strings")
    first = stage(_in_several(strings, "string"), "repeats", "first")
    seen = stage(strings.join(first, "string").where(again).groupBy("doc_id").agg(F.collect_set("string").alias("strings")), "repeats", "seen")
    return texts.join(marked, "doc_id", "left").join(seen, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that a document with a smaller id holds."""
    return without_repeats(read_table(spark, data_dir, "documents")).drop("kept")
