"""Spelling variants: words that differ from a more frequent word by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All edits of a word are probed against Bloom filters of the
vocabulary, one filter per word length, which are small enough to broadcast.
Only edits that may be words go on to a join with the vocabulary, which removes
the false positives. Deletions find insertions too, seen from the other word,
and of two words that differ in a letter only the smaller one is edited.

A filter is blocked: every word sets its bits in one 64-bit cell, so a probe
reads one cell. The hash of an edited word follows from sums over the letters
before and after the edit, so no edited word is spelt out until its probe hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmatch.llm.hashing import mix
from civicmatch.session import stage

_BASE = 0x9E3779B97F4A7C15
_BITS = 3  # bits that a word sets in its cell


def words_in(text: Column) -> Column:
    """Runs of Latin letters of a text, with A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Code points of the words, one matrix for each word length."""
    sizes = np.fromiter(map(len, words), "i8", len(words))
    words = np.array(words, dtype=object)
    for size in np.unique(sizes[sizes > 0]):
        yield words[sizes == size].astype(f"U{size}").view("u4").reshape(-1, size)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, "u8")])


def _sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of a word's letters times their places' powers: the last column is the hash before mixing."""
    return np.pad(np.cumsum(codes.astype("u8") * _powers(codes.shape[1])[:-1], axis=1, dtype="u8"), ((0, 0), (1, 0)))


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in a filter of `cells` cells (a power of two), and its bits there."""
    spread = mix(hashes)
    bits = np.zeros(spread.shape, "u8")
    for i in range(_BITS):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * i) & np.uint64(63))
    return (spread >> np.uint64(24) & np.uint64(cells - 1)).astype("i8"), bits


def bloom_filters(vocabulary: DataFrame, max_cells: int = 1 << 22) -> dict[int, np.ndarray]:
    """A filter of 64-bit cells for each word length, at least 16 bits a word and `max_cells` cells in all.

    With more words than that the filters grow fuller, and the exact join removes more; no word is ever missed.
    """
    counts = {r.size: r.n for r in vocabulary.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    cells = {size: 1 << max(0, int(log2(min(n / 4 + 1, max_cells * n / total / 2 + 1))) + 1) for size, n in counts.items()}

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes in _by_length(batch.column(0).to_pylist()):
                size = codes.shape[1]
                cell, bits = _cells(_sums(codes)[:, -1], cells[size])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), size, "i4")), pa.array(cell), pa.array(bits.view("i8"))],
                                                 names=["size", "cell", "bits"])

    filled = vocabulary.select("word").mapInArrow(spots, "size int, cell long, bits long").groupBy("size", "cell").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    size, cell, bits = (filled.column(i).to_numpy() for i in range(3))
    filters = {s: np.zeros(n, "u8") for s, n in cells.items()}
    for s, cells_of in filters.items():
        cells_of[cell[size == s]] = bits[size == s].view("u8")
    return filters


def _edits(codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, edited words) that the filters take for words: one letter deleted, or replaced by a later one."""
    size = codes.shape[1]
    sums, power = _sums(codes), _powers(size)
    whole = sums[:, -1:]

    def hits(hashes: np.ndarray, cells_of: np.ndarray) -> np.ndarray:
        cell, bits = _cells(hashes, len(cells_of))
        return cells_of[cell] & bits == bits

    if size - 1 in filters:
        shorter = sums[:, :-1] + (whole - sums[:, 1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
        row, place = np.nonzero(hits(shorter, filters[size - 1]))
        kept = np.arange(size) != place[:, None]
        yield row, codes[row][kept].reshape(len(row), size - 1)
    for letter in letters:
        changed = whole + (np.uint64(letter) - codes.astype("u8")) * power[:-1]
        row, place = np.nonzero(hits(changed, filters[size]) & (codes < letter))
        edited = codes[row]
        edited[np.arange(len(row)), place] = letter
        yield row, edited


def _spelt(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes, "u4").view(f"U{codes.shape[1]}").ravel() if codes.size else np.zeros(0, "U1")


def near_words(vocabulary: DataFrame, max_cells: int = 1 << 22) -> DataFrame:
    """(word, near, n): every ordered pair of near words, with the count of the near one; `vocabulary` has (word, n)."""
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(bloom_filters(vocabulary, max_cells))
    # The letters in use: at most those that a word can hold.
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    letters = np.array(sorted(ord(r.c) for r in used), "u4")

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for start in _by_length(list(counts)):
                for codes in np.array_split(start, len(start) // 4096 + 1):
                    words = _spelt(codes)
                    for row, edited in _edits(codes, letters, filters.value):
                        found = words[row].tolist()
                        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([counts[w] for w in found], pa.int64()),
                                                          pa.array(_spelt(edited).tolist(), pa.string())], names=["word", "n", "edit"])

    maybe = vocabulary.select("word", "n").mapInArrow(probed, "word string, n long, edit string").distinct()
    exact = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = maybe.join(exact, "edit")
    both = F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("n")),
                   F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def followed(links: DataFrame, steps: int) -> DataFrame:
    """(word, root): where each word's chain of forms ends; `links` has (word, form) without cycles, at most `steps` long."""
    ends = links.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):  # each round doubles the steps taken
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stage(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling", "roots")
    return ends


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of `words`, with the form that each word seems to be a misspelling of.

    `words` has one row per occurrence, in its first column; NULL and words of
    fewer than `min_length` code points or `min_count` occurrences are left out.
    Returns word, form, root, n, n_near, form_n. A word's form is its near word
    with the largest count (ties: the smallest), if that is at least `ratio`
    times its own count; root is the end of the chain of forms. An empty table
    gives an empty result.
    """
    word = F.col(f"`{words.columns[0]}`")
    counts = words.select(word.alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(counts.where(F.col("n") >= min_count), "spelling", "vocabulary")
    largest = vocabulary.agg(F.max("n")).first()[0]
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"),
                                                      F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = stage(vocabulary.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "spelling", "forms")
    # Counts grow by the ratio at each step of a chain.
    roots = followed(found.where("form IS NOT NULL"), 1 + int(log10(largest or 1) / log10(ratio)))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
