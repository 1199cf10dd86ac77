"""Document fingerprints by Order MinHash: alike where few edits turn one text into the other.

A text's k-mers are its runs of `KMER` successive words. Each occurrence counts
on its own: the second "a b c" of a text is another item than the first. One
hash deals all items over `BINS` bins and orders them there; the `TUPLE` smallest
items of a bin are put back into text order and hashed together. So a bin agrees
between two texts only if they share these items and their order, and the share
of bins that agree falls with the edit distance, also when passages only move.

All steps are built-in functions on the arrays of one row: no row is shuffled,
and the work grows with n log n for a text of n words. An item is one long, its
hash in the upper bits and its place in the text below, so that plain sorts
bring equal k-mers together in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER = 3
BINS = 128  # a power of two
TUPLE = 2
_PLACE = 31  # bits for a place: arrays are no longer
_PART = 5  # hex digits per bin


def _item(hashed: Column, place: Column) -> Column:
    """The upper bits of a hash, with a place below them."""
    return hashed.bitwiseAND(F.lit(-1 << _PLACE)).bitwiseOR(place.cast("long"))


def _places(n: Column) -> Column:
    """0 to n - 1, for n of at least 1."""
    return F.sequence(F.lit(0), n - 1)


def with_fingerprint(rows: DataFrame, text: Column, name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of `text` as a string column: five hex digits for each bin that holds items, in order.

    Equal texts have equal fingerprints. NULL counts as an empty text; texts
    without words, or with fewer than a k-mer, count as one k-mer. A word is a
    run without white space. Columns `name` followed by an underscore and a
    step are used on the way and must not be taken.
    """
    words, kmers, starts, counts, items, least, bins = (f"{name}_{s}" for s in ("words", "kmers", "starts", "counts", "items", "least", "bins"))
    shift = 64 - (BINS.bit_length() - 1)
    bin_of = lambda item: F.shiftrightunsigned(item, shift)
    hash_of = lambda item: F.shiftrightunsigned(item, _PLACE)

    found = rows.withColumn(words, F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\r\n")), r"\s+"))
    found = found.withColumn(kmers, F.sort_array(F.transform(
        _places(F.greatest(F.size(words) - (KMER - 1), F.lit(1))),
        lambda i: _item(F.xxhash64(*(F.get(words, i + j) for j in range(KMER))), i))))
    # Equal k-mers now lie side by side: number them from where each run starts.
    found = found.withColumn(starts, F.filter(_places(F.size(kmers)), lambda i: (i == 0) | (
        hash_of(F.get(kmers, i)) != hash_of(F.get(kmers, F.greatest(i - 1, F.lit(0)))))))
    found = found.withColumn(counts, F.flatten(F.transform(starts, lambda at, i: _places(
        F.coalesce(F.get(starts, i + 1), F.size(kmers)) - at))))
    found = found.withColumn(items, F.sort_array(F.zip_with(kmers, counts, lambda item, count: _item(
        F.xxhash64(hash_of(item), count), item.bitwiseAND(F.lit((1 << _PLACE) - 1))))))
    found = found.withColumn(least, F.filter(items, lambda item, i: (i < TUPLE) | (
        bin_of(item) != bin_of(F.get(items, F.greatest(i - TUPLE, F.lit(0)))))))
    found = found.withColumn(bins, F.filter(_places(F.size(least)), lambda i: (i == 0) | (
        bin_of(F.get(least, i)) != bin_of(F.get(least, F.greatest(i - 1, F.lit(0)))))))

    def part(start: Column) -> Column:
        first = F.get(least, start)
        same = F.filter(F.slice(least, start + 1, TUPLE), lambda item: bin_of(item) == bin_of(first))
        in_order = F.array_sort(F.transform(same, lambda item: F.struct(
            item.bitwiseAND(F.lit((1 << _PLACE) - 1)).alias("place"), hash_of(item).alias("hash"))))
        tail = F.xxhash64(F.transform(in_order, lambda s: s["hash"])).bitwiseAND(F.lit((1 << 4 * _PART) // BINS - 1))
        return F.lpad(F.lower(F.hex(bin_of(first) * ((1 << 4 * _PART) // BINS) + tail)), _PART, "0")

    return found.withColumn(name, F.array_join(F.transform(bins, part), "")).select(*(f"`{c}`" for c in rows.columns), name)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins that agree between two fingerprints, from 0 to 1, over the bins that hold items in either."""
    parts = lambda f: F.regexp_extract_all(f, F.lit(f"[0-9a-f]{{{_PART}}}"), F.lit(0))
    width = (1 << 4 * _PART) // BINS
    bins = lambda f: F.transform(parts(f), lambda p: F.floor(F.conv(p, 16, 10).cast("long") / width))
    return F.size(F.array_intersect(parts(a), parts(b))) / F.size(F.array_union(bins(a), bins(b)))
