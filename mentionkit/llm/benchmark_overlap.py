"""Benchmark decontamination with suffix arrays over the training texts.

Every slice of training texts becomes a shard with a suffix array over its words. The suffixes of
all benchmark items are looked up in each shard by binary search; neighbouring hits of an item join
into its longest verbatim matches. Training suffixes whose opening words open no benchmark suffix
cannot match and are left out of the array, which keeps it short.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.tables import join_keys, stored
from mentionkit.llm.texts import map_texts

WINDOW = 10
#: Benchmark text that is compiled and sent to the workers at once; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20
#: Lower-cases A-Z, keeps a-z, 0-9 and all non-ASCII bytes, and blanks out the rest.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))
MATCH = "array<struct<item: string, start: long, words: long>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like them."""
    return np.ascontiguousarray(rows, dtype=">u4").view(f"S{4 * rows.shape[1]}").ravel()


@dataclass(frozen=True)
class BenchmarkSuffixes:
    """All benchmark suffixes, cut to ``window`` words. Words are numbered from 1; 0 is any other word."""

    numbers: dict[bytes, int]
    items: np.ndarray  # the item of each suffix
    places: np.ndarray  # where the suffix begins in the joined benchmark
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def compile(cls, items: list[tuple[str, bytes]], window: int) -> BenchmarkSuffixes:
        numbers: dict[bytes, int] = {}
        owners, places, lengths, rows, place = [], [], [], [], 0
        for item, text in items:
            words = [numbers.setdefault(word, len(numbers) + 1) for word in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                row = words[start : start + window]
                owners.append(item)
                places.append(place + start)
                lengths.append(len(row))
                rows.append(row + [0] * (window - len(row)))
            place += len(words) + 1
        table = np.array(rows, dtype=np.int64).reshape(-1, window)
        return cls(numbers, np.array(owners, dtype=object), np.array(places, dtype=np.int64), np.array(lengths, dtype=np.int64), table)

    def matches(self, texts: list[bytes]) -> tuple[list[int], list[list[dict]]]:
        """Words of each text, and the longest verbatim matches that it shares with benchmark items."""
        number = self.numbers.get
        coded = [[number(word, 0) for word in words_of(text)] for text in texts]
        sizes = np.array([len(codes) for codes in coded], dtype=np.int64)
        found: list[list[dict]] = [[] for _ in texts]
        if not len(self.rows):
            return sizes.tolist(), found
        window = self.rows.shape[1]
        firsts = np.cumsum(sizes + 1) - sizes - 1
        words = np.zeros(int((sizes + 1).sum()) + window, dtype=np.int64)
        for first, codes in zip(firsts.tolist(), coded):
            words[first : first + len(codes)] = codes
        opening = min(3, int(self.lengths.min()))
        base = len(self.numbers) + 1
        heads = words[: len(words) - window].copy()
        known = np.flatnonzero(heads)
        wanted = self.rows[:, 0].copy()
        heads = heads[known]
        for i in range(1, opening):
            heads = heads * base + words[known + i]
            wanted = wanted * base + self.rows[:, i]
        known = known[np.isin(heads, wanted)]
        suffixes = words[known[:, None] + np.arange(window)]
        keys = _keys(suffixes)
        order = np.argsort(keys)
        keys = keys[order]
        beyond = np.where(np.arange(window) < self.lengths[:, None], self.rows, 2**32 - 1)
        low = np.searchsorted(keys, _keys(self.rows), side="left")
        counts = np.searchsorted(keys, _keys(beyond), side="right") - low
        if not counts.any():
            return sizes.tolist(), found
        suffix = np.repeat(np.arange(len(low)), counts)
        within = np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = known[order[low[suffix] + within]]
        diagonal = place - self.places[suffix]
        by = np.lexsort((place, diagonal))
        place, diagonal, suffix = place[by], diagonal[by], suffix[by]
        joined = (np.diff(diagonal) == 0) & (np.diff(place) == 1)
        start = np.flatnonzero(np.append(True, ~joined))
        end = np.append(start[1:], len(place)) - 1
        text = np.searchsorted(firsts, place[start], side="right") - 1
        length = place[end] - place[start] + self.lengths[suffix[end]]
        rows = zip(text.tolist(), self.items[suffix[start]], (place[start] - firsts[text]).tolist(), length.tolist())
        for i, item, first, size in rows:
            found[i].append({"item": item, "start": first, "words": size})
        return sizes.tolist(), found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``matches`` with the items of ``benchmark``.

    A match is a longest run of equal words, at least ``window`` of them, or a whole item that is
    shorter; ``start`` counts words from 0. ``benchmark`` has item_id and text. Null texts have no
    words, items without words match nothing, and a null item_id is given as an empty string.
    """
    found = _all_matches(docs, benchmark, window, ["doc_id"])
    return found.select("doc_id", F.col("__n_words").alias("n_words"), F.col("__matches").alias("matches"))


def _all_matches(docs: DataFrame, benchmark: DataFrame, window: int, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``__n_words`` and ``__matches``; the names leave room for any of ``docs``.

    A benchmark of several passes reads the texts once for each, but only the digests of matching texts and their
    matches are written down; the last pass joins them to its rows.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))

    def searched(texts: DataFrame, part: int, columns: list[str]) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part) if passes > 1 else items
        suffixes = BenchmarkSuffixes.compile([(row.item, row.text.encode()) for row in own.collect()], window)
        return map_texts(texts, _search(suffixes), f"__n_words long, __matches {MATCH}", texts=["__text"], keep=columns)

    texts = docs.select(*keep, F.col("text").alias("__text"))
    if passes == 1:
        return searched(texts, 0, keep)
    texts = texts.withColumn("__digest", F.coalesce(F.md5("__text"), F.lit("")))
    earlier = []
    for part in range(passes - 1):
        found = searched(texts.select("__text", "__digest"), part, ["__digest"]).where(F.size("__matches") > 0)
        once = found.groupBy("__digest").agg(F.first("__matches").alias("more"), F.count("*").alias("count"))
        earlier.append(stored(once, "matches"))
    gathered = reduce(DataFrame.unionByName, earlier).groupBy("__digest")
    gathered = gathered.agg(F.flatten(F.collect_list("more")).alias("__more"), F.max("count").alias("count"))
    gathered = stored(gathered.select("__digest", F.struct("__more").alias("__earlier"), "count"), "matches")
    last = searched(texts, passes - 1, [*keep, "__digest"])
    last = last.select("__digest", F.struct(*keep, "__n_words", "__matches").alias("__row"))
    joined = join_keys(last, gathered, ["__digest"], docs.count(), "left")
    more = F.coalesce("__earlier.__more", F.array().cast(MATCH))
    return joined.select(*(F.col("__row")[name].alias(name) for name in [*keep, "__n_words"]), F.concat("__row.__matches", more).alias("__matches"))


def _search(suffixes: BenchmarkSuffixes) -> Callable:
    return lambda texts: suffixes.matches(texts)


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` how much of it is benchmark text.

    n_words; n_hit, the words inside a match; n_items and items_sha256, the number of matching items
    and the digest of their sorted, comma-joined ids; longest, the words of the longest match;
    contaminated, whether there is any.
    """
    found = benchmark_matches(docs, benchmark, window)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["b"]).alias("end"),
            (so_far["n"] + F.greatest(F.lit(0), span["b"] - F.greatest(so_far["end"], span["a"]))).alias("n"),
        ),
        lambda so_far: so_far["n"],
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no match with ``benchmark``, with all their columns."""
    return _all_matches(docs, benchmark, window, docs.columns).where(F.size("__matches") == 0).select(docs.columns)
