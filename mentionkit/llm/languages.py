"""Language identification with bit-sliced Bloom filters over letter trigrams.

Every language has a Bloom filter of its frequent trigrams. The filters lie side by side, one bit of
a byte per language, so looking up a trigram returns all languages that contain it as a bitmask.
Per document the set bits are counted for each language, the expected false positives are taken
off, and the language that knows the largest share of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.texts import map_texts

UNKNOWN = "und"
BLANK = 32
#: Odd multipliers of the filter's hash functions (golden-ratio and murmur-style mixing constants).
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], dtype=np.uint64)


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """Per code point its lower-case letter, or a blank for anything but a letter."""
    return np.array(
        [ord(char.lower()[0]) if (char := chr(point)).isalpha() else BLANK for point in range(0x110000)],
        dtype=np.uint32,
    )


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter with its two neighbours as one number, and the text each comes from.

    Any other character is a blank, so words begin and end with a blank and even a single letter
    has a trigram.
    """
    decoded = [raw.decode() for raw in texts]
    joined = "  ".join(["", *decoded, ""])
    points = folded_letters()[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)].astype(np.uint64)
    centre = np.flatnonzero(points != BLANK)
    lengths = np.fromiter(map(len, decoded), dtype=np.int64, count=len(texts)) + 2
    owner = np.searchsorted(np.cumsum(lengths), centre, side="right")
    return (points[centre - 1] << np.uint64(42)) | (points[centre] << np.uint64(21)) | points[centre + 1], owner


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of ``names``' trigrams; ``slabs[i // 8]`` holds language i in bit i % 8 of each byte."""

    names: list[str]
    slabs: np.ndarray
    coverage: np.ndarray

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(65 - self.slabs.shape[1].bit_length())
        return [((grams * factor) >> shift).astype(np.intp) for factor in MULTIPLIERS]

    def decide(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its trigrams that the language knows."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        grams, owner = trigrams(texts)
        slots = self.slots(grams)
        known = np.empty((len(texts), len(self.slabs) * 8))
        for i, slab in enumerate(self.slabs):
            masks = np.bitwise_and.reduce([slab[each] for each in slots])
            tally = np.bincount(owner * 256 + masks, minlength=len(texts) * 256).reshape(-1, 256)
            members = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
            known[:, i * 8 : i * 8 + 8] = tally @ members
        total = np.bincount(owner, minlength=len(texts))
        filled = [np.mean(self.slabs[i // 8] >> (i % 8) & 1) for i in range(len(self.names))]
        chance = np.array(filled) ** len(MULTIPLIERS)
        share = known[:, : len(self.names)] / np.maximum(total, 1)[:, None]
        share = np.clip((share - chance) / (1 - chance) / self.coverage, 0, 1)
        best = share.argmax(axis=1)
        names = [self.names[k] if n else UNKNOWN for k, n in zip(best, total)]
        return names, np.where(total > 0, share[np.arange(len(texts)), best], 0.0)


def learn_languages(
    labelled: DataFrame, texts_each: int = 4000, least_share: float = 1e-5, slots: int = 1 << 20
) -> LanguageFilters:
    """Filters learned from ``labelled`` (columns doc_id, text and lang; rows without text or lang are skipped).

    Of each language about ``texts_each`` whole texts are read, chosen by a hash of doc_id. A filter
    holds the trigrams that make up at least ``least_share`` of those texts' letters, so at most
    ``1 / least_share`` trigrams per language reach the caller. ``slots`` is a power of two. Without
    labelled text there are no filters, and every text is ``und``.
    """
    schema = "lang string, gram long, n long"

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = [text.encode() for text in rows["text"]]
                for start in range(0, len(texts), 1000):
                    grams, counts = np.unique(trigrams(texts[start : start + 1000])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.expr("pmod(xxhash64(doc_id), 1000000)") * size < texts_each * 1_000_000)
    counts = rows.where(chosen).drop("doc_id").mapInPandas(tally, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * least_share).toPandas()
    names = sorted(frequent["lang"].unique())
    filters = LanguageFilters(names, np.zeros((-(-len(names) // 8), slots), dtype=np.uint8), np.ones(len(names)))
    for i, name in enumerate(names):
        own = frequent[frequent["lang"] == name]
        filters.coverage[i] = own["n"].sum() / own["total"].iloc[0]
        for slot in filters.slots(own["gram"].to_numpy().astype(np.uint64)):
            filters.slabs[i // 8, slot] |= np.uint8(1 << (i % 8))
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score (0 to 1).

    A null text or one without letters is ``und`` with score 0. If languages tie, the first in
    alphabetical order is given.
    """
    return map_texts(docs, filters.decide, "lang_pred string, score double")


def with_known_language(docs: DataFrame, filters: LanguageFilters, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` written in a learned language: not ``und``, and at least ``least_score`` of it known."""
    judged = map_texts(docs, filters.decide, "__language string, __score double", keep=docs.columns)
    return judged.where((F.col("__language") != UNKNOWN) & (F.col("__score") >= least_score)).select(docs.columns)
