"""Personal data in texts: patterns, and words that give away whom a text is about.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Each of these values
is a protected entity. Corpus co-occurrence then measures how strongly a word in the same text reveals
it: the information that the word's presence in a text gives about the entity's, as a part of the
most that could be given. Words beyond the threshold are generalised to a placeholder, or removed where they all but name the entity.

Most words are rare, so a rare word shares its few texts with an entity by chance alone. It only counts
with evidence from the whole corpus: words as rare must stand at that distance from protected values clearly more
often than in texts without any, or the word must meet the entity in several different surroundings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.llm.tables import stored
from mentionkit.llm.texts import map_texts

#: Kinds in the order in which spans with equal starts are listed; the last two are words that reveal an entity.
KINDS = ("email", "ip", "card", "phone", "term", "name")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: An address can only begin where a run of digits begins, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
WORD = re.compile(r"[^\W\d_]+")
#: Different surroundings in which a word must meet an entity to count without other evidence.
SURROUNDINGS = 3
#: Revealing words sent to the workers at once, 8 bytes each; more of them take several passes.
PASS_WORDS = 20_000_000
SPANS = "array<struct<start: long, kind: int, end: long>>"
PLACED = "array<struct<word: long, place: int, context: long>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked up from their ``@`` so that the time is linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def patterned_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in code points."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    if DIGITS.search(text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(DIGITS.findall(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with blanks in place of its pattern matches."""
    parts, free = [], 0
    for start, _, end in spans:
        if end > free:
            parts += [text[free:start], " " * (end - max(start, free))]
            free = end
    return "".join([*parts, text[free:]])


def _hashed(value: str) -> int:
    """An even number of 63 bits; the last bit of a word is free for a mark."""
    return xxhash.xxh64_intdigest(value) >> 2 << 1


def _words(text: str) -> list[int]:
    """The different words of a text, odd if one of their occurrences begins with a capital."""
    found = set(WORD.findall(text))
    capital = {word.lower() for word in found if word[0].isupper()}
    return [_hashed(word) + (word in capital) for word in {word.lower() for word in found}]


def _distance(words: int) -> int:
    """1 to 4 exactly, then in doubling steps."""
    return words if words <= 4 else words.bit_length() + 2


def _placed_words(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(word, place, context) of the different words of a text with protected values.

    ``place`` is the distance to the nearest value, negative before it; ``context`` is a hash of the two words beside it.
    """
    found = list(WORD.finditer(_masked(text, spans)))
    lower = ["", *(match[0].lower() for match in found), ""]
    starts = [match.start() for match in found]
    values = sorted({bisect_left(starts, start) for start, _, _ in spans})  # words before each value
    capital, nearest = set(), {}
    for i, match in enumerate(found):
        word = lower[i + 1]
        if match[0][0].isupper():
            capital.add(word)
        j = bisect_left(values, i + 1)
        ahead = values[j] - i if j < len(values) else len(found) + 1
        behind = i + 1 - values[j - 1] if j else len(found) + 1
        if word not in nearest or min(ahead, behind) < nearest[word][0]:
            place = -_distance(ahead) if ahead <= behind else _distance(behind)
            nearest[word] = (min(ahead, behind), place, i)
    return [
        (_hashed(word) + (word in capital), place, _hashed(f"{lower[i]} {lower[i + 2]}")) for word, (_, place, i) in nearest.items()
    ]


def _rarity(texts: str) -> Column:
    return F.floor(F.log2(texts)).cast("int").alias("rarity")


def revealing_words(docs: DataFrame, found: DataFrame, least_part: float, least_share: float) -> DataFrame:
    """Hashes (``word``) of the words whose presence in a text reveals an entity, odd for names.

    ``found`` has ``link``, a hash of the text, and the ``entities`` and placed ``words`` of every text with an
    entity. Of these, equal texts count once; texts without entities count as often as they occur. A word known from
    a single text that several documents share leaves all of them to choose from, so its share is divided by their
    number. A word counts when the entity is in at least ``least_share`` of the word's texts, the word tells at least
    ``least_part`` of the bits that can be told about the entity, and its meeting with the entity is no chance: see the
    module's text. An entity in every text has no such bits. A word that is never seen without its entity is a name.
    """
    texts = docs.count()
    bare, capital = F.col("word").bitwiseAND(-2).alias("word"), F.col("word").bitwiseAND(1)

    def scan(texts: list[bytes]) -> tuple:
        return ([_words(_masked(text, patterned_spans(text))) for text in map(bytes.decode, texts)],)

    present = map_texts(docs, scan, "words array<long>", keep=[]).select(F.explode("words").alias("word"))
    counts = present.groupBy(bare).agg(F.count("*").alias("rows"), F.sum(capital).alias("capitals"))

    copies = found.groupBy("link").agg(F.count("*").alias("copies"))
    once = stored(found.dropDuplicates(["link"]).join(copies, "link"), "entity_texts")
    placed = once.select("entities", "copies", F.explode("words").alias("at")).select("entities", "copies", "at.*")
    placed = placed.select("entities", "copies", bare, capital.alias("capital"), "place", "context")
    met = placed.groupBy("word").agg(
        F.count("*").alias("met"), F.sum("copies").alias("met_rows"), F.sum(F.col("copies") * F.col("capital")).alias("met_capitals")
    )
    joined = counts.join(met, "word", "left").fillna(0, ["met", "met_rows", "met_capitals"])
    apart = F.col("rows") - F.col("met_rows")
    joined = stored(joined.withColumns({"apart": apart, "word_texts": apart + F.col("met")}), "word_texts")

    # How common words of each rarity are in texts without entities, and at each distance from one.
    without = joined.groupBy(_rarity("word_texts")).agg(
        F.sum("apart").alias("all"), F.sum(F.col("capitals") - F.col("met_capitals")).alias("capitals")
    )
    without = without.select("rarity", F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("capital"), F.col("capitals").alias("usual")),
        F.struct(F.lit(0).cast("long").alias("capital"), (F.col("all") - F.col("capitals")).alias("usual")),
    )).alias("c")).select("rarity", "c.*")
    candidates = placed.join(joined.where("met > 0").select("word", "word_texts", "met", "met_rows", "apart"), "word")
    candidates = candidates.withColumn("rarity", _rarity("word_texts"))
    near = candidates.groupBy("rarity", "capital", "place").agg(F.count("*").alias("here"))
    every = Window.partitionBy()
    usual = F.broadcast(without.withColumn("usual_share", (F.col("usual") + 1) / (F.sum("usual").over(every) + 1)).drop("usual"))
    here_share = F.col("here") / F.sum("here").over(Window.partitionBy("place"))
    linked = near.withColumn("here_share", here_share).join(usual, ["rarity", "capital"])
    linked = linked.select("rarity", "capital", "place", (1 - F.col("usual_share") / F.col("here_share")).alias("linked"))

    # Most words are also common apart from entities and drop out before they are paired with any.
    likely = candidates.where(F.col("met") >= F.col("word_texts") * least_share).join(F.broadcast(linked), ["rarity", "capital", "place"])
    pairs = likely.withColumn("entity", F.explode("entities")).groupBy("entity", "word").agg(
        F.count("*").alias("together"),
        F.size(F.collect_set(F.pmod("context", F.lit(64)))).alias("surroundings"),
        F.max("linked").alias("linked"),
        F.first(F.when((F.col("apart") == 0) & (F.col("met") == 1), F.col("met_rows")).otherwise(F.col("word_texts"))).alias("among"),
    )
    entities = once.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("entity_texts"))
    share = F.col("together") / F.col("among")
    proven = (F.col("linked") >= 0.5) | (F.col("surroundings") >= SURROUNDINGS)
    scored = pairs.withColumn("share", share).where((F.col("share") >= least_share) & proven).join(entities, "entity")
    most = F.log2(texts / F.col("entity_texts"))
    revealing = scored.where((most > 0) & (most + F.log2("share") >= least_part * most))
    return revealing.groupBy("word").agg(F.max("share").alias("share")).select(
        (F.col("word") + (F.col("share") >= 1).cast("long")).alias("word")
    )


def _word_spans(text: str, revealing: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the words of ``text`` whose hashes are in the sorted array ``revealing``."""
    words = list({word.lower() for word in WORD.findall(text)})
    hashes = np.fromiter(map(_hashed, words), dtype=np.int64, count=len(words))
    places = np.searchsorted(revealing, hashes)
    near = revealing[np.minimum(places, len(revealing) - 1)]
    kinds = {words[i]: 4 + int(near[i] & 1) for i in np.flatnonzero(near >> 1 == hashes >> 1)}
    return [(m.start(), kinds[w], m.end()) for m in WORD.finditer(text) if (w := m[0].lower()) in kinds] if kinds else []


def personal_spans(docs: DataFrame, least_part: float = 0.5, least_share: float = 0.5, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and ``spans``, its personal data as (start, kind, end).

    Spans count code points, their ends are exclusive, and ``kind`` indexes :data:`KINDS`. Pattern
    matches of different kinds may overlap. Null and empty texts have none.
    """

    def scan(texts: list[bytes]) -> tuple:
        decoded = [raw.decode() for raw in texts]
        spans = [patterned_spans(text) for text in decoded]
        entities = [list({_hashed(text[start:end].lower()) for start, _, end in own}) for text, own in zip(decoded, spans)]
        return entities, [_placed_words(text, own) if own else [] for text, own in zip(decoded, spans)]

    linked = docs.select("text", F.xxhash64("text").alias("link"))
    found = map_texts(linked, scan, f"entities array<long>, words {PLACED}", keep=["link"])
    found = stored(found.where(F.size("entities") > 0), "entities")
    words = stored(revealing_words(docs, found, least_part, least_share), "words")
    passes = max(1, -(-words.count() // PASS_WORDS))
    result = docs
    for i in range(passes):
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i)
        revealing = np.sort(part.toArrow()["word"].to_numpy())

        def find(texts: list[bytes], revealing: np.ndarray = revealing, first: bool = i == 0) -> tuple:
            spans = []
            for text in map(bytes.decode, texts):
                own = patterned_spans(text)
                more = _word_spans(_masked(text, own), revealing) if len(revealing) else []
                spans.append(sorted(own + more) if first else more)
            return (spans,)

        if i == 0:
            result = map_texts(result, find, f"spans {SPANS}", keep=list(dict.fromkeys([*keep, *(["text"] if passes > 1 else [])])))
        else:
            result = map_texts(stored(result, "spans"), find, f"more {SPANS}", keep=list(dict.fromkeys([*keep, "text", "spans"])))
            result = result.withColumn("spans", F.array_sort(F.concat("spans", "more"))).drop("more")
    return result.select(*keep, "spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of spans of each pattern, the digest of their list, and all spans."""
    found = personal_spans(docs)
    patterns = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [_count(kind) for kind in range(4)]
    return found.select("doc_id", *counts, F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``.

    Patterns and revealing words become placeholders such as ``[email]`` and ``[term]``; words that
    are never seen without their entity are removed. Where spans overlap, the first one counts.
    """
    columns = docs.columns
    own = {"spans": "__own_spans"}
    found = personal_spans(docs.withColumnsRenamed(own), keep=tuple(own.get(name, name) for name in columns))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["text"] = [_replaced(text, spans) for text, spans in zip(rows["text"], rows["spans"])]
            yield rows.drop(columns="spans").set_axis(columns, axis=1)

    return found.mapInPandas(clean, docs.schema)


def _replaced(text: str | None, spans: list) -> str | None:
    if text is None or not len(spans):
        return text
    parts, free = [], 0
    for span in spans:
        if span["start"] >= free:
            parts += [text[free : span["start"]], "" if KINDS[span["kind"]] == "name" else f"[{KINDS[span['kind']]}]"]
            free = span["end"]
    return "".join([*parts, text[free:]])
