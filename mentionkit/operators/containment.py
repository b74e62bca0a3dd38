"""Exact substring containment join between documents and a term dictionary.

A term matches a document when the term's full Unicode upper case is a substring
of the document text's upper case: no word boundaries, no trimming, so
``ETHANOL`` matches "methanol". Comparing every document with every term costs
documents x terms; instead each distinct term key is given an *anchor*, its first
``gram`` characters, or the whole key if it is shorter. Every occurrence of the key
contains its anchor, so a document can only match keys whose anchor is one of
its own substrings of that length. A regular expression made of the beginnings of
all keys finds the few start positions where a key can begin. Each document emits one
row per such position and anchor length present, an equi-join on the anchor finds the
candidates, and ``instr`` keeps the one candidate at the key's first
occurrence, which both confirms the match and yields each pair once. The result
is exact, and the work per document grows with its length instead of with the
dictionary: a few short keys do not shorten the anchors of all others, which
ever more keys would share.

Matching runs on distinct dictionary rows with their number of copies, and each
match is repeated as often, so duplicate dictionary rows give duplicate output rows
as they should. The table is broadcast only when it has at most ``broadcast_keys``
rows. A larger dictionary is joined by a shuffle of line numbers and substrings, in
one pass, and the texts are joined back to the candidates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.storage import ensure_checkpoint_dir

DEFAULT_GRAM = 6
DEFAULT_BROADCAST_KEYS = 500_000
# Different beginnings of keys that one regular expression may list; a larger dictionary lists shorter ones.
MOST_BEGINNINGS = 5_000

_KEY = "__term_key"
_ANCHOR = "__term_anchor"
_TEXT = "__text_key"
_POS = "__text_pos"
_LEN = "__gram_len"
_WINDOW = "__text_window"
_GRAM = "__text_gram"
_LINE = "__text_line"
_COPIES = "__term_copies"


def containment_join(
    docs: DataFrame,
    terms: DataFrame,
    text_col: str,
    term_col: str,
    *,
    gram: int = DEFAULT_GRAM,
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS,
    partitions: int | None = None,
    position: str | None = None,
) -> DataFrame:
    """Inner join of ``docs`` and ``terms`` on "upper(term) is a substring of upper(text)".

    Returns every column of both inputs, one row per matching (document row,
    term row) pair; a term occurring several times in a text gives one row.
    NULL texts and NULL terms match nothing. Column names must not collide.
    ``partitions`` deals ``docs`` out anew first, for a feed stored in too few files. With
    ``position``, every occurrence gives a row, and this column says where in the upper-cased text it begins.
    """
    # Repeated dictionary rows are matched once and repeated at the end, so the dictionary table
    # does not grow when the same dictionary is loaded again and again.
    keyed = terms.withColumn(_KEY, F.upper(F.col(term_col))).where(F.col(_KEY).isNotNull())
    rows = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).cast("int").alias(_COPIES))

    # One small aggregate over the dictionary: the number of different rows, the anchor lengths, and how many different
    # beginnings of each length the keys have.
    anchor = F.substring(F.col(_KEY), 1, gram)
    beginnings = [F.approx_count_distinct(F.substring(F.col(_KEY), 1, n)) for n in range(1, gram + 1)]
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.length(anchor)).alias("lengths"), F.array(*beginnings).alias("beginnings")
    ).first()
    if stats["n"] == 0:
        nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in terms.schema.fields]
        return docs.where(F.lit(False)).select("*", *nothing, *([F.lit(0).alias(position)] if position else []))
    rows = rows.withColumn(_ANCHOR, anchor)
    lengths = sorted(stats["lengths"])
    few = sum(n <= MOST_BEGINNINGS for n in stats["beginnings"])
    known = rows.select(F.substring(F.col(_KEY), 1, few)).where(F.col(_KEY) != "").distinct().collect() if few else []
    begins = _begins_with(row[0] for row in known)

    text = F.col(_TEXT)
    prepared = (docs.repartition(partitions) if partitions else docs).withColumn(_TEXT, F.upper(F.col(text_col)))
    prepared = prepared.where(text.isNotNull())
    if stats["n"] <= broadcast_keys:
        candidates = _positions(prepared, lengths, begins).join(F.broadcast(rows), F.col(_GRAM) == F.col(_ANCHOR))
    elif docs.isStreaming:
        candidates = _positions(prepared, lengths, begins).join(rows, F.col(_GRAM) == F.col(_ANCHOR))
    else:
        # Only line numbers and substrings are shuffled; the texts join the candidates afterwards.
        # The numbers must not change if a task is repeated, so the lines are written down first.
        ensure_checkpoint_dir(docs.sparkSession)
        prepared = prepared.withColumn(_LINE, F.monotonically_increasing_id()).checkpoint()
        slim = _positions(prepared, lengths, begins).select(_LINE, _POS, _GRAM)
        candidates = slim.join(rows, F.col(_GRAM) == F.col(_ANCHOR)).join(prepared, _LINE)
    # A key starts with its anchor, so the row at the key's first occurrence is the one
    # candidate to keep: this confirms the match and yields each (text, key) pair once.
    # (The test names the key, not the anchor, so the optimizer cannot move it below
    # the join, where it would scan the text once per position.)
    if position:
        hits = candidates.where(F.substr(text, F.col(_POS), F.length(_KEY)) == F.col(_KEY))
    else:
        hits = candidates.where(F.instr(text, F.col(_KEY)) == F.col(_POS))
    copies = F.explode(F.array_repeat(F.lit(1), F.col(_COPIES)))
    places = [F.col(_POS).alias(position)] if position else []
    return hits.select(*docs.columns, *terms.columns, *places, copies.alias(_COPIES)).drop(_COPIES)


def _begins_with(beginnings: Iterable[str]) -> str:
    """A regular expression that matches where one of ``beginnings`` does; it compares shared first characters once."""
    following = defaultdict(set)
    for text in beginnings:
        if not text:
            return ""
        following[text[0]].add(text[1:])
    by_rest = defaultdict(list)
    for character, rest in sorted(following.items()):
        by_rest[_begins_with(rest)].append(f"\\x{{{ord(character):x}}}")
    branches = [f"[{''.join(characters)}]{rest}" for rest, characters in by_rest.items()]
    return f"(?:{'|'.join(branches)})" if branches else ""


def _positions(prepared: DataFrame, lengths: list[int], begins: str) -> DataFrame:
    """Every (start position, anchor length) of each text where a key can begin, as plain generated rows.

    One pass over a text cuts the longest piece at each position where ``begins`` matches, and nothing elsewhere. The
    shorter substrings are taken from that piece. The empty key is anchored at position 1, which even an empty text has.
    """
    text, window, length = F.col(_TEXT), F.col(_WINDOW), F.col(_LEN)
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?=((?={begins}).{{1,{max(lengths[-1], 1)}}}|))."), F.lit(1))
    if lengths[0] == 0:
        pieces = F.when(text == "", F.array(F.lit(""))).otherwise(pieces)
    return (
        prepared.select("*", F.posexplode(pieces).alias(_POS, _WINDOW))
        .withColumn(_POS, F.col(_POS) + 1)
        .where((window != "") | (F.col(_POS) == 1))
        .withColumn(_LEN, F.explode(F.array(*[F.lit(n) for n in lengths])))
        .where((length <= F.length(window)) & ((length > 0) | (F.col(_POS) == 1)))
        .withColumn(_GRAM, F.substring(window, F.lit(1), length))
    )
