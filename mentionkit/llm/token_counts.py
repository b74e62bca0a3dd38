"""Token counts of texts under a byte-level BPE vocabulary, by compiled finite-state machines.

Two deterministic transducers run in cascade. The first reads character classes and emits a mark
wherever the tokenizer's split pattern begins a new piece. The second reads pieces; each of its
transitions carries the number of tokens in the piece, compiled from the vocabulary's merges when
the piece is first seen.

A text is cut into equal chunks that are read side by side. For each chunk the first machine's
*state map* (exit state for every entry state) is computed; the maps compose associatively, so a
parallel prefix scan gives the true entry state of every chunk, and a second reading emits the
marks. Long texts therefore need no step-by-step pass in Python.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.texts import map_texts

CHUNK = 1024
#: Pieces remembered by a worker before it starts afresh; this bounds memory and changes no result.
MOST_PIECES = 500_000

#: Character classes. STMD, RV, L and E are letters that can follow an apostrophe in 's 't 'm 'd 're 've 'll.
END, LETTER, NUMBER, BLANK, SPACE, OTHER, QUOTE, STMD, RV, L, E = range(11)
LETTERS = {LETTER, STMD, RV, L, E}

#: States of the splitter: what the current piece is so far. Q: an apostrophe that began a piece;
#: Q_RV and Q_L: the same with a letter that still may complete a contraction. ONE and MANY:
#: white space of one or more characters, ending in a blank or in another space.
FRESH, WORD, DIGITS, SIGNS, ONE_BLANK, ONE_SPACE, MANY_BLANK, MANY_SPACE, Q, Q_RV, Q_L = range(11)

#: Marks emitted by a transition: a piece begins at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and emitted marks of the splitter."""
    if state in (Q_RV, Q_L):
        if kind == (E if state == Q_RV else L):
            return FRESH, 0
        after, marks = _step(WORD, kind)
        return after, marks | BEFORE
    if kind == END:
        return FRESH, 0
    if kind in (BLANK, SPACE):
        if state in (ONE_BLANK, ONE_SPACE, MANY_BLANK, MANY_SPACE):
            return (MANY_BLANK if kind == BLANK else MANY_SPACE), 0
        return (ONE_BLANK if kind == BLANK else ONE_SPACE), HERE
    if state == Q:
        if kind == STMD:
            return FRESH, 0
        if kind in (RV, L):
            return (Q_RV if kind == RV else Q_L), 0
        state = SIGNS
    run = WORD if kind in LETTERS else DIGITS if kind == NUMBER else SIGNS
    if state in (ONE_BLANK, MANY_BLANK):  # the last blank belongs to the piece that follows it
        return run, BEFORE if state == MANY_BLANK else 0
    if state == run:
        return run, 0
    marks = HERE | (BEFORE if state == MANY_SPACE else 0)
    return (Q if kind == QUOTE else run), marks


_STEPS = [[_step(state, kind) for state in range(11)] for kind in range(11)]
NEXT = np.array([[after for after, _ in row] for row in _STEPS], dtype=np.uint8)
MARKS = np.array([[marks for _, marks in row] for row in _STEPS], dtype=np.uint8)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    points = "".join(map(chr, range(0xD800))) + "\uffff" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, points):
            kinds[found.start() : found.end()] = kind
    for letters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
        kinds[[ord(letter) for letter in letters]] = kind
    return kinds


def run_machine(kinds: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """The splitter's state before every character, by chunk state maps and a prefix scan."""
    size, states = len(kinds), NEXT.shape[1]
    columns = np.append(kinds, np.zeros(-size % chunk, dtype=np.uint8)).reshape(-1, chunk).T.astype(np.intp)
    columns *= states
    steps = NEXT.reshape(-1).astype(np.intp)
    maps = np.tile(np.arange(states), (columns.shape[1], 1))
    for kind in columns:
        maps = steps[kind[:, None] + maps]
        if maps.shape[1] > 1 and (maps == maps[:, :1]).all():
            maps = maps[:, :1]  # by now the entry state no longer matters
    maps = np.broadcast_to(maps, (len(maps), states)).copy()
    reach = 1
    while reach < len(maps):  # maps[i] becomes the composition of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(FRESH, maps[:-1, FRESH])
    before = np.empty(columns.shape, dtype=np.uint8)
    for i, kind in enumerate(columns):
        before[i] = state
        state = steps[kind + state]
    return before.T.reshape(-1)[:size]


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where the tokenizer's pieces begin in a row of character classes."""
    marks = MARKS[kinds, run_machine(kinds)]
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary's own library gives them, special strings included."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        if (
            parts["model"]["type"] != "BPE"
            or parts["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
        ):
            raise ValueError("only byte-level BPE vocabularies without normalizer or prefix space can be compiled")
        self.symbols = byte_symbols()
        model = parts["model"]
        unusual = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if any(map(model.get, unusual)) or not model["vocab"].keys() >= set(self.symbols):
            raise ValueError("only vocabularies of all bytes and plain merges can be compiled")
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        special = sorted((token["content"] for token in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.edges: dict[str, int] = {}

    def tokens_in(self, piece: str) -> int:
        """Tokens of one piece: neighbours are merged by rank, those of equal rank from left to right."""
        parts = [self.symbols[byte] for byte in piece.encode()]
        size = tokens = len(parts)
        rank = self.ranks.get
        waiting = [(found, i) for i, pair in enumerate(zip(parts, parts[1:])) if (found := rank(pair)) is not None]
        heapify(waiting)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while waiting:
            found, i = heappop(waiting)
            j = after[i]
            if j == size or rank((parts[i], parts[j])) != found:
                continue  # one of the two has been merged since
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = j = after[j]
            tokens -= 1
            if j < size:
                before[j] = i
                if (found := rank((parts[i], parts[j]))) is not None:
                    heappush(waiting, (found, i))
            if (h := before[i]) >= 0 and (found := rank((parts[h], parts[i]))) is not None:
                heappush(waiting, (found, h))
        return tokens

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text."""
        if not texts:
            return np.zeros(0, dtype=np.int64)
        totals = np.zeros(len(texts), dtype=np.int64)
        segments, owners = [], []
        for i, raw in enumerate(texts):
            parts = self.special.split(text := raw.decode()) if self.special else [text := raw.decode()]
            totals[i] = len(parts) - 1
            segments += parts
            owners += [i] * len(parts)
        lengths = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments)) + 1
        joined = "\0".join(segments) + "\0"
        kinds = character_classes()[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)]
        ends = np.cumsum(lengths) - 1
        kinds[ends] = END
        starts = piece_starts(kinds)
        segment = np.searchsorted(ends, starts)
        last = np.append(starts[1:], len(joined))
        stops = np.minimum(last, ends[segment])
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        if len(self.edges) > MOST_PIECES:
            self.edges.clear()
        new = set(pieces).difference(self.edges)
        self.edges.update(zip(new, map(self.tokens_in, new)))
        counts = np.fromiter(map(self.edges.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        owner = np.array(owners, dtype=np.int64)[segment]
        return totals + np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Per document its bytes, its tokens and whether they exceed ``limit``.

    ``vocabulary`` is the path of a byte-level BPE definition, read where this function is called
    and sent to the workers (it is a file of a few megabytes). A null or empty text has no tokens;
    repeated rows are counted each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def measure(texts: list[bytes]) -> tuple:
        return [len(text) for text in texts], _counter(definition).count(texts)

    counted = map_texts(docs, measure, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
