import random
import re

import numpy as np
import pandas as pd
import xxhash

from mentionkit.llm import simhash
from mentionkit.llm.components import join_labels
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_bit_sliced_pairs_equal_popcounts():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**63, 150, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << pick.integers(0, 64, 150, dtype=np.uint64)) for _ in range(3)]
    prints = np.unique(np.concatenate([base, *flips, [np.uint64(0), np.uint64(2**64 - 1)]]))
    distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
    for most in (0, 1, 2, 3, 5):
        pairs = simhash.near_pairs(prints, np.full(len(prints), len(prints)), most)
        found = {(int(a), int(b)) for left, right in pairs for a, b in zip(left, right)}
        assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(distance <= most))) if i < j}


def test_groups_equal_brute_force_even_in_small_tiles(spark, monkeypatch):
    pick = random.Random(3)
    texts = [" ".join(pick.choices("abcdefghijklmnop", k=pick.choice([0, 2, 40, 300]))) for _ in range(60)]
    for text in texts[:40] * 2:
        words = text.split()
        if words:
            words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ODD_TEXTS
    monkeypatch.setattr(simhash, "TILE", 8)
    got = {row["doc_id"]: row for row in simhash.near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()}
    prints = np.array([plain_fingerprint(text) for text in texts], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    labels = join_labels(np.arange(len(prints)), *np.nonzero(near))
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{int(value):016x}" for value in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == labels.tolist()


def test_tiles_stay_whole_across_batches():
    tiles = [1] * 3 + [2] + [4] * 9 + [7]
    rows = pd.DataFrame({"tile": tiles, "print": range(len(tiles))})
    for size in range(1, 16):
        parts = list(simhash.whole_tiles(rows[i : i + size] for i in range(0, len(rows), size)))
        assert pd.concat(parts)["print"].tolist() == rows["print"].tolist()
        assert sum(part["tile"].nunique() for part in parts) == 4
    assert not list(simhash.whole_tiles(iter([])))
