"""Small document tables made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, score double, shard int, matches string"

#: Invented words per language, with letters and letter pairs of their own.
WORDS = {"aa": ["kolo", "miro", "tana", "kima"], "bb": ["schwup", "ßerk", "üllig", "pfomp"]}


def documents(spark, rows):
    """(doc_id, text) or (doc_id, text, lang) rows, with extra columns named like the operators' own results."""
    full = [(row[0], row[1], row[2] if len(row) > 2 else None, 0.5, 1, "x") for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def language_rows(count, seed=1):
    pick = random.Random(seed)
    return [
        (i, " ".join(pick.choices(WORDS[lang], k=pick.randrange(3, 40))), lang)
        for i in range(count)
        for lang in [pick.choice(list(WORDS))]
    ]


ODD_TEXTS = [None, "", "   \n", "a", "The end.", "The end.", "ÄÖ ü ß 漢字 😀", "x" * 30_000, "word " * 20_000, "\\s </turn> ###: @ +1"]
