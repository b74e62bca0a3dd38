"""All addresses and numbers here are made up for the tests."""

import random
import re

from mentionkit.llm.personal_data import patterned_spans, personal_data_report, sanitised
from tests.llm.rows import documents

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(part) <= 255 for part in text.split("."))
    if kind == 2:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_spans_equal_the_plain_patterns():
    pick = random.Random(4)
    parts = ["a", "@", ".", "b.co", "1", "23", "255", "256", "+", " ", "-", "(", "4539578763621486", "é", "0", "%", "@x.y"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        found = ((m, kind) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text))
        assert patterned_spans(text) == sorted((m.start(), k, m.end()) for m, k in found if accepted(k, m[0]))


def test_long_runs_take_linear_time():
    assert patterned_spans("a" * 300_000 + "@" * 1000 + "1" * 300_000) == []


def test_report_counts_each_kind_by_itself(spark):
    rows = [(1, "a@x.org and b@x.org, 10.0.0.1"), (2, "call +44 20 7946 0958"), (3, "4539578763621486"), (4, None)]
    report = personal_data_report(documents(spark, rows)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, report)) == [(1, 2, 1, 0, 0), (2, 0, 0, 0, 1), (3, 0, 0, 1, 0), (4, 0, 0, 0, 0)]


def test_leading_zeros_of_any_number_are_read():
    assert patterned_spans("0" * 5000 + "1.2.3.4") == [(0, 1, 5007)]


def test_revealing_words_go_and_copied_passages_stay(spark):
    pick = random.Random(6)
    fill = ["green", "table", "river", "window", "stone", "paper", "cloud", "garden"]

    def some():
        return " ".join(pick.choices(fill, k=6))

    rows = [(i, f"{some()} Zorbina {some()} zo@x.org {some()}") for i in range(12)]
    rows += [(50, "Ask Zorbina today"), (51, None)] + [(100 + i, some()) for i in range(4800)]
    copy = "unusual passage that many documents share, see info@copied.org for these rare expressions"
    rows += [(5000 + i, copy) for i in range(30)]
    texts = {row["doc_id"]: row["text"] for row in sanitised(documents(spark, rows)).collect()}
    assert texts[50] == "Ask [term] today" and texts[51] is None
    assert "Zorbina" not in texts[0] and "[email]" in texts[0]
    assert texts[5000] == copy.replace("info@copied.org", "[email]")
    assert all(texts[i] == text for i, text in rows if 100 <= i < 4900)


def test_names_of_rare_addresses_are_found_anywhere_in_the_text(spark):
    pick = random.Random(7)
    fill = ["green", "table", "river", "window", "stone", "paper", "cloud", "garden"]

    def some(words):
        return " ".join(pick.choices(fill, k=words))

    rows = [(i, some(20)) for i in range(600)]
    rows += [(1000, f"Quendolf {some(60)} q@x.org"), (1001, f"Mirabost r@x.org {some(9)}"), (1002, f"{some(9)} r@x.org {some(40)} Mirabost")]
    texts = {row["doc_id"]: row["text"] for row in sanitised(documents(spark, rows)).collect()}
    assert all("Quendolf" not in text and "Mirabost" not in text for text in texts.values())
    assert all(texts[i] == re.sub("Quendolf|Mirabost", "", re.sub("[qr]@x.org", "[email]", text)) for i, text in rows)


def test_names_of_frequent_addresses_and_in_small_tables_are_found(spark):
    pick = random.Random(8)
    fill = ["green", "table", "river", "window", "stone", "paper", "cloud", "garden"]
    for size in (12, 900):
        rows = [(i, " ".join(pick.choices(fill, k=30)) + (f" Zorbina zo@x.org {i}" if i % 3 == 0 else f" {i}")) for i in range(size)]
        texts = {row["doc_id"]: row["text"] for row in sanitised(documents(spark, rows)).collect()}
        assert all(texts[i] == text.replace("Zorbina zo@x.org", " [email]") for i, text in rows)
