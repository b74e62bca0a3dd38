import re

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from mentionkit.operators import containment
from mentionkit.operators.containment import containment_join

# Made-up titles and names covering the matching edge cases.
TITLES = [
    "Methanol poisoning",
    "ethanol and ETHANOL again",
    "Straße study",
    "ﬁbrin glue",
    "oral care in ACE trials",
    "  ",
    "",
    None,
    "short",
    "Ethanol vs tetracycline",
    "Ethanol vs tetracycline",
]
NAMES = [
    ("Q11", "ETHANOL"),
    ("Q11", "ETHANOL"),
    ("Q12", "Tetracycline"),
    ("X1", "STRASSE"),
    ("X2", "FIBRIN"),
    ("X3", "ACE"),
    ("X4", "or"),
    ("X5", " ACE "),
    ("X6", None),
    ("X7", " "),
    ("X8", "A%C"),
    ("X9", "a.c"),
]


def brute_force(titles, names):
    out = []
    for t in titles:
        for code, n in names:
            if t is not None and n is not None and n.upper() in t.upper():
                out.append((t, code, n))
    return sorted(out, key=repr)


def run(spark, titles, names, **kw):
    docs = spark.createDataFrame([(t,) for t in titles], "title string")
    terms = spark.createDataFrame(names, "code string, name string")
    rows = containment_join(docs, terms, "title", "name", **kw).collect()
    return sorted([(r.title, r.code, r.name) for r in rows], key=repr)


def test_matches_python_substring_rule(spark):
    assert run(spark, TITLES, NAMES) == brute_force(TITLES, NAMES)


def test_chunked_dictionary_path_is_exact(spark):
    assert run(spark, TITLES, NAMES, broadcast_keys=2) == brute_force(TITLES, NAMES)


def test_short_anchor_lengths(spark):
    assert run(spark, TITLES, NAMES, gram=2) == brute_force(TITLES, NAMES)


def test_empty_dictionary(spark):
    assert run(spark, TITLES, [("X", None)]) == []


def test_plan_has_no_python_or_cartesian_product(spark):
    docs = spark.createDataFrame([(t,) for t in TITLES], "title string")
    terms = spark.createDataFrame(NAMES, "code string, name string")
    plan = containment_join(docs, terms, "title", "name")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_a_short_key_does_not_shorten_the_anchors_of_longer_ones(spark):
    docs = spark.createDataFrame([(t,) for t in TITLES], "title string")
    terms = spark.createDataFrame([("A", "ACE"), ("B", "ACETANOL"), ("C", "ACETAMINE")], "code string, name string")
    plan = containment_join(docs, terms, "title", "name")._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"substring\(__term_key#\d+, 1, (\d+)\)", plan)) == {"6"}


def test_places_count_characters_beyond_the_basic_plane(spark):
    titles, names = ["\U0001f48a\U0001f48a acetanol\nace", "\U0001f48a"], [("A", "ace"), ("B", "ACETANOL"), ("C", "\U0001f48a"), ("D", "L\nACE")]
    assert run(spark, titles, names) == brute_force(titles, names)


def test_only_places_where_a_name_can_begin_reach_the_dictionary(spark):
    docs = spark.createDataFrame([("A STUDY OF ACETANOL AND [ACE]",), ("",)], "title string").withColumn(containment._TEXT, F.col("title"))
    begins = containment._begins_with(["ACE", "ACETA", "[A", "Z"])
    found = containment._positions(docs, [0, 3, 6], begins).select(containment._POS, containment._GRAM).collect()
    assert sorted(map(tuple, found)) == [(1, ""), (1, ""), (12, "ACE"), (12, "ACETAN"), (25, "[AC"), (26, "ACE")]


def test_dictionaries_with_too_many_beginnings_list_shorter_ones(spark, monkeypatch):
    for most in 0, 3, 8:
        monkeypatch.setattr(containment, "MOST_BEGINNINGS", most)
        assert run(spark, TITLES, NAMES) == brute_force(TITLES, NAMES)


_alphabet = st.sampled_from(list("abcAB ßﬁ"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    titles=st.lists(st.one_of(st.none(), st.text(_alphabet, max_size=12)), max_size=8),
    names=st.lists(st.one_of(st.none(), st.text(_alphabet, max_size=5)), min_size=1, max_size=6),
)
def test_property_equals_brute_force(spark, titles, names):
    coded = [(f"C{i}", n) for i, n in enumerate(names)]
    assert run(spark, titles, coded) == brute_force(titles, coded)
