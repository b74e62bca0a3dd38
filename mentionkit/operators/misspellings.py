"""Words that are one character away from a known name.

Two texts are at most one insertion, removal or replacement apart only if they become equal once at most one
character is removed from each. So every word and every name is listed under itself and under all its
forms with one character removed, and an equi-join on these forms finds all candidates. The work grows with the
number of different words, not with words times names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """The text and its forms with one character removed."""
    places = F.sequence(F.lit(1), F.length(text))
    cut = F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))))


def one_edit_pairs(words: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct pairs (word, name) that one inserted, removed or replaced character makes equal.

    ``words`` has a column ``word`` and ``names`` a column ``name``; nulls match nothing. Further columns of ``words``
    stay with their word.
    """
    known = names.select("name").where("name is not null").distinct()
    lengths = known.agg(F.min(F.length("name")), F.max(F.length("name"))).first()
    found = words.where(F.length("word").between((lengths[0] or 0) - 1, (lengths[1] or 0) + 1)).distinct()
    found = found.withColumn("form", F.explode(shortened(F.col("word"))))
    pairs = found.join(known.withColumn("form", F.explode(shortened(F.col("name")))), "form")
    return pairs.where(F.levenshtein("word", "name") == 1).select(*words.columns, "name").distinct()
