"""Reports on the words of titles: those around drug mentions, and misspelt drug names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.functions.text import WORD_CHARACTER, match_key, words
from mentionkit.operators.containment import containment_join
from mentionkit.operators.misspellings import one_edit_pairs
from mentionkit.plans.mentions import match_partitions

_OTHER = WORD_CHARACTER.replace("[", "[^", 1)
# The last word of a text, and the same if the text's own end belongs to a word that goes on behind it.
_LAST = f"(?<!{WORD_CHARACTER})({WORD_CHARACTER}++){_OTHER}*+$"
_LAST_BUT_CUT = f"(?<!{WORD_CHARACTER})({WORD_CHARACTER}++){_OTHER}++{WORD_CHARACTER}*+$"
_FIRST = f"^{_OTHER}*+({WORD_CHARACTER}++)"
_FIRST_BUT_CUT = f"^{WORD_CHARACTER}*+{_OTHER}++({WORD_CHARACTER}++)"


def titles(pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """The titles of all document lines of both feeds."""
    return pubmed_raw.select("title").union(trial_raw.select("scientific_title"))


def _neighbours(text: Column, name: Column, start: Column) -> Column:
    """The words before and after the occurrence of ``name`` at ``start`` that share no character with it."""
    before, after = F.substr(text, F.lit(1), start - 1), F.substr(text, start + F.length(name))
    cut = F.regexp_extract(before, _LAST_BUT_CUT, 1), F.regexp_extract(after, _FIRST_BUT_CUT, 1)
    whole = F.regexp_extract(before, _LAST, 1), F.regexp_extract(after, _FIRST, 1)
    return F.array(
        F.when(name.rlike("^" + WORD_CHARACTER), cut[0]).otherwise(whole[0]),
        F.when(name.rlike(WORD_CHARACTER + "$"), cut[1]).otherwise(whole[1]),
    )


def mention_context_words(drug_terms: DataFrame, documents: DataFrame, most: int = 10) -> DataFrame:
    """Per drug code, the ``most`` upper-case words that stand next to its mentions in most lines.

    ``documents`` has one line per row with its ``title``. Every occurrence of every name of the code counts, but a
    line counts once per code and word. Ties are ordered by the word. Names without a letter or digit are left out.
    """
    names = drug_terms.select(F.col("atccode").alias("drug_atccode"), match_key("drug").alias("name"))
    names = names.where(F.col("name").rlike(WORD_CHARACTER)).distinct()
    lines = documents.select(match_key("title").alias("title"), F.monotonically_increasing_id().alias("line"))
    found = containment_join(
        lines, names, "title", "name", partitions=match_partitions(documents.sparkSession), position="start"
    )
    near = F.explode(_neighbours(F.col("title"), F.col("name"), F.col("start")))
    beside = found.select("drug_atccode", "line", near.alias("word")).where("word <> ''").distinct()
    counts = beside.groupBy("drug_atccode", "word").agg(F.count(F.lit(1)).alias("lines"))
    best = Window.partitionBy("drug_atccode").orderBy(F.desc("lines"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("drug_atccode", "rank", "word", "lines")


def name_words(drug_terms: DataFrame, least: int = 5) -> DataFrame:
    """(drug_atccode, name) of the drugs whose trimmed upper-case name is one word of at least ``least`` characters."""
    named = drug_terms.select(F.col("atccode").alias("drug_atccode"), F.trim(match_key("drug")).alias("name"))
    return named.where(F.col("name").rlike(f"^{WORD_CHARACTER}{{{least},}}$")).distinct()


def misspelt_drug_mentions(drug_terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Title words that are a drug's name but for one missing, extra or wrong character, and their lines.

    A word that is itself a name, or that contains the name, is no misspelling: the mention tables have it. A line
    that repeats a word counts once. Names are those of :func:`name_words`.
    """
    names = name_words(drug_terms)
    found = documents.select(F.explode(F.array_distinct(words(match_key("title")))).alias("word"))
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    pairs = one_edit_pairs(counts, names).where(~F.contains("word", "name"))
    pairs = pairs.join(names.select(F.col("name").alias("word")), "word", "left_anti")
    return names.join(pairs, "name").select("drug_atccode", "name", "word", "lines")
