"""Every operator gives one defined row per document on odd texts, and nothing on an empty table."""

import os

import pytest

from mentionkit.llm import (
    benchmark_overlap,
    languages,
    mixing,
    personal_data,
    quality,
    sharding,
    simhash,
    sketches,
    token_counts,
)
from mentionkit.llm.tables import join_keys
from tests.llm.rows import ODD_TEXTS, documents, language_rows


def _languages(docs):
    return languages.identify_languages(docs, languages.learn_languages(docs))


def _quality(docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    return quality.quality_scores(docs, labels)


def _overlap(docs):
    return benchmark_overlap.overlap_report(docs, docs.selectExpr("doc_id as item_id", "text").limit(5))


def _tokens(docs):
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "languages": _languages,
    "quality": _quality,
    "overlap": _overlap,
    "tokens": _tokens,
    "personal": personal_data.personal_data_report,
    "sharding": sharding.balanced_shards,
    "sketches": sketches.fingerprint_texts,
    "mixing": lambda docs: mixing.mixing_rates(docs, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_odd_document(spark, name):
    docs = documents(spark, [(i, text, "aa" if i % 3 else None) for i, text in enumerate(ODD_TEXTS)])
    assert sorted(row["doc_id"] for row in OPERATORS[name](docs).collect()) == list(range(len(ODD_TEXTS)))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


def test_filters_keep_columns_and_clean_rows(spark):
    docs = documents(spark, language_rows(60) + [(900, None), (901, "12345 !!")])
    known = languages.with_known_language(docs, languages.learn_languages(docs))
    assert known.columns == docs.columns
    assert {row["doc_id"] for row in known.collect()} == set(range(60))
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    mixed_in = documents(spark, language_rows(20) + [(77, "so ONE two, three four five six seven eight nine ten! no")])
    clean = benchmark_overlap.without_benchmark_texts(mixed_in, items)
    assert clean.columns == docs.columns
    assert {row["doc_id"] for row in clean.collect()} == set(range(20))
    first = simhash.first_of_each_group(documents(spark, [(5, "a b c d"), (3, "A b  c d"), (3, "A b  c d"), (9, "other words here now")]))
    assert first.columns == docs.columns
    assert sorted(row["doc_id"] for row in first.collect()) == [3, 9]


def test_rows_without_or_with_shared_doc_ids_are_kept(spark):
    rows = [(None, "one fine text about rivers"), (None, "another on old castles here"), (4, "bread is baked every morning"), (4, "trains leave at noon sharp"), (4, "trains leave at noon sharp")]
    docs = documents(spark, rows)
    once = sorted({text for _, text in rows})
    assert sorted(row["text"] for row in simhash.first_of_each_group(docs).collect()) == once
    assert {row["text"] for row in mixing.mixed(docs, docs).collect()} == set(once)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_keys_equals_a_plain_join(spark, how):
    rows = spark.range(3000).selectExpr("id", "if(id < 1000, 0, id) as key")
    keys = rows.where("key % 3 = 0").groupBy("key").count()
    plain = rows.join(keys, "key", how)
    assert sorted(join_keys(rows, keys, ["key"], 3000, how).collect()) == sorted(plain.collect())
