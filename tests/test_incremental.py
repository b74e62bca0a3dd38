import pytest
from pyspark.sql import functions as F

from mentionkit import reports
from mentionkit.plans import corrections, incremental, quality
from mentionkit.sources import tables as t
from tests.fixtures import SALES, write_tables


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_incremental_load_equals_full_load_and_resumes(spark, scratch):
    folder = write_tables(spark, scratch + "/t")
    lines = t.shop_txn(spark, folder)
    table = scratch + "/table"
    # Stop after the first batch: only that batch is loaded and logged.
    first_batch = lines.where(F.col("src_file") == "txn_2019_01.csv")
    partial = incremental.incremental_transaction_load(spark, first_batch, table + "-partial")
    assert partial.count() == 2
    full = incremental.incremental_transaction_load(spark, lines, table)
    again = incremental.incremental_transaction_load(spark, lines, table)
    expected = _sorted(
        spark.createDataFrame(SALES, "order_id long, date string, p double, q double, c long, pr long, f string")
        .select(F.to_date("date", "dd-MM-yyyy"), "order_id", "c", "pr", "p", "q").collect()
    )
    assert _sorted(full.collect()) == expected
    assert _sorted(again.collect()) == expected


def test_half_landed_batch_with_a_numeric_name_is_landed_again(spark, scratch):
    rows = [(i, "01-06-2019", 1.0, 1.0, i, 1, "20190601") for i in range(10)]
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=rows))
    table = scratch + "/table"
    # A run that stopped while landing leaves some rows behind, but no log entry.
    part = lines.where("order_id < 4").withColumn("batch", F.col("src_file"))
    part.write.partitionBy("batch").parquet(table + "/_landing/step=0")
    assert incremental.incremental_transaction_load(spark, lines, table).count() == 10
    # A run that stopped between the data write and its log entry writes the batch again.
    more = lines.union(lines.withColumn("src_file", F.lit("20190701")))
    part = incremental.transactions(lines.where("order_id < 3"))
    part.withColumn("batch", F.lit("20190701")).write.partitionBy("batch").parquet(table + "/data/step=1")
    assert incremental.incremental_transaction_load(spark, more, table).count() == 20


def test_invalid_publication_id_fails_the_merge(spark, scratch):
    rows = [("7.0", "a", "01/01/2020", "J", "pubmed_2020_01.csv")]
    raw = t.pubmed_raw(spark, write_tables(spark, scratch + "/t", pubmed_raw=rows))
    with pytest.raises(Exception, match="invalid publication id"):
        incremental.upsert_publications(spark, raw, scratch + "/a")


def test_incremental_load_bad_batch_fails_alone(spark, scratch):
    rows = [
        (1, "01-01-2019", 1.0, 1.0, 1, 1, "txn_2019_01.csv"),
        (2, "99-99-2019", 1.0, 1.0, 1, 1, "txn_2019_02.csv"),
        (3, "01-03-2019", 1.0, 1.0, 1, 1, "txn_2019_03.csv"),
    ]
    folder = write_tables(spark, scratch + "/t", shop_txn=rows)
    with pytest.raises(ValueError, match="txn_2019_02.csv"):
        incremental.incremental_transaction_load(spark, t.shop_txn(spark, folder), scratch + "/table")
    committed = incremental.committed_transactions(spark, scratch + "/table").collect()
    assert sorted(r.order_id for r in committed) == [1, 3]


def test_latest_version_is_order_free_and_idempotent(spark, scratch):
    # Made-up re-deliveries: id 5 changes title in a later file; id 6 has two lines in one file.
    rows = [
        ("5", "old title", "01/01/2019", "J", "pubmed_2019_01.csv"),
        ("005", "new title", "2019-02-01", "J", "pubmed_2019_02.csv"),
        ("6", "a", "01/01/2019", None, "pubmed_2019_01.csv"),
        ("6", "b", "01/01/2019", None, "pubmed_2019_01.csv"),
        ("6", "b", "01/01/2019", "J", "pubmed_2019_01.csv"),
    ]
    folder = write_tables(spark, scratch + "/t", pubmed_raw=rows)
    raw = t.pubmed_raw(spark, folder)
    one_by_one = incremental.upsert_publications(spark, raw, scratch + "/a", batches_per_step=1)
    at_once = incremental.upsert_publications(spark, raw, scratch + "/b")
    rerun = incremental.upsert_publications(spark, raw, scratch + "/b")
    assert _sorted(one_by_one.collect()) == _sorted(at_once.collect()) == _sorted(rerun.collect())
    got = {r.id: (r.title, r.journal, r.src_file) for r in at_once.collect()}
    assert got == {5: ("new title", "J", "pubmed_2019_02.csv"), 6: ("b", "J", "pubmed_2019_01.csv")}


def test_graph_upsert_equals_full_graph(spark, scratch):
    folder = write_tables(spark, scratch + "/t")
    full = _sorted(reports.mention_graph(spark, folder).collect())
    stepwise = incremental.upsert_mention_graph(
        spark, t.drug_terms(spark, folder), t.pubmed_raw(spark, folder), t.trial_raw(spark, folder),
        scratch + "/g", batches_per_step=2,
    )
    assert _sorted(stepwise.collect()) == full
    again = incremental.upsert_mention_graph(
        spark, t.drug_terms(spark, folder), t.pubmed_raw(spark, folder), t.trial_raw(spark, folder), scratch + "/g"
    )
    assert _sorted(again.collect()) == full


def test_quality_splits_cover_every_line_once(spark, scratch):
    folder = write_tables(spark, scratch + "/t")
    txn = quality.txn_quality_split(spark, folder, scratch + "/q1").collect()
    assert len(txn) == 7
    reasons = sorted((r.order_id, r.reason) for r in txn if r.reason)
    assert reasons == [(6, "unknown_product")]
    docs = quality.publication_quality_split(spark, folder, scratch + "/q2").collect()
    assert len(docs) == 12
    by_reason = sorted(r.reason for r in docs if r.reason)
    assert by_reason == ["bad_date", "bad_date", "bad_id", "blank_title", "blank_title", "no_journal"]
    clean = spark.read.parquet(scratch + "/q1/shop_txn/status=clean").count()
    quarantined = spark.read.parquet(scratch + "/q1/shop_txn/status=quarantine").count()
    assert (clean, quarantined) == (6, 1)


def test_incremental_load_picks_up_new_batches(spark, scratch):
    folder = write_tables(spark, scratch + "/t")
    lines = t.shop_txn(spark, folder)
    table = scratch + "/table"
    early = lines.where(F.col("src_file") < "txn_2019_12.csv")
    assert incremental.incremental_transaction_load(spark, early, table).count() == 5
    assert incremental.incremental_transaction_load(spark, lines, table).count() == 7


def test_a_step_rewrites_only_the_parts_of_its_keys(spark, scratch):
    rows = [(str(i), "old", "01/01/2019", "J", "pubmed_2019_01.csv") for i in range(200)]
    rows.append(("5", "new", "01/02/2019", "J", "pubmed_2019_02.csv"))
    raw = t.pubmed_raw(spark, write_tables(spark, scratch + "/t", pubmed_raw=rows))
    table = incremental.upsert_publications(spark, raw, scratch + "/a", batches_per_step=1)
    titles = {r.id: r.title for r in table.collect()}
    assert titles == {i: "new" if i == 5 else "old" for i in range(200)}
    stored = spark.read.parquet(scratch + "/a/versions")
    assert stored.where("step = 0").select("part").distinct().count() > 30
    assert stored.where("step = 1").select("part").distinct().count() == 1


def test_an_unfinished_step_is_not_read(spark, scratch):
    rows = [("5", "old", "01/01/2019", "J", "pubmed_2019_01.csv")]
    raw = t.pubmed_raw(spark, write_tables(spark, scratch + "/t", pubmed_raw=rows))
    incremental.upsert_publications(spark, raw, scratch + "/a")
    half = spark.createDataFrame([(5, "half", None, None, "pubmed_2019_02.csv")], incremental.KEYED_SCHEMA)
    incremental.write_parts(half, "id", scratch + "/a/versions/step=1")
    assert [r.title for r in incremental.keyed_publications(spark, scratch + "/a").collect()] == ["old"]


ODD_NAMES = ["sales%202019.csv", "a=b", "with space.csv", "slash/colon:.csv", "été"]


def test_batches_of_any_name_are_loaded(spark, scratch):
    rows = [(i, "01-06-2019", 1.0, 1.0, i, 1, name) for i, name in enumerate(ODD_NAMES)]
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=rows))
    loaded = incremental.incremental_transaction_load(spark, lines, scratch + "/a")
    assert sorted(row["order_id"] for row in loaded.collect()) == [0, 1, 2, 3, 4]
    corrections.deliver_batches(lines, scratch + "/b")
    corrections.deliver_batches(lines.where("order_id < 3"), scratch + "/b")
    delivered = corrections.delivered_transactions(spark, scratch + "/b")
    assert sorted(row["order_id"] for row in delivered.collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("name", [None, ""])
def test_lines_without_a_batch_name_fail_the_load(spark, scratch, name):
    rows = [(1, "01-06-2019", 1.0, 1.0, 1, 1, "a.csv"), (2, "01-06-2019", 1.0, 1.0, 1, 1, name)]
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=rows))
    with pytest.raises(ValueError, match="no batch name"):
        incremental.incremental_transaction_load(spark, lines, scratch + "/a")
    with pytest.raises(ValueError, match="no batch name"):
        corrections.deliver_batches(lines, scratch + "/b")
