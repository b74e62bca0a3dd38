"""Hand-written results over the small made-up tables, and loads from made-up text files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from mentionkit import reports
from mentionkit.plans import corrections, file_loads
from mentionkit.sources import files
from mentionkit.sources import tables as t
from tests.fixtures import write_tables


def _rows(df):
    return sorted((tuple(None if v is None else str(v) for v in row) for row in df.collect()), key=repr)


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_journal_reports(spark, scratch):
    folder = write_tables(spark, scratch + "/t", trial_raw=[
        ("NCT90000007", "Velorixan once more", "2 July 2019", "Annals of imaginary medicine", "clinical_trials_2019_07.csv"),
        ("NCT90000008", "Overtarquinexed", "2 July 2019", "Northern review", "clinical_trials_2019_07.csv"),
    ])
    annals = "Annals of imaginary medicine"
    assert _rows(reports.journal_drug_trends(spark, folder)) == sorted([
        (annals, "N91KE", "2019-01-01", "2", "2"),
        (annals, "N91KE", "2019-04-01", "0", "-2"),
        (annals, "N91KE", "2019-07-01", "1", "1"),
        (annals, "N91KF", "2019-01-01", "1", "1"),
        (annals, "N91KF", "2019-04-01", "0", "-1"),
        ("Letters on dosage ", "8840127", "2019-07-01", "1", "1"),
        ("Letters on dosage ", "C77QA", "2019-07-01", "1", "1"),
        ("Northern review", "8840127", "2019-07-01", "1", "1"),
    ], key=repr)
    assert _rows(reports.journal_drug_counts(spark, folder)) == sorted([
        (annals, "2", "1"), ("Letters on dosage ", "2", "1"), ("Northern review", "1", "3"),
    ], key=repr)
    assert _rows(reports.drugs_sharing_journals(spark, folder)) == [("8840127", "C77QA", "1")]
    assert _rows(reports.mentions_inside_words(spark, folder)) == sorted([
        ("N91KE", "VELORIXAN", "3", "0"), ("N91KF", "VELORIXAN FORTE", "1", "0"), ("C77QA", "BROMESTOL", "1", "0"),
        ("8840127", "TARQUINEX", "3", "1"), ("P15LU", "SUL", "1", "1"),
    ], key=repr)


def test_order_reports(spark, scratch):
    folder = write_tables(spark, scratch + "/t", shop_txn=[
        (1, "05-01-2019", 10.0, 1.0, 7, 1, "txn_2019_01.csv"),
        (1, "05-01-2019", 20.0, 1.0, 7, 2, "txn_2019_01.csv"),
        (2, "06-01-2019", 10.0, 1.0, 7, 2, "txn_2019_02.csv"),
        (3, "06-02-2019", 10.0, 1.0, None, 9, "txn_2019_02.csv"),
        (3, "06-02-2019", 10.0, -1.0, None, None, "txn_2019_03.csv"),
        (4, None, 10.0, 1.0, 8, 1, "txn_2019_03.csv"),
    ])
    assert _rows(reports.client_basket_categories(spark, folder)) == sorted(
        [("7", "2", "1", "0.5"), (None, "1", "0", "0.0"), ("8", "1", "0", "0.0")], key=repr
    )
    assert _rows(reports.revenue_completeness(spark, folder)) == sorted([
        ("2019-01-01", "txn_2019_01.csv", "30.0", "30.0", "0.75"),
        ("2019-01-01", "txn_2019_02.csv", "10.0", "40.0", "1.0"),
        ("2019-02-01", "txn_2019_02.csv", "10.0", "10.0", None),
        ("2019-02-01", "txn_2019_03.csv", "-10.0", "0.0", None),
    ], key=repr)


def test_feeds_from_csv_files(spark, scratch):
    drugs = _file(scratch, "drugs.csv", 'drug,atccode\n" PAD, ""x"" ",D1\n,D2\n')
    first = _file(scratch, "p1.csv", 'id,title,date,journal\n007,"two\nlines \\ here",01/02/2019,\n')
    second = _file(scratch, "p2.csv", 'journal,date,title,id\n" J ",n.d.,"",8\n')
    trials = _file(scratch, "t.csv", "id,scientific_title,date,journal\nT1,x,3 May 2019,J\n")
    out = scratch + "/base"
    expected = sorted([
        ("drug", "D1", ' PAD, "x" ', None, None),
        ("drug", "D2", None, None, None),
        ("pubmed", "7", "two\nlines \\ here", "2019-02-01", None),
        ("pubmed", "8", None, None, " J "),
        ("clinical_trial", "T1", "x", "2019-05-03", "J"),
    ], key=repr)
    assert _rows(file_loads.load_feeds(spark, [drugs], [first, second], [trials], out)) == expected
    bad = _file(scratch, "p3.csv", "id,title,date,journal\nx1,a,,\n")
    with pytest.raises(Exception, match="invalid publication id"):
        file_loads.load_feeds(spark, [drugs], [bad], [trials], out)
    assert spark.read.parquet(out + "/pubmed").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        file_loads.load_feeds(spark, [drugs], [scratch + "/none.csv"], [trials], out)


@pytest.mark.parametrize("line", ["1;02-01-2019;5.5;1;3", "1;02-01-2019;5.5;1;3;4;5", "1;02-01-2019;x;1;3;4", "1;2019;5.5;1;3;4"])
def test_sales_text_load_keeps_old_tables_on_a_malformed_line(spark, scratch, line):
    header = "order_id,date,prod_price,prod_qty,client_id,prod_id\n"
    good = _file(scratch, "good.csv", header + "1;02-01-2019;5.5;1;3;4\n1;;;;;\n")
    catalogue = _file(scratch, "catalogue.csv", "product_id;product_type;product_name\n4;DECO;\"vase; blue\"\n")
    loaded = _rows(file_loads.load_sales_text(spark, [good], catalogue, scratch + "/out"))
    assert loaded == sorted([("2019-01-02", "1", "3", "4", "5.5", "1.0"), (None, "1", None, None, None, None)], key=repr)
    with pytest.raises(Exception):
        file_loads.load_sales_text(spark, [good, _file(scratch, "bad.csv", header + line + "\n")], catalogue, scratch + "/out")
    assert _rows(files.read_derived(spark, scratch + "/out/transaction")) == loaded
    assert files.read_derived(spark, scratch + "/out/nomenclature").first()["product_name"] == "vase; blue"


def test_text_lines(spark, scratch):
    _file(scratch + "/f/src_file=one.csv", "x.txt", 'id,title\n"Ärger","a\rb"\r\n"B"\n')
    assert _rows(file_loads.text_line_counts(spark, scratch + "/f")) == [("one.csv", "4", "1", "1")]


def test_publications_from_json(spark, scratch):
    # Made-up publications; ids come as numbers and as text.
    source = _file(scratch + "/in", "a.json", """[{"id": 12, "title": "", "date": "03/02/2020", "journal": null},
        {"id": " 007", "title": "Two", "date": "soon", "journal": "J"}, {"id": " ", "title": null, "date": null, "journal": "K"}]""")
    loaded = file_loads.load_publication_json(spark, source, scratch + "/base")
    expected = sorted([("12", "", "2020-02-03", None), ("7", "Two", None, "J"), (None, None, None, "K")], key=repr)
    assert _rows(loaded) == expected
    bad = _file(scratch + "/in", "b.json", '[{"id": 5, "title": "fine"}, {"id": "7.0", "title": "not"}]')
    with pytest.raises(Exception, match="invalid publication id"):
        file_loads.load_publication_json(spark, bad, scratch + "/base")
    assert _rows(spark.read.schema(loaded.schema).parquet(scratch + "/base/pubmed")) == expected


@pytest.mark.parametrize("number", ["7.0", "1e0", "0.0", "12345678901", "123456789012345678901", "true", "null", '{"a": 7}', "[7]"])
def test_json_ids_that_are_no_whole_32_bit_numbers_fail(spark, scratch, number):
    source = _file(scratch, "a.json", f'[{{"id": 5, "title": "fine"}}, {{"id": {number}, "title": "not"}}]')
    with pytest.raises(Exception, match="invalid publication id"):
        file_loads.load_publication_json(spark, source, scratch + "/base")
    assert not files.dataset_exists(spark, scratch + "/base/pubmed")


def test_json_file_is_not_read_again_for_each_number(spark, scratch):
    source = _file(scratch, "a.json", json.dumps([{"id": i} for i in range(-2000, 2000)]))

    def bytes_read():
        return sum(store.getBytesRead() for store in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    loaded = file_loads.load_publication_json(spark, source, scratch + "/base")
    assert 0 < bytes_read() - before < 5 * os.path.getsize(source)
    assert sorted(row["id"] for row in loaded.collect()) == [*range(-2000, 2000)]


def test_corrected_batches_replace_their_rows_only(spark, scratch):
    line = ("02-01-2020", 0.1, 3.0, 7, 1)
    rows = [(1, *line, "b"), (1, *line, "b"), (1, *line, "a"), (1, *line, "a"), (2, None, None, 1.0, 7, 1, "b"), (2, None, None, 1.0, 7, 1, "b")]
    lines = t.shop_txn(spark, write_tables(spark, scratch + "/t", shop_txn=rows))
    corrected = lines.where("src_file = 'b'").distinct()
    changed = [("2020-01-02", "4", "3", "1.2", "0.9"), (None, "2", "1", None, None)]
    assert _rows(corrections.correct_sales_batches(lines, corrected, scratch + "/table")) == sorted(changed, key=repr)
    corrections.deliver_batches(corrected, scratch + "/table")
    with pytest.raises(Exception):
        corrections.deliver_batches(lines.withColumn("date", F.lit("99-99-2020")), scratch + "/table")
    assert corrections.delivered_transactions(spark, scratch + "/table").count() == 4
