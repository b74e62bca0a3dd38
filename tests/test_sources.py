import os

import pytest
from pyspark.sql import functions as F

from mentionkit.sources import files
from mentionkit.sources.files import (
    convert_csv_to_parquet,
    convert_inferred,
    read_csv,
    read_delimited,
    read_text,
    write_delimited,
    read_delimited_fields,
)

SCHEMA = "id string, scientific_title string, date string, journal string, src_file string"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_batches_read_as_one_table_keeping_duplicates(spark, scratch):
    # Made-up trial batch files.
    _write(f"{scratch}/a/1.csv", "id,scientific_title,date,journal,src_file\nNCT1,T1,1 January 2020,J,f1\nNCT1,T1,1 January 2020,J,f1\n")
    _write(f"{scratch}/b/2.csv", 'id,scientific_title,date,journal,src_file\nNCT2,"T2, with comma",,J,f2\n')
    out = convert_csv_to_parquet(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/out", SCHEMA)
    rows = sorted(tuple(r) for r in out.collect())
    assert len(rows) == 3 and rows[-1] == ("NCT2", "T2, with comma", None, "J", "f2")


def test_headers_bind_by_name_and_other_columns_are_rejected(spark, scratch):
    _write(f"{scratch}/a/1.csv", "scientific_title,id,date,journal,src_file\nT1,NCT1,d,J,f1\n")
    _write(f"{scratch}/b/2.csv", "id,scientific_title,date,journal,src_file\nNCT2,T2,d,J,f2\n")
    out = convert_csv_to_parquet(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/out", SCHEMA)
    assert sorted(map(tuple, out.collect())) == [("NCT1", "T1", "d", "J", "f1"), ("NCT2", "T2", "d", "J", "f2")]
    _write(f"{scratch}/c/3.csv", "id,title,date,journal,src_file\nNCT3,T3,d,J,f3\n")
    with pytest.raises(ValueError, match="title"):
        convert_csv_to_parquet(spark, [f"{scratch}/a", f"{scratch}/c"], f"{scratch}/out2", SCHEMA)


def test_line_breaks_inside_values_survive(spark, scratch):
    # Made-up title with line breaks of both kinds.
    _write(f"{scratch}/a/1.csv", 'id,scientific_title,date,journal,src_file\nNCT1,"two\nlines\r\nmore",d,J,f1\nNCT2,T2,d,J,f1\n')
    out = convert_csv_to_parquet(spark, [f"{scratch}/a"], f"{scratch}/out", SCHEMA)
    assert sorted(row["scientific_title"] for row in out.collect()) == ["T2", "two\nlines\r\nmore"]
    _write(f"{scratch}/b/2.csv", 'n,text\n1,"two\nlines"\n2.5,x\n')
    inferred = convert_inferred(spark, f"{scratch}/b", f"{scratch}/out2")
    assert sorted(map(tuple, inferred.collect())) == [(1.0, "two\nlines"), (2.5, "x")]


def test_existing_destination_is_refused(spark, scratch):
    _write(f"{scratch}/a/1.csv", "id,scientific_title,date,journal,src_file\nNCT1,T1,d,J,f1\n")
    convert_csv_to_parquet(spark, [f"{scratch}/a"], f"{scratch}/out", SCHEMA)
    with pytest.raises(Exception):
        convert_csv_to_parquet(spark, [f"{scratch}/a"], f"{scratch}/out", SCHEMA)


def test_missing_input_fails(spark, scratch):
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/nothing-here.csv").count()


def test_inference_uses_the_whole_input(spark, scratch):
    lines = "\t".join(["n", "label"]) + "\n" + "".join(f"{i}\tx{i}\n" for i in range(10)) + "10.5\tlast\n"
    _write(f"{scratch}/in/data.tsv", lines)
    out = convert_inferred(spark, f"{scratch}/in", f"{scratch}/out", sep="\t")
    assert dict(out.dtypes)["n"] == "double"
    assert out.count() == 11


def test_text_scan_counts_header_lines(spark, scratch):
    _write(f"{scratch}/t/a.csv", "h1\nabc\nb\n")
    assert read_text(spark, f"{scratch}/t").count() == 3


def test_delimited_round_trip_with_null_marker(spark, scratch):
    df = spark.createDataFrame([("2019-01-01", 500.0), ("2019-01-02", None)], "date string, v double")
    write_delimited(df.selectExpr("CAST(date AS DATE) AS date", "v"), f"{scratch}/out")
    raw = sorted(tuple(r) for r in read_delimited_fields(spark, f"{scratch}/out", ["date", "v"]).collect())
    assert raw == [("2019-01-01", "500.0"), ("2019-01-02", "\\N")]
    typed = read_delimited(spark, f"{scratch}/out", "date date, v double", header=False, null_value="\\N")
    assert sorted(r.v for r in typed.collect() if r.v is not None) == [500.0]


def test_transaction_file_binds_by_position(spark, scratch):
    # Made-up transaction file: the header alone uses commas.
    _write(f"{scratch}/tx/t.csv", "order_id,date,prod_price,prod_qty,client_id,prod_id\n1;01-01-2019;100;2;10;1\n")
    schema = "order_id int, date date, prod_price double, prod_qty double, client_id int, prod_id int"
    row = read_delimited(spark, f"{scratch}/tx", schema, date_format="dd-MM-yyyy").first()
    assert (row.order_id, str(row.date), row.prod_price, row.client_id) == (1, "2019-01-01", 100.0, 10)


def test_a_derived_table_switches_only_once_its_rows_are_complete(spark, scratch):
    path = scratch + "/derived"
    with pytest.raises(FileNotFoundError):
        files.read_derived(spark, path)
    first = files.replace_dataset(spark.range(3), path)
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        files.replace_dataset(failing, path)
    assert files.read_derived(spark, path).count() == 3
    # A table may be rebuilt from its own rows, and its earlier readers keep theirs meanwhile.
    assert files.replace_dataset(files.read_derived(spark, path).where("id > 0"), path).count() == 2
    assert first.count() == 3
    files.replace_dataset(files.read_derived(spark, path).where("id > 1"), path)
    assert [row["id"] for row in files.read_derived(spark, path).collect()] == [2]
