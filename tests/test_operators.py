import datetime as dt

from mentionkit.operators.broadcast import bounded_broadcast, row_count_at_most
from mentionkit.operators.calendar import date_spine, one_year_after
from mentionkit.operators.reconcile import reconcile


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    assert row_count_at_most(small, 5) and not row_count_at_most(small, 4)
    big_join = spark.range(100).join(bounded_broadcast(spark.range(10), limit=3), "id")
    small_join = spark.range(100).join(bounded_broadcast(spark.range(10), limit=50), "id")
    assert "broadcast" not in _plan(big_join).lower()
    assert "broadcast" in _plan(small_join).lower()
    assert big_join.count() == small_join.count() == 10


def test_report_years():
    assert one_year_after(dt.date(2019, 1, 1)) == dt.date(2019, 12, 31)
    assert one_year_after(dt.date(2020, 1, 1)) == dt.date(2020, 12, 31)
    assert one_year_after(dt.date(2020, 2, 29)) == dt.date(2021, 2, 27)


def test_date_spine(spark):
    days = [r.date for r in date_spine(spark, "2020-02-27", "2020-03-01").collect()]
    assert days == [dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    assert date_spine(spark, "2020-03-01", "2020-02-27").count() == 0


def test_reconcile_null_keys_and_zero_extras(spark):
    expected = spark.createDataFrame([(None, 3.0), (1, 2.0), (2, 5.0)], "k int, value double")
    actual = spark.createDataFrame([(None, 3.0), (1, None), (9, 0.0), (8, 4.0)], "k int, value double")
    rows = {(r.k, r.status) for r in reconcile(expected, actual, ["k"]).collect()}
    # NULL matches NULL; a NULL report value reads as 0; a zero extra is not a difference.
    assert rows == {(1, "changed"), (2, "missing"), (8, "extra")}
    zero_rows = {(r.k, r.expected, r.actual) for r in reconcile(expected, actual, ["k"], absent_as_zero=True).collect()}
    assert zero_rows == {(1, 2.0, 0.0), (2, 5.0, 0.0), (8, 0.0, 4.0)}
