import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentionkit.functions.dates import file_month, publication_date, sale_date, strict_sale_date, trial_date
from mentionkit.functions.ids import checked_int32_id, int32_id
from mentionkit.functions.text import journal_key, match_key, word_set


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("3/4/2021", dt.date(2021, 4, 3)),
        ("03/04/2021", dt.date(2021, 4, 3)),
        ("2021-4-3", dt.date(2021, 4, 3)),
        ("2021-04-03", dt.date(2021, 4, 3)),
        ("  24/06/2020 ", dt.date(2020, 6, 24)),
        ("31/02/2021", None),
        ("3/4/21", None),
        ("01/01/0000", None),
        ("3 April 2021", None),
        ("n.d.", None),
        ("", None),
        (None, None),
        ("1/1/12021", None),
        ("2021-04-03T00:00", None),
    ],
)
def test_publication_dates(spark, raw, expected):
    assert _one(spark, publication_date("s"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1 January 2020", dt.date(2020, 1, 1)),
        ("3 APRIL 2021", dt.date(2021, 4, 3)),
        ("3  april   2021", dt.date(2021, 4, 3)),
        ("27/04/2020", dt.date(2020, 4, 27)),
        ("2020-4-27", dt.date(2020, 4, 27)),
        ("3 Apr 2021", None),
        ("Dec 2019", None),
        ("2020", None),
        ("3 Avril 2021", None),
        ("31 February 2020", None),
    ],
)
def test_trial_dates(spark, raw, expected):
    assert _one(spark, trial_date("s"), raw) == expected


def test_sale_dates(spark):
    assert _one(spark, sale_date("s"), "13-02-2019") == dt.date(2019, 2, 13)
    assert _one(spark, sale_date("s"), "3-2-2019") is None
    assert _one(spark, sale_date("s"), None) is None
    assert _one(spark, strict_sale_date("s"), None) is None
    with pytest.raises(Exception, match="malformed sale date"):
        _one(spark, strict_sale_date("s"), "31-02-2019")


def test_file_month(spark):
    assert _one(spark, file_month("s"), "txn_2020_03.csv") == dt.date(2020, 3, 1)
    assert _one(spark, file_month("s"), "clinical_trials_2019_12.csv") == dt.date(2019, 12, 1)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("42", 42),
        (" 0042 ", 42),
        ("+7", 7),
        ("-7", -7),
        ("2147483647", 2147483647),
        ("3000000000", None),
        ("7.0", None),
        ("abc", None),
        ("1_0", None),
        ("", None),
        (None, None),
    ],
)
def test_int32_ids(spark, raw, expected):
    assert _one(spark, int32_id("s"), raw) == expected


def test_checked_id_fails_on_invalid(spark):
    with pytest.raises(Exception, match="invalid publication id"):
        _one(spark, checked_int32_id("s"), "7.0")


def test_text_keys(spark):
    assert _one(spark, match_key("s"), "straße ﬁne") == "STRASSE FINE"
    assert _one(spark, journal_key("s"), "  The  Journal\tOf Genève ") == "the journal of genève"
    assert _one(spark, F.array_sort(word_set("s")), "Étude, of the ÉTUDE 2b-x!") == ["2b", "of", "the", "x", "étude"]
