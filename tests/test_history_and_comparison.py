"""Publication versions, table comparison and streamed re-registrations on rows made up for the tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentionkit.operators.compare import line_differences
from mentionkit.plans import history, incremental
from mentionkit.sources.tables import RAW_SCHEMAS
from mentionkit.streaming import trials
from mentionkit.streaming.trials import stream_trial_reregistrations


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


PUBLICATIONS = [
    ("1", "a", "01/02/2019", "J", "p_1"), ("1", "a", "01/02/2019", "J", "p_1"), ("01", "a", "2019-02-01", "J", "p_2"),
    ("1", "b", None, "J", "p_3"), ("1", "a", "01/02/2019", "J", "p_4"), ("2", None, None, None, "p_2"), ("2", None, "n.d.", None, "p_3"),
    ("3", "x", None, None, "p_3"), ("3", "y", None, None, "p_3"),
]


def test_a_batch_does_not_shuffle_the_stored_versions(spark):
    versions = spark.createDataFrame([(1, "a", None, "J", "p_1"), (1, "b", None, "J", "p_2"), (2, "c", None, "J", "p_1")], history.VERSIONS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        last = history.last_states(versions, spark.createDataFrame([(1,), (1,), (3,)], "id int"))
        assert [(row["id"], row["last"]["title"]) for row in last.collect()] == [(1, "b")]
        plan = last._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_history_keeps_every_version_and_resumes(spark, scratch):
    feed = spark.createDataFrame(PUBLICATIONS, RAW_SCHEMAS["pubmed_raw"])
    history.merge_history(feed.where("src_file < 'p_3'"), scratch)
    # A merge that stopped before its log entry leaves rows behind, which must not count.
    half = spark.createDataFrame([(1, "half", None, None, "p_3")], history.VERSIONS)
    half.write.parquet(f"{scratch}/versions/step=2")
    merged = history.merge_history(feed, scratch)
    assert _rows(merged.select("id", "title", "journal", "valid_from", "valid_to")) == [
        (1, "a", "J", "p_1", "p_3"), (1, "a", "J", "p_4", None), (1, "b", "J", "p_3", "p_4"), (2, None, None, "p_2", None), (3, "y", None, "p_3", None),
    ]
    assert _rows(history.merge_history(feed, scratch)) == _rows(merged)
    for batch in ["p_1", "p_2", "p_3", "p_4"]:
        latest = incremental.latest_versions(incremental.publication_candidates(feed.where(F.col("src_file") <= batch)))
        assert _rows(history.as_of(merged, batch).select("id", "title", "journal")) == _rows(latest.select("id", "title", "journal"))


def test_history_refuses_invalid_ids_and_batches_of_the_past(spark, scratch):
    feed = spark.createDataFrame(PUBLICATIONS, RAW_SCHEMAS["pubmed_raw"])
    with pytest.raises(ValueError, match="7.0"):
        history.merge_history(feed.union(spark.createDataFrame([("7.0", "a", None, None, "p_9")], feed.schema)), scratch)
    assert not os.path.exists(f"{scratch}/versions")
    history.merge_history(feed.where("src_file = 'p_2'"), scratch)
    with pytest.raises(ValueError, match="p_1 comes before p_2"):
        history.merge_history(feed, scratch)


def test_line_differences_equal_a_plain_count(spark, scratch):
    pick = random.Random(3)
    values = [None, 0.0, 1.5, 2.0]
    first = [(pick.choice(["a", "b", None]), pick.choice(values), pick.choice([None, 1])) for _ in range(300)]
    second = first[5:] + [("a", 1.5, 1), ("c", None, None), ("c", None, None)]
    pick.shuffle(second)
    a, b = (spark.createDataFrame(rows, "day string, price double, client int") for rows in (first, second))
    one, two = Counter(first), Counter(second)
    expected = sorted(((*line, one[line], two[line]) for line in one | two if one[line] != two[line]), key=repr)
    assert _rows(line_differences(a, b.repartition(5), "day", scratch + "/x")) == expected
    assert _rows(line_differences(a, a.repartition(3), "day", scratch + "/y")) == []


def test_values_that_change_places_are_noticed(spark, scratch):
    a = spark.createDataFrame([("d", 5, None), ("d", 1, 2)], "day string, x int, y int")
    b = spark.createDataFrame([("d", None, 5), ("d", 2, 1)], "day string, x int, y int")
    assert len(_rows(line_differences(a, b, "day", scratch))) == 4


TRIALS = {
    "2019_01": ["N1", "N2", "N2", "N5x", None], "2019_02": ["N1x", "N9"], "2019_04": ["N2x", "N1xx", "N5"], "2019_05": ["N2x", "N1x", "n9x"], "2020_01": ["N9x", "N5"],
}


@pytest.mark.parametrize("files", [1, 2, 8])
def test_streamed_reregistrations_do_not_depend_on_the_batches(spark, scratch, files):
    months = list(TRIALS)
    for i, month in enumerate(months):
        rows = [(trial, "t", None, None, f"trials_{month}.csv") for trial in TRIALS[month]]
        spark.createDataFrame(rows, RAW_SCHEMAS["trial_raw"]).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        if i == 2:  # a first run ends here, and the next ones go on from its state
            stream_trial_reregistrations(spark, f"{scratch}/landing", f"{scratch}/job", max_files_per_trigger=files)
    got = stream_trial_reregistrations(spark, f"{scratch}/landing", f"{scratch}/job", max_files_per_trigger=files)
    number = {month: int(month[:4]) * 12 + int(month[5:]) for month in months}
    expected = {
        (trial, f"trials_{a}.csv", f"trials_{b}.csv")
        for a in months for b in months for trial in set(TRIALS[a]) - {None}
        if f"{trial}x" in TRIALS[b] and abs(number[a] - number[b]) <= 3
    }
    assert _rows(got) == sorted(expected, key=repr) and len(expected) == 5


def test_file_months_are_worked_out_once(spark, scratch, monkeypatch, capsys):
    streams = []
    os.makedirs(f"{scratch}/job/pairs")
    monkeypatch.setattr(trials, "run_to_completion", lambda writer: streams.append(writer._df))
    spark.createDataFrame([("T1", None, None, None, "trials_2019_01.csv")], RAW_SCHEMAS["trial_raw"]).write.parquet(f"{scratch}/landing")
    trials.stream_trial_reregistrations(spark, f"{scratch}/landing", f"{scratch}/job")
    streams[0].explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_trial_files_without_a_month_are_left_out(spark, scratch):
    files = ["trials.csv", "trials_2019_01.csv", "trials_2019_13.csv", "trials_2019_02.csv", "trials_2019_00.csv", "trials_2019_04.csv"]
    for i, name in enumerate(files):
        rows = [(trial, None, None, None, name) for trial in ("T1", "T1x", "T1x", None)]
        spark.createDataFrame(rows, RAW_SCHEMAS["trial_raw"]).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
    got = trials.stream_trial_reregistrations(spark, f"{scratch}/landing", f"{scratch}/job", max_files_per_trigger=1)
    dated = files[1::2]
    assert _rows(got) == sorted(("T1", a, b) for a in dated for b in dated)
