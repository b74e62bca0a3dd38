"""Reports over the small made-up tables, compared with rows worked out by hand."""

import re

import pytest

from mentionkit import reports
from tests.fixtures import ANNALS, NORTHERN, write_tables

EXPECTED = {
    # mentions
    "drug_mention_counts": [
        ("N91KE", 2, 0, 1, 2), ("N91KF", 1, 0, 1, 1), ("C77QA", 1, 1, 2, 3), ("8840127", 2, 1, 2, 3), ("P15LU", 1, 0, 0, 1),
    ],
    "drug_first_mention": [
        ("N91KE", "2019-03-14", None, "2019-03-14"),
        ("N91KF", "2019-03-14", None, "2019-03-14"),
        ("C77QA", "2019-07-05", "2019-06-17", "2019-06-17"),
        ("8840127", "2019-07-05", "2019-05-03", "2019-05-03"),
        ("P15LU", "2019-07-06", None, "2019-07-06"),
    ],
    "drug_cooccurrence": [("N91KE", "N91KF", 1), ("8840127", "C77QA", 1)],
    "unmentioned_drugs": [("H02ZZ", ["ORMADINE"])],
    "documents_without_mentions": [
        ("pubmed", "pubmed_2019_03.csv", 2, 0),
        ("pubmed", "pubmed_2019_07.csv", 3, 1),
        ("pubmed", "pubmed_2019_08.csv", 1, 1),
        ("pubmed", "pubmed_2020_02.csv", 1, 0),
        ("clinical_trial", "clinical_trials_2019_05.csv", 2, 1),
        ("clinical_trial", "clinical_trials_2019_06.csv", 2, 0),
        ("clinical_trial", "clinical_trials_2020_12.csv", 1, 1),
    ],
    "drug_monthly_mentions": [
        ("N91KE", "2019-03-01", "pubmed", 2),
        ("N91KF", "2019-03-01", "pubmed", 1),
        ("C77QA", "2019-07-01", "pubmed", 1),
        ("8840127", "2019-07-01", "pubmed", 1),
        ("P15LU", "2019-07-01", "pubmed", 1),
        ("8840127", "2019-05-01", "clinical_trial", 1),
        ("C77QA", "2019-06-01", "clinical_trial", 1),
    ],
    "journal_top_drugs": [
        (ANNALS, 1, "N91KE", 2),
        (ANNALS, 2, "N91KF", 1),
        ("Letters on dosage ", 1, "8840127", 1),
        ("Letters on dosage ", 2, "C77QA", 1),
        (NORTHERN, 1, "8840127", 2),
        ("Revue inventée", 1, "C77QA", 1),
    ],
    "journal_drug_counts": [(ANNALS, 2, 1), ("Letters on dosage ", 2, 1), (NORTHERN, 1, 3), ("Revue inventée", 1, 3)],
    # document feeds
    "journal_monthly_activity": [
        (ANNALS, "2019-03-01", 2, 0),
        ("Letters on dosage ", "2019-07-01", 1, 0),
        (None, "2019-07-01", 1, 0),
        (ANNALS, "2019-08-01", 1, 0),
        (NORTHERN, "2019-05-01", 0, 2),
        ("Revue inventée", "2019-06-01", 0, 1),
        (NORTHERN + "\\xe2\\x82", "2020-12-01", 0, 1),
    ],
    "unparsed_date_report": [("pubmed", "n.d.", 1), ("pubmed", "31/02/2020", 1), ("clinical_trial", "June 2019", 1)],
    "title_letter_counts": [(7, 5, 1)],
    # sales
    "revenue_by_date": [("2019-01-01", 250.0), ("2019-02-13", 110.0), ("2019-12-31", 20.0), ("2020-01-01", 999.0)],
    "client_type_counts": [(10, "MEUBLE", 2), (10, "DECO", 1), (20, "DECO", 2), (30, "JARDIN", 1)],
    "client_revenue_totals": [(10, 340.0, 2, 3), (20, 1019.0, 2, 2), (30, 10.0, 1, 1), (40, 10.0, 1, 1)],
    "top_clients_by_revenue": [(1, 20, 1019.0), (2, 10, 340.0), (3, 30, 10.0), (4, 40, 10.0)],
    "unknown_product_lines": [(9, 1, 10.0)],
    "monthly_revenue_by_type": [
        ("2019-01-01", "MEUBLE", 250.0, 2),
        ("2019-02-01", "DECO", 90.0, 1),
        ("2019-02-01", "JARDIN", 10.0, 1),
        ("2019-02-01", None, 10.0, 1),
        ("2019-12-01", "DECO", 20.0, 1),
        ("2020-01-01", "DECO", 999.0, 1),
    ],
    "order_totals": [(1, 2, 1, 250.0), (2, 1, 1, 90.0), (3, 1, 1, 20.0), (4, 1, 1, 999.0), (5, 1, 1, 10.0), (6, 1, 1, 10.0)],
    "daily_active_clients": [("2019-01-01", 1, 1), ("2019-02-13", 3, 3), ("2019-12-31", 1, 1), ("2020-01-01", 1, 1)],
    "client_rfm": [(10, 688, 2, 340.0), (20, 366, 2, 1019.0), (30, 688, 1, 10.0), (40, 688, 1, 10.0)],
    "client_share_monthly": [
        ("2019-01-01", 10, 250.0, 250.0, 1.0),
        ("2019-02-01", 10, 90.0, 110.0, 90 / 110),
        ("2019-12-01", 20, 20.0, 20.0, 1.0),
        ("2020-01-01", 20, 999.0, 999.0, 1.0),
    ],
    "weekday_revenue_profile": [
        (1, 104, 0.0), (2, 105, 270 / 105), (3, 105, 1109 / 105), (4, 105, 0.0), (5, 104, 0.0), (6, 104, 0.0), (7, 104, 0.0),
    ],
    "revenue_year_over_year": [
        (1, 250.0, 999.0, 2.996), (2, 110.0, None, None), (12, 20.0, None, None), *((month, None, None, None) for month in range(3, 12)),
    ],
}


def _texts(rows):
    return sorted((tuple(None if value is None else str(value) for value in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports") / "tables"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_rows(spark, folder, name):
    assert _texts(getattr(reports, name)(spark, folder).collect()) == _texts(EXPECTED[name])


def test_cohorts(spark, folder):
    rows = reports.client_cohort_retention(spark, folder).select("cohort", "months_since", "active", "cohort_size")
    assert _texts(rows.collect()) == _texts([
        ("2019-01-01", 0, 1, 1), ("2019-01-01", 1, 1, 1), ("2019-02-01", 0, 2, 2), ("2019-12-01", 0, 1, 1), ("2019-12-01", 1, 1, 1),
    ])


def test_repeated_and_late_lines(spark, scratch):
    # Made-up lines: one sent twice, one that arrives a month late, and a catalogue with products listed twice.
    line = (1, "05-01-2019", 10.0, 1.0, 7, 1, "txn_2019_01.csv")
    sales = [line, line, (1, "05-01-2019", 20.0, 1.0, 7, 2, "txn_2019_01.csv"), (2, "06-01-2019", 5.0, 1.0, 7, 2, "txn_2019_02.csv")]
    catalogue = [(1, "MEUBLE", "a"), (1, "DECO", "b"), (2, "DECO", "c"), (2, "DECO", "d"), (3, "DECO", "e")]
    folder = write_tables(spark, scratch + "/t", shop_txn=sales, nomenclature=catalogue)
    copies = reports.duplicate_transaction_lines(spark, folder).select("order_id", "prod_id", "copies").collect()
    assert [tuple(row) for row in copies] == [(1, 1, 2)]
    assert _texts(reports.product_pair_baskets(spark, folder).collect()) == [("1", "2", "1")]
    assert _texts(reports.catalog_conflicts(spark, folder).collect()) == _texts([(1, 2, ["DECO", "MEUBLE"], True), (2, 2, ["DECO"], False)])
    late = reports.late_arrival_report(spark, folder).where("source = 'shop_txn'")
    assert _texts(late.collect()) == _texts([("shop_txn", "txn_2019_01.csv", 3, 0, None), ("shop_txn", "txn_2019_02.csv", 1, 1, 26)])


def test_daily_series(spark, folder):
    days = reports.daily_publication_counts(spark, folder)
    assert days.count() == 731
    assert _texts(days.where("publications + trials > 0").collect()) == _texts([
        ("2019-03-14", 1, 0), ("2019-03-20", 1, 0), ("2019-05-03", 0, 2), ("2019-06-17", 0, 1),
        ("2019-07-05", 1, 0), ("2019-07-06", 1, 0), ("2019-08-01", 1, 0), ("2020-12-09", 0, 1),
    ])
    running = {str(row["date"]): row["cumulative"] for row in reports.cumulative_daily_revenue(spark, folder).collect()}
    assert [running[day] for day in ("2019-01-01", "2019-02-12", "2019-02-13", "2019-12-31")] == [250.0, 250.0, 360.0, 380.0]
    averages = {str(row["date"]): row["avg_7d"] for row in reports.revenue_moving_average_7d(spark, folder).collect()}
    expected = {"2019-01-01": 250 / 7, "2019-01-07": 250 / 7, "2019-01-08": 0.0, "2019-12-31": 20 / 7, "2020-01-01": 1019 / 7}
    assert {day: averages[day] for day in expected} == pytest.approx(expected)


def test_conflicts_and_repeats_in_the_feeds(spark, scratch):
    # Made-up rows: names and ids that clash, a publication sent again with a new title, a trial registered again.
    drugs = [("A1", "XENO"), ("A1", "YTTRA"), ("B2", " xeno "), ("C3", None)]
    publications = [
        ("7.0", "t", "01/01/2020", "J", "a.csv"), (None, "t", "01/01/2020", "J ", "a.csv"), ("2147483648", "t", None, None, "a.csv"),
        ("5", "old", None, None, "a.csv"), ("05", "new", None, None, "b.csv"), ("6", "same", None, None, "a.csv"), ("6", "same", None, None, "b.csv"),
    ]
    trials = [
        ("N1", "Study ", "3 May 2019", "K", "a.csv"), ("N1x", " Study", "4 May 2019", "K", "b.csv"), ("N1x", " Study", "5 May 2019", None, "b.csv"),
        (None, "Study", None, None, "b.csv"), ("N2", "Other", None, None, "b.csv"),
    ]
    folder = write_tables(spark, scratch + "/t", drug_terms=drugs, pubmed_raw=publications, trial_raw=trials)
    expected = {
        "drug_dictionary_conflicts": [("code", "A1", ["XENO", "YTTRA"]), ("name", "XENO", ["A1", "B2"])],
        "publication_id_check": [("7.0", "t", "a.csv"), (None, "t", "a.csv"), ("2147483648", "t", "a.csv")],
        "trial_duplicate_titles": [("Study", 4, ["N1", "N1x"], 1)],
        "trial_reregistrations": [("N1", "N1x", 1, 2, "2019-05-03", "2019-05-04", False, True)],
    }
    for name, rows in expected.items():
        assert _texts(getattr(reports, name)(spark, folder).collect()) == _texts(rows), name
    assert [(row["variants"], row["lines"]) for row in reports.journal_name_variants(spark, folder).collect()] == [(["J", "J "], 2)]
    again = reports.publication_redeliveries(spark, folder).collect()
    assert [(row["id"], row["files"], row["titles"], list(map(tuple, row["versions"]))) for row in again] == [(5, 2, 2, [("a.csv", "old"), ("b.csv", "new")])]


def test_recommendations(spark, scratch):
    # Made-up orders: products 1 and 2 twice together, 1 and 3 once; product 9 is not in the catalogue.
    baskets = {(1, 10): (1, 2), (2, 20): (1, 2, 9), (3, 30): (1,), (4, 40): (1, 3)}
    sales = [(order, "05-01-2019", 1.0, 1.0, client, product, "a.csv") for (order, client), products in baskets.items() for product in products]
    folder = write_tables(spark, scratch + "/t", shop_txn=sales, nomenclature=[(i, "DECO", "x") for i in (1, 2, 3)])
    found = reports.client_product_recommendations(spark, folder).collect()
    assert _texts(found) == _texts([(10, 1, 3, 1), (20, 1, 3, 1), (30, 1, 2, 2), (30, 2, 3, 1), (40, 1, 2, 2)])
    # Only the products that each client bought are dealt out by client, and not their many companions.
    plan = reports.client_product_recommendations(spark, folder)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(client_id#\d+L?, (\w+)", plan)
    assert [column for column in dealt if not column.isdigit()] == ["prod_id"] and len(dealt) == 2
