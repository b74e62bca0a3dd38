"""Small made-up input tables shaped like the raw feeds, written as a tables folder."""

from __future__ import annotations

import os

from mentionkit.sources.tables import RAW_SCHEMAS

# Made-up dictionary: one name begins another, a code of digits only, a name so short that it occurs
# inside ordinary words, and a drug that no title mentions.
DRUGS = [
    ("N91KE", "VELORIXAN"),
    ("N91KF", "VELORIXAN FORTE"),
    ("C77QA", "BROMESTOL"),
    ("8840127", "TARQUINEX"),
    ("P15LU", "SUL"),
    ("H02ZZ", "ORMADINE"),
]

ANNALS = "Annals of imaginary medicine"
NORTHERN = "Northern review"

# Made-up publication lines (id, title, date, journal, src_file).
PUBLICATIONS = [
    ("11", "Velorixan forte in adult asthma", "14/03/2019", ANNALS, "pubmed_2019_03.csv"),
    ("12", "Why velorixan? A survey", "2019-03-20", ANNALS, "pubmed_2019_03.csv"),
    ("0013", "Bromestol and tarquinex, then bromestol again", "5/7/2019", "Letters on dosage ", "pubmed_2019_07.csv"),
    ("14", "Consulting hours in rural clinics", "06/07/2019", None, "pubmed_2019_07.csv"),
    ("15", "Nothing to report", "n.d.", "Letters on dosage", "pubmed_2019_07.csv"),
    ("16", None, "01/08/2019", ANNALS, "pubmed_2019_08.csv"),
    ("17", "TARQUINEX-resistant strains", "31/02/2020", NORTHERN, "pubmed_2020_02.csv"),
]

# Made-up trial lines; the backslash sequence is literal text, not bytes.
TRIALS = [
    ("NCT90000001", "Tarquinex against placebo", "3 May 2019", NORTHERN, "clinical_trials_2019_05.csv"),
    ("NCT90000002", "   ", "3 May 2019", NORTHERN, "clinical_trials_2019_05.csv"),
    ("NCT90000003", "Oral bromestol™ in cats", "17/06/2019", "Revue inventée", "clinical_trials_2019_06.csv"),
    (None, "Bromestol, long-term follow-up", "June 2019", None, "clinical_trials_2019_06.csv"),
    ("nct90000005 ", "Vitamin drops at bedtime", "9 December 2020", NORTHERN + "\\xe2\\x82", "clinical_trials_2020_12.csv"),
]

# Invented sales lines (order_id, date, price, qty, client_id, prod_id, src_file).
SALES = [
    (1, "01-01-2019", 100.0, 2.0, 10, 1, "txn_2019_01.csv"),
    (1, "01-01-2019", 50.0, 1.0, 10, 1, "txn_2019_01.csv"),
    (2, "13-02-2019", 30.0, 3.0, 10, 2, "txn_2019_02.csv"),
    (3, "31-12-2019", 20.0, 1.0, 20, 2, "txn_2019_12.csv"),
    (4, "01-01-2020", 999.0, 1.0, 20, 2, "txn_2020_01.csv"),
    (5, "13-02-2019", 10.0, 1.0, 30, 3, "txn_2019_02.csv"),
    (6, "13-02-2019", 5.0, 2.0, 40, 9, "txn_2019_02.csv"),
]
# Invented catalogue: 1 furniture, 2 decoration, 3 garden; product 9 is unknown.
CATALOGUE = [(1, "MEUBLE", "table oak 1"), (2, "DECO", "vase linen 2"), (3, "JARDIN", "bench pine 3")]


def write_tables(spark, folder: str, **overrides) -> str:
    data = {
        "drug_terms": DRUGS,
        "pubmed_raw": PUBLICATIONS,
        "trial_raw": TRIALS,
        "nomenclature": CATALOGUE,
        "shop_txn": SALES,
    }
    data.update(overrides)
    for name, rows in data.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
