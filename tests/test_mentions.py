import json
import os

import pytest

from mentionkit import reports
from mentionkit.sources.files import read_derived
from tests.fixtures import write_tables


@pytest.fixture()
def tables(spark, scratch):
    return write_tables(spark, scratch + "/tables")


def _codes(rows, id_field):
    out = {}
    for r in rows:
        out.setdefault(r.drug_atccode, []).append(r[id_field])
    return {k: sorted(v, key=repr) for k, v in out.items()}


def test_publication_edges(spark, tables):
    rows = reports.drug_publication_mentions(spark, tables).collect()
    assert len(rows) == 7
    assert _codes(rows, "pubmed_id") == {"N91KE": [11, 12], "N91KF": [11], "C77QA": [13], "8840127": [13, 17], "P15LU": [14]}


def test_trial_edges(spark, tables):
    rows = reports.drug_trial_mentions(spark, tables).collect()
    assert len(rows) == 3
    assert _codes(rows, "clinical_trial_id") == {"8840127": ["NCT90000001"], "C77QA": ["NCT90000003", None]}


def test_journal_edges(spark, tables):
    rows = reports.drug_journal_mentions(spark, tables).collect()
    assert sorted((r.drug_atccode, str(r.journal), str(r.date)) for r in rows) == [
        ("8840127", "Letters on dosage ", "2019-07-05"),
        ("8840127", "Northern review", "2019-05-03"),
        ("8840127", "Northern review", "None"),
        ("C77QA", "Letters on dosage ", "2019-07-05"),
        ("C77QA", "None", "None"),
        ("C77QA", "Revue inventée", "2019-06-17"),
        ("N91KE", "Annals of imaginary medicine", "2019-03-14"),
        ("N91KE", "Annals of imaginary medicine", "2019-03-20"),
        ("N91KF", "Annals of imaginary medicine", "2019-03-14"),
        ("P15LU", "None", "2019-07-06"),
    ]


def test_graph_record(spark, tables):
    graph = {r.code: r for r in reports.mention_graph(spark, tables).collect()}
    assert set(graph) == {"N91KE", "N91KF", "C77QA", "8840127", "P15LU"}
    both = graph["N91KF"]
    assert both.name == "VELORIXAN FORTE"
    assert [tuple(x) for x in both.pubmeds] == [(11, "14/03/2019")]
    assert both.clinical_trials == []
    assert [tuple(x) for x in both.journaux] == [("Annals of imaginary medicine", "14/03/2019")]
    assert [x.id for x in graph["8840127"].pubmeds] == [13, 17]


def test_null_code_fails(spark, scratch):
    folder = write_tables(spark, scratch + "/t", drug_terms=[(None, "BROMESTOL")])
    with pytest.raises(Exception, match="NULL code"):
        reports.drug_publication_mentions(spark, folder).collect()
