"""Graph views of the drug-journal mentions: connected groups and importance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.operators.graph import bipartite_components, bipartite_cores, bipartite_pagerank
from mentionkit.plans.mentions import journal_edges
from mentionkit.storage import ensure_checkpoint_dir

_KIND = {"left": "drug", "right": "journal"}


def _bipartite(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame):
    """(links, drug nodes): distinct code-journal links with a journal, and every code with a journal edge.

    The edge set is checkpointed once, so the mention matching runs once for both.
    """
    ensure_checkpoint_dir(drug_terms.sparkSession)
    edges = journal_edges(drug_terms, pubmed_raw, trial_raw).checkpoint(eager=True)
    links = edges.where(F.col("journal").isNotNull()).select(
        F.col("drug_atccode").alias("left"), F.col("journal").alias("right")
    ).distinct()
    drugs = edges.select(F.col("drug_atccode").alias("left")).distinct()
    return links, drugs


def _kind(side: str = "side"):
    return F.when(F.col(side) == "left", _KIND["left"]).otherwise(_KIND["right"])


def drug_journal_components(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Each drug and journal node with the smallest drug code of its connected group."""
    links, drugs = _bipartite(drug_terms, pubmed_raw, trial_raw)
    comps = bipartite_components(links, drugs)
    return comps.select("node", _kind().alias("kind"), "component")


def drug_journal_pagerank(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of each drug and journal node; scores sum to 1."""
    links, drugs = _bipartite(drug_terms, pubmed_raw, trial_raw)
    ranks = bipartite_pagerank(links, drugs)
    return ranks.select("node", _kind().alias("kind"), "score")


def drug_journal_cores(drug_terms: DataFrame, pubmed_raw: DataFrame, trial_raw: DataFrame) -> DataFrame:
    """Core number of each drug and journal node: how deep it sits in the densely linked part of the graph."""
    links, drugs = _bipartite(drug_terms, pubmed_raw, trial_raw)
    return bipartite_cores(links, drugs).select("node", _kind().alias("kind"), "core")
