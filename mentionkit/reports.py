"""Reports over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables
(``drug_terms``, ``pubmed_raw``, ``trial_raw``, ``nomenclature``, ``shop_txn``, ``price_list``,
one Parquet dataset each) and returns the report as a lazy DataFrame. The
DataFrame-level functions they call live in :mod:`mentionkit.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionkit.operators.similarity import near_duplicate_pairs
from mentionkit.plans import document_reports as docs
from mentionkit.plans import graph_reports as gr
from mentionkit.plans import journal_reports as jr
from mentionkit.plans import mention_words as words
from mentionkit.plans import mention_reports as mr
from mentionkit.plans import mentions as m
from mentionkit.plans import order_reports as orders
from mentionkit.plans import prices
from mentionkit.plans import sales as s
from mentionkit.plans import sales_analytics as sa
from mentionkit.sources import tables as t


def _feeds(spark: SparkSession, root: str):
    return t.drug_terms(spark, root), t.pubmed_raw(spark, root), t.trial_raw(spark, root)


# Mentions ---------------------------------------------------------------------------------------


def drug_publication_mentions(spark: SparkSession, root: str) -> DataFrame:
    return m.publication_edges(t.drug_terms(spark, root), t.pubmed_raw(spark, root))


def drug_trial_mentions(spark: SparkSession, root: str) -> DataFrame:
    return m.trial_edges(t.drug_terms(spark, root), t.trial_raw(spark, root))


def drug_journal_mentions(spark: SparkSession, root: str) -> DataFrame:
    return m.journal_edges(*_feeds(spark, root))


def mention_graph(spark: SparkSession, root: str) -> DataFrame:
    return m.mention_graph(*_feeds(spark, root))


def drug_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    return mr.drug_mention_counts(*_feeds(spark, root))


def drug_monthly_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mr.drug_monthly_mentions(*_feeds(spark, root))


def drug_first_mention(spark: SparkSession, root: str) -> DataFrame:
    return mr.drug_first_mention(*_feeds(spark, root))


def journal_top_drugs(spark: SparkSession, root: str) -> DataFrame:
    return mr.journal_top_drugs(*_feeds(spark, root))


def drug_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return mr.drug_cooccurrence(*_feeds(spark, root))


def unmentioned_drugs(spark: SparkSession, root: str) -> DataFrame:
    return mr.unmentioned_drugs(*_feeds(spark, root))


def documents_without_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mr.documents_without_mentions(*_feeds(spark, root))


def drug_dictionary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return mr.drug_dictionary_conflicts(t.drug_terms(spark, root))


# Document feeds -------------------------------------------------------------------------------


def unparsed_date_report(spark: SparkSession, root: str) -> DataFrame:
    return docs.unparsed_date_report(t.pubmed_raw(spark, root), t.trial_raw(spark, root))


def publication_id_check(spark: SparkSession, root: str) -> DataFrame:
    return docs.publication_id_check(t.pubmed_raw(spark, root))


def title_letter_counts(spark: SparkSession, root: str) -> DataFrame:
    return docs.title_letter_counts(t.pubmed_raw(spark, root))


def daily_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    return docs.daily_publication_counts(t.pubmed_raw(spark, root), t.trial_raw(spark, root))


def journal_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return docs.journal_name_variants(t.pubmed_raw(spark, root), t.trial_raw(spark, root))


def journal_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return docs.journal_monthly_activity(t.pubmed_raw(spark, root), t.trial_raw(spark, root))


def trial_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return docs.trial_duplicate_titles(t.trial_raw(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return docs.late_arrival_report(t.shop_txn(spark, root), t.pubmed_raw(spark, root), t.trial_raw(spark, root))


# Sales ----------------------------------------------------------------------------------------


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return s.daily_revenue(t.shop_txn(spark, root))


def client_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return s.client_category_counts(t.shop_txn(spark, root), t.nomenclature(spark, root))


def client_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return s.client_type_counts(t.shop_txn(spark, root), t.nomenclature(spark, root))


def revenue_by_date(spark: SparkSession, root: str) -> DataFrame:
    return s.revenue_by_date(t.shop_txn(spark, root))


def duplicate_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    return sa.duplicate_transaction_lines(t.shop_txn(spark, root))


def unknown_product_lines(spark: SparkSession, root: str) -> DataFrame:
    return sa.unknown_product_lines(t.shop_txn(spark, root), t.nomenclature(spark, root))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return sa.catalog_conflicts(t.nomenclature(spark, root))


def daily_active_clients(spark: SparkSession, root: str) -> DataFrame:
    return sa.daily_active_clients(t.shop_txn(spark, root))


def approx_distinct_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    return sa.approx_distinct_clients_daily(t.shop_txn(spark, root))


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sa.approx_line_amount_quantiles(t.shop_txn(spark, root))


def weekday_revenue_profile(spark: SparkSession, root: str) -> DataFrame:
    return sa.weekday_revenue_profile(t.shop_txn(spark, root))


def client_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_share_monthly(t.shop_txn(spark, root))


def monthly_revenue_by_type(spark: SparkSession, root: str) -> DataFrame:
    return sa.monthly_revenue_by_type(t.shop_txn(spark, root), t.nomenclature(spark, root))


def client_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_revenue_totals(t.shop_txn(spark, root))


def top_clients_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sa.top_clients_by_revenue(t.shop_txn(spark, root))


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sa.cumulative_daily_revenue(t.shop_txn(spark, root))


def revenue_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    return sa.revenue_moving_average_7d(t.shop_txn(spark, root))


def revenue_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return sa.revenue_year_over_year(t.shop_txn(spark, root))


def client_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_cohort_retention(t.shop_txn(spark, root))


def client_rfm(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_rfm(t.shop_txn(spark, root))


def product_pair_baskets(spark: SparkSession, root: str) -> DataFrame:
    return sa.product_pair_baskets(t.shop_txn(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return sa.order_totals(t.shop_txn(spark, root))


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_segments(t.shop_txn(spark, root))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return sa.daily_revenue_forecast(t.shop_txn(spark, root))


# Graph and text similarity --------------------------------------------------------------------


def drug_journal_components(spark: SparkSession, root: str) -> DataFrame:
    return gr.drug_journal_components(*_feeds(spark, root))


def drug_journal_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.drug_journal_pagerank(*_feeds(spark, root))


def title_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct publication titles of at least five words whose word sets have Jaccard >= 0.8."""
    pairs = near_duplicate_pairs(t.pubmed_raw(spark, root), "title", threshold=0.8, min_words=5)
    return pairs.select(
        pairs["text_a"].alias("title_a"), pairs["text_b"].alias("title_b"), "similarity"
    )


def trial_reregistrations(spark: SparkSession, root: str) -> DataFrame:
    return docs.trial_reregistrations(t.trial_raw(spark, root))


def publication_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return docs.publication_redeliveries(t.pubmed_raw(spark, root))


def journal_drug_trends(spark: SparkSession, root: str) -> DataFrame:
    return jr.journal_drug_trends(*_feeds(spark, root))


def journal_drug_counts(spark: SparkSession, root: str) -> DataFrame:
    return jr.journal_drug_counts(*_feeds(spark, root))


def drugs_sharing_journals(spark: SparkSession, root: str) -> DataFrame:
    return jr.drugs_sharing_journals(*_feeds(spark, root))


def mentions_inside_words(spark: SparkSession, root: str) -> DataFrame:
    return jr.mentions_inside_words(*_feeds(spark, root))


def revenue_completeness(spark: SparkSession, root: str) -> DataFrame:
    return orders.revenue_completeness(t.shop_txn(spark, root))


def client_basket_categories(spark: SparkSession, root: str) -> DataFrame:
    return orders.client_basket_categories(t.shop_txn(spark, root), t.nomenclature(spark, root))


def client_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return orders.client_product_recommendations(t.shop_txn(spark, root), t.nomenclature(spark, root))


def mention_context_words(spark: SparkSession, root: str) -> DataFrame:
    drugs, pubmed, trials = _feeds(spark, root)
    return words.mention_context_words(drugs, words.titles(pubmed, trials))


def catalogue_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return prices.catalogue_price_changes(t.price_list(spark, root))


def revenue_at_list_price(spark: SparkSession, root: str) -> DataFrame:
    return prices.revenue_at_list_price(t.shop_txn(spark, root), t.price_list(spark, root))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return sa.revenue_subtotals(t.shop_txn(spark, root), t.nomenclature(spark, root))


def client_buying_spells(spark: SparkSession, root: str) -> DataFrame:
    return sa.client_buying_spells(t.shop_txn(spark, root))


def drug_journal_cores(spark: SparkSession, root: str) -> DataFrame:
    return gr.drug_journal_cores(*_feeds(spark, root))
