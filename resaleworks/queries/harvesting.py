"""Queries over stored search result pages."""

from pyspark.sql import DataFrame, SparkSession

from resaleworks.functions import cards
from resaleworks.operators import market, pages, paging
from resaleworks.plans.clean import clean_harvest
from resaleworks.plans.harvest import harvest, get_visited_pages
from resaleworks.queries.inputs import load_cleaning_rules, table, vocabulary
from resaleworks.runtime import new_scratch_path


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ID, title and price from each listing card, excluding promotional tiles."""
    return pages.extract_listing_cards(
        table(spark, folder, "search_pages"), cards.identity_fields
    )


def extract_card_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the sale date, condition, shipping and location from each listing card."""
    conditions = vocabulary(spark, folder).condition
    responses_df = table(spark, folder, "search_pages")
    return pages.extract_listing_cards(
        responses_df, lambda card: cards.extract_card_fields(card, conditions)
    )


def extract_card_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the seller, seller feedback and product rating from each listing card."""
    return pages.extract_listing_cards(
        table(spark, folder, "search_pages"), cards.rating_fields
    )


def first_seen_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listing's first occurrence in a crawl's stored pages and measure search overlap."""
    return pages.find_first_occurrences(table(spark, folder, "search_pages"))


def crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card count, new listing count and running total for each page a crawl visits."""
    parsed_pages_df = paging.parse_pages_within_limit(
        table(spark, folder, "search_pages"), pages.id_only
    )
    return paging.compute_crawl_progress(paging.replay_pagination(parsed_pages_df))


def crawl_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fetch results and stop reasons per crawl and search, to find searches to rerun."""
    return paging.summarize_fetches(table(spark, folder, "search_pages"))


def harvest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each crawl's raw snapshot, keeping the first occurrence of each listing."""
    responses_df = table(spark, folder, "search_pages")
    return harvest(
        responses_df, new_scratch_path(spark, "harvest"), vocabulary(spark, folder)
    ).listings


def pages_to_modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the modeling table directly from the pages of sold crawls, and return it."""
    rules = load_cleaning_rules(spark, folder)
    visited_df = get_visited_pages(
        table(spark, folder, "search_pages"), rules.vocabulary, "sold"
    )
    return clean_harvest(
        paging.extract_new_listings(visited_df), new_scratch_path(spark, "clean"), rules
    ).table


def search_query_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid sales per search query, and how many belong to a different phone family."""
    rules = load_cleaning_rules(spark, folder)
    visited_df = get_visited_pages(
        table(spark, folder, "search_pages"), rules.vocabulary, "sold"
    )
    return market.compute_search_yield(paging.extract_new_listings(visited_df), rules)
