"""Parse stored responses into pages and listing cards.

HTML is parsed in the scan stage, so deduplicating responses shuffles only the extracted fields,
a small fraction of the input size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.functions import cards
from resaleworks.operators.markup import parse_cards
from resaleworks.runtime import repartition_if_small
from resaleworks.schemas import LISTING_TEXT_FIELDS

PAGE_KEY = ("crawl_id", "query_ord", "page")
RESPONSE_KEY = (*PAGE_KEY, "attempt")
PAGE_CONTEXT_COLUMNS = ("crawl_mode", "snapshot_date", "search_query")

# Selects the fields to extract from a card; see `functions.cards`.
CardFieldExtractor = Callable[[Column], Mapping[str, Column]]


def is_successful_response() -> Column:
    """Return whether the response has HTTP status 200."""
    return F.col("http_status").eqNullSafe(200)


def id_only(card: Column) -> dict[str, Column]:
    """Extract only the listing ID, which is all that pagination needs."""
    return {"listing_id": card["listing_id"]}


def make_listing_field_extractor(conditions: Sequence[str]) -> CardFieldExtractor:
    """Build an extractor for the text fields of a raw listing."""

    def extract_fields(card: Column) -> dict[str, Column]:
        fields = (
            cards.identity_fields(card)
            | cards.extract_card_fields(card, conditions)
            | cards.rating_fields(card)
        )
        return {name: fields[name].cast("string") for name in LISTING_TEXT_FIELDS}

    return extract_fields


def extract_listing_cards(
    responses: DataFrame, extractor: CardFieldExtractor
) -> DataFrame:
    """Return one row per listing card in the deduplicated successful responses."""
    successful = responses.filter(is_successful_response()).select(
        *RESPONSE_KEY, "html"
    )
    deduplicated = _parse_responses(successful, extractor).dropDuplicates(
        list(RESPONSE_KEY)
    )
    return deduplicated.select(*RESPONSE_KEY, F.inline("listings"))


def parse_pages(responses: DataFrame, extractor: CardFieldExtractor) -> DataFrame:
    """Return one row per page, with the `listings` of its first successful attempt, if any."""
    return select_best_attempts(parse_attempts(responses, extractor))


def parse_attempts(responses: DataFrame, extractor: CardFieldExtractor) -> DataFrame:
    """Parse each response into `listings`, which is empty for failures (`answered` is false)."""
    attempts = responses.select(
        *RESPONSE_KEY,
        *PAGE_CONTEXT_COLUMNS,
        is_successful_response().alias("answered"),
        F.when(is_successful_response(), F.col("html")).alias("html"),
    )
    return _parse_responses(attempts, extractor)


def select_best_attempts(attempts: DataFrame) -> DataFrame:
    """Keep each page's earliest successful attempt, or its earliest attempt if all failed."""
    payload = F.struct(*[name for name in attempts.columns if name not in PAGE_KEY])
    best_attempt = F.min_by(payload, F.struct(~F.col("answered"), "attempt"))
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(best_attempt.alias("best"))
        .select(*PAGE_KEY, "best.*")
    )


def find_first_occurrences(responses: DataFrame) -> DataFrame:
    """Return each listing's first occurrence and occurrence counts across a crawl's stored pages."""
    pages = parse_pages(
        responses.filter(is_successful_response()),
        lambda card: {"title": card["title"]},
    )
    return (
        pages.select(*PAGE_KEY, F.inline("listings"))
        .groupBy("crawl_id", "listing_id")
        .agg(
            F.min(F.struct("query_ord", "page", "card_no", "title")).alias("first"),
            F.count("*").alias("sightings"),
            F.count_distinct("query_ord").alias("queries"),
        )
        .select("crawl_id", "listing_id", "first.*", "sightings", "queries")
    )


def _parse_responses(responses: DataFrame, extractor: CardFieldExtractor) -> DataFrame:
    def project_card(card: Column) -> Column:
        columns = {"card_no": card["card_no"], **id_only(card), **extractor(card)}
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    return parse_cards(repartition_if_small(responses)).withColumn(
        "listings", F.transform("listings", project_card)
    )
