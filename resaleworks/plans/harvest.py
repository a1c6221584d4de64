"""Harvest job: extract listings from stored result pages and write raw CSV snapshots."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.operators import paging
from resaleworks.operators.pages import make_listing_field_extractor
from resaleworks.runtime import materialize
from resaleworks.sources.snapshots import write_snapshots
from resaleworks.sources.tables import replace_table
from resaleworks.vocabulary import Vocabulary

log = logging.getLogger(__name__)

MAX_LOGGED_ABORTS = 5


@dataclass(frozen=True)
class HarvestResult:
    """The listings written by a run and the crawls that were aborted."""

    listings: DataFrame
    refused_crawls: DataFrame


def get_visited_pages(
    responses: DataFrame,
    vocabulary: Vocabulary,
    mode: str | None = None,
    queries: Sequence[str] | None = None,
    page_limit: int = paging.PAGE_LIMIT,
) -> DataFrame:
    """Replay pagination and return the visited pages, optionally for a single crawl `mode`.

    If `queries` is given, crawls are replayed as if they had run only those queries.
    """
    if mode is not None:
        responses = responses.filter(F.col("crawl_mode") == mode)
    if queries is not None:
        responses = responses.filter(F.col("search_query").isin(list(queries)))
    extractor = make_listing_field_extractor(vocabulary.condition)
    return paging.replay_pagination(
        paging.parse_pages_within_limit(responses, extractor, page_limit)
    )


def harvest(
    responses: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    mode: str | None = None,
    queries: Sequence[str] | None = None,
    page_limit: int = paging.PAGE_LIMIT,
) -> HarvestResult:
    """Write `snapshots` and `refused_crawls` to `folder`, preserving other crawls' snapshots."""
    visited = materialize(
        get_visited_pages(responses, vocabulary, mode, queries, page_limit)
    )
    listings = paging.extract_new_listings(visited)
    write_snapshots(listings, folder)
    log.info("Wrote the snapshots to %s/snapshots.", folder)
    aborted_crawls = replace_table(
        paging.find_aborted_crawls(visited), folder, "refused_crawls"
    )
    for crawl in aborted_crawls.take(MAX_LOGGED_ABORTS):
        log.info(
            "Crawl %d ended at page %d of %r with %d rows saved; %s/refused_crawls lists all such.",
            crawl.crawl_id,
            crawl.page,
            crawl.search_query,
            crawl.rows_saved,
            folder,
        )
    return HarvestResult(listings.select(*paging.SNAPSHOT_COLUMNS), aborted_crawls)
