"""Replay pagination to find the stored pages a crawl visits and the new listings on each.

A query is paginated until a page has no new listings, and which listings are new depends on where
earlier queries stopped. This dependency is resolved sequentially within a *segment* (the `leg`
column): at most QUERIES_PER_SEGMENT consecutive queries of one crawl, which bounds its page count.
A typical crawl fits in one segment and takes one pass. A longer crawl is never processed as a
single group: its segments are replayed in parallel, then replayed with the listings seen by earlier
segments until the result converges. Each iteration finalizes at least one more segment, so the
result is identical to a sequential replay of the whole crawl.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from resaleworks.operators.pages import (
    PAGE_CONTEXT_COLUMNS,
    PAGE_KEY,
    RESPONSE_KEY,
    CardFieldExtractor,
    id_only,
    is_successful_response,
    parse_pages,
)
from resaleworks.runtime import broadcast_if_small, materialize
from resaleworks.schemas import LISTING_FIELDS

PAGE_LIMIT = 25
QUERIES_PER_SEGMENT = 32
SNAPSHOT_COLUMNS = ("crawl_id", "crawl_mode", "snapshot_date", *LISTING_FIELDS)

_SEGMENT_KEY = ["crawl_id", "leg"]
_QUERY_KEY = ["crawl_id", "query_ord"]


def parse_pages_within_limit(
    responses: DataFrame, extractor: CardFieldExtractor, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Parse stored pages up to `page_limit`. Later pages are never visited, so they are skipped."""
    return parse_pages(
        responses.filter(F.col("page").between(1, page_limit)), extractor
    )


def replay_pagination(
    pages: DataFrame, queries_per_segment: int = QUERIES_PER_SEGMENT
) -> DataFrame:
    """Return the pages each crawl visits, with the indexes of their new listings in `new_at`.

    Expects the output of `parse_pages_within_limit`. A visited page that is not `answered` failed
    to fetch and is the last page of its crawl.
    """
    pages = materialize(
        pages.withColumn("leg", F.floor(F.col("query_ord") / queries_per_segment))
    )
    multi_segment_crawls = (
        pages.groupBy("crawl_id")
        .agg((F.min("leg") < F.max("leg")).alias("is_long"))
        .filter("is_long")
    )
    initial_pages = pages.withColumn("read_before", F.array().cast("array<string>"))
    if multi_segment_crawls.isEmpty():
        return _replay_segments(initial_pages)
    multi_segment_crawls = broadcast_if_small(materialize(multi_segment_crawls))
    single_segment_pages = initial_pages.join(
        multi_segment_crawls, "crawl_id", "left_anti"
    )
    multi_segment_pages = initial_pages.join(
        multi_segment_crawls, "crawl_id", "left_semi"
    )
    return _replay_segments(
        single_segment_pages.unionByName(_link_segments(multi_segment_pages))
    )


def extract_new_listings(visited: DataFrame) -> DataFrame:
    """Return one row per crawl and listing, taken from its first occurrence in the visited pages.

    `place` is the zero-based position among the page's new listings.
    """
    new_cards = F.transform("new_at", lambda index: F.col("listings")[index])
    exploded = visited.select(*PAGE_KEY, *PAGE_CONTEXT_COLUMNS, F.posexplode(new_cards))
    return exploded.selectExpr(
        *PAGE_KEY, *PAGE_CONTEXT_COLUMNS, "pos AS place", "col.*"
    )


def compute_crawl_progress(visited: DataFrame) -> DataFrame:
    """Return the card count, new listing count and crawl's running total for each fetched page."""
    page_counts = materialize(
        visited.filter("answered").select(
            *PAGE_KEY,
            "leg",
            "cards",
            F.size("new_at").cast("bigint").alias("new_listings")
        )
    )
    segment_counts = page_counts.groupBy(*_SEGMENT_KEY).agg(
        F.sum("new_listings").alias("found")
    )
    crawl_cumsum = F.sum("found").over(Window.partitionBy("crawl_id").orderBy("leg"))
    offsets = segment_counts.select(
        *_SEGMENT_KEY, (crawl_cumsum - F.col("found")).alias("found_before")
    )
    segment_cumsum = F.sum("new_listings").over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("query_ord", "page")
    )
    return page_counts.join(offsets, _SEGMENT_KEY).select(
        *PAGE_KEY,
        "cards",
        "new_listings",
        (F.col("found_before") + segment_cumsum).alias("total_listings")
    )


def find_aborted_crawls(visited: DataFrame) -> DataFrame:
    """Return crawls aborted by a failed fetch, with the failed page and the saved listing count."""
    failed_page = F.when(
        ~F.col("answered"), F.struct("query_ord", "search_query", "page")
    )
    return (
        visited.groupBy("crawl_id")
        .agg(
            F.min(failed_page).alias("refusal"),
            F.sum(F.size("new_at")).alias("rows_saved"),
        )
        .filter(F.col("refusal").isNotNull())
        .select("crawl_id", "refusal.*", "rows_saved")
    )


def summarize_fetches(responses: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Summarize retries, failures, pages read and why pagination ended, per crawl and query."""
    response_stats = (
        responses.select(*RESPONSE_KEY, is_successful_response().alias("answered"))
        .distinct()
        .groupBy(*_QUERY_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(~F.col("answered")).alias("failures"),
            F.count_distinct("page").alias("pages_stored"),
        )
    )
    visit_stats = materialize(
        replay_pagination(parse_pages_within_limit(responses, id_only, page_limit))
        .groupBy(*_QUERY_KEY)
        .agg(
            F.count_if("answered").alias("pages_read"),
            F.sum(F.size("new_at")).alias("new_listings"),
            F.bool_or(F.col("answered") & (F.size("new_at") == 0)).alias("ran_dry"),
            F.bool_or(~F.col("answered")).alias("refused"),
        )
    )
    aborted_crawls = visit_stats.filter("refused").select(
        "crawl_id", F.col("query_ord").alias("last_query")
    )
    end_reason = (
        F.when(F.col("query_ord") > F.col("last_query"), "not_reached")
        .when(F.col("ran_dry"), "nothing_new")
        .when(F.col("pages_read") == page_limit, "page_limit")
        .when(F.col("refused"), "refused")
        .otherwise("missing_page")
    )
    return (
        response_stats.join(visit_stats, _QUERY_KEY, "left")
        .join(broadcast_if_small(aborted_crawls), "crawl_id", "left")
        .select(
            *response_stats.columns,
            "pages_read",
            "new_listings",
            end_reason.alias("end_reason")
        )
        .fillna(0, ["pages_read", "new_listings"])
    )


def _replay_segments(pages: DataFrame) -> DataFrame:
    schema = pages.drop("read_before").schema[:].add("new_at", ArrayType(IntegerType()))
    return pages.groupBy(*_SEGMENT_KEY).applyInArrow(_replay_segment, schema)


def _replay_segment(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by([("query_ord", "ascending"), ("page", "ascending")])
    seen_ids = set(pages["read_before"].combine_chunks().flatten().to_pylist())
    next_page_by_query = {}
    visited_indexes = []
    new_card_indexes = []
    for row_index, page in enumerate(
        pages.select(["query_ord", "page", "answered"]).to_pylist()
    ):
        if page["page"] != next_page_by_query.get(page["query_ord"], 1):
            continue
        new_id_to_index = {}
        for card_index, listing_id in enumerate(
            pages["listings"][row_index].values.field("listing_id").to_pylist()
        ):
            if listing_id not in seen_ids:
                new_id_to_index.setdefault(listing_id, card_index)
        seen_ids.update(new_id_to_index)
        visited_indexes.append(row_index)
        new_card_indexes.append(list(new_id_to_index.values()))
        if not page["answered"]:
            break
        next_page_by_query[page["query_ord"]] = (
            page["page"] + 1 if new_id_to_index else None
        )
    return (
        pages.drop_columns("read_before")
        .take(pa.array(visited_indexes, pa.int32()))
        .append_column("new_at", pa.array(new_card_indexes, pa.list_(pa.int32())))
    )


def _link_segments(pages: DataFrame) -> DataFrame:
    """Return the pages of reachable segments, with IDs seen by earlier segments in `read_before`."""
    listing_ids = F.transform(
        "listings", lambda card: F.struct(card["listing_id"].alias("listing_id"))
    )
    id_only_pages = materialize(
        pages.select(
            *PAGE_KEY, "leg", "answered", "read_before", listing_ids.alias("listings")
        )
    )
    exploded_id = F.explode(F.array_distinct("listings.listing_id")).alias("listing_id")

    def add_seen_ids(segment_pages: DataFrame, visited: DataFrame) -> DataFrame:
        first_segments = (
            visited.select(*_SEGMENT_KEY, exploded_id)
            .groupBy("crawl_id", "listing_id")
            .agg(F.min("leg").alias("first_leg"))
        )
        # Attach each seen ID to only one page per segment, even if it appears on several.
        seen_ids_by_page = (
            id_only_pages.select(*PAGE_KEY, "leg", exploded_id)
            .dropDuplicates([*_SEGMENT_KEY, "listing_id"])
            .join(first_segments, ["crawl_id", "listing_id"])
            .filter("first_leg < leg")
            .groupBy(*PAGE_KEY)
            .agg(F.collect_list("listing_id").alias("read_before"))
        )
        return segment_pages.drop("read_before").join(
            seen_ids_by_page, list(PAGE_KEY), "left"
        )

    visited, changed = materialize(_replay_segments(id_only_pages)), True
    while changed:
        previous, visited = visited, materialize(
            _replay_segments(add_seen_ids(id_only_pages, visited))
        )
        combined_keys = previous.select(*PAGE_KEY).union(visited.select(*PAGE_KEY))
        changed = (
            not combined_keys.groupBy(*PAGE_KEY).count().filter("count = 1").isEmpty()
        )
    aborted_crawls = (
        visited.filter("NOT answered")
        .groupBy("crawl_id")
        .agg(F.min("leg").alias("last_leg"))
    )
    aborted_crawls = broadcast_if_small(materialize(aborted_crawls))
    reachable = pages.join(aborted_crawls, "crawl_id", "left").filter(
        "last_leg IS NULL OR leg <= last_leg"
    )
    return add_seen_ids(reachable.drop("last_leg"), visited)
