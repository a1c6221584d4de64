"""Streaming job that extracts listings from incoming search result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resaleworks.operators import paging
from resaleworks.operators.pages import (
    PAGE_KEY,
    select_best_attempts,
    make_listing_field_extractor,
    parse_attempts,
)
from resaleworks.runtime import broadcast_if_small, materialize
from resaleworks.schemas import LISTING_SCHEMA
from resaleworks.sources.batches import BatchTable
from resaleworks.streaming.inbox import read_file_stream, start_foreach_batch
from resaleworks.vocabulary import Vocabulary


class PageHarvester:
    """Incrementally appends each crawl's new listings, matching the batch harvest's output.

    A crawl's responses must first arrive in fetch order; duplicates may arrive at any time. State
    is stored between micro-batches in the `trail` table: each visited page with the listing IDs
    first seen on it. Replaying it restores a crawl's seen IDs and pagination position.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary,
        page_limit: int = paging.PAGE_LIMIT,
    ):
        self._spark = spark
        self._folder = folder
        self._fields = make_listing_field_extractor(vocabulary.condition)
        self._page_limit = page_limit
        self._listings = BatchTable(
            spark,
            f"{folder}/listings",
            f"crawl_id bigint, crawl_mode string, snapshot_date date, {LISTING_SCHEMA}",
            keys=["crawl_id", "listing_id"],
        )
        self._trail = BatchTable(
            spark,
            f"{folder}/trail",
            """crawl_id bigint, query_ord int, page int, answered boolean,
               listings array<struct<listing_id string>>""",
            keys=PAGE_KEY,
        )

    def start(self, input_path: str, every: str | None = None) -> StreamingQuery:
        """Start a query that extracts listings from the responses arriving in `input_path`."""
        responses = read_file_stream(self._spark, "search_pages", input_path)
        return start_foreach_batch(responses, self.handle, self._folder, every)

    def listings(self) -> DataFrame:
        """Return all listings harvested so far."""
        return self._listings.read().drop("batch")

    def handle(self, responses: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of responses idempotently."""
        in_range_df = responses.filter(F.col("page").between(1, self._page_limit))
        attempts = materialize(parse_attempts(in_range_df, self._fields))
        crawl_ids = materialize(attempts.select("crawl_id").distinct())
        # Compacted runs are sorted by crawl ID, so this range lets the scan skip finished crawls.
        min_crawl_id, max_crawl_id = crawl_ids.agg(
            F.min("crawl_id"), F.max("crawl_id")
        ).first()
        # Mark already processed pages as attempt 0 so they take precedence over duplicates.
        prior_pages = (
            self._trail.read(before=batch_id)
            .filter(F.col("crawl_id").between(min_crawl_id, max_crawl_id))
            .join(broadcast_if_small(crawl_ids), "crawl_id", "left_semi")
            .select(*PAGE_KEY, "answered", "listings", F.lit(0).alias("attempt"))
        )
        pages = select_best_attempts(
            attempts.unionByName(prior_pages, allowMissingColumns=True)
        )
        new_pages = materialize(paging.replay_pagination(pages).filter("attempt > 0"))
        self._listings.write(
            paging.extract_new_listings(new_pages).select(*paging.SNAPSHOT_COLUMNS),
            batch_id,
        )
        new_ids = F.expr(
            "transform(new_at, at -> struct(listings[at].listing_id AS listing_id))"
        )
        self._trail.write(
            new_pages.select(*PAGE_KEY, "answered", new_ids.alias("listings")), batch_id
        )
