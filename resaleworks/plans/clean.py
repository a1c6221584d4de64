"""Cleaning job: build the modeling table, funnel report and column profile from raw listings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from resaleworks.operators import cleaning
from resaleworks.operators.cleaning import HISTORY_ORDER, STEP_LABELS, CleaningRules
from resaleworks.operators.profiles import profile_sales
from resaleworks.schemas import MODELING_COLUMNS
from resaleworks.sources import documents
from resaleworks.sources.snapshots import FILE_ORDER, parse_snapshot_records
from resaleworks.sources.tables import replace_table

log = logging.getLogger(__name__)

MODELING_TABLE = "modeling_table"


class FunnelStep(NamedTuple):
    """Remaining and dropped row counts for one cleaning step."""

    step: int
    label: str
    rows_left: int
    rows_dropped: int


@dataclass(frozen=True)
class CleaningResult:
    """The written modeling table and the row counts for each cleaning step."""

    table: DataFrame
    funnel: list[FunnelStep]


def clean_history(
    raw: DataFrame, folder: str, rules: CleaningRules, mode: str = "sold"
) -> CleaningResult:
    """Clean one mode's raw history and overwrite `modeling_table` and `funnel.csv` in `folder`."""
    return _clean(
        cleaning.filter_by_mode(raw, mode), HISTORY_ORDER, ["listing_id"], folder, rules
    )


def clean_harvest(
    listings: DataFrame, folder: str, rules: CleaningRules, mode: str = "sold"
) -> CleaningResult:
    """Like `clean_history`, for harvested listings. Deduplication keeps the earliest crawl's row."""
    order = ["snapshot_date", "crawl_id"]
    keys = ["listing_id", "crawl_id"]
    return _clean(cleaning.filter_by_mode(listings, mode), order, keys, folder, rules)


def clean_files(files: DataFrame, folder: str, rules: CleaningRules) -> CleaningResult:
    """Like `clean_history`, for a table of CSV files. Also writes `files_read` and `profile.csv`."""
    keys = ["file_id", "record_no", "listing_id"]
    result = _clean(parse_snapshot_records(files), FILE_ORDER, keys, folder, rules)
    file_names = files.select("file_id", "file_name").distinct()
    files_read = replace_table(file_names, folder, "files_read")
    documents.write_report(profile_sales(result.table), f"{folder}/profile.csv")
    log.info(
        "Read %d raw rows from %d files and kept %d; see files_read and profile.csv in %s.",
        result.funnel[0].rows_left,
        files_read.count(),
        result.funnel[-1].rows_left,
        folder,
    )
    return result


def _clean(
    raw: DataFrame,
    order: Sequence[str],
    keys: Sequence[str],
    folder: str,
    rules: CleaningRules,
) -> CleaningResult:
    """Clean and write the listings, observing funnel counts during the write to avoid a second scan."""
    observation = Observation()
    validated = cleaning.validate_listings(
        cleaning.deduplicate_listings(raw, order), rules
    )
    sales = cleaning.filter_valid_listings(
        validated.observe(observation, cleaning.rows_left())
    )
    table = replace_table(
        sales.select(*keys, *MODELING_COLUMNS), folder, MODELING_TABLE
    )
    row_counts = observation.get["left_by_step"]
    funnel = [
        FunnelStep(
            step,
            label,
            row_counts[step],
            row_counts[max(step - 1, 0)] - row_counts[step],
        )
        for step, label in enumerate(STEP_LABELS)
    ]
    documents.write_csv(
        raw.sparkSession, f"{folder}/funnel.csv", FunnelStep._fields, funnel
    )
    for step in funnel:
        log.info("Step %d, %s: %d rows left, %d dropped.", *step)
    return CleaningResult(table, funnel)
