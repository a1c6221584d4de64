"""Extract listing fields from the element text of a result card (see `operators.markup`)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleworks.functions.fields import truncate_to_long
from resaleworks.functions.text import (
    SPACE,
    extract_group,
    null_if_empty,
    remove_commas,
)
from resaleworks.runtime import nested_literal
from resaleworks.vocabulary import PARTS_ONLY_ALIAS

# Patterns for a card's sale date, origin, seller feedback, star rating and rating count.
SOLD_CAPTION_PATTERN = f"(?is)^sold{SPACE}+(.+)"
ORIGIN_PREFIX = "from "
FEEDBACK_PATTERN = r"([0-9.]+)% positive \(([0-9.,]+)([KM]?)\)"
STARS_PATTERN = r"([0-9.]+) out of 5"
RATING_COUNT_PATTERN = r"([0-9,]+) product ratings?"
COUNT_MULTIPLIERS = {"": 1, "K": 1_000, "M": 1_000_000}


def identity_fields(card: Column) -> dict[str, Column]:
    """Extract the listing id, title and displayed price."""
    return {
        "listing_id": card["listing_id"],
        "title": card["title"],
        "price": null_if_empty(card["price"]),
    }


def extract_card_fields(card: Column, conditions: Sequence[str]) -> dict[str, Column]:
    """Extract the sale date, and match unlabelled span text to condition, shipping and location.

    A span maps to at most one field, so each field skips spans matched by earlier fields.
    """
    labels = card["labels"]
    known_conditions = nested_literal([*conditions, PARTS_ONLY_ALIAS], "array<string>")

    def find_first_index(predicate: Callable[[Column, Column], Column]) -> Column:
        return (F.array_position(F.transform(labels, predicate), True) - 1).cast("int")

    condition_idx = find_first_index(
        lambda text, _: F.array_contains(known_conditions, text)
    )
    shipping_idx = find_first_index(
        lambda text, i: text.rlike("(?i)shipping") & (i != condition_idx)
    )
    origin_idx = find_first_index(
        lambda text, i: text.startswith(ORIGIN_PREFIX)
        & (i != condition_idx)
        & (i != shipping_idx)
    )
    return {
        "sold_date": extract_group(card["caption"], SOLD_CAPTION_PATTERN),
        "condition": F.get(labels, condition_idx),
        "shipping": F.get(labels, shipping_idx),
        "location": F.substr(F.get(labels, origin_idx), F.lit(len(ORIGIN_PREFIX) + 1)),
    }


def rating_fields(card: Column) -> dict[str, Column]:
    """Extract the seller name, feedback (expanding counts like '20.1K') and product ratings."""
    feedback = card["feedback"]
    base_count = remove_commas(extract_group(feedback, FEEDBACK_PATTERN, 2)).try_cast(
        "double"
    )
    multiplier = nested_literal(COUNT_MULTIPLIERS, "map<string, double>")[
        F.regexp_extract(feedback, FEEDBACK_PATTERN, 3)
    ]
    stars = extract_group(card["stars"], STARS_PATTERN)
    rating_count = extract_group(card["ratings"], RATING_COUNT_PATTERN)
    return {
        "seller_name": null_if_empty(card["seller"]),
        "seller_feedback_pct": extract_group(feedback, FEEDBACK_PATTERN),
        "seller_feedback_count": truncate_to_long(base_count * multiplier),
        "product_stars": stars,
        "product_ratings_count": F.when(
            stars.isNotNull(), null_if_empty(remove_commas(rating_count))
        ),
    }
