"""Parse search result cards from a DataFrame of HTML pages.

Matching start and end tags requires a stack, which no built-in function provides, so this step runs
as a Python UDF. It only extracts element text; `functions.cards` parses the fields in the JVM.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property, lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from resaleworks.functions.cards import FEEDBACK_PATTERN, RATING_COUNT_PATTERN
from resaleworks.functions.text import WHITE_SPACE

# Elements to extract, as (role, tag, CSS class). None matches any tag or class.
ROLE_SELECTORS = (
    ("card", "li", "s-card"),
    ("image", "img", "s-card__image"),
    ("price", None, "s-card__price"),
    ("caption", None, "s-card__caption"),
    ("label", "span", "su-styled-text"),
    ("attribute_row", "div", "s-card__attribute-row"),
    ("stars", "div", "x-star-rating"),
    ("span", "span", None),
)
ID_ATTRIBUTE = "data-listingid"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

LISTING_CARDS_TYPE = pa.list_(
    pa.struct(
        {
            "card_no": pa.int32(),
            "listing_id": pa.string(),
            "title": pa.string(),
            "price": pa.string(),
            "caption": pa.string(),
            "stars": pa.string(),
            "ratings": pa.string(),
            "seller": pa.string(),
            "feedback": pa.string(),
            "labels": pa.list_(pa.string()),
        }
    )
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (/?[a-z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+)>  # a tag
           | /?[a-z].*                                                 # a tag that was cut off
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_FEEDBACK_RE = re.compile(FEEDBACK_PATTERN)
_RATINGS_RE = re.compile(RATING_COUNT_PATTERN)

Tag = tuple[str, bool, list[str], dict[str, str]]


class _Element:
    """An element that matches a selector. Its text is the page's text nodes in `[start:end]`."""

    def __init__(self, attributes: dict[str, str], parent: _Element | None, start: int):
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = None


def parse_cards(pages: DataFrame) -> DataFrame:
    """Replace `html` with `cards` (the card count) and `listings` (the non-promotional cards).

    Uses a regular UDF, which Spark feeds 100 pages at a time. Arrow batches hold thousands of rows
    and can only be limited per session, so worker memory would grow with the input split size.
    """
    result_type = pa.struct({"cards": pa.int64(), "listings": LISTING_CARDS_TYPE})
    # Mark the UDF non-deterministic so the optimizer doesn't duplicate it in downstream filters.
    parse_udf = F.udf(
        _PageParser(), from_arrow_type(result_type), useArrow=False
    ).asNondeterministic()
    other_columns = pages.drop("html").columns
    return pages.select(*other_columns, parse_udf("html").alias("parsed")).select(
        *other_columns, "parsed.*"
    )


class _PageParser:
    """Parse a page into its card count and listings, caching parsed tags across pages."""

    @cached_property
    def _read_tag(self) -> Callable[[str], Tag]:
        return lru_cache(maxsize=4096)(_read_tag)

    def __call__(self, html: str | None) -> tuple[int, list[dict]]:
        cards, text_nodes = _find_cards(html or "", self._read_tag)
        listings = (
            _extract_card_texts(card_no, card, text_nodes)
            for card_no, card in enumerate(cards, 1)
        )
        return len(cards), [listing for listing in listings if listing]


def _read_tag(markup: str) -> Tag:
    """Parse a tag into (name, is_end_tag, roles, attributes)."""
    first, *rest = _ATTRIBUTE_RE.findall(markup)
    name = first[0].lower()
    attributes = {
        key.lower(): unescape("".join(value)) for key, *value in reversed(rest)
    }
    classes = (None, *attributes.get("class", "").split())
    roles = [
        role
        for role, tag, css_class in ROLE_SELECTORS
        if css_class in classes and tag in (None, name)
    ]
    return name, markup[0] == "/", roles, attributes


def _find_cards(
    html: str, read_tag: Callable[[str], Tag]
) -> tuple[list[dict], list[str]]:
    """Return each card's elements grouped by role, and the page's trimmed text nodes."""
    cards, open_cards, text_nodes = [], [], []
    open_tags, open_elements = [""], [None]

    def close_tag(name: str) -> None:
        closed_tag = None
        while closed_tag != name:
            closed_tag = open_tags.pop()
            element = open_elements.pop()
            if element:
                element.end = len(text_nodes)
                if open_cards[-1]["card"][0] is element:
                    open_cards.pop()

    tokens = _MARKUP_RE.split(html)
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        if markup:
            name, is_end_tag, roles, attributes = read_tag(markup)
            if is_end_tag:
                if name == open_tags[-1] or name in open_tags:
                    close_tag(name)
            else:
                if name == "li" and _in_list_item(open_tags):
                    close_tag("li")
                if "card" in roles:
                    cards.append(defaultdict(list))
                    open_cards.append(cards[-1])
                element = None
                if roles and open_cards:
                    element = _Element(attributes, open_elements[-1], len(text_nodes))
                    for card in open_cards:
                        for role in roles:
                            card[role].append(element)
                if name not in VOID_TAGS:
                    open_tags.append(name)
                    open_elements.append(element)
                elif element:
                    element.end = element.start
        if text and (text_node := unescape(text).strip(WHITE_SPACE)):
            text_nodes.append(text_node)
    return cards, text_nodes


def _in_list_item(open_tags: list[str]) -> bool:
    """Return whether the innermost list has an open `<li>`, which the next one implicitly closes."""
    return (
        next((name for name in reversed(open_tags) if name in ("li", "ul", "ol")), "")
        == "li"
    )


def _extract_card_texts(
    card_no: int, card: dict[str, list[_Element]], text_nodes: list[str]
) -> dict | None:
    """Return a listing card's text fields, or None for a promotion (missing ID, title or price)."""

    def get_text(element: _Element, separator: str = " ") -> str:
        return separator.join(text_nodes[element.start : element.end])

    listing_id = card["card"][0].attributes.get(ID_ATTRIBUTE)
    title = card["image"] and card["image"][0].attributes.get("alt", "").strip(
        WHITE_SPACE
    )
    if not listing_id or not title or not card["price"]:
        return None
    texts_by_parent = defaultdict(list)
    span_texts = {span: get_text(span) for span in card["span"]}
    for span, span_text in span_texts.items():
        texts_by_parent[span.parent].append(span_text)
    attribute_rows = (texts_by_parent[row] for row in card["attribute_row"])
    seller_rows = (
        row
        for row in attribute_rows
        if len(row) == 2 and _FEEDBACK_RE.fullmatch(row[1])
    )
    seller, feedback = next(seller_rows, (None, None))
    return {
        "card_no": card_no,
        "listing_id": listing_id,
        "title": title,
        "price": get_text(card["price"][0], separator=""),
        **{
            role: get_text(card[role][0]) for role in ("caption", "stars") if card[role]
        },
        "ratings": next(filter(_RATINGS_RE.fullmatch, span_texts.values()), None),
        "seller": seller,
        "feedback": feedback,
        "labels": [span_texts[span] for span in card["label"]],
    }
