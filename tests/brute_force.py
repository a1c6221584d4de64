"""Naive single-machine reference implementations of the jobs that can't be expressed in SQL."""

import csv
import io
import math
import re
import statistics
from html.parser import HTMLParser
from itertools import count, groupby
from operator import itemgetter
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from resaleworks.schemas import CATEGORICALS, LISTING_TEXT_FIELDS, NUMERICS, TARGETS
from resaleworks.vocabulary import DEFAULT_VOCABULARY, PARTS_ONLY_ALIAS


class _HTMLTreeBuilder(HTMLParser):
    """Build an element tree that wraps each text node in its own element."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("document")
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs[::-1]}
        )
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        open_indices = [i for i, element in enumerate(self.path) if element.tag == tag]
        self.path = self.path[: open_indices[-1]] if open_indices else self.path

    def handle_data(self, data):
        if data.strip() and self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "piece").text = data.strip()


def _find_by_class(parent, tag, css_class):
    return [
        node for node in parent.iter(tag) if css_class in node.get("class", "").split()
    ]


def _text(element):
    return " ".join(element.itertext())


def _first_match(pattern, elements):
    return next(
        filter(None, (re.fullmatch(pattern, _text(node)) for node in elements)), None
    )


_LABEL_PREDICATES = {
    "condition": lambda text: text in (*DEFAULT_VOCABULARY.condition, PARTS_ONLY_ALIAS),
    "shipping": lambda text: re.search("(?ai)shipping", text),
    "location": lambda text: text[:5] == "from ",
}


def _parse_abbreviated_count(number, unit):
    try:
        return str(
            math.trunc(
                float(number.replace(",", "")) * 1000 ** ["", "K", "M"].index(unit)
            )
        )
    except ValueError:
        return None


def _parse_listing(card):
    images = _find_by_class(card, "img", "s-card__image")
    prices = _find_by_class(card, None, "s-card__price")
    fields = {
        "listing_id": card.get("data-listingid"),
        "title": images and images[0].get("alt", "").strip(),
    }
    if not prices or not all(fields.values()):
        return None
    fields["price"] = "".join(prices[0].itertext())
    for text in map(_text, _find_by_class(card, "span", "su-styled-text")):
        candidate_fields = [
            name
            for name, predicate in _LABEL_PREDICATES.items()
            if name not in fields and predicate(text)
        ]
        fields |= dict.fromkeys(candidate_fields[:1], text)
    fields["location"] = fields.get("location", "").removeprefix("from ")
    caption = _first_match(
        r"(?is)sold\s+(.+)", _find_by_class(card, None, "s-card__caption")[:1]
    )
    fields["sold_date"] = caption and caption[1]

    attribute_rows = [
        row.findall("span")
        for row in _find_by_class(card, "div", "s-card__attribute-row")
    ]
    for spans in reversed([spans for spans in attribute_rows if len(spans) == 2]):
        if feedback := _first_match(
            r"([0-9.]+)% positive \(([0-9.,]+)([KM]?)\)", spans[1:]
        ):
            fields["seller_name"], fields["seller_feedback_pct"] = (
                _text(spans[0]),
                feedback[1],
            )
            fields["seller_feedback_count"] = _parse_abbreviated_count(
                feedback[2], feedback[3]
            )
    stars = _first_match(
        r"(?s).*?([0-9.]+) out of 5.*", _find_by_class(card, "div", "x-star-rating")[:1]
    )
    ratings = stars and _first_match("([0-9,]+) product ratings?", card.iter("span"))
    fields["product_stars"] = stars and stars[1]
    fields["product_ratings_count"] = ratings and ratings[1].replace(",", "")
    return {name: fields.get(name) or None for name in LISTING_TEXT_FIELDS}


def parse_page_cards(html):
    """Return the listing fields for each card on a page, or None for a promotional card."""
    return [
        _parse_listing(card)
        for card in _find_by_class(_HTMLTreeBuilder(html).root, "li", "s-card")
    ]


def replay_crawls(responses, page_limit=25):
    """Return the listing rows, the progress rows and the stop reason for each (crawl, query)."""
    listings, progress, stop_reasons = [], [], {}
    sorted_responses = sorted(
        responses, key=itemgetter("crawl_id", "query_ord", "page", "attempt")
    )
    for crawl_id, crawl_group in groupby(sorted_responses, itemgetter("crawl_id")):
        listings_by_id, stop_reason = {}, None
        for query_ord, query_group in groupby(crawl_group, itemgetter("query_ord")):
            query_responses, pages = list(query_group), count(1)
            stop_reason = (
                "not_reached" if stop_reason in ("refused", "not_reached") else None
            )
            while not stop_reason:
                page = next(pages)
                attempts = [row for row in query_responses if row["page"] == page]
                response = next(
                    (row for row in attempts if row["http_status"] == 200), None
                )
                if not response:
                    stop_reason = "refused" if attempts else "missing_page"
                    continue
                cards = parse_page_cards(response["html"])
                prev_count = len(listings_by_id)
                metadata = crawl_id, response["crawl_mode"], response["snapshot_date"]
                for card in filter(None, cards):
                    listings_by_id.setdefault(
                        card["listing_id"], (*metadata, *card.values(), page)
                    )
                progress.append(
                    (
                        crawl_id,
                        query_ord,
                        page,
                        len(cards),
                        len(listings_by_id) - prev_count,
                        len(listings_by_id),
                    )
                )
                if len(listings_by_id) == prev_count or page == page_limit:
                    stop_reason = (
                        "nothing_new"
                        if len(listings_by_id) == prev_count
                        else "page_limit"
                    )
            stop_reasons[crawl_id, query_ord] = stop_reason
        listings += listings_by_id.values()
    return listings, progress, stop_reasons


def parse_csv_records(content):
    """Yield the 13 listing fields for each record in a snapshot CSV file."""
    stream = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(stream) if record] or [[]]
    for record in records:
        values = dict(reversed(list(zip(header, record + [""] * len(header)))))
        page = re.fullmatch("[0-9]{1,9}", values.get("page", ""))
        yield *(values.get(name) or None for name in LISTING_TEXT_FIELDS), page and int(
            page[0]
        )


def is_present(value):
    return value is not None and math.isfinite(value)


def label_valid_sales(sales, target):
    """Return the sales with a finite, non-negative target value, adding it as `label`."""
    column = TARGETS[target]
    return [
        sale | {"label": sale[column]}
        for sale in sales
        if is_present(sale[column]) and sale[column] >= 0
    ]


def impute_numerics(rows, training_rows):
    """Return the numeric feature matrix, imputing missing values with the training medians."""
    medians = [
        statistics.median(
            [row[name] for row in training_rows if is_present(row[name])] or [0]
        )
        for name in NUMERICS
    ]
    return np.array(
        [
            [row[n] if is_present(row[n]) else m for n, m in zip(NUMERICS, medians)]
            for row in rows
        ],
        dtype=float,
    )


def predict_ridge(training_rows, rows, alpha=1.0):
    """Predict ln(1 + label) with a ridge model fitted by least squares on the full design matrix."""
    train_numerics = impute_numerics(training_rows, training_rows)
    scale = np.where(np.ptp(train_numerics, axis=0) > 0, train_numerics.std(axis=0), 1)
    categories = sorted(
        {(name, row[name]) for row in training_rows for name in CATEGORICALS}
    )

    def build_design_matrix(records):
        one_hot = [
            [row[name] == value for name, value in categories] for row in records
        ]
        scaled = (
            impute_numerics(records, training_rows) - train_numerics.mean(axis=0)
        ) / scale
        return np.hstack([np.ones((len(records), 1)), scaled, one_hot])

    matrix = build_design_matrix(training_rows)
    penalty = math.sqrt(alpha) * np.eye(matrix.shape[1])[1:]
    targets = [math.log1p(row["label"]) for row in training_rows] + [0] * len(penalty)
    return (
        build_design_matrix(rows)
        @ np.linalg.lstsq(np.vstack([matrix, penalty]), targets)[0]
    )


def pairwise_bin_distances(bin_rows, all_rows):
    """Return the pairwise distance matrix for a bin's rows, with infinity on the diagonal."""
    numerics = np.column_stack(
        [impute_numerics(bin_rows, all_rows), [row["label"] for row in bin_rows]]
    )
    squared_distances = sum((column[:, None] - column) ** 2 for column in numerics.T)
    for name in CATEGORICALS:
        values = np.array([row[name] for row in bin_rows])
        squared_distances += (values[:, None] != values) * np.median(
            numerics.std(axis=0)
        ) ** 2
    np.fill_diagonal(squared_distances, np.inf)
    return np.sqrt(squared_distances)
