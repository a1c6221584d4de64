"""Column lists and explicit schemas for the tables shared between jobs."""

# Raw listing fields, in snapshot file order.
LISTING_TEXT_FIELDS = (
    "listing_id",
    "title",
    "condition",
    "price",
    "shipping",
    "seller_name",
    "seller_feedback_pct",
    "seller_feedback_count",
    "product_stars",
    "product_ratings_count",
    "location",
    "sold_date",
)
LISTING_FIELDS = (*LISTING_TEXT_FIELDS, "page")

# Feature columns, in modeling table order.
CATEGORICALS = ("condition", "location", "model", "carrier_status")
NUMERICS = (
    "storage_gb",
    "seller_feedback_pct",
    "seller_feedback_count",
    "product_stars",
    "product_ratings_count",
    "sealed",
    "battery_health_pct",
)
FEATURES = (*CATEGORICALS, *NUMERICS)

# Maps each prediction target to its label column.
TARGETS = {"price": "price_cad", "shipping": "shipping_cad"}
MODELING_COLUMNS = (*FEATURES, *TARGETS.values(), "sold_date")

LISTING_SCHEMA = (
    ", ".join(f"{name} string" for name in LISTING_TEXT_FIELDS) + ", page int"
)

MODELING_SCHEMA = """
    condition string, location string, model string, carrier_status string,
    storage_gb double, seller_feedback_pct double, seller_feedback_count bigint,
    product_stars double, product_ratings_count bigint, sealed int, battery_health_pct double,
    price_cad double, shipping_cad double, sold_date date
"""

# Validation result for a listing's first occurrence; `failed_step` is null if it passed.
VALIDATION_RESULT_COLUMNS = (
    "listing_id",
    "snapshot_date",
    "raw_id",
    "failed_step",
    *MODELING_COLUMNS,
)
VALIDATION_RESULT_SCHEMA = f"listing_id string, snapshot_date date, raw_id bigint, failed_step int, {MODELING_SCHEMA}"

TABLE_SCHEMAS = {
    "search_pages": """
        crawl_id bigint, crawl_mode string, snapshot_date date, search_query string,
        query_ord int, page int, attempt int, fetched_at timestamp, http_status int, html string
    """,
    "snapshot_files": "file_id bigint, folder string, file_name string, content string",
    "raw_listings": f"""
        raw_id bigint, snapshot_id bigint, crawl_mode string, snapshot_date date,
        loaded_at timestamp, {LISTING_SCHEMA}
    """,
    "modeling_rows": f"row_id bigint, {MODELING_SCHEMA}",
    "sweep_predictions": """
        sale_id bigint, run_id bigint, target string, learner string, sampling string,
        fit_no int, actual double, predicted double
    """,
    "tuned_predictions": """
        sale_id bigint, run_id bigint, target string, split string, model string,
        actual double, predicted double
    """,
    "price_requests": "request_id bigint, received_at timestamp, release_id bigint, body string",
    "model_releases": """
        release_id bigint, trained_on date, metadata_json string, serving_json string
    """,
    "vocab_terms": "field_name string, term string, term_ord int",
}
