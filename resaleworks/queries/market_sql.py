"""DuckDB SQL reference implementations of the `market` queries."""

from resaleworks.queries.cleaning_sql import clean_rows_sql, assessed_rows_sql

HISTORY_GROWTH = f"""
SELECT *, (sum(new_listings) OVER (ORDER BY snapshot_date))::BIGINT AS total_listings,
    (sum(new_clean) OVER (ORDER BY snapshot_date))::BIGINT AS total_clean
FROM (
    SELECT snapshot_date, count(DISTINCT snapshot_id) AS snapshots, count(*) AS raw_rows,
        count(DISTINCT listing_id) AS listings,
        count(*) FILTER (NOT list_contains(failed_steps, 1)) AS new_listings,
        count(*) FILTER (len(failed_steps) = 0) AS new_clean
    FROM ({assessed_rows_sql()}) GROUP BY ALL
)
"""

FAMILY_PRICE_TREND = f"""
WITH monthly AS (
    SELECT split_part(model, ' ', 1) AS family, date_trunc('month', sold_date)::DATE AS month,
        count(*) AS n, median(price_cad) AS median_price
    FROM ({clean_rows_sql()}) WHERE sold_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.median_price / previous.median_price AS price_ratio
FROM monthly this LEFT JOIN monthly previous
    ON previous.family = this.family AND previous.month + INTERVAL 1 MONTH = this.month
"""

ACTIVE_LISTINGS = clean_rows_sql("crawl_mode = 'active'")

ASKING_VS_SOLD = f"""
WITH sold AS (
    SELECT model, storage_gb, condition, carrier_status, count(*) AS n,
        median(price_cad) AS sold_median
    FROM ({clean_rows_sql()}) GROUP BY ALL
), asking AS (
    SELECT model, storage_gb, condition, carrier_status, count(*) AS n,
        median(price_cad) AS asking_median, min(price_cad) AS asking_min,
        max(price_cad) AS asking_max
    FROM ({ACTIVE_LISTINGS}) GROUP BY ALL
)
SELECT model, storage_gb::INT AS storage_gb, condition, carrier_status,
    coalesce(sold.n, 0) AS sold_listings, coalesce(asking.n, 0) AS asking_listings,
    sold_median, asking_median, asking_min, asking_max, asking_median / sold_median AS markup
FROM sold FULL JOIN asking USING (model, storage_gb, condition, carrier_status)
"""

SELL_THROUGH = f"""
WITH sales AS ({clean_rows_sql()}), market AS (
    SELECT model, storage_gb, condition, carrier_status, median(price_cad) AS market_price
    FROM sales GROUP BY ALL
), seen AS (
    SELECT listing_id, min(snapshot_date) FILTER (crawl_mode = 'active') AS first_listed,
        max(snapshot_date) FILTER (crawl_mode = 'active') AS last_listed,
        bool_or(crawl_mode = 'sold') AS was_sold
    FROM raw_listings GROUP BY ALL
), offers AS (
    SELECT listing_id, model, price_cad AS asking_price, market_price
    FROM ({ACTIVE_LISTINGS}) LEFT JOIN market USING (model, storage_gb, condition, carrier_status)
)
SELECT offers.*, first_listed, last_listed,
    if(price_cad IS NOT NULL, 'sold', if(was_sold, 'sold_unusable', 'unsold')) AS outcome,
    price_cad AS sold_price, sold_date, price_cad / asking_price AS price_ratio,
    (sold_date - first_listed)::INT AS days_to_sale
FROM offers JOIN seen USING (listing_id) LEFT JOIN sales USING (listing_id)
"""

_MARKET_RATIOS = f"""
SELECT seller_name, seller_feedback_count, price_cad / median(price_cad)
    OVER (PARTITION BY model, storage_gb, condition, carrier_status) AS ratio
FROM ({clean_rows_sql()})
"""

SELLER_HISTORY_EFFECT = f"""
SELECT list_max([tier FOR tier IN [0, 1, 10, 100, 1000, 10000, 100000]
                 IF tier <= greatest(seller_feedback_count, 0)])::BIGINT AS feedback_from,
    count(*) AS sales, median(ratio) AS median_ratio
FROM ({_MARKET_RATIOS}) GROUP BY ALL
"""

SHIPPING_BY_ORIGIN = f"""
SELECT location, count(*) AS sales, count(shipping_quote) AS quoted,
    count(*) FILTER (shipping_quote = 0) AS free,
    count(*) FILTER (shipping_quote > 500) AS above_cap,
    median(shipping_quote) AS median_quote, quantile_cont(shipping_quote, 0.999) AS p999_quote
FROM ({clean_rows_sql()}) GROUP BY ALL
"""

SELLER_PRICE_EFFECT = f"""
WITH ratios AS ({_MARKET_RATIOS}), sellers AS (
    SELECT seller_name, count(*) AS raw_rows FROM raw_listings
    WHERE crawl_mode = 'sold' AND seller_name <> '' GROUP BY ALL
)
SELECT seller_name, raw_rows, count(ratio) AS clean_sales,
    max(seller_feedback_count) AS feedback_count, median(ratio) AS median_ratio
FROM sellers LEFT JOIN ratios USING (seller_name)
GROUP BY ALL
"""
