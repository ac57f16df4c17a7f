"""Reference SQL (DuckDB dialect) for the quality reports and ingestion jobs."""

from shelfscope.config import PRODUCT_SCOPE
from shelfscope.operators.members_sql import scoped_lines_cte

INPUT_VALIDATION_REPORT_SQL = """
WITH ri AS (SELECT count(*) AS n FROM receipt_item),
rc AS (SELECT count(*) AS n FROM receipts)
SELECT 'user_tags' AS table_name, 'repeated_key' AS rule,
  CAST((SELECT count(*) FROM user_tags) - (SELECT count(DISTINCT user_id) FROM user_tags) AS BIGINT)
    AS bad_rows,
  CAST((SELECT count(*) FROM user_tags) AS BIGINT) AS total_rows
UNION ALL SELECT 'receipts', 'repeated_key',
  CAST((SELECT n FROM rc) - (SELECT count(DISTINCT receipt_id) FROM receipts) AS BIGINT),
  CAST((SELECT n FROM rc) AS BIGINT)
UNION ALL SELECT 'receipts', 'unknown_shop',
  CAST((SELECT count(*) FROM receipts WHERE shop_id NOT IN (SELECT shop_id FROM shops)) AS BIGINT),
  CAST((SELECT n FROM rc) AS BIGINT)
UNION ALL SELECT 'receipts', 'null_sale_time',
  CAST((SELECT count(*) FROM receipts WHERE receipt_timestamp IS NULL) AS BIGINT),
  CAST((SELECT n FROM rc) AS BIGINT)
UNION ALL SELECT 'product_tags', 'repeated_key',
  CAST((SELECT count(*) FROM product_tags) - (SELECT count(DISTINCT product_id) FROM product_tags)
    AS BIGINT),
  CAST((SELECT count(*) FROM product_tags) AS BIGINT)
UNION ALL SELECT 'telemetry', 'exact_repeat',
  CAST((SELECT count(*) FROM telemetry)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM telemetry)) AS BIGINT),
  CAST((SELECT count(*) FROM telemetry) AS BIGINT)
UNION ALL SELECT 'receipt_item', 'exact_repeat',
  CAST((SELECT n FROM ri) - (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_item)) AS BIGINT),
  CAST((SELECT n FROM ri) AS BIGINT)
UNION ALL SELECT 'receipt_item', 'orphan_receipt',
  CAST((SELECT count(*) FROM receipt_item
        WHERE receipt_id NOT IN (SELECT receipt_id FROM receipts)) AS BIGINT),
  CAST((SELECT n FROM ri) AS BIGINT)
UNION ALL SELECT 'receipt_item', 'unclassified_product',
  CAST((SELECT count(*) FROM receipt_item
        WHERE product_id NOT IN (SELECT product_id FROM product_class)) AS BIGINT),
  CAST((SELECT n FROM ri) AS BIGINT)
UNION ALL SELECT 'receipt_item', 'nonpositive_quantity',
  CAST((SELECT count(*) FROM receipt_item WHERE quantity <= 0) AS BIGINT),
  CAST((SELECT n FROM ri) AS BIGINT)
UNION ALL SELECT 'receipt_item', 'null_price',
  CAST((SELECT count(*) FROM receipt_item WHERE discount_price IS NULL) AS BIGINT),
  CAST((SELECT n FROM ri) AS BIGINT)
"""

LATE_UPLOAD_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT receipt_id, shop_id, receipt_timestamp, uploaded_at FROM receipts
  WHERE receipt_timestamp IS NOT NULL),
d AS (
  SELECT shop_id, CAST(receipt_timestamp AS DATE) AS sale_date, receipt_id,
    date_diff('microsecond', receipt_timestamp, uploaded_at) AS delay FROM r)
SELECT shop_id, sale_date, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts,
  CAST(sum(CASE WHEN delay > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_receipts,
  CAST(max(delay) AS DOUBLE) / 3600000000 AS max_delay_hours
FROM d GROUP BY shop_id, sale_date
"""

INGEST_RECEIPTS_SQL = """
SELECT DISTINCT receipt_id, user_id, shop_id, receipt_timestamp, uploaded_at,
  CAST(receipt_timestamp AS DATE) AS sale_date
FROM receipts WHERE receipt_timestamp IS NOT NULL
"""

INGEST_RECEIPT_ITEMS_SQL = """
SELECT i.receipt_id, i.product_id, i.quantity, i.discount_price, i.item_sell_price,
  i.promotion_type, r.sale_date
FROM receipt_item i
JOIN (SELECT DISTINCT receipt_id, CAST(receipt_timestamp AS DATE) AS sale_date FROM receipts) r
  ON r.receipt_id = i.receipt_id
"""

INGEST_TELEMETRY_SQL = """
SELECT user_id, timestamp, region_id, received_at, CAST(timestamp AS DATE) AS view_date
FROM telemetry
"""

INGEST_MEMBER_PROFILES_SQL = """
SELECT DISTINCT user_id, gender, age, udtday FROM user_tags
"""

INGEST_CATALOGUE_SQL = """
SELECT p.product_id, p.friendly_name, c.medium_pid, c.category, d.f_sugar, t.small_vol_tag
FROM products p
LEFT JOIN product_class c ON c.product_id = p.product_id
LEFT JOIN drink_tags d ON d.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT product_id, small_vol_tag FROM product_tags) t
  ON t.product_id = p.product_id
"""

APPROX_FREQUENT_PRODUCTS_SQL = f"""
WITH {scoped_lines_cte(PRODUCT_SCOPE.start, PRODUCT_SCOPE.end, PRODUCT_SCOPE.region)},
n AS (SELECT count(DISTINCT receipt_id) AS total FROM lines),
c AS (SELECT product_id, count(DISTINCT receipt_id) AS receipts FROM lines GROUP BY product_id)
SELECT product_id, CAST(receipts AS DOUBLE) AS receipts_estimate
FROM c, n WHERE receipts >= total * 0.01
"""
