"""Reference SQL (DuckDB dialect) for the member queries.

Each constant is a complete query over the raw tables registered as views
under their own names. Tests run them in DuckDB and compare the rows with
the Spark jobs; they state the same rules in plain set-based SQL.
"""

from shelfscope.config import CUSTOMER_SCOPE, PRODUCT_SCOPE


def scoped_lines_cte(start: str, end: str, region: str = "east") -> str:
    """CTEs `r` (unique in-window member receipts) and `lines` (scoped lines)."""
    return f"""
r AS (
  SELECT DISTINCT receipt_id, user_id, shop_id, receipt_timestamp
  FROM receipts
  WHERE user_id > 0
    AND receipt_timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
),
lines AS (
  SELECT r.receipt_id, r.user_id, r.shop_id, s.new_shop_id, r.receipt_timestamp,
         i.product_id, c.medium_pid, c.category, i.quantity, i.discount_price,
         i.item_sell_price
  FROM r
  JOIN shops s ON s.shop_id = r.shop_id
  JOIN receipt_item i ON i.receipt_id = r.receipt_id
  JOIN product_class c ON c.product_id = i.product_id
  WHERE s.region_block_code = '{region}' AND i.promotion_type = 0
)"""


def rounded_share_sql(num: str, den: str) -> str:
    """Half-away-from-zero share to 2 places in integer arithmetic; 0 when den is 0."""
    return (f"CASE WHEN coalesce({den}, 0) = 0 THEN CAST(0 AS DOUBLE) "
            f"ELSE CAST((200 * {num} + {den}) // (2 * {den}) AS DOUBLE) / 100 END")


_DAYPART_HOURS = {
    "6am_10am": "BETWEEN 6 AND 9", "10am_2pm": "BETWEEN 10 AND 13",
    "2pm_6pm": "BETWEEN 14 AND 17", "6pm_10pm": "BETWEEN 18 AND 21",
    "10pm_2am": "IN (22, 23, 0, 1)", "2am_6am": "BETWEEN 2 AND 5",
}


def _daypart_counts(ts: str = "receipt_timestamp") -> str:
    return ",\n    ".join(
        f"count(DISTINCT CASE WHEN hour({ts}) {cond} THEN receipt_id END) AS n_{name}"
        for name, cond in _DAYPART_HOURS.items())


_C = CUSTOMER_SCOPE

DEMOGRAPHICS_SELECT = """
    CAST(CASE WHEN gender = 1 THEN 1 ELSE 0 END AS INTEGER) AS f_male,
    CAST(CASE WHEN gender = 2 THEN 1 ELSE 0 END AS INTEGER) AS f_female,
    CAST(CASE WHEN gender = 0 THEN 1 ELSE 0 END AS INTEGER) AS f_genderless,
    CAST(CASE WHEN age BETWEEN 10 AND 19 THEN 1 ELSE 0 END AS INTEGER) AS f_age_10_19,
    CAST(CASE WHEN age BETWEEN 20 AND 29 THEN 1 ELSE 0 END AS INTEGER) AS f_age_20_29,
    CAST(CASE WHEN age BETWEEN 30 AND 39 THEN 1 ELSE 0 END AS INTEGER) AS f_age_30_39,
    CAST(CASE WHEN age BETWEEN 40 AND 49 THEN 1 ELSE 0 END AS INTEGER) AS f_age_40_49,
    CAST(CASE WHEN age BETWEEN 50 AND 59 THEN 1 ELSE 0 END AS INTEGER) AS f_age_50_59,
    CAST(CASE WHEN age BETWEEN 60 AND 69 THEN 1 ELSE 0 END AS INTEGER) AS f_age_60_69,
    CAST(CASE WHEN age BETWEEN 70 AND 79 THEN 1 ELSE 0 END AS INTEGER) AS f_age_70_79,
    CAST(CASE WHEN age IS NULL OR age NOT BETWEEN 10 AND 79 THEN 1 ELSE 0 END AS INTEGER)
      AS f_age_others,
    CAST(DATE '2019-08-02' - udtday AS INTEGER) AS member_days"""

MEMBER_DEMOGRAPHIC_FLAGS_SQL = f"""
SELECT user_id, {DEMOGRAPHICS_SELECT}
FROM (SELECT DISTINCT user_id, gender, age, udtday FROM user_tags)
"""

MEMBER_VISIT_COUNTS_SQL = f"""
SELECT user_id, CAST(1 AS BIGINT) AS uv, count(*) AS pv
FROM telemetry
WHERE user_id IS NOT NULL AND region_id = {_C.telemetry_region}
  AND timestamp BETWEEN TIMESTAMP '{_C.start}' AND TIMESTAMP '{_C.end}'
GROUP BY user_id
"""

_BUYS = f"""
buys AS (
  SELECT user_id,
    count(DISTINCT receipt_id) AS trx_all,
    {_daypart_counts()},
    count(DISTINCT shop_id) AS visited_shops,
    count(DISTINCT product_id) AS purchased_skus,
    CAST(coalesce(sum(discount_price * quantity), 0) * 100 AS BIGINT) AS cents,
    max(CASE WHEN medium_pid = {_C.category} THEN 1 ELSE 0 END) AS buy_or_not
  FROM lines GROUP BY user_id
)"""


def _amount(trx: str) -> str:
    return (f"CASE WHEN coalesce({trx}, 0) = 0 THEN CAST(0 AS DOUBLE) "
            f"ELSE CAST(cents AS DOUBLE) / (CAST({trx} AS DOUBLE) * 100) END")


CUSTOMER_FEATURES_SQL = f"""
WITH {scoped_lines_cte(_C.start, _C.end, _C.region)},
members AS (SELECT DISTINCT user_id, gender, age, udtday FROM user_tags),
visits AS ({MEMBER_VISIT_COUNTS_SQL}),
{_BUYS}
SELECT m.user_id, {DEMOGRAPHICS_SELECT},
  CAST(CASE WHEN v.pv IS NULL THEN 0 ELSE 1 END AS BIGINT) AS uv,
  CAST(coalesce(v.pv, 0) AS BIGINT) AS pv,
  CAST(coalesce(b.trx_all, 0) AS BIGINT) AS trx_all,
  {", ".join(rounded_share_sql("n_" + p, "trx_all") + " AS trx_" + p for p in _DAYPART_HOURS)},
  CAST(coalesce(b.visited_shops, 0) AS BIGINT) AS visited_shops,
  CAST(coalesce(b.purchased_skus, 0) AS BIGINT) AS purchased_skus,
  {_amount("trx_all")} AS amount_per_trx,
  CAST(coalesce(b.buy_or_not, 0) AS INTEGER) AS buy_or_not
FROM members m LEFT JOIN visits v ON v.user_id = m.user_id
LEFT JOIN buys b ON b.user_id = m.user_id
"""

MEMBER_PURCHASE_COUNTS_SQL = f"""
WITH {scoped_lines_cte(_C.start, _C.end, _C.region)}, {_BUYS}
SELECT user_id, CAST(trx_all AS BIGINT) AS trx_all,
  CAST(visited_shops AS BIGINT) AS visited_shops,
  CAST(purchased_skus AS BIGINT) AS purchased_skus,
  {_amount("trx_all")} AS amount_per_trx
FROM buys
"""

MEMBER_DAYPART_SHARES_SQL = f"""
WITH {scoped_lines_cte(_C.start, _C.end, _C.region)}, {_BUYS}
SELECT user_id,
  {", ".join(rounded_share_sql("n_" + p, "trx_all") + " AS trx_" + p for p in _DAYPART_HOURS)}
FROM buys
"""


def _member_category_receipts_sql() -> str:
    from shelfscope.config import CATEGORIES, category_column
    cols = ",\n  ".join(
        f"CAST(coalesce(c.\"{category_column(name)}\", 0) AS BIGINT) AS {category_column(name)}"
        for name in CATEGORIES)
    sums = ",\n    ".join(
        f"count(DISTINCT CASE WHEN category = '{name}' THEN receipt_id END) "
        f"AS \"{category_column(name)}\"" for name in CATEGORIES)
    return f"""
WITH {scoped_lines_cte(_C.start, _C.end, _C.region)},
c AS (SELECT user_id,
    {sums}
  FROM lines GROUP BY user_id)
SELECT m.user_id,
  {cols}
FROM (SELECT DISTINCT user_id FROM user_tags) m LEFT JOIN c ON c.user_id = m.user_id
"""


MEMBER_CATEGORY_RECEIPTS_SQL = _member_category_receipts_sql()

MEMBER_SHARE_OF_WALLET_SQL = f"""
WITH {scoped_lines_cte(PRODUCT_SCOPE.start, PRODUCT_SCOPE.end, PRODUCT_SCOPE.region)},
s AS (
  SELECT user_id, category,
    CAST(coalesce(sum(discount_price * quantity), 0) AS DECIMAL(20,2)) AS spend
  FROM lines WHERE category IS NOT NULL GROUP BY user_id, category),
t AS (SELECT user_id, sum(spend) AS total FROM s GROUP BY user_id)
SELECT s.user_id, s.category, s.spend,
  CASE WHEN t.total = 0 THEN NULL
       ELSE CAST(CAST(s.spend * 100 AS BIGINT) AS DOUBLE)
            / CAST(CAST(t.total * 100 AS BIGINT) AS DOUBLE) END AS share
FROM s JOIN t ON t.user_id = s.user_id
"""

MEMBER_REGION_ACTIVITY_SQL = f"""
WITH r AS (
  SELECT DISTINCT receipt_id, user_id, shop_id, receipt_timestamp FROM receipts
  WHERE user_id > 0 AND receipt_timestamp
    BETWEEN TIMESTAMP '{PRODUCT_SCOPE.start}' AND TIMESTAMP '{PRODUCT_SCOPE.end}'),
l AS (
  SELECT r.user_id, lower(trim(s.region_block_code)) AS region, r.receipt_id, r.shop_id,
         i.discount_price * i.quantity AS amount
  FROM r JOIN shops s ON s.shop_id = r.shop_id
  JOIN receipt_item i ON i.receipt_id = r.receipt_id
  WHERE i.promotion_type = 0 AND s.region_block_code IS NOT NULL)
SELECT user_id, region, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts,
  CAST(count(DISTINCT shop_id) AS BIGINT) AS shops,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS spend
FROM l GROUP BY user_id, region
"""

VISIT_TO_PURCHASE_CONVERSION_SQL = f"""
WITH r AS (
  SELECT DISTINCT receipt_id, user_id, shop_id, receipt_timestamp FROM receipts
  WHERE user_id > 0 AND receipt_timestamp BETWEEN TIMESTAMP '{_C.start}' AND TIMESTAMP '{_C.end}'),
b AS (
  SELECT DISTINCT s.region_block_code, r.user_id
  FROM r JOIN shops s ON s.shop_id = r.shop_id
  JOIN receipt_item i ON i.receipt_id = r.receipt_id
  JOIN product_class c ON c.product_id = i.product_id
  WHERE i.promotion_type = 0 AND s.region_block_code IS NOT NULL),
v AS (
  SELECT DISTINCT u.user_id FROM user_tags u
  WHERE u.user_id IN (SELECT user_id FROM telemetry WHERE region_id = {_C.telemetry_region}
    AND timestamp BETWEEN TIMESTAMP '{_C.start}' AND TIMESTAMP '{_C.end}')),
nv AS (SELECT count(*) AS n FROM v),
g AS (SELECT DISTINCT region_block_code FROM shops WHERE region_block_code IS NOT NULL),
pb AS (
  SELECT b.region_block_code, count(*) AS buyers, count(v.user_id) AS converted
  FROM b LEFT JOIN v ON v.user_id = b.user_id GROUP BY b.region_block_code)
SELECT g.region_block_code, CAST(nv.n AS BIGINT) AS visitors,
  CAST(coalesce(pb.buyers, 0) AS BIGINT) AS buyers,
  CAST(coalesce(pb.converted, 0) AS BIGINT) AS converted,
  CASE WHEN nv.n = 0 THEN NULL
       ELSE CAST(coalesce(pb.converted, 0) AS DOUBLE) / CAST(nv.n AS DOUBLE) END AS conversion
FROM g CROSS JOIN nv LEFT JOIN pb ON pb.region_block_code = g.region_block_code
"""

CUSTOMER_FEATURES_INCREMENTAL_SQL = f"""
SELECT user_id, uv, pv, trx_all, visited_shops, purchased_skus, amount_per_trx, buy_or_not
FROM ({CUSTOMER_FEATURES_SQL})
"""
