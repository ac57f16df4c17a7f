"""Reference SQL (DuckDB dialect) for the product and class queries.

Complete queries over the raw tables registered as views under their own
names; tests compare them with the Spark jobs.
"""

from shelfscope.config import PRODUCT_SCOPE
from shelfscope.operators.members_sql import _DAYPART_HOURS, scoped_lines_cte

_P = PRODUCT_SCOPE


def ratio_sql(num: str, den: str) -> str:
    """Integer ratio rounded half away from zero to 2 places; NULL when den is 0 or NULL."""
    return (f"CASE WHEN {den} = 0 THEN NULL ELSE "
            f"sign({num}) * sign({den}) * "
            f"CAST((200 * abs({num}) + abs({den})) // (2 * abs({den})) AS DOUBLE) / 100 END")


_WEEKEND = "dayofweek(receipt_timestamp) IN (0, 6)"

_STATS = f"""
  SELECT l.product_id,
    CAST(count(DISTINCT new_shop_id) AS BIGINT) AS shops_num,
    count(DISTINCT CASE WHEN m.gender = 1 THEN l.user_id END) AS n_male,
    count(DISTINCT CASE WHEN m.gender = 2 THEN l.user_id END) AS n_female,
    count(DISTINCT l.user_id) AS buyers,
    count(DISTINCT receipt_id) AS receipts,
    {", ".join(f"count(DISTINCT CASE WHEN hour(receipt_timestamp) {c} THEN receipt_id END) AS n_{n}"
               for n, c in _DAYPART_HOURS.items())},
    count(DISTINCT CASE WHEN {_WEEKEND} THEN receipt_id END) AS n_weekend,
    count(DISTINCT CASE WHEN NOT {_WEEKEND} THEN receipt_id END) AS n_weekday,
    CAST(min(discount_price) * 100 AS BIGINT) AS min_c,
    CAST(max(discount_price) * 100 AS BIGINT) AS max_c
  FROM {{source}} l
  LEFT JOIN (SELECT DISTINCT user_id, gender FROM user_tags) m ON m.user_id = l.user_id
  GROUP BY l.product_id"""

PRODUCT_PROFILE_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
stats AS ({_STATS.format(source=f"(SELECT * FROM lines WHERE medium_pid = {_P.category})")})
SELECT s.product_id, p.friendly_name, d.f_sugar, t.small_vol_tag, s.shops_num,
  {ratio_sql("n_male", "buyers")} AS per_male,
  {ratio_sql("n_female", "buyers")} AS per_female,
  {", ".join(ratio_sql("n_" + n, "receipts") + " AS per_" + n for n in _DAYPART_HOURS)},
  {ratio_sql("n_weekday", "receipts")} AS per_weekday,
  {ratio_sql("n_weekend", "receipts")} AS per_weekendday,
  {ratio_sql("min_c", "max_c")} AS min_max_price
FROM stats s
JOIN products p ON p.product_id = s.product_id
LEFT JOIN drink_tags d ON d.product_id = s.product_id
LEFT JOIN (SELECT DISTINCT product_id, small_vol_tag FROM product_tags) t
  ON t.product_id = s.product_id
"""

PRODUCT_PROFILE_ALL_CATEGORIES_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
stats AS ({_STATS.format(source="lines")})
SELECT c.medium_pid, s.product_id, s.shops_num,
  {ratio_sql("n_male", "buyers")} AS per_male,
  {ratio_sql("n_female", "buyers")} AS per_female,
  {ratio_sql("n_weekend", "receipts")} AS per_weekendday,
  {ratio_sql("min_c", "max_c")} AS min_max_price
FROM stats s
JOIN product_class c ON c.product_id = s.product_id
WHERE s.product_id IN (SELECT product_id FROM products)
"""

PAID_TO_LIST_RATIO_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
sums AS (
  SELECT product_id,
    CAST(sum(CASE WHEN discount_price IS NOT NULL THEN discount_price END) * 100 AS BIGINT) AS paid,
    CAST(sum(CASE WHEN discount_price IS NOT NULL THEN item_sell_price END) * 100 AS BIGINT) AS listed
  FROM lines WHERE medium_pid = {_P.category} GROUP BY product_id)
SELECT product_id, {ratio_sql("paid", "listed")} AS paid_to_list FROM sums
"""

_BANDS = [(f"age_{lo}_{lo + 9}", f"age BETWEEN {lo} AND {lo + 9}") for lo in range(10, 80, 10)]

PRODUCT_BUYER_AGE_SHARES_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
b AS (
  SELECT DISTINCT l.product_id, l.user_id, m.age
  FROM lines l LEFT JOIN (SELECT DISTINCT user_id, age FROM user_tags) m
    ON m.user_id = l.user_id
  WHERE l.medium_pid = {_P.category}),
c AS (
  SELECT product_id, count(*) AS buyers,
    {", ".join(f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS {name}" for name, cond in _BANDS)},
    sum(CASE WHEN age IS NULL OR age NOT BETWEEN 10 AND 79 THEN 1 ELSE 0 END) AS age_others
  FROM b GROUP BY product_id)
SELECT product_id,
  {", ".join(ratio_sql(name, "buyers") + " AS " + name for name, _ in _BANDS)},
  {ratio_sql("age_others", "buyers")} AS age_others
FROM c
"""

CATEGORY_WEEKPART_SHARES_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
c AS (
  SELECT medium_pid, count(DISTINCT receipt_id) AS receipts,
    count(DISTINCT CASE WHEN {_WEEKEND} THEN receipt_id END) AS n_weekend,
    count(DISTINCT CASE WHEN NOT {_WEEKEND} THEN receipt_id END) AS n_weekday
  FROM lines GROUP BY medium_pid)
SELECT medium_pid, CAST(receipts AS BIGINT) AS receipts,
  {ratio_sql("n_weekday", "receipts")} AS per_weekday,
  {ratio_sql("n_weekend", "receipts")} AS per_weekendday
FROM c
"""

SHOP_DAYPART_TRAFFIC_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
d AS (
  SELECT shop_id, receipt_id, user_id,
    CASE {" ".join(f"WHEN hour(receipt_timestamp) {c} THEN '{n}'" for n, c in _DAYPART_HOURS.items())}
    END AS daypart
  FROM lines)
SELECT shop_id, daypart, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts,
  CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM d GROUP BY shop_id, daypart
"""

TOP_PRODUCTS_BY_RECEIPTS_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
c AS (
  SELECT category, product_id, count(DISTINCT receipt_id) AS receipts
  FROM lines WHERE category IS NOT NULL GROUP BY category, product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY receipts DESC, product_id) AS rk
  FROM c)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, CAST(receipts AS BIGINT) AS receipts
FROM ranked WHERE rk <= 20
"""

SCOPED_SALES_LINES_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)}
SELECT * FROM lines
"""

CATEGORY_PURCHASE_LABELS_SQL = f"""
WITH {scoped_lines_cte("2019-07-21 00:00:00", _P.end, _P.region)}
SELECT medium_pid, user_id, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM lines GROUP BY medium_pid, user_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
held AS (SELECT DISTINCT receipt_id, product_id FROM lines),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
both_held AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id)
SELECT product_a, product_b, a.n AS receipts_a, b.n AS receipts_b, p.n AS receipts_both,
  CAST(p.n AS DOUBLE) / a.n AS confidence_a_b, CAST(p.n AS DOUBLE) / b.n AS confidence_b_a,
  CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM both_held p JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""
