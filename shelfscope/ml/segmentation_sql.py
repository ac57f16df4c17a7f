"""Reference SQL (DuckDB dialect) for the product model inputs and the class
silhouettes. The silhouettes are written as plain all-pairs joins, which is
fine for a test oracle over small data."""

from shelfscope.config import PRODUCT_SCOPE
from shelfscope.operators.members_sql import _DAYPART_HOURS, scoped_lines_cte
from shelfscope.operators.products_sql import _STATS, ratio_sql

_P = PRODUCT_SCOPE

_FEATURE_NAMES = ["shops_num", "per_male", "per_female", *[f"per_{n}" for n in _DAYPART_HOURS],
                  "per_weekday", "per_weekendday", "min_max_price", "f_sugar_no", "f_sugar_yes",
                  "small_vol_tag_large", "small_vol_tag_small"]


def _features_sql(source_filter: str) -> str:
    """CTE `feats`: product_id, medium_pid and the 16 inputs."""
    return f"""
WITH {scoped_lines_cte(_P.start, _P.end, _P.region)},
stats AS ({_STATS.format(source=f"(SELECT * FROM lines WHERE {source_filter})")}),
prof AS (
  SELECT s.product_id, c.medium_pid, d.f_sugar, t.small_vol_tag, s.shops_num,
    {ratio_sql("n_male", "buyers")} AS per_male,
    {ratio_sql("n_female", "buyers")} AS per_female,
    {", ".join(ratio_sql("n_" + n, "receipts") + " AS per_" + n for n in _DAYPART_HOURS)},
    {ratio_sql("n_weekday", "receipts")} AS per_weekday,
    {ratio_sql("n_weekend", "receipts")} AS per_weekendday,
    {ratio_sql("min_c", "max_c")} AS min_max_price
  FROM stats s
  JOIN products p ON p.product_id = s.product_id
  JOIN product_class c ON c.product_id = s.product_id
  LEFT JOIN drink_tags d ON d.product_id = s.product_id
  LEFT JOIN (SELECT DISTINCT product_id, small_vol_tag FROM product_tags) t
    ON t.product_id = s.product_id),
feats AS (
  SELECT product_id, medium_pid,
    coalesce(CAST(shops_num AS DOUBLE) / nullif((SELECT max(shops_num) FROM prof), 0), 0)
      AS shops_num,
    per_male, per_female, {", ".join("per_" + n for n in _DAYPART_HOURS)},
    per_weekday, per_weekendday, coalesce(min_max_price, 0) AS min_max_price,
    CASE WHEN f_sugar = 'no' THEN 1.0 ELSE 0.0 END::DOUBLE AS f_sugar_no,
    CASE WHEN f_sugar = 'yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS f_sugar_yes,
    CASE WHEN small_vol_tag = 'large' THEN 1.0 ELSE 0.0 END::DOUBLE AS small_vol_tag_large,
    CASE WHEN small_vol_tag = 'small' THEN 1.0 ELSE 0.0 END::DOUBLE AS small_vol_tag_small
  FROM prof)"""


PRODUCT_FEATURES_SQL = (_features_sql(f"medium_pid = {_P.category}")
                        + f"\nSELECT product_id, {', '.join(_FEATURE_NAMES)} FROM feats\n")


def _silhouette_points(squared: bool) -> str:
    dist = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in _FEATURE_NAMES)
    dist = f"({dist})" if squared else f"sqrt({dist})"
    return f""",
pairs AS (
  SELECT a.product_id AS pid, a.medium_pid AS grp, b.medium_pid AS other,
    sum({dist}) AS dist_sum, count(*) AS cnt
  FROM feats a JOIN feats b ON a.product_id <> b.product_id
  GROUP BY a.product_id, a.medium_pid, b.medium_pid),
own AS (SELECT medium_pid AS grp, count(*) AS n FROM feats GROUP BY medium_pid),
pt AS (
  SELECT f.product_id AS pid, f.medium_pid AS grp, o.n,
    (SELECT dist_sum / cnt FROM pairs p WHERE p.pid = f.product_id AND p.other = f.medium_pid)
      AS a,
    (SELECT min(dist_sum / cnt) FROM pairs p
       WHERE p.pid = f.product_id AND p.other <> f.medium_pid) AS b
  FROM feats f JOIN own o ON o.grp = f.medium_pid),
scores AS (
  SELECT pid, grp,
    CASE WHEN n <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
         ELSE (b - a) / greatest(a, b) END AS score
  FROM pt)"""


CATEGORY_SEPARATION_SILHOUETTE_SQL = (
    _features_sql("TRUE") + _silhouette_points(False)
    + "\nSELECT grp AS medium_pid, count(*) AS products, avg(score) AS silhouette"
      " FROM scores GROUP BY grp\n")

CATEGORY_SILHOUETTE_SQUARED_SQL = (
    _features_sql("TRUE") + _silhouette_points(True)
    + "\nSELECT avg(score) AS silhouette FROM scores\n")
