"""Retail customer and product analytics on Spark.

From receipts, member profiles, app page views and product tags this package
builds per-member feature tables and per-product sales profiles, ranks the
member traits that go with buying a category with a random forest, and
segments and maps products with k-means and principal component analysis.
Every step is a DataFrame or MLlib job that Spark partitions and shuffles.
"""

from shelfscope.config import Scope, CUSTOMER_SCOPE, PRODUCT_SCOPE

__all__ = ["Scope", "CUSTOMER_SCOPE", "PRODUCT_SCOPE"]
