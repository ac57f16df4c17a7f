"""Parameters shared by the feature, profile and model jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Scope:
    """Which sales and page views a job looks at.

    Times are wall-clock strings compared with TIMESTAMP_NTZ columns; both
    ends of the window are inclusive, so an end of 23:59:59 keeps 23:59:59
    and drops 23:59:59.5.
    """

    region: str = "east"
    telemetry_region: int = 1
    start: str = "2019-07-21 00:00:00"
    end: str = "2019-07-31 23:59:59"
    as_of: date = date(2019, 8, 2)
    category: int = 1808
    promotion_type: int = 0

    def with_window(self, start: str, end: str) -> "Scope":
        return replace(self, start=start, end=end)


# The member job looks at the last eleven days of July, the product job at
# the whole month.
CUSTOMER_SCOPE = Scope()
PRODUCT_SCOPE = Scope(start="2019-07-01 00:00:00")

# The 25 product categories that become one feature column each in the
# purchase model, in model order. Column names replace spaces with "_".
CATEGORIES = (
    "rice meals", "filled bread", "prepared noodles", "side snacks", "fried food",
    "oden", "steamed buns", "hot boxed meals", "other made in store", "desserts",
    "bread", "daily chilled food", "frozen food", "ice cream", "chilled drinks",
    "ambient drinks", "beer", "instant noodles", "indulgence goods", "pocket snacks",
    "casual snacks", "delicacies", "rice crackers", "biscuits", "imported snacks",
)


def category_column(name: str) -> str:
    return name.replace(" ", "_")


# Parts of the day by hour of the stored wall-clock time.
DAYPARTS = (
    ("6am_10am", (6, 7, 8, 9)),
    ("10am_2pm", (10, 11, 12, 13)),
    ("2pm_6pm", (14, 15, 16, 17)),
    ("6pm_10pm", (18, 19, 20, 21)),
    ("10pm_2am", (22, 23, 0, 1)),
    ("2am_6am", (2, 3, 4, 5)),
)

# Inclusive age decades that get their own flag; other ages and NULL go to
# f_age_others.
AGE_BANDS = tuple((lo, lo + 9) for lo in range(10, 80, 10))

# Random forest and clustering defaults of the purchase and product models.
FOREST_TREES = 200
FOREST_SEED = 1234
FOREST_MAX_DEPTH = 10
# Memory each executor may spend on split statistics in one pass over the
# rows; a larger budget grows more tree nodes per pass, so fewer passes.
FOREST_MAX_MEMORY_MB = 1024
# Tree nodes of training rows (rows times trees) that one fit keeps at a time;
# a forest with more of them is grown in parts.
FOREST_NODE_IDS = 300_000_000
TEST_SHARE = 0.25
KMEANS_K = 4
KMEANS_SEED = 0
KMEANS_MAX_ITER = 300
PCA_COMPONENTS = 2
