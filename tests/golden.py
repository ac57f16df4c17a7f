"""A small hand-built data set with edge cases, and its expected features.

All rows are made up for the tests. Cases: inclusive window bounds with a
sale half a second after the end, a sale in the product window only, a
wrong region, an anonymous buyer and a buyer without a profile, a repeated
line, a promoted target line, Saturday/Sunday/Friday sales, two shops
sharing a renumbered id, a missing tag, unsold, uncatalogued and
unclassified products, a rounding tie (0.58 / 4.00 = 0.145) and age-band
edges with an all-NULL profile.
"""

from tests.helpers import d, money, ts, write_tables


def _receipt(rid, uid, shop, when):
    t = ts(when)
    return (rid, uid, shop, t, t)


def _line(rid, pid, qty, paid, listed, promo):
    return (rid, pid, qty, money(paid), money(listed), promo)


GOLDEN = {
    "user_tags": [(0, 0, 30, d("2019-01-01")), (1, 1, 19, d("2019-07-01")),
                  (2, 2, 20, d("2019-08-02")), (3, 0, 80, d("2018-08-02")),
                  (4, None, None, None)],
    "telemetry": [(1, ts("2019-07-21 00:00:00"), 1, ts("2019-07-21 00:00:01")),
                  (1, ts("2019-07-25 12:00:00"), 1, ts("2019-07-25 12:00:01")),
                  (2, ts("2019-07-25 12:00:00"), 2, ts("2019-07-25 12:00:01")),
                  (3, ts("2019-07-30 08:00:00"), 1, ts("2019-07-30 08:00:01")),
                  (3, ts("2019-08-01 00:00:00"), 1, ts("2019-08-01 00:00:01"))],
    "shops": [(1, 10, "east"), (2, 10, "east"), (3, 30, "east"), (4, 40, "west")],
    "receipts": [_receipt(1, 1, 1, "2019-07-21 00:00:00"),
                 _receipt(2, 1, 2, "2019-07-22 09:59:59"),
                 _receipt(3, 1, 3, "2019-07-31 23:59:59"),
                 _receipt(4, 2, 1, "2019-07-27 10:00:00"),
                 _receipt(5, 2, 4, "2019-07-23 14:00:00"),
                 _receipt(6, 0, 1, "2019-07-23 18:00:00"),
                 _receipt(7, 2, 3, "2019-07-20 02:00:00"),
                 _receipt(8, 3, 1, "2019-07-31 23:59:59.500000"),
                 _receipt(9, 5, 3, "2019-07-26 18:00:00")],
    "receipt_item": [_line(1, 100, 2, "3.50", "4.00", 0), _line(1, 200, 1, "5.00", "5.00", 0),
                     _line(2, 100, 1, "4.00", "4.00", 0), _line(2, 100, 1, "4.00", "4.00", 0),
                     _line(3, 101, 1, "6.00", "6.00", 0), _line(3, 300, 1, "9.00", "9.00", 0),
                     _line(4, 200, 3, "5.00", "5.00", 0), _line(4, 100, 1, "2.00", "4.00", 1),
                     _line(5, 100, 1, "4.00", "4.00", 0), _line(6, 100, 1, "4.00", "4.00", 0),
                     _line(7, 100, 1, "0.58", "4.00", 0), _line(8, 100, 1, "4.00", "4.00", 0),
                     _line(9, 101, 1, "5.00", "6.00", 0), _line(9, 103, 1, "4.00", "4.00", 0)],
    "products": [(100, "green tea"), (101, "black tea"), (102, "unsold tea"),
                 (200, "rice ball"), (300, "unclassified")],
    "product_class": [(100, 1808, "rice meals"), (101, 1808, "rice meals"),
                      (102, 1808, "rice meals"), (103, 1808, "rice meals"),
                      (200, 1801, "filled bread")],
    "drink_tags": [(100, "no"), (101, "yes")],
    "product_tags": [(100, "small")],
}


def write_golden(spark, folder: str) -> str:
    return write_tables(spark, folder, GOLDEN)
