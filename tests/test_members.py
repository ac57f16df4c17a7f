import pytest
from pyspark.sql import functions as F

from shelfscope.config import CUSTOMER_SCOPE, PRODUCT_SCOPE
from shelfscope.operators import members, members_sql
from shelfscope.operators.sales import scoped_lines
from shelfscope.plans import batch
from shelfscope.sources.tables import Tables
from tests.golden import write_golden
from tests.helpers import assert_matches_sql

ORACLE_CASES = [
    ("customer_features", members_sql.CUSTOMER_FEATURES_SQL),
    ("member_purchase_counts", members_sql.MEMBER_PURCHASE_COUNTS_SQL),
    ("member_daypart_shares", members_sql.MEMBER_DAYPART_SHARES_SQL),
    ("member_visit_counts", members_sql.MEMBER_VISIT_COUNTS_SQL),
    ("member_demographic_flags", members_sql.MEMBER_DEMOGRAPHIC_FLAGS_SQL),
    ("member_category_receipts", members_sql.MEMBER_CATEGORY_RECEIPTS_SQL),
    ("member_share_of_wallet", members_sql.MEMBER_SHARE_OF_WALLET_SQL),
    ("member_region_activity", members_sql.MEMBER_REGION_ACTIVITY_SQL),
    ("visit_to_purchase_conversion", members_sql.VISIT_TO_PURCHASE_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_member_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(batch, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", ORACLE_CASES[:5], ids=[c[0] for c in ORACLE_CASES[:5]])
def test_member_queries_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(getattr(batch, name)(spark, odd), odd, sql)


def test_customer_features_golden(spark, scratch):
    folder = write_golden(spark, scratch)
    rows = {r.user_id: r for r in members.customer_features(Tables(spark, folder),
                                                            CUSTOMER_SCOPE).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    one = rows[1]
    assert (one.f_male, one.f_age_10_19, one.member_days) == (1, 1, 32)
    assert (one.uv, one.pv, one.trx_all, one.visited_shops, one.purchased_skus) == (1, 2, 3, 3, 3)
    assert (one.trx_6am_10am, one.trx_10pm_2am, one.trx_10am_2pm) == (0.33, 0.67, 0.0)
    assert one.amount_per_trx == pytest.approx(26 / 3)
    assert one.buy_or_not == 1
    two = rows[2]
    assert (two.f_female, two.f_age_20_29, two.member_days, two.pv, two.trx_all) == (1, 1, 0, 0, 1)
    assert (two.trx_10am_2pm, two.amount_per_trx, two.buy_or_not) == (1.0, 15.0, 0)
    three = rows[3]
    assert (three.f_genderless, three.f_age_others, three.member_days) == (1, 1, 365)
    assert (three.uv, three.pv, three.trx_all, three.amount_per_trx) == (1, 1, 0, 0.0)
    zero = rows[0]
    assert (zero.f_genderless, zero.f_age_30_39, zero.member_days, zero.trx_all) == (1, 1, 213, 0)
    four = rows[4]
    assert (four.f_male, four.f_female, four.f_genderless, four.f_age_others) == (0, 0, 0, 1)
    assert four.member_days is None


def test_flag_and_count_laws(spark, sf001):
    df = batch.customer_features(spark, sf001)
    ages = [c for c in df.columns if c.startswith("f_age_")]
    bad = df.where((sum(F.col(c) for c in ages) != 1)
                   | ((F.col("f_male") + F.col("f_female") + F.col("f_genderless")) > 1)
                   | ((F.col("uv") == 1) != (F.col("pv") > 0))
                   | ((F.col("trx_all") == 0) & (F.col("amount_per_trx") != 0)))
    assert bad.count() == 0


def test_repeating_a_line_changes_only_the_amount(spark, scratch):
    from tests.golden import GOLDEN
    from tests.helpers import write_tables
    base = write_golden(spark, f"{scratch}/a")
    doubled = dict(GOLDEN)
    doubled["receipt_item"] = GOLDEN["receipt_item"] + [GOLDEN["receipt_item"][4]]
    write_tables(spark, f"{scratch}/b", doubled)
    a = {r.user_id: r for r in members.member_purchase_counts(
        scoped_lines(Tables(spark, base), CUSTOMER_SCOPE)).collect()}
    b = {r.user_id: r for r in members.member_purchase_counts(
        scoped_lines(Tables(spark, f"{scratch}/b"), CUSTOMER_SCOPE)).collect()}
    assert (a[1].trx_all, a[1].visited_shops, a[1].purchased_skus) == \
        (b[1].trx_all, b[1].visited_shops, b[1].purchased_skus)
    assert b[1].amount_per_trx == pytest.approx(a[1].amount_per_trx + 2.0)


def test_repartitioning_changes_nothing(spark, sf001):
    tables = Tables(spark, sf001)
    lines = scoped_lines(tables, PRODUCT_SCOPE)
    a = members.member_share_of_wallet(lines).collect()
    b = members.member_share_of_wallet(lines.repartition(3, "product_id")).collect()
    assert sorted(a) == sorted(b)
