from __future__ import annotations

import pytest

from tallyhouse import rules
from tests.conftest import AS_OF
from tests.helpers import assert_same

RULES = ['drop_null_keys', 'trim_text', 'decode_marital_status', 'decode_crm_gender', 'split_product_key', 'repair_cost', 'decode_product_line', 'parse_int_dates', 'recompute_sales', 'derive_price', 'strip_id_prefix', 'bound_birthdate', 'decode_erp_gender', 'remove_id_separators', 'normalize_country', 'resolve_gender', 'current_versions', 'latest_per_key', 'validity_end_dates', 'customer_surrogate_key', 'product_surrogate_key', 'join_demographics', 'join_location', 'join_category', 'lookup_product_key', 'lookup_customer_key', 'load_date_stamp', 'gold_views']


@pytest.mark.parametrize("name", RULES)
def test_rule_matches_equivalent_sql(spark, odd, name):
    df = getattr(rules, name)(spark, odd)
    assert_same(df, odd, getattr(rules, name.upper() + "_SQL"), AS_OF)
