import pytest

from riskdesk.plans import storage_book as sb
from tests.oracle import assert_same

CASES = [
    ("ingest_price_marks", sb.ingest_price_marks, sb.INGEST_PRICE_MARKS_SQL, ["series_id", "price_date"]),
    ("priced_legs", sb.priced_legs, sb.PRICED_LEGS_SQL, ["contract_id", "leg_no"]),
    ("storage_leg_cash_flows", sb.storage_leg_cash_flows, sb.STORAGE_LEG_CASH_FLOWS_SQL,
     ["contract_id", "leg_no"]),
    ("storage_inventory_check", sb.storage_inventory_check, sb.STORAGE_INVENTORY_CHECK_SQL,
     ["contract_id", "leg_no"]),
    ("legs_without_price", sb.legs_without_price, sb.LEGS_WITHOUT_PRICE_SQL, ["contract_id", "leg_no"]),
    ("value_storage_book", sb.value_storage_book, sb.VALUE_STORAGE_BOOK_SQL, ["contract_id"]),
    ("storage_value_by_series", sb.storage_value_by_series, sb.STORAGE_VALUE_BY_SERIES_SQL,
     ["series_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, key):
    assert assert_same(job(spark, tables), sql, tables, key) > 0
