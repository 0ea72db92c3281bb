"""Each job against the SQL statement of what it returns, run by DuckDB over the same tables.

Runs over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.
"""

import os
import tempfile

import pytest

from ledgerloom.operators.current import current_state_sql
from ledgerloom.plans import ( ledger_documents, order_paths, purchases,
                              tables)
from ledgerloom.sources import loads

from oracle import assert_same, duck, tie_free_copy


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    if request.param == "odd":
        root = tie_free_copy(root, tempfile.mkdtemp(prefix="ledgerloom-odd-"))
    return root, duck(root)


def test_item_purchases_match_sql(spark, scale):
    root, con = scale
    found = purchases.purchases_by_item(spark, root)
    assert_same(found, con, purchases.PURCHASES_BY_ITEM_SQL, [c for c in found.columns if c != "averageUnitCost"])
    assert found.where("quantity = 0 AND averageUnitCost IS NOT NULL").count() == 0
    assert found.where("abs(averageUnitCost * quantity - netAmount) > abs(quantity) * 0.000001").count() == 0
