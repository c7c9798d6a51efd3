"""Product-table jobs agree with their equivalent SQL on the odd and small tables."""

from __future__ import annotations

import os

import pytest

from rowtide.plans import seeding, shop
from sqlcheck import assert_same

CASES = [
    (shop.decimals_to_double, shop.DECIMALS_TO_DOUBLE_SQL),
    (seeding.read_products, seeding.READ_PRODUCTS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)
