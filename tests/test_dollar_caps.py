"""Dollar caps are exact sums truncated to whole dollars."""

from __future__ import annotations

from decimal import Decimal

import pytest

from walletlens.operators.flows import wallet_usd_cap


@pytest.mark.parametrize("stable, wei, price, want", [
    ("99.999999999999999999", None, None, 99),
    ("100000.999999999999999999", None, None, 100000),
    ("99.999999999999999999", 1, "1.00000000", 100),
    ("99.999999999999999998", 1, "1.00000000", 99),
    ("0.500000000000000000", 5 * 10**17, "3.00000000", 2),
])
def test_one_unit_below_a_dollar_truncates(spark, stable, wei, price, want):
    balances = spark.createDataFrame([("ethereum", "0xa", Decimal(stable))], "chain string, wallet string, balance decimal(38,18)")
    native = prices = None
    if wei:
        native = spark.createDataFrame([("0xa", Decimal(wei))], "wallet string, amount decimal(38,0)")
        prices = spark.createDataFrame([(Decimal(price),)], "eth_price decimal(20,8)")
    assert [r["wallet_usd_cap"] for r in wallet_usd_cap(balances, native, prices).collect()] == [want]
