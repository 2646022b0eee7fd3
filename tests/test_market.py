"""Collection sales against sums worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import duck_rows
from walletlens.functions.addresses import ZERO_ADDRESS
from walletlens.operators.market import collection_sales
from walletlens.operators.prices import prices_at
from walletlens.plans import models

TICKS = "load_uuid string, symbol_id string, symbol_price decimal(20,8), load_timest timestamp"
MOVES = ("chain string, transaction_hash string, token_address string, from_address string, to_address string, "
         "value string, block_number long")


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def ticks(spark):
    return spark.createDataFrame([
        ("a", "ETHUSDT", Decimal(1000), at(3, 5)), ("b", "ETHUSDT", Decimal(2000), at(3, 5)),
        ("c", "ETHUSDT", None, at(4)), ("d", "ETHUSDT", Decimal(3000), at(6, 12)),
        ("e", "MATICUSDT", Decimal(1), at(9)),
    ], TICKS)


def test_prices_of_the_time(spark):
    asked = [at(1), at(3, 4), at(3, 5), at(3, 6), at(5), at(6, 11), at(6, 12), at(20)]
    times = spark.createDataFrame([("ETHUSDT", t) for t in asked * 2] + [("NONE", at(1))], "symbol_id string, at timestamp")
    got = prices_at(times, ticks(spark)).orderBy("at").collect()
    assert [int(r.price) for r in got] == [2000, 2000, 2000, 2000, 2000, 2000, 3000, 3000]


def test_payments_are_split_over_sales(spark):
    eth = 10**18
    txs = [("ethereum", "t1", Decimal(eth), at(4, 1)), ("ethereum", "t2", Decimal(0), at(4, 2)),
           ("polygon", "t3", Decimal(3 * eth), at(4, 3)), ("ethereum", "t4", Decimal(0), at(4, 4)),
           ("ethereum", "t5", Decimal(0), at(5))]
    nfts = [
        ("ethereum", "t1", "n1", "s", "b1", "1", 1), ("ethereum", "t1", "n2", "s", "b1", "1", 1),
        ("ethereum", "t1", "n1", "b1", ZERO_ADDRESS, "9", 1),  # burnt, no sale
        ("ethereum", "t2", "n1", "s", "b2", "2", 2), ("polygon", "t3", "n1", "s", "b2", "2", 2),
        ("ethereum", "t4", "n1", "s", "b3", "3", 3),  # a gift
        ("ethereum", "t5", "n1", "s", "b3", "3", 3), ("ethereum", "gone", "n1", "s", "b3", "3", 3),
    ]
    coins = [
        # 50 dollars pass through a market that keeps 5.
        ("ethereum", "t2", "usdc", "b2", "market", "50000000", 2), ("ethereum", "t2", "usdc", "market", "s", "45000000", 2),
        ("ethereum", "t5", "usdc", "b3", "s", "0", 3), ("ethereum", "gone", "usdc", "b3", "s", "7", 3),
    ]
    got = collection_sales(
        spark.createDataFrame(nfts, MOVES),
        spark.createDataFrame(txs, "chain string, hash string, value decimal(38,0), block_timestamp timestamp"),
        spark.createDataFrame(coins, MOVES),
        spark.createDataFrame([("ethereum", "usdc", 6)], "chain string, token_address string, decimals int"), ticks(spark))
    rows = {(r.chain, r.token_address, r.day.day): (r.sales, r.buyers, r.volume_usd, r.lowest_usd) for r in got.collect()}
    assert rows == {
        ("ethereum", "n1", 4): (2, 2, pytest.approx(1050), pytest.approx(50)),
        ("ethereum", "n2", 4): (1, 1, pytest.approx(1000), pytest.approx(1000)),
        ("polygon", "n1", 4): (1, 1, pytest.approx(3), pytest.approx(3)),
        ("ethereum", "n1", 5): (1, 1, 0.0, 0.0),
    }


SALES_SQL = """
WITH moves AS (SELECT DISTINCT * FROM token_transfers),
txs AS (SELECT DISTINCT chain, hash, value, block_timestamp FROM chain_txs),
coins AS (SELECT DISTINCT chain, address, decimals FROM address_lists
          WHERE list_kind = 'stablecoin' AND name IN ('USDC', 'USDT')),
sales AS (SELECT m.* FROM moves m SEMI JOIN nfts n ON m.chain = n.chain AND m.token_address = n.address
          WHERE to_address NOT IN ('0x0000000000000000000000000000000000000000',
                                   '0x000000000000000000000000000000000000dead')),
legs AS (SELECT m.chain, m.transaction_hash, m.token_address, c.decimals, m.from_address AS wallet, m.value::HUGEINT AS sent
         FROM moves m JOIN coins c ON m.chain = c.chain AND m.token_address = c.address
         UNION ALL
         SELECT m.chain, m.transaction_hash, m.token_address, c.decimals, m.to_address, -(m.value::HUGEINT)
         FROM moves m JOIN coins c ON m.chain = c.chain AND m.token_address = c.address),
nets AS (SELECT chain, transaction_hash, greatest(sum(sent), 0)::DOUBLE / pow(10, decimals) AS usd
         FROM legs GROUP BY chain, transaction_hash, token_address, decimals, wallet),
spent AS (SELECT chain, transaction_hash, sum(usd) AS usd FROM nets GROUP BY ALL),
ticks AS (SELECT symbol_id, load_timest, arg_max(symbol_price, load_uuid)::DOUBLE AS price FROM price_ticks
          WHERE symbol_price IS NOT NULL GROUP BY ALL),
paid AS (
  SELECT t.chain, t.hash, t.block_timestamp,
         t.value::DOUBLE / 1e18 * coalesce(
           (SELECT arg_max(price, load_timest) FROM ticks WHERE load_timest <= t.block_timestamp
              AND symbol_id = CASE t.chain WHEN 'polygon' THEN 'MATICUSDT' ELSE 'ETHUSDT' END),
           (SELECT arg_min(price, load_timest) FROM ticks
            WHERE symbol_id = CASE t.chain WHEN 'polygon' THEN 'MATICUSDT' ELSE 'ETHUSDT' END), 0)
         + coalesce(s.usd, 0) AS usd
  FROM txs t LEFT JOIN spent s ON s.chain = t.chain AND s.transaction_hash = t.hash
  WHERE t.value > 0 OR s.usd IS NOT NULL),
shares AS (SELECT s.*, p.block_timestamp, p.usd / count(*) OVER (PARTITION BY s.chain, s.transaction_hash) AS share
           FROM sales s JOIN paid p ON s.chain = p.chain AND s.transaction_hash = p.hash)
SELECT chain, token_address, (block_timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*), count(DISTINCT to_address),
       sum(share), min(share)
FROM shares GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_sales_of_the_tables(spark, request, which):
    root = request.getfixturevalue(which)
    nfts = [tuple(r) for r in models.contract_registry(spark, root).where("is_erc721").select("chain", "address").collect()]
    listed = ", ".join(str(n) for n in nfts)
    sql = SALES_SQL.replace("WITH moves", f"WITH nfts(chain, address) AS (VALUES {listed}), moves", 1)
    want = {r[:3]: r[3:] for r in duck_rows(root, sql)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in models.collection_sales(spark, root).collect()}
    assert set(got) == set(want) and len(want) > 0
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:], rel=1e-9)
