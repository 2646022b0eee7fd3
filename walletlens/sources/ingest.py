"""Ingestion and table maintenance: decoding logs, high-water-mark appends, contracts, upserts.

The chain tables are append-only. A batch is staged, checked, and only the rows
above the target's per-chain high-water mark are appended; rows at or below it
are returned separately as late rows, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.functions.addresses import TRANSFER_BATCH_TOPIC, TRANSFER_SINGLE_TOPIC, TRANSFER_TOPIC
from walletlens.functions.bytecode import function_selectors

TRANSFER_COLUMNS = [
    "token_address", "from_address", "to_address", "value", "transaction_hash", "log_index",
    "block_number", "chain",
]
TRANSFER_KEY = ["chain", "transaction_hash", "log_index"]


def _topic_address(topic) -> F.Column:
    return F.concat(F.lit("0x"), F.right(F.lower(topic), F.lit(40)))


def decode_transfer_logs(logs: DataFrame) -> DataFrame:
    """ERC-20 (3 topics, amount in data) and ERC-721 (4 topics, id in topic 3) Transfer logs as transfers."""
    n = F.size("topics")
    t = F.col("topics")
    transfer = (F.lower(F.try_element_at(t, F.lit(1))) == TRANSFER_TOPIC) & n.isin(3, 4)
    amount_hex = F.when(n == 3, F.substring(F.col("data"), 3, 64)).otherwise(
        F.substring(F.try_element_at(t, F.lit(4)), 3, 64)
    )
    return logs.where(transfer).select(
        F.col("address").alias("token_address"),
        _topic_address(F.try_element_at(t, F.lit(2))).alias("from_address"),
        _topic_address(F.try_element_at(t, F.lit(3))).alias("to_address"),
        A.hex_to_decimal_text(amount_hex).alias("value"),
        "transaction_hash",
        "log_index",
        "block_number",
        "chain",
    )


def decode_multi_token_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ERC-1155 transfers, one row per token id and value, and the events whose data can't be decoded.

    Data is a run of 32-byte words. A single transfer has its id and value there. A batch has the offsets of a
    list of ids and a list of values, each led by its length. ``item`` is the place in the lists, from 0.
    """
    topic = F.lower(F.try_element_at("topics", F.lit(1)))
    events = logs.where((F.size("topics") == 4) & topic.isin(TRANSFER_SINGLE_TOPIC, TRANSFER_BATCH_TOPIC))
    word = lambda at: F.substr(F.col("hex"), at + 1, F.lit(64))
    # A length or offset that fits into the data has few digits; anything longer is no such number.
    number = lambda at: F.when(word(at).rlike("^0{50}[0-9a-f]{14}$"), F.conv(F.right(word(at), F.lit(14)), 16, 10).cast("long"))
    batch, one = topic == TRANSFER_BATCH_TOPIC, F.lit(0).cast("long")
    start = lambda place: F.when(batch, 2 * number(F.lit(64 * place)))
    read = events.withColumn("hex", F.when(F.lower("data").rlike("^0x([0-9a-f]{2})*$"), F.substring(F.lower("data"), 3, 2**31 - 1)))
    read = read.withColumn("ids", start(0)).withColumn("amounts", start(1))
    fits = lambda at, size: at + size <= F.length("hex")
    count = F.when(batch, F.when(fits(F.col("ids"), 64) & fits(F.col("amounts"), 64) & (number(F.col("ids")) == number(F.col("amounts"))),
                                 number(F.col("ids")))).when(fits(one, 128), 1)
    read = read.withColumn("n", count)
    # Both lists have to end within the data, however long the event says that they are.
    good = F.coalesce(~batch | ((F.col("n") <= F.length("hex") / 64) & fits(F.greatest("ids", "amounts") + 64, 64 * F.col("n"))),
                      F.lit(False)) & F.col("n").isNotNull()
    items = read.where(good & (F.col("n") > 0)).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("item"))
    element = lambda first, single: word(F.when(batch, F.col(first) + 64 + 64 * F.col("item")).otherwise(single))
    address = lambda place: _topic_address(F.try_element_at("topics", F.lit(place)))
    return items.select(
        F.col("address").alias("token_address"), address(3).alias("from_address"), address(4).alias("to_address"),
        A.hex_to_decimal_text(element("ids", 0)).alias("token_id"), A.hex_to_decimal_text(element("amounts", 64)).alias("value"),
        "transaction_hash", "log_index", F.col("item").cast("int").alias("item"), "block_number", "chain",
    ), read.where(~good).select(*logs.columns)


def late_transfer_outcomes(decoded: DataFrame, target: DataFrame) -> DataFrame:
    """Decoded transfers at or below their chain's greatest block in ``target``, and whether ``target`` has them.

    ``outcome`` is ``loaded`` if it has the very row, ``conflict`` if it has the transfer with other values only,
    and ``recovered`` if it lacks it.
    """
    late = decoded.join(F.broadcast(high_water_marks(target)), "chain").where("block_number <= _mark").select(
        *TRANSFER_COLUMNS).distinct()
    same = F.xxhash64(*TRANSFER_COLUMNS)
    known = target.join(late.select(*TRANSFER_KEY), TRANSFER_KEY, "left_semi").groupBy(*TRANSFER_KEY).agg(
        F.collect_set(same).alias("_rows"))
    return late.join(known, TRANSFER_KEY, "left").select(
        *TRANSFER_COLUMNS, F.when(F.col("_rows").isNull(), "recovered").when(F.array_contains("_rows", same), "loaded")
        .otherwise("conflict").alias("outcome"))


def high_water_marks(target: DataFrame, column: str = "block_number") -> DataFrame:
    """``(chain, mark)``: the largest loaded value per chain (one row per chain)."""
    return target.groupBy("chain").agg(F.max(column).alias("_mark"))


def split_by_mark(staged: DataFrame, target: DataFrame, column: str = "block_number",
                  key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(new, late)``: staged rows strictly above the chain's mark, and the rest.

    A chain with nothing loaded accepts all of its rows. ``key`` de-duplicates the
    staged batch first, so copies in the batch append once.
    """
    if key:
        staged = staged.dropDuplicates(key)
    cols = staged.columns
    marked = staged.join(F.broadcast(high_water_marks(target, column)), "chain", "left")
    above = F.col("_mark").isNull() | (F.col(column) > F.col("_mark"))
    return marked.where(above).select(*cols), marked.where(~above).select(*cols)


def next_block_batch(blocks: DataFrame, loaded: DataFrame, batch: int = 5000) -> DataFrame:
    """Per chain, the next inclusive block range to load, at most ``batch`` blocks long."""
    landed = blocks.groupBy("chain").agg(F.min("number").alias("_lo"), F.max("number").alias("_hi"))
    done = high_water_marks(loaded)
    start = F.coalesce(F.col("_mark") + 1, F.col("_lo"))
    ranges = landed.join(done, "chain", "left").select(
        "chain", start.alias("start_block"),
        F.least(F.col("_hi"), start + F.lit(batch - 1)).alias("end_block"),
    )
    return ranges.where(F.col("start_block") <= F.col("end_block"))


def rows_for_transactions(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct rows (logs or receipts) whose (chain, transaction_hash) is a known transaction."""
    known = transactions.select("chain", F.col("hash").alias("transaction_hash"))
    kept = rows.join(known, ["chain", "transaction_hash"], "left_semi").dropDuplicates(TRANSFER_KEY)
    return kept.select(*rows.columns)


def split_receipts(transactions: DataFrame, after: int = -1) -> DataFrame:
    """Receipts from the ``receipt_*`` columns of wide transactions with block > after."""
    return receipt_rows(transactions.where(F.col("block_number") > after).dropDuplicates(["chain", "hash"]))


def receipt_rows(transactions: DataFrame) -> DataFrame:
    """The receipt of every row of wide transactions."""
    return transactions.select(
        "chain",
        F.col("hash").alias("transaction_hash"),
        "block_number",
        "transaction_index",
        F.col("receipt_gas_used").alias("gas_used"),
        F.col("receipt_status").alias("status"),
        F.col("receipt_contract_address").alias("contract_address"),
    )


ANALYTIC_COLUMNS = {
    "chain_txs": ["chain", "hash", "block_number", "from_address", "to_address", "value", "gas_price",
                  "receipt_gas_used"],
    "blocks": ["chain", "number", "timestamp", "miner"],
    "traces": ["chain", "trace_id", "transaction_hash", "block_number", "from_address", "to_address", "value",
               "call_type", "trace_type", "status"],
    "token_transfers": TRANSFER_COLUMNS,
}


def analytic_facts(raw: DataFrame, entity: str) -> DataFrame:
    """Narrow a raw entity to the distinct columns the wallet models read."""
    return raw.select(*ANALYTIC_COLUMNS[entity]).distinct()


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not updated, plus every update row."""
    return target.join(updates.select(*keys), keys, "left_anti").select(*target.columns).unionByName(updates)


def insert_new_keys(target: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Staged rows whose key is absent from the target (the rows to append)."""
    return staged.join(target.select(*keys), keys, "left_anti").select(*staged.columns)


def upsert_contracts(contracts: DataFrame) -> DataFrame:
    cols = ["address", "chain", "is_erc20", "is_erc721", "origin"]
    keys = ["chain", "address"]
    detected = contracts.where(F.col("origin") == "detected").select(*cols).dropDuplicates(keys)
    manual = contracts.where(F.col("origin") == "manual").select(*cols).dropDuplicates(keys)
    return upsert(detected, manual, keys)


# Function selectors that mark a contract as a token, per the token standards.
ERC20_SELECTORS = ["0x18160ddd", "0x70a08231", "0xa9059cbb", "0x23b872dd", "0x095ea7b3", "0xdd62ed3e"]
ERC721_SELECTORS = ["0x70a08231", "0x6352211e", "0x42842e0e", "0xb88d4fde", "0x23b872dd", "0x095ea7b3",
                    "0xa22cb465", "0x081812fc", "0xe985e9c5"]

def _has_all(selectors: F.Column, required: list[str]) -> F.Column:
    return F.size(F.array_except(F.array(*[F.lit(s) for s in required]), selectors)) == 0


def detect_contracts(traces: DataFrame) -> DataFrame:
    """Contracts created by successful create traces, classified by their selectors.

    An address created twice keeps its earliest creation (``min`` over a struct led
    by the block number, an aggregate rather than a window).
    """
    created = traces.where(
        (F.col("trace_type") == "create") & (F.col("status") == 1) & F.col("to_address").isNotNull()
    ).groupBy("chain", F.col("to_address").alias("address")).agg(
        F.min(F.struct("block_number", "output")).alias("_c")
    )
    with_sel = created.select(
        "address", "chain", F.col("_c.output").alias("bytecode"), F.col("_c.block_number").alias("block_number")
    ).withColumn("function_sighashes", function_selectors(F.col("bytecode")))
    return with_sel.select(
        "address", "chain", "bytecode", "function_sighashes",
        _has_all(F.col("function_sighashes"), ERC20_SELECTORS).alias("is_erc20"),
        _has_all(F.col("function_sighashes"), ERC721_SELECTORS).alias("is_erc721"),
        "block_number",
        F.lit("detected").alias("origin"),
    )


def new_contracts(traces: DataFrame, contracts: DataFrame) -> DataFrame:
    """Detected contracts whose (chain, address) has no contracts row yet."""
    return insert_new_keys(contracts, detect_contracts(traces), ["chain", "address"])


def normalize_votes(votes: DataFrame, since: int = 0) -> DataFrame:
    """One row per vote id created at or after ``since`` (epoch seconds)."""
    return votes.where(F.col("created") >= since).dropDuplicates(["id"]).select(
        "id", "voter", F.timestamp_seconds("created").alias("created"), "choice",
        F.col("space.id").alias("space"),
    )


def normalize_prices(payloads: DataFrame, shape: str = "list", payload_col: str = "payload",
                     time_col: str = "load_timest") -> DataFrame:
    """Flatten price payloads into ``(symbol_id, symbol_price, load_timest)``.

    ``list``: ``[{"symbol": ..., "price": ...}, ...]``; ``map``: ``{coin: {"usd": price}}``.
    Prices are parsed from text into decimal(20,8), never through a float.
    """
    if shape == "list":
        parsed = F.from_json(payload_col, "array<struct<symbol:string,price:string>>")
        rows = payloads.select(F.explode(parsed).alias("_p"), time_col)
        return rows.select(
            F.col("_p.symbol").alias("symbol_id"),
            F.col("_p.price").cast("decimal(20,8)").alias("symbol_price"),
            F.col(time_col).alias("load_timest"),
        )
    if shape == "map":
        parsed = F.from_json(payload_col, "map<string,map<string,string>>")
        rows = payloads.select(F.explode(parsed).alias("coin", "_q"), time_col)
        return rows.select(
            F.col("coin").alias("symbol_id"),
            F.col("_q")["usd"].cast("decimal(20,8)").alias("symbol_price"),
            F.col(time_col).alias("load_timest"),
        )
    raise ValueError("shape must be 'list' or 'map'")


# The table-maintenance queries as plain SQL over the raw tables.
RECEIPTS_SQL = """
SELECT DISTINCT chain, hash AS transaction_hash, block_number, transaction_index,
       receipt_gas_used AS gas_used, receipt_status AS status,
       receipt_contract_address AS contract_address
FROM chain_txs
WHERE block_number > -1
"""

NARROW_TRANSACTIONS_SQL = """
SELECT DISTINCT chain, hash, block_number, from_address, to_address, value, gas_price, receipt_gas_used
FROM chain_txs
"""

NEXT_BLOCK_BATCH_SQL = """
WITH landed AS (
  SELECT chain, MIN(number) AS lo, MAX(number) AS hi FROM blocks GROUP BY chain
),
loaded AS (
  SELECT chain, MAX(block_number) AS mark FROM token_transfers GROUP BY chain
),
ranges AS (
  SELECT l.chain, COALESCE(d.mark + 1, l.lo) AS start_block, l.hi
  FROM landed l LEFT JOIN loaded d ON d.chain = l.chain
)
SELECT chain, start_block, LEAST(hi, start_block + 5000 - 1) AS end_block
FROM ranges
WHERE start_block <= LEAST(hi, start_block + 5000 - 1)
"""

LOGS_OF_KNOWN_TRANSACTIONS_SQL = """
SELECT DISTINCT l.chain, l.block_number, l.log_index, l.transaction_hash, l.transaction_index,
       l.block_hash, l.address, l.data, l.topics
FROM logs l
WHERE EXISTS (SELECT 1 FROM chain_txs t WHERE t.chain = l.chain AND t.hash = l.transaction_hash)
"""

NORMALIZE_VOTES_SQL = """
SELECT DISTINCT id, voter, to_timestamp(created) AS created, choice, space.id AS space
FROM votes
WHERE created >= 0
"""
