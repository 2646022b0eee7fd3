"""Address constants and column rules shared by the wallet models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zero address (mint sender) and the conventional burn address.
ZERO_ADDRESS = "0x" + "0" * 40
BURN_ADDRESS = "0x" + "0" * 36 + "dead"

CHAINS = ("ethereum", "polygon")

# The ERC-20 / ERC-721 Transfer event signature (topic 0).
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# The ERC-1155 events for one token id and for several.
TRANSFER_SINGLE_TOPIC = "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
TRANSFER_BATCH_TOPIC = "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"


def not_blank(c: Column) -> Column:
    """Neither NULL nor the empty string."""
    return c.isNotNull() & (c != "")


def hex_key(address: Column) -> Column:
    """The 20 bytes of a ``0x`` address, as binary."""
    return F.unhex(F.substring(address, 3, 40))
