"""EVM bytecode scanning: the function selectors a contract's code pushes.

The scan is sequential (PUSH opcodes carry inline data that must be skipped), so
it runs as an Arrow-batched pandas UDF over the bytecode column. The module is
pickled by value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

PUSH1, PUSH4, PUSH32 = 0x60, 0x63, 0x7F


def push4_operands(code_hex: str | None) -> list[str]:
    """Sorted distinct PUSH4 operands of EVM bytecode, skipping the data of every PUSH."""
    if not code_hex:
        return []
    h = code_hex[2:] if code_hex.startswith("0x") else code_hex
    try:
        code = bytes.fromhex(h if len(h) % 2 == 0 else h[:-1])
    except ValueError:
        return []
    found = set()
    i, n = 0, len(code)
    while i < n:
        op = code[i]
        if PUSH1 <= op <= PUSH32:
            width = op - PUSH1 + 1
            if op == PUSH4 and i + 5 <= n:
                found.add("0x" + code[i + 1:i + 5].hex())
            i += 1 + width
        else:
            i += 1
    return sorted(found)


@pandas_udf(ArrayType(StringType()))
def function_selectors(code: pd.Series) -> pd.Series:
    """Arrow-batched bytecode scan; the per-row loop is a small helper, no library."""
    return code.map(push4_operands)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
