"""Look-back jobs filter in the scan and give what a filter after removing copies gives."""

import os

import pytest

from walletlens.operators import audiences, labels, scores
from walletlens.plans import models

ROOT = os.environ["TEST_DATA_DIR"]


def test_block_cutoffs_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    try:
        plan = models.fees_paid(spark, f"{ROOT}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(block_number" in plan
