"""File sources: CSV round trips and line-numbered text logs."""

from __future__ import annotations

import os
import re
from podium.sources import topics



def test_publishing_deals_records_without_holding_them(spark):
    records = spark.createDataFrame([(i, "t") for i in range(1000)], "offset long, topic string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        plan = topics.dealt(records)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"hashpartitioning\(offset#\d+L, 200\)", plan)
