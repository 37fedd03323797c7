"""Streaming rules and jobs on small made-up rows."""

import os
import subprocess
import sys

import pytest

from eventide.operators.process import ClickCapRule
from eventide.sources.tables import LOGIN_EVENTS

CLICKS = "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint, line_no bigint"


def test_click_cap_warns_once_and_forgets_the_day():
    rule, state, out = ClickCapRule(2), dict.fromkeys(ClickCapRule(2).fields()), []
    for second in range(5):
        rule.event((1, 2, 0), state, second * 1000, {"province": "x"}, out.append)
    assert [r["outcome"] for r in out] == ["passed", "passed", "warning"]
    assert rule.forget(state) == 86_400_000


# Made-up login of a program that alone knows where the package lies.
ELSEWHERE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from eventide.sources.tables import LOGIN_EVENTS
from eventide.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.createDataFrame([(1, "10.0.0.1", "fail", 1_000_000, 1)], LOGIN_EVENTS).write.parquet("in")
jobs.run_to_end(jobs.login_fail_stream(spark.readStream.schema(LOGIN_EVENTS).parquet("in"), "out", "checkpoint"))
"""
