"""Hand-made cases for rules of text, payload, CSV, ranking and streaming. All rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from devpulse.functions.order_stats import exact_quantile, value_ranks
from devpulse.functions.payload import parse_payload, text_at, whole_number_at
from devpulse.operators import chat, reports


def test_payload_with_text_after_its_value_is_invalid(spark):
    rows = ['{"action":"opened","n":3}', '{"action":"opened"} garbage', '{"action":"a"}{"action":"b"}', '{"action":"a"}]',
            '{"action":"a"},{"action":"b"}', "", None, ' {"action":"ok"} ']
    doc = parse_payload("p")
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "p string").select(text_at(doc, "$.action")).collect()]
    assert got == ["opened", None, None, None, None, None, None, "ok"]


def test_number_text_holds_digits_only(spark):
    rows = [r'{"n":"12\n"}', '{"n":"12"}', '{"n":"-3"}', '{"n":" 12"}']
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "p string").select(whole_number_at(parse_payload("p"), "$.n")).collect()]
    assert got == [None, 12, -3, None]


def test_search_treats_capital_sigma_alike_everywhere(spark):
    df = spark.createDataFrame([("ΟΔΟΣΗ",), ("οδοσ",), ("other",)], "m string")
    assert reports.search_text(df, "m", "ΟΔΟΣ").count() == 2


def test_messages_of_white_space_only_have_no_intent(spark):
    messages = spark.createDataFrame([(1, 1, "\t\n"), (2, 1, " "), (3, 1, "hi")], "message_id long, session_id long, text string")
    rules = spark.createDataFrame([("greet", 1, "any", ["hi"], [], None, 2)],
                                  "intent string, intent_rank int, kind string, terms array<string>, excluded array<string>, page string, weight int")
    got = chat.classify_intents(messages.withColumn("page", F.lit("home")), rules).collect()
    assert [(r.message_id, r.intent) for r in got] == [(3, "greet")]


def test_ranks_over_thousands_of_ranges(spark):
    df = spark.range(4200).select((F.col("id") * 11 % 4200).alias("v"))
    ranks = {r.v: r.rows_before for r in value_ranks(df, "v", per_range=2).collect()}
    assert ranks == {v: v for v in range(4200)}
    assert exact_quantile(df, "v", 0.5, per_range=2) == 2099.5
