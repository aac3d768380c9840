"""Help-chat intent labelling from weighted substring rules.

The rule table (a handful of intents, each with a few clauses) is folded into
ONE row holding an array of intents with their clauses, size-checked and
broadcast. Every message is then scored against all intents with higher-order
array functions inside a single projection: a map-only job, so the message
table is never shuffled and repeated messages simply give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from .reports import simple_lower

FALLBACK = "fallback"


def _rule_book(rules: DataFrame) -> DataFrame:
    clause = F.struct("kind", "terms", "excluded", "page", F.col("weight").cast("long").alias("weight"))
    per_intent = rules.groupBy("intent", "intent_rank").agg(F.collect_list(clause).alias("clauses"))
    return per_intent.agg(F.collect_list(F.struct("intent", "intent_rank", "clauses")).alias("_book"))


def classify_intents(messages: DataFrame, rules: DataFrame, text_col: str = "text") -> DataFrame:
    """Best-scoring intent per non-blank message; lowest intent_rank on ties; 'fallback' when 0."""
    book = bounded_broadcast(_rule_book(rules), 1)
    kept = messages.where(F.col(text_col).rlike(r"(?U)\S"))
    text = simple_lower(F.col(text_col))
    page = F.col("page")

    def points(c):
        has = lambda term: F.contains(text, term)
        clean = ~F.exists(c["excluded"], has)
        hit = (F.when(c["kind"] == "any", F.exists(c["terms"], has) & clean)
               .when(c["kind"] == "all", F.forall(c["terms"], has) & clean)
               .when(c["kind"] == "page", F.coalesce(page == c["page"], F.lit(False)))
               .otherwise(F.lit(False)))
        return F.when(hit, c["weight"]).otherwise(F.lit(0).cast("long"))

    scored = F.transform(F.col("_book"), lambda i: F.struct(
        F.aggregate(i["clauses"], F.lit(0).cast("long"), lambda acc, c: acc + points(c)).alias("score"),
        (-i["intent_rank"]).alias("neg_rank"), i["intent"].alias("intent")))
    best = F.array_max(scored)
    out = kept.crossJoin(book).select("message_id", "session_id", best.alias("_best"))
    return out.select("message_id", "session_id",
                      F.when(F.col("_best.score") > 0, F.col("_best.intent")).otherwise(F.lit(FALLBACK)).alias("intent"),
                      F.coalesce(F.col("_best.score"), F.lit(0)).cast("long").alias("score"))
