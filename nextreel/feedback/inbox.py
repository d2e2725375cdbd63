"""Validation of raw JSON feedback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.functions import events
from nextreel.functions.events import EVENT_FIELDS

# Aggregations that merge an event's deliveries, or its partial aggregates, into one row.
DELIVERY_AGGREGATIONS = {
    "line_id": "min(line_id)",
    **{name: f"min_by({name}, line_id)" for name in EVENT_FIELDS[1:]},
    "n_deliveries": "sum(n_deliveries)",
}


def validate_inbox(inbox: DataFrame) -> DataFrame:
    """Add the parsed event fields and ``outcome``: the first failed check, or ``accepted``."""
    # explode() blocks predicate pushdown, so a later filter won't re-parse the JSON for every field.
    parsed = inbox.withColumn(
        "json", F.explode(F.array(events.parse_json_object(F.col("payload"))))
    )
    typed = parsed.select(
        "*",
        F.nullif(events.parse_json_string(F.col("json.event_id")), F.lit("")).alias(
            "event_id"
        ),
        events.parse_json_integer(F.col("json.user_id")).alias("user_id"),
        events.parse_json_integer(F.col("json.item_id")).alias("item_id"),
        events.parse_json_string(F.col("json.ts")).alias("ts"),
        events.parse_json_number(F.col("json.weight")).alias("weight"),
    ).withColumn("ts", events.parse_zoned_time(F.col("ts")))
    outcome = (
        F.when(F.isnull("json"), "malformed")
        .when(
            F.expr("event_id IS NULL OR user_id IS NULL OR item_id IS NULL"), "bad_id"
        )
        .when(F.isnull("ts"), "bad_time")
        .when(events.is_valid_weight(F.col("weight")), "accepted")
        .otherwise("bad_weight")
    )
    return typed.withColumn("outcome", outcome).drop("json")


def deduplicate_deliveries(validated: DataFrame) -> DataFrame:
    """Return one row per valid event, with the values from its first line and ``n_deliveries``."""
    accepted = validated.filter("outcome = 'accepted'").withColumn(
        "n_deliveries", F.lit(1)
    )
    agg_exprs = [
        F.expr(agg_sql).alias(name) for name, agg_sql in DELIVERY_AGGREGATIONS.items()
    ]
    return accepted.groupBy("event_id").agg(*agg_exprs)


def filter_failed_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their payload and the failed check."""
    return validated.filter("outcome != 'accepted'").drop(*EVENT_FIELDS)


def find_duplicate_lines(validated: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return valid lines that repeat an event from ``deduplicate_deliveries``, marked ``duplicate``."""
    redelivered = deliveries.filter("n_deliveries > 1").selectExpr(
        "event_id", "line_id AS first_line"
    )
    return (
        validated.filter("outcome = 'accepted'")
        .join(redelivered, "event_id")
        .filter("line_id > first_line")
        .withColumn("outcome", F.lit("duplicate"))
        .drop("first_line", *EVENT_FIELDS)
    )
