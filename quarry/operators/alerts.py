"""Rule-based alerts written to an outbox, and their fan-out to subscribers.

Nothing is sent: a delivery service reads the outbox. Rules are Column predicates and message
templates are ``format_string`` patterns, so alert building stays a distributed filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_alerts(df: DataFrame, rule: Column, topic: str, template: str, fields: Sequence[str],
                subject: str) -> DataFrame:
    """One alert (topic, subject, message) per row meeting ``rule``."""
    return df.where(F.coalesce(rule, F.lit(False))).select(
        F.lit(topic).alias("topic"), F.lit(subject).alias("subject"),
        F.format_string(template, *[F.col(f) for f in fields]).alias("message"))


def fan_out(outbox: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One delivery row per (alert, subscriber of its topic): topic, protocol, endpoint, message."""
    return outbox.join(subscriptions, "topic")
