"""Rule-based alert columns: threshold rules and severity grades."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sensor alert rules: type, and the details text stored with the alert.
# The details use U+00BA (masculine ordinal) after 35, as the alerting job writes it.
HIGH_TEMPERATURE = ("HIGH_TEMPERATURE", "Temperature exceeded 35ºC")
LOW_HUMIDITY = ("LOW_HUMIDITY", "Humidity dropped below 30%")


def above(col: str, limit: float) -> Column:
    """``col > limit``; NaN and null never pass (Spark orders NaN above every number)."""
    c = F.col(col)
    return (c > F.lit(limit)) & ~F.isnan(c)


def below(col: str, limit: float) -> Column:
    c = F.col(col)
    return (c < F.lit(limit)) & ~F.isnan(c)


def sensor_rules(temperature: str = "temperature", humidity: str = "humidity",
                 high: float = 35, low: float = 30) -> list[tuple[str, Column, str]]:
    return [
        (HIGH_TEMPERATURE[0], above(temperature, high), HIGH_TEMPERATURE[1]),
        (LOW_HUMIDITY[0], below(humidity, low), LOW_HUMIDITY[1]),
    ]


def rule_alerts(df: DataFrame, rules: Sequence[tuple[str, Column, str]],
                type_col: str = "alert_type", details_col: str = "details") -> DataFrame:
    """One row per (input row, matching rule): 0, 1 or several alerts per row.

    All rules are evaluated in one pass over the row; the matches are
    exploded, so no rule re-reads the input.
    """
    matches = F.array(*[F.when(cond, F.struct(F.lit(t).alias(type_col), F.lit(d).alias(details_col)))
                        for t, cond, d in rules])
    exploded = df.select("*", F.explode(F.filter(matches, lambda m: m.isNotNull())).alias("_alert"))
    return exploded.select(*df.columns, F.col(f"_alert.{type_col}").alias(type_col),
                           F.col(f"_alert.{details_col}").alias(details_col))


def severity(excess: Column, warning_from: int = 1, high_from: int = 5) -> Column:
    """``WARNING`` for an excess from 1 to 4, ``HIGH`` from 5; null when nothing is exceeded."""
    return (F.when(excess >= high_from, F.lit("HIGH"))
            .when(excess >= warning_from, F.lit("WARNING")))
