"""How long change requests take to arrive, per hour, with exact percentiles.

An hour may hold any number of requests, so its delays are never gathered in
one place. They are counted per whole second first; the running counts tell in
which second a percentile lies, and only that second's distinct delays, at most
a million, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
PERCENTILES = {50: "median_delay_s", 95: "p95_delay_s"}


def start_of_hour(moment: Column) -> Column:
    """The clock hour of a timestamp without time zone."""
    into = F.make_dt_interval(mins=F.minute(moment), secs=F.extract(F.lit("SECOND"), moment))
    return moment - into


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, whatever the session's time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS).cast("long")


def _percentiles(delays: DataFrame) -> DataFrame:
    """Per hour the smallest delays that the wanted shares of requests don't exceed."""
    second = F.floor(F.col("delay") / MICROS)
    whole_hour = Window.partitionBy("arrival_hour")
    per_second = (
        delays.groupBy("arrival_hour", second.alias("second"))
        .agg(F.sum("n").alias("held"))
        .withColumn("upto", F.sum("held").over(whole_hour.orderBy("second")))
        .withColumn("total", F.sum("held").over(whole_hour))
        .withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTILES))))
        .withColumn("rank", F.ceil(F.col("total") * F.col("percent") / 100))
        .where("rank <= upto AND rank > upto - held")
        .select("arrival_hour", "second", "percent", (F.col("rank") - F.col("upto") + F.col("held")).alias("rank"))
    )
    in_second = Window.partitionBy("arrival_hour", "percent").orderBy("delay")
    return (
        delays.withColumn("second", second)
        .join(per_second, ["arrival_hour", "second"])
        .withColumn("upto", F.sum("n").over(in_second))
        .where("upto >= rank")
        .groupBy("arrival_hour")
        .agg(
            *[
                (F.min(F.when(F.col("percent") == percent, F.col("delay"))) / MICROS).alias(name)
                for percent, name in PERCENTILES.items()
            ]
        )
    )


def request_latency(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Requests per hour of arrival and their delays in seconds after their own timestamp.

    A request arrives with its first receipt; repeated rows and resends don't
    count. Requests without a receipt, and receipts without a request, are
    left out. Delays are negative where a sender's clock runs ahead.
    """
    sent = requests.groupBy("request_id").agg(F.min("ts").alias("ts"))
    arrived = receipts.groupBy("request_id").agg(F.min("received_at").alias("arrival"))
    delays = (
        sent.join(arrived, "request_id")
        .select(
            start_of_hour(F.col("arrival")).alias("arrival_hour"),
            micros_between(F.col("ts"), F.col("arrival")).alias("delay"),
        )
        .groupBy("arrival_hour", "delay")
        .agg(F.count("*").alias("n"))
    )
    per_hour = delays.groupBy("arrival_hour").agg(
        F.sum("n").alias("requests"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n") / MICROS).alias("mean_delay_s"),
        (F.max("delay") / MICROS).alias("max_delay_s"),
    )
    return per_hour.join(_percentiles(delays), "arrival_hour").select(
        "arrival_hour", "requests", "mean_delay_s", *PERCENTILES.values(), "max_delay_s"
    )
