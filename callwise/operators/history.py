"""What was known about a client at each contact, rebuilt from the calls themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.presets import PDAYS_NEVER

DAY = 24 * 60 * 60 * 1_000_000


def history_features(contacts: DataFrame) -> DataFrame:
    """Per contact: its place in the client's campaign, and the client's contacts before that campaign.

    ``contacts`` has one row per contact_id. Prior contacts are those before the client's first contact in this
    campaign, so calls of the campaign itself, later calls and the contact's own outcome never count. The rows
    are shuffled once, by client; each window then reads a client's contacts in order.
    """
    client = Window.partitionBy("client_id").orderBy("at")
    campaign = Window.partitionBy("client_id", "campaign_id")
    earlier = client.rangeBetween(Window.unboundedPreceding, -1)
    calls = contacts.select(
        "contact_id", "client_id", "campaign_id", F.unix_micros("contact_ts").alias("at"), (F.col("y") == "yes").alias("won")
    ).repartition("client_id")
    # By the time of a call, had its campaign won the client? Calls at the same moment count.
    calls = calls.withColumn("won", F.coalesce(F.max("won").over(campaign.orderBy("at")), F.lit(False)))
    calls = calls.withColumns({
        "before": F.count(F.lit(1)).over(earlier),
        "last": F.max(F.struct("at", "contact_id", "won")).over(earlier),
    })
    in_order = campaign.orderBy("at", "contact_id")
    calls = calls.withColumns({
        "campaign": F.row_number().over(in_order),
        "previous": F.first("before").over(in_order).cast("int"),
        "last": F.first("last").over(in_order),
    })
    days = F.floor((F.col("at") - F.col("last.at")) / DAY).cast("int")
    outcome = F.when(F.col("previous") == 0, "nonexistent").when(F.col("last.won"), "success").otherwise("failure")
    return calls.select(
        "contact_id", "campaign", F.coalesce(days, F.lit(PDAYS_NEVER)).alias("pdays"), "previous", outcome.alias("poutcome")
    )
