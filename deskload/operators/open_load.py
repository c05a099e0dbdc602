"""How many unfinished tickets agents hold at one time, and whom to relieve.

Both operators read the state periods of :func:`deskload.operators.history.state_periods`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.operators.lifecycle import is_open

GROUPS = 256  # parts in which one agent's tickets are numbered


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def _in_hand(periods: DataFrame) -> DataFrame:
    return periods.where(is_open() & F.col("assignee_id").isNotNull())


def peak_open_work(periods: DataFrame, settings: ScoreSettings) -> DataFrame:
    """The most tickets each agent had in hand at one time in each interval, and since when.

    Intervals are whole days without overlap, the last one ending with the anchor day.
    An agent's changes are summed within each hour and then over the hours, so a busy
    agent never has to fit one task.
    """
    n, length = settings.n_intervals, settings.interval_days
    first = settings.as_of - dt.timedelta(days=n * length - 1)
    start, end = _midnight(first), _midnight(settings.as_of + dt.timedelta(days=1))
    held = _in_hand(periods).where((F.col("valid_from") < end) & (F.coalesce("valid_to", end) > start))
    changes = F.array(
        F.struct(F.greatest("valid_from", start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.coalesce("valid_to", end).alias("at"), F.lit(-1).alias("change")),
    )
    moves = held.select("assignee_id", F.explode(changes).alias("m")).select("assignee_id", "m.*").where(F.col("at") < end)
    # Each interval's first instant counts too, for tickets held since earlier.
    days = F.array(*[_midnight(first + dt.timedelta(days=i * length)) for i in range(n)])
    starts = held.select("assignee_id").distinct().select("assignee_id", F.explode(days).alias("at"), F.lit(0).alias("change"))
    instants = moves.union(starts).groupBy("assignee_id", "at").agg(F.sum("change").alias("change"))

    in_hour = Window.partitionBy("assignee_id", "hour").orderBy("at")
    left = F.timestamp_diff("MICROSECOND", "at", end)  # greater for the earlier of two equal peaks
    hours = (
        instants.withColumn("hour", F.date_trunc("hour", "at"))
        .withColumn("level", F.sum("change").over(in_hour))
        .groupBy("assignee_id", "hour")
        .agg(F.sum("change").alias("change"), F.max(F.struct("level", left.alias("left"), "at")).alias("top"))
    )
    before = F.sum("change").over(Window.partitionBy("assignee_id").orderBy("hour")) - F.col("change")
    interval = F.floor(F.datediff("hour", F.lit(first)) / F.lit(length)).cast("int")
    opens = F.date_add(F.lit(first), F.col("interval") * length)
    return (
        hours.select("assignee_id", interval.alias("interval"), F.struct((before + F.col("top.level")).alias("level"), "top.left", "top.at").alias("top"))
        .groupBy("assignee_id", "interval")
        .agg(F.max("top").alias("top"))
        .where("top.level > 0")
        .select(
            "assignee_id",
            opens.alias("interval_start"),
            F.date_add(opens, length - 1).alias("interval_end"),
            F.col("top.level").alias("peak_open"),
            F.col("top.at").alias("peak_at"),
        )
    )


def _turns(agents: DataFrame, agent: str) -> DataFrame:
    """One row per ticket that an agent gives or takes, numbered in the order of moves.

    ``agents`` has assignee_id and ``n``, how many tickets. The agent with most left
    moves next, ties to the smaller id. Those who have ``left`` tickets left move one
    after the other, so only the number of agents per step is summed up over all steps.
    """
    each = agents.select("assignee_id", "n", F.explode(F.expr("sequence(1L, n)")).alias("left"))
    steps = each.groupBy("left").agg(F.count("*").alias("agents"))
    earlier = F.sum("agents").over(Window.orderBy(F.desc("left"))) - F.col("agents")
    place = F.row_number().over(Window.partitionBy("left").orderBy("assignee_id"))
    return each.withColumn("place", place).join(steps.select("left", earlier.alias("earlier")), "left").select(
        (F.col("earlier") + F.col("place")).alias("move"),
        F.col("assignee_id").alias(agent),
        (F.col("n") - F.col("left") + 1).alias("ticket"),
    )


def balance_open_work(periods: DataFrame, bands: DataFrame, as_of: dt.date) -> DataFrame:
    """Open tickets to move from over-loaded to under-loaded agents.

    ``bands`` has assignee_id, count_last_period and the band's edges lo and hi, one row
    per agent and status. What an agent finished above the band is how many tickets the
    agent can give, at most those in hand at the end of ``as_of``; what is missing below
    it is how many the agent can take. Tickets move one at a time from the agent who can
    still give most to the one who can still take most.
    """
    over = F.greatest(F.col("count_last_period") - F.col("hi"), F.lit(0))
    under = F.greatest(F.col("lo") - F.col("count_last_period"), F.lit(0))
    excess = bands.groupBy("assignee_id").agg(F.sum(over - under).cast("long").alias("excess"))

    day_end = _midnight(as_of + dt.timedelta(days=1))
    held = _in_hand(periods).where((F.col("valid_from") < day_end) & (F.coalesce("valid_to", day_end) >= day_end))
    held = held.join(excess.where("excess > 0"), "assignee_id", "left_semi")
    grouped = held.select("assignee_id", "id", F.pmod(F.xxhash64("id"), F.lit(GROUPS)).alias("part"))
    parts = grouped.groupBy("assignee_id", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("assignee_id").orderBy("part")) - F.col("n")
    in_part = F.row_number().over(Window.partitionBy("assignee_id", "part").orderBy("id"))
    numbered = (
        grouped.withColumn("place", in_part)
        .join(parts.select("assignee_id", "part", before.alias("before")), ["assignee_id", "part"])
        .select(F.col("assignee_id").alias("from_agent"), "id", (F.col("before") + F.col("place")).alias("ticket"))
    )
    in_hand = parts.groupBy("assignee_id").agg(F.sum("n").alias("held"))
    givers = excess.join(in_hand, "assignee_id").select("assignee_id", F.least("excess", "held").alias("n"))
    takers = excess.where("excess < 0").select("assignee_id", (-F.col("excess")).alias("n"))
    return (
        _turns(givers, "from_agent")
        .join(_turns(takers, "to_agent").drop("ticket"), "move")
        .join(numbered, ["from_agent", "ticket"])
        .groupBy("from_agent", "to_agent")
        .agg(F.count("*").alias("tickets"), F.sort_array(F.collect_list("id")).alias("ticket_ids"))
    )
