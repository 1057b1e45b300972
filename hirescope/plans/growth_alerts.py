"""Alerts on skills that newly enter the top of demand after a load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.plans.warehouse import Warehouse
from hirescope.vocab import DEFAULT_PROFILE


def demand_after_each_load(wh: Warehouse) -> DataFrame:
    """(load_id, skill_id, demand): bridge rows in the warehouse after every committed load.

    Bridge rows are counted per (skill, inserting load); a range join with the loads, which
    the schedule bounds, turns those counts into running totals.
    """
    new_rows = wh.bridge_by_load.groupBy("skill_id", F.col("load_id").alias("added_in")).agg(F.count(F.lit(1)).alias("n"))
    loads = F.broadcast(wh.loads.select("load_id"))
    running = new_rows.join(loads, new_rows["added_in"] <= loads["load_id"])
    return running.groupBy("load_id", "skill_id").agg(F.sum("n").cast("long").alias("demand"))


def new_gap_skills_per_load(wh: Warehouse, profile: Iterable[str] = DEFAULT_PROFILE, top: int = 10) -> DataFrame:
    """Per committed run: skills outside the profile that entered the top `top` by demand.

    Ranks run within each load over at most one row per skill, so the windows stay small.
    """
    demand = demand_after_each_load(wh).join(F.broadcast(wh.skills.select("skill_id", "skill_name")), "skill_id")
    rank = F.row_number().over(Window.partitionBy("load_id").orderBy(F.desc("demand"), "skill_name"))
    ranked = demand.withColumn("demand_rank", rank.cast("long")).where(F.col("demand_rank") <= top)
    previous = ranked.select((F.col("load_id") + 1).alias("load_id"), "skill_name")
    entered = ranked.join(previous, ["load_id", "skill_name"], "left_anti").where(~F.col("skill_name").isin(list(profile)))
    runs = F.broadcast(wh.loads.select("load_id", "run_id"))
    return (
        entered.join(runs, "load_id")
        .select("run_id", "skill_name", "demand_rank", F.col("demand").alias("demand_count"))
        .orderBy("run_id", "demand_rank")
    )
