"""Content that is new to a user, learned from what users turn to around the same time.

Two items are related if users often engage with one within a few steps of the other.
A user's score for an item is its share of all engagement plus how strongly it is
related, on average, to the items the user knows.  Relations that rest on few
observations weigh little, so the order falls back to popularity where little is known.

All work is in proportion to the rows: each meets only its next few neighbours, each item
keeps its closest relatives, and a user's list is filled up from as many popular items
as the user knows, plus those wanted.  Items go by number, and an item's relatives travel
to its users as one row; only there do they become rows of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time as T
from .ranking import top_k_per_group


#: Items known to users whose relatives one task weighs up.
KNOWN_PER_TASK = 20_000


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with each user's steps numbered in order of time; a busy user is numbered day by day."""
    rows = rows.withColumn("day", T.utc_date("event_ts"))
    days = rows.groupBy("user_id", "day").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("event_ts", "id"))
    return rows.withColumn("inside", inside).join(days, ["user_id", "day"]).select("user_id", "item", (F.col("before") + F.col("inside")).alias("step"))


def related_items(rows: DataFrame, reach: int, most: int) -> DataFrame:
    """Per item its ``most`` closest relatives: item, other, n, all.

    ``n`` counts how often the two lie within ``reach`` steps of each other, ``all`` the
    same for the item and any other.
    """
    steps = _numbered(rows).withColumn("block", F.floor(F.col("step") / reach))
    # What lies up to ``reach`` steps back is in the same block of steps or in the one before.
    back = steps.select("user_id", F.col("item").alias("other"), F.col("step").alias("at"), F.explode(F.array("block", F.col("block") + 1)).alias("block"))
    near = (F.col("at") < F.col("step")) & (F.col("at") >= F.col("step") - reach) & (F.col("item") != F.col("other"))
    pairs = steps.join(back, ["user_id", "block"]).filter(near).select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))))
    counts = counts.select(ways.alias("p"), "n").select("p.*", "n").withColumn("all", F.sum("n").over(Window.partitionBy("item")))
    return top_k_per_group(counts, ["item"], most, [F.col("n").desc(), F.col("other").asc()]).drop("rank")


def recommend(events: DataFrame, cutoff: dt.datetime, k: int = 10, reach: int = 10, doubt: float = 100.0, most: int = 100) -> DataFrame:
    """Up to ``k`` items for each user with engagement before ``cutoff``: user_id, rank, content_id, score.

    Only rows before ``cutoff`` with a user and an item count.  A user gets fewer items
    only if fewer are new to them.  Equal scores rank by id.  The weight of a relative is its
    share of the items within ``reach`` steps, taken as if ``doubt`` more steps had led nowhere.
    """
    rows = events.filter(F.col("user_id").isNotNull() & F.col("content_id").isNotNull() & (F.col("event_ts") < F.lit(cutoff)))
    total = rows.count()
    # One row per item, numbered in one task: by id, and by popularity.
    popular = rows.groupBy("content_id").agg(F.count("*").alias("rows")).select(
        "content_id", "rows", F.row_number().over(Window.orderBy("content_id")).alias("item"),
        F.row_number().over(Window.orderBy(F.col("rows").desc(), "content_id")).alias("place"),
    )
    rows = rows.select("user_id", "content_id", "event_ts", "id").join(popular.select("content_id", "item"), "content_id").drop("content_id")
    known = rows.select("user_id", "item").distinct()
    sizes = known.groupBy("user_id").agg(F.count("*").alias("items"))

    related = related_items(rows, reach, most).join(popular.select(F.col("item").alias("other"), "rows"), "other")
    related = related.groupBy("item", "all").agg(F.collect_list(F.struct("other", "n", "rows")).alias("r")).select("item", "all", "r.other", "r.n", "r.rows")
    likely = known.join(related, "item", "left")
    wanted = sizes.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("items") + k).cast("int"))).alias("place"))
    filled = wanted.join(popular, "place").select("user_id", F.lit(None).cast("int").alias("item"), F.lit(0).cast("long").alias("all"), F.array("item").alias("other"), F.array(F.lit(0).cast("long")).alias("n"), F.array("rows").alias("rows"))

    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // KNOWN_PER_TASK)
    dealt = likely.select(*filled.columns).unionByName(filled).repartition(tasks, "user_id")
    # A known item comes without a weight, which rules it out.
    own = F.when(F.col("item").isNotNull(), F.array(F.struct(F.col("item").alias("other"), F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("rows"))))
    found = F.concat(F.coalesce(F.arrays_zip("other", "n", "rows"), F.array()), F.coalesce(own, F.array()))
    each = dealt.select("user_id", "all", F.explode(found).alias("c")).select("user_id", F.col("c.other").alias("item"), "c.rows", (F.col("c.n") / (F.col("all") + doubt)).alias("weight"))
    candidates = each.groupBy("user_id", "item").agg(F.sum("weight").alias("weight"), F.max("rows").alias("rows"), F.max(F.col("rows").isNull()).alias("known"))
    score = F.col("rows") / F.lit(total) + F.col("weight") / F.col("items")
    scored = candidates.filter(~F.col("known")).join(sizes, "user_id").select("user_id", "item", score.alias("score"))
    best = top_k_per_group(scored, ["user_id"], k, [F.col("score").desc(), F.col("item").asc()])
    return best.join(popular, "item").select("user_id", F.col("rank").cast("int").alias("rank"), "content_id", "score")
