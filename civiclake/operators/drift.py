"""Changes in daily intake: what drives a spike, and drops, surges and shifts that point to a broken source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numeric import ratio_half_even

BASELINE_DAYS = 28
#: Earlier days of the same weekday that a day is compared with, and the fewest that tell anything.
SAME_WEEKDAYS, FEWEST_WEEKDAYS = 8, 4
#: Standard deviations for each median distance from the median, in a normal distribution.
DEVIATIONS = 1.4826
GROUP = ["pqrs_type", "channel", "department_name"]


def spike_drivers(volume: DataFrame, spikes: DataFrame, first_day: DataFrame) -> DataFrame:
    """For each spike day, the smallest group of tickets that explains at least half of its rise.

    `volume` has tickets_count by day and GROUP, `spikes` the spike days, `first_day` the one `day` that the
    calendar begins with. A group fixes the value of some of the GROUP columns; the others are null. Only the
    days around spikes are read, and each row counts towards the eight groups that it belongs to.
    """
    days = spikes.crossJoin(F.broadcast(first_day.select(F.col("day").alias("_first")))).select(
        F.col("day").alias("spike"), F.least(F.lit(BASELINE_DAYS), F.datediff("day", "_first")).alias("k"),
        F.explode(F.sequence(F.date_sub("day", BASELINE_DAYS), "day")).alias("day"))
    now = F.col("day") == F.col("spike")
    rows = volume.join(days, "day").groupBy("spike", "k", *GROUP).agg(
        F.coalesce(F.sum(F.when(now, F.col("tickets_count"))), F.lit(0)).alias("tickets"),
        F.coalesce(F.sum(F.when(~now, F.col("tickets_count"))), F.lit(0)).alias("before"))
    masks = [[bool(mask >> i & 1) for i in range(len(GROUP))] for mask in range(2 ** len(GROUP))]
    groups = F.explode(F.array(*[
        F.struct(F.lit(sum(mask)).alias("n_fixed"), F.lit(i).alias("mask"),
                 *[(F.col(c) if fixed else F.lit(None).cast("string")).alias(c) for c, fixed in zip(GROUP, mask)])
        for i, mask in enumerate(masks)]))
    summed = rows.select("spike", "k", "tickets", "before", groups.alias("g")).groupBy("spike", "k", "g").agg(
        F.sum("tickets").alias("tickets"), F.sum("before").alias("before"))
    # Counts are compared times the number of baseline days, which keeps them whole.
    excess = (F.col("tickets") * F.col("k") - F.col("before")).alias("excess")
    summed = summed.select("spike", "k", "g", "tickets", "before", excess)
    whole = summed.filter(F.col("g.n_fixed") == 0).select("spike", F.col("excess").alias("rise"))
    order = F.struct("before", "g.n_fixed", *[f"g.{c}" for c in GROUP])
    best = summed.join(whole, "spike").filter(F.col("excess") * 2 >= F.col("rise")).groupBy("spike").agg(
        F.min_by(F.struct("g", "tickets", "before", "k", "excess", "rise"), order).alias("b"))
    return best.select(F.col("spike").alias("day"), *[f"b.g.{c}" for c in GROUP], "b.tickets",
                       (F.col("b.before") / F.col("b.k")).alias("expected"), (F.col("b.excess") / F.col("b.rise")).alias("share"))


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda i: F.element_at(ordered, i.cast("int"))
    return F.when(n > 0, (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2)


def intake_drift(national: DataFrame) -> DataFrame:
    """Per day: tickets against the median of the same weekday, and how far the mix of types has moved in a week.

    `national` is the dense national series. Its calendar has one row for each date and type, so windows over
    it stay small however many tickets there are.
    """
    per_type = national.groupBy("day", "pqrs_type").agg(F.sum("tickets_count").alias("n"))
    daily = per_type.groupBy("day").agg(F.sum("n").alias("tickets"))

    weekday = Window.partitionBy(F.dayofweek("day")).orderBy("day")
    busy = daily.filter(F.col("tickets") > 0).select(
        "day", F.collect_list("tickets").over(weekday.rowsBetween(1 - SAME_WEEKDAYS, 0)).alias("_recent"))
    earlier = daily.join(busy, "day", "left").withColumn(
        "_recent", F.last("_recent", ignorenulls=True).over(weekday.rowsBetween(Window.unboundedPreceding, -1)))
    enough = F.size("_recent") >= FEWEST_WEEKDAYS
    judged = earlier.withColumn("expected", F.when(enough, _median(F.col("_recent"))))
    distance = _median(F.transform("_recent", lambda n: F.abs(n - F.col("expected"))))
    judged = judged.withColumn("spread", F.when(enough, F.greatest(F.lit(DEVIATIONS) * distance, F.sqrt("expected"))))

    by_day = Window.partitionBy("pqrs_type").orderBy(F.unix_date("day"))
    shares = per_type.select("day", F.coalesce(F.sum("n").over(by_day.rangeBetween(-6, 0)), F.lit(0)).alias("_week"),
                             F.coalesce(F.sum("n").over(by_day.rangeBetween(-34, -7)), F.lit(0)).alias("_before"))
    totals = shares.groupBy("day").agg(F.sum("_week").alias("_week"), F.sum("_before").alias("_before"),
                                       F.collect_list(F.struct("_week", "_before")).alias("_types"))  # one of each type
    # Half the sum of |a / week - b / before| as one ratio of whole numbers, which is rounded exactly.
    wide = lambda c: F.col(c).cast("decimal(38,0)") if isinstance(c, str) else c.cast("decimal(38,0)")
    moved = F.aggregate("_types", F.lit(0).cast("decimal(38,0)"), lambda total, t: (
        total + F.abs(wide(t["_week"]) * F.col("_before") - wide(t["_before"]) * F.col("_week"))).cast("decimal(38,0)"))
    mix = totals.select("day", "_week", ratio_half_even(moved, wide("_week") * F.col("_before") * 2, 4, wide=True).alias("mix_shift"))

    volume_alert = F.abs(F.col("tickets") - F.col("expected")) > 3 * F.col("spread")
    mix_alert = (F.col("mix_shift") > 0.1) & (F.col("mix_shift") > 2 / F.sqrt("_week"))
    return judged.join(mix, "day").select(
        "day", "tickets", "expected", "spread", F.coalesce(volume_alert, F.lit(False)).alias("volume_alert"),
        "mix_shift", F.coalesce(mix_alert, F.lit(False)).alias("mix_alert"))
