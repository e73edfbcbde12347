"""Files whose clock is shifted, found by their hours of day.

A station or export with a wrong clock passes every row-level rule. Its trips
start at hours that fit the other files only after turning the day by some hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.functions.trips import start_hour

# In the order in which equal fits are preferred.
SHIFTS = (0, *(s for k in range(1, 12) for s in (k, -k)), 12)
SAME = 1e-9


def shifted_clocks(trips: DataFrame) -> DataFrame:
    """One row per ``source_file``: n, peak_hour, difference, shift_hours and suspicious.

    ``difference`` is the summed gap between the file's shares of trips per hour
    and those of all other files; ``shift_hours`` says how far the file's clock
    runs ahead in the best fit. Both are NULL without another file. Trips
    without a start time are left out.
    """
    hour = start_hour("started_at")
    files = trips.filter(F.col("started_at").isNotNull()).groupBy("source_file") \
        .agg(F.array(*[F.count_if(hour == h) for h in range(24)]).alias("_own"), F.count(F.lit(1)).alias("n"))
    # 24 counts over all files.
    everywhere = files.select(F.array(*[F.sum(F.col("_own")[h]) for h in range(24)])).scalar()
    files = files.withColumn("_all", everywhere)
    others = F.aggregate("_all", F.lit(0).cast("bigint"), lambda total, x: total + x) - F.col("n")
    shares = files.select("*", F.transform("_own", lambda x: x / F.col("n")).alias("_f"),
                          F.when(others > 0, F.transform(F.arrays_zip("_all", "_own"), lambda x: (x["_all"] - x["_own"]) / others)).alias("_g"))

    def gap(shift: int):
        return sum((F.abs(F.col("_f")[(h + shift) % 24] - F.col("_g")[h]) for h in range(1, 24)),
                   F.abs(F.col("_f")[shift % 24] - F.col("_g")[0]))

    fits = shares.withColumn("_gaps", F.array(*[gap(s) for s in SHIFTS]))
    best = F.array_position(F.transform("_gaps", lambda x: x <= F.array_min("_gaps") + SAME), True)
    shift = F.get(F.array(*map(F.lit, SHIFTS)), (best - 1).cast("int"))
    return fits.select("source_file", "n", (F.array_position("_own", F.array_max("_own")) - 1).cast("int").alias("peak_hour"),
                       F.col("_gaps")[0].alias("difference"), shift.alias("shift_hours"), F.coalesce(shift != 0, F.lit(False)).alias("suspicious"))
