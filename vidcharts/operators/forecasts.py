"""Estimates learned from the charts: dislikes that the platform hid, and tomorrow's views.

Both keep a country's latest chart days out of what they learn from, so their
error can be measured on days whose answer is known.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.functions.records import utc_date
from vidcharts.schemas import SNAPSHOT_KEY

#: Share of a country's chart days that is kept for testing.
TEST_SHARE = 0.2


def _latest_days(test_share: float) -> Column:
    """How many of a country's chart days are its latest share, rounded up."""
    return F.ceil(F.count(F.lit(1)).over(Window.partitionBy("country")) * F.lit(test_share).cast("decimal(9,6)"))


def _from_latest() -> Column:
    return F.row_number().over(Window.partitionBy("country").orderBy(F.desc("trending_date")))


_COUNTERS = ["view_count", "likes", "comment_count"]


def estimate_hidden_dislikes(chart: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Dislikes of each video on chart days that hide them, from its other counters.

    A day is hidden if no video of its chart has dislikes.  The latest share of a
    country's other days is withheld: it gets estimates as well, beside the known
    dislikes.  All earlier days of all countries teach a linear model of logarithms.
    Without any such day every estimate is 0.
    """
    days = chart.groupBy("country", "trending_date").agg(F.coalesce(F.max("dislikes") > 0, F.lit(False)).alias("_open"))
    tested = days.where("_open").select("country", "trending_date", (_from_latest() <= _latest_days(test_share)).alias("withheld"))
    keys = chart.groupBy(*SNAPSHOT_KEY).agg(*[F.max(c).alias(c) for c in [*_COUNTERS, "dislikes"]])
    rows = keys.join(tested, ["country", "trending_date"], "left")

    inputs = {}
    for name in _COUNTERS:
        inputs[f"_{name}"] = F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("double"))
        inputs[f"_no_{name}"] = F.coalesce(F.col(name) <= 0, F.lit(False)).cast("double")
        inputs[f"_unknown_{name}"] = F.col(name).isNull().cast("double")
    table = VectorAssembler(inputCols=list(inputs), outputCol="_inputs").transform(rows.withColumns(inputs))
    learning = table.where("NOT withheld AND dislikes >= 0").withColumn("_log", F.log1p(F.col("dislikes").cast("double")))
    asked = table.where("withheld IS NULL OR withheld")
    if learning.isEmpty():
        estimated = asked.withColumn("_estimate", F.lit(0.0))
    else:
        # Solved from sums over the rows, in one pass.
        model = LinearRegression(featuresCol="_inputs", labelCol="_log", predictionCol="_estimate", solver="normal", regParam=1e-4).fit(learning)
        estimated = model.transform(asked)
    withheld = F.coalesce("withheld", F.lit(False))
    return estimated.select(
        *SNAPSHOT_KEY,
        withheld.alias("withheld"),
        F.when(withheld, F.col("dislikes")).alias("known_dislikes"),
        F.greatest(F.expm1("_estimate"), F.lit(0.0)).alias("estimated_dislikes"),
    )


#: Videos older than this, in days or chart days, grow alike.
OLDEST = 30
#: How many observed growths weigh as much as the mean of the wider group.
PRIOR = 3.0


def forecast_views(chart: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Each video's expected views on its country's next chart day, for the latest share of days and the one before.

    A video's growth depends on its stage: the days since its upload and the chart
    days it has behind it.  A forecast multiplies its views by the mean growth that
    videos of all countries at that stage had shown by that day; a stage seen rarely
    leans on all stages of that age, and those on all videos.  Nothing dated later
    enters a forecast.
    """
    days = chart.select("country", "trending_date").distinct()
    calendar = days.select(
        "*",
        F.lead("trending_date").over(Window.partitionBy("country").orderBy("trending_date")).alias("next_date"),
        (_from_latest() <= _latest_days(test_share) + 1).alias("_reported"),
    )
    listed = chart.where("view_count > 0").groupBy(*SNAPSHOT_KEY).agg(
        F.max("view_count").alias("views"), utc_date(F.min("published_at"), dict(chart.dtypes)["published_at"]).alias("_uploaded")
    )
    history = Window.partitionBy("country", "video_id").orderBy("trending_date")
    age = F.date_diff("trending_date", "_uploaded")
    rows = (
        listed.select(
            *SNAPSHOT_KEY,
            "views",
            F.coalesce(F.least(age, F.lit(OLDEST)), F.lit(-1)).alias("_age"),
            F.least(F.row_number().over(history), F.lit(OLDEST)).alias("_charted"),
            F.lead(F.struct("trending_date", "views")).over(history).alias("_then"),
        )
        .join(calendar, ["country", "trending_date"])
        .withColumn("next_views", F.when(F.col("_then.trending_date") == F.col("next_date"), F.col("_then.views")))
    )
    stage = ["_age", "_charted"]
    reported = rows.where("_reported")
    # A row for each stage and day, however many videos there are.
    growth = F.log(F.col("next_views") / F.col("views"))
    seen = rows.where("next_views IS NOT NULL").groupBy(*stage, F.col("next_date").alias("_day")).agg(F.count(F.lit(1)).alias("_n"), F.sum(growth).alias("_sum"))
    asked = reported.select(*stage, F.col("trending_date").alias("_day"), F.lit(0).alias("_n"), F.lit(0.0).alias("_sum")).distinct()
    expected = F.lit(0.0)
    for group in ([], stage[:1], stage):
        by_then = Window.partitionBy(*group).orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        expected = (F.sum("_sum").over(by_then) + PRIOR * expected) / (F.sum("_n").over(by_then) + PRIOR)
    known = seen.unionByName(asked).groupBy(*stage, "_day").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    learned = known.select(*stage, F.col("_day").alias("trending_date"), expected.alias("_growth"))
    return reported.join(learned, [*stage, "trending_date"]).select(
        *SNAPSHOT_KEY, "views", "next_date", "next_views", (F.col("views") * F.exp("_growth")).alias("predicted_views")
    )
