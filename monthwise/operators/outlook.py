"""What comes next: which terms will be renewed, and how many subscriptions
will be active.

Both learn from the same view taken earlier. To judge terms that end in the
three months after a cut, earlier stretches of three months are looked at as
they stood on their first day; to forecast a year, the year before is looked at
as it stood on its first day. Nothing that starts at or after the cut is used.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_index, month_of, months_between_starts
from monthwise.operators.intervals import with_month_bounds
from monthwise.operators.sequences import running_totals
from monthwise.schemas import PAID
from monthwise.session import cut_lineage

YEAR = 12


def _stretch(at: Column, cut: Column, months: int) -> Column:
    """Which stretch of ``months`` months an instant lies in; that from the cut on is 0."""
    whole = month_index(at) - month_index(cut) - (F.day(at) < F.day(cut)).cast("int")
    return F.floor(whole / F.lit(months)).cast("int")


def _features() -> list[Column]:
    """What the chance depends on: days left in months, the user's record, and a mark per calendar month."""
    seasons = [(F.col("season") == month).cast("double") for month in range(1, 13)]
    return [F.col("wait") / 30, F.col("record"), *seasons]


def renewal_chances(subs: DataFrame, cut: str, months: int = 3, grace: str = "1 day") -> DataFrame:
    """Paid terms that end within ``months`` months from ``cut`` on and are not yet
    renewed, with the chance that they will be: ``id, user_id, term_end, renewed, chance``.

    A term is renewed by another paid term of its user that starts after it starts
    and at most ``grace`` after it ends; so the user's next start tells. ``renewed``
    says what the table knows, later starts included.

    The chance is a logistic regression on the days left until the term ends, the
    calendar month in which it ends and the share of the user's earlier terms that were
    renewed. It is fitted on counts per combination of these, whose number is
    bounded. Without any earlier term, all chances are one half.
    """
    day = F.lit(cut).cast("date")
    instant = day.cast("timestamp_ntz")
    reach = F.col("term_end") + F.expr(f"INTERVAL {grace}")
    paid = subs.where(F.col("user_id").isNotNull() & (F.col("transaction_type") == PAID))
    starts = paid.select("user_id", F.col("term_start").alias("t"), F.col("term_start").alias("next")).distinct()
    later = running_totals(starts, {"next": F.min}, ["t"], own=False, backwards=True).select(
        "user_id", F.col("t").alias("term_start"), F.col("so_far_next").alias("next"))
    # Identical terms share one answer.
    spans = (paid.where("term_start <= term_end").groupBy("user_id", "term_start", "term_end")
             .agg(F.count(F.lit(1)).alias("n")).join(later, ["user_id", "term_start"])
             .withColumns({"renewed": F.coalesce(F.col("next") <= reach, F.lit(False)),
                           "stretch": _stretch(F.col("term_end"), day, months),
                           "decided": _stretch(reach, day, months)}).where("stretch <= 0"))

    # Per user and stretch, a number bounded by the calendar.
    totals = (spans.select("user_id", F.explode(F.array(
        F.struct(F.col("stretch").alias("at"), F.lit(0).alias("ended"), F.lit(0).alias("kept")),
        F.struct(F.col("decided").alias("at"), F.lit(1).alias("ended"),
                 F.col("renewed").cast("int").alias("kept")))).alias("e"))
        .groupBy("user_id", F.col("e.at").alias("stretch"))
        .agg(F.sum("e.ended").alias("ended"), F.sum("e.kept").alias("kept")))
    before = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    share = ((F.coalesce(F.sum("kept").over(before), F.lit(0)) + 1)
             / (F.coalesce(F.sum("ended").over(before), F.lit(0)) + 2))
    records = totals.select("user_id", "stretch", F.round(share, 1).alias("record"))

    first_day = F.add_months(day, F.col("stretch") * months)
    seen = first_day.cast("timestamp_ntz")
    open_then = (F.col("term_start") < seen) & ~(F.col("renewed") & (F.col("next") < seen))
    judged = cut_lineage(spans.where(open_then).join(records, ["user_id", "stretch"]).select(
        "user_id", "term_start", "term_end", "n", "renewed", "stretch", "record",
        F.month("term_end").alias("season"), F.date_diff(F.col("term_end").cast("date"), first_day).alias("wait")))

    keys = ["wait", "season", "record"]
    known = (judged.where((F.col("stretch") < 0) & (reach < instant))
             .groupBy(*keys, F.col("renewed").cast("double").alias("label")).agg(F.sum("n").cast("double").alias("n")))
    # One made-up term of either outcome keeps the fit defined where nothing has ended yet.
    even = subs.sparkSession.range(2).select(
        F.lit(0).alias("wait"), F.lit(0).alias("season"), F.lit(0.5).alias("record"),
        F.col("id").cast("double").alias("label"), F.lit(1.0).alias("n"))
    model = LogisticRegression(weightCol="n", regParam=1e-4).fit(
        known.unionByName(even).select("label", "n", array_to_vector(F.array(*_features())).alias("features")))
    # The fitted numbers go into the query, not the model with what it keeps of its training.
    odds = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, _features(), strict=True)),
               F.lit(float(model.intercept)))

    due = judged.where((F.col("stretch") == 0) & (F.col("term_end") < F.add_months(day, months).cast("timestamp_ntz")))
    scored = due.select("user_id", "term_start", "term_end", "renewed", (1 / (1 + F.exp(-odds))).alias("chance"))
    return (paid.where((F.col("term_start") < instant) & (F.col("term_end") >= instant))
            .join(scored, ["user_id", "term_start", "term_end"])
            .select("id", "user_id", "term_end", "renewed", "chance"))


def forecast_active(subs: DataFrame, cut: str) -> DataFrame:
    """Active subscriptions in each of the twelve months from that of ``cut`` on:
    ``month, known, actual, predicted``.

    ``known`` counts terms that start before the cut, ``actual`` all. What is still to
    start by a month is taken from the year before: the terms active in the same month
    then that had started within that year. It grows as it did from the year before that, where
    the table reaches back so far. Months without terms show 0.

    Terms are counted per span of months first, so little is expanded.
    """
    day = F.lit(cut).cast("date")
    start = F.col("term_start")

    def series(name: str, years_ago: int, counts: Column) -> Column:
        since = F.add_months(month_of(day), -YEAR * years_ago)
        return F.struct(F.lit(name).alias("series"),
                        F.greatest(months_between_starts(since, "first_month"), F.lit(0)).alias("lo"),
                        F.least(months_between_starts(since, "last_month"), F.lit(YEAR - 1)).alias("hi"),
                        counts.alias("counts"))

    def started_within(years_ago: int) -> Column:
        since, until = (F.add_months(day, -YEAR * y).cast("timestamp_ntz") for y in (years_ago, years_ago - 1))
        return (start >= since) & (start < until)

    before = start < day.cast("timestamp_ntz")
    spans = (with_month_bounds(subs.select("term_start", "term_end"))
             .select(F.explode(F.array(series("known", 0, before), series("actual", 0, F.lit(True)),
                                       series("last", 1, started_within(1)),
                                       series("earlier", 2, started_within(2)))).alias("s"))
             .where("s.counts and s.lo <= s.hi").groupBy("s.series", "s.lo", "s.hi")
             .agg(F.count(F.lit(1)).alias("n")))
    counts = spans.select("series", "n", F.explode(F.sequence("lo", "hi")).alias("at"))
    names = ["known", "actual", "last", "earlier"]
    # Twelve rows, and one row for the growth.
    months = subs.sparkSession.range(YEAR).select(F.col("id").cast("int").alias("at")).join(
        F.broadcast(counts.groupBy("at").agg(*[
            F.sum(F.when(F.col("series") == name, F.col("n"))).alias(name) for name in names])), "at", "left")
    months = months.select("at", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in names])
    reaches_back = subs.agg((F.min("term_start") < F.add_months(day, -2 * YEAR).cast("timestamp_ntz")).alias("old"))
    growth = (months.agg(F.sum("last").alias("a"), F.sum("earlier").alias("b")).crossJoin(F.broadcast(reaches_back))
              .select(F.when(F.col("old") & (F.col("b") > 0), F.col("a") / F.col("b"))
                      .otherwise(F.lit(1.0)).alias("growth")))
    return months.crossJoin(F.broadcast(growth)).select(
        F.add_months(month_of(day), F.col("at")).alias("month"), "known", "actual",
        (F.col("known") + F.col("last") * F.col("growth")).alias("predicted"))
