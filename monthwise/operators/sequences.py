"""Per-user sequence analytics without per-user groups.

Questions like "how many of this user's terms start before this instant"
are running totals over a user's timeline. A window over all of one user's
rows would put an institutional account with a third of the data into one
task, so running totals are taken in two levels: whole days first, whose
number the calendar bounds, then instants inside one day of one user. Equal
instants are pre-aggregated before either level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import day_of, month_of, months_between_starts
from monthwise.operators.intervals import (coverage_changes, distinct_users_by_month,
                                           expand_deltas)
from monthwise.schemas import FREE_TRIAL, PAID
from monthwise.session import cut_lineage


def running_totals(rows: DataFrame, totals: dict, order: list[str], key: str = "user_id",
                   own: bool = True, backwards: bool = False) -> DataFrame:
    """Add ``so_far_<column>`` to ``rows``: the total of a column over the key's timeline up to the row.

    ``totals`` gives per column how to add it up (``F.sum``, ``F.max``). ``order``
    sorts the timeline and starts with its instant. With ``own=False`` the row itself
    does not count. With ``backwards`` totals start at the end of the timeline.
    Where nothing comes before, the total is NULL.

    What earlier days add up to comes as one more row, first in its day. So a task
    holds one day of a key at most, or one row for each of its days. Most days have a
    single row, so adding them up takes as much memory as the rows: they are dealt over
    all shuffle partitions first, not added up where the rows come from.
    """
    along = F.desc if backwards else F.asc
    dated = rows.withColumns({"__day": day_of(order[0]), "__carried": F.lit(False)})
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = Window.partitionBy(key).orderBy(along("__day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.select(key, "__day", *totals).repartition(tasks, key, "__day").groupBy(key, "__day")
            .agg(*[add(c).alias(c) for c, add in totals.items()]))
    carried = days.select(key, "__day", F.lit(True).alias("__carried"),
                          *[add(c).over(earlier).alias(c) for c, add in totals.items()])
    within = (Window.partitionBy(key, "__day").orderBy(F.desc("__carried"), *map(along, order))
              .rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    return (dated.unionByName(carried, allowMissingColumns=True)
            .select("*", *[add(c).over(within).alias(f"so_far_{c}") for c, add in totals.items()])
            .where(~F.col("__carried")).drop("__day", "__carried"))


def prefix_sums(events: DataFrame, weights, key: str = "user_id") -> DataFrame:
    """Running sums along each key's timeline, read off at probe events.

    ``events`` has columns ``key, t, r, probe`` and the ``weights``; events
    are ordered by ``(t, r)``, so ``r`` decides what comes first among equal
    instants. Equal ``(key, t, r)`` events are added up first. For every
    probe the result holds, per weight, the total weight of the key's events
    ordered at or before it: ``key, t, r`` and one column per weight.
    """
    weights = list(weights)
    collapsed = events.groupBy(key, "t", "r", "probe").agg(*[F.sum(w).alias(w) for w in weights])
    return (running_totals(collapsed, dict.fromkeys(weights, F.sum), ["t", "r"], key)
            .where("probe").select(key, "t", "r", *[F.col(f"so_far_{w}").alias(w) for w in weights]))


def _events(df: DataFrame, specs, weights, key: str = "user_id") -> DataFrame:
    """Timeline events from one pass over ``df``: each spec ``(t, r, probe,
    {weight: value})`` gives one event per row; unnamed weights are 0."""
    structs = [F.struct(t.alias("t"), F.lit(r).alias("r"), F.lit(probe).alias("probe"),
                        *[(vals.get(w, F.lit(0))).cast("bigint").alias(w) for w in weights])
               for t, r, probe, vals in specs]
    return df.select(key, F.explode(F.array(*structs)).alias("e")).select(key, "e.*")


def _valid_terms(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("user_id").isNotNull()
                      & (F.col("term_start") <= F.col("term_end")))


def overlapping_terms(subs: DataFrame) -> DataFrame:
    """For each subscription, how many other terms of the same user overlap
    it (each starts at or before the other ends; touching counts).

    Counted, not paired: with A the user's terms starting at or before this
    one ends and B those ending before it starts, the overlaps are A - B - 1.
    Both are running totals over the user's timeline of starts and ends, where
    at one instant starts come first. Identical terms are one row there and
    share their answer. Rows with a NULL user or reversed bounds take no
    part. Only subscriptions with at least one overlap are returned.
    """
    terms = _valid_terms(subs).select("id", "user_id", "term_start", "term_end")
    span, none = ["user_id", "term_start", "term_end"], F.lit(0).cast("bigint")
    bounds = terms.groupBy(*span).agg(F.count(F.lit(1)).alias("n")).select(*span, F.explode(F.array(
        F.struct(F.col("term_start").alias("t"), F.lit(False).alias("ends"), F.col("n").alias("a"), none.alias("b")),
        F.struct(F.col("term_end").alias("t"), F.lit(True).alias("ends"), none.alias("a"), F.col("n").alias("b"))
    )).alias("e")).select(*span, "e.*")
    counted = cut_lineage(running_totals(bounds, {"a": F.sum, "b": F.sum}, ["t", "ends"]).select(
        *span, F.when(F.col("ends"), F.col("so_far_a")).otherwise(-F.col("so_far_b")).alias("part")))
    per_span = (counted.groupBy(*span).agg((F.sum("part") - 1).alias("overlaps"))
                .where(F.col("overlaps") > 0))
    return terms.join(per_span, span).select("id", "user_id", "overlaps")


def renewal_chains(subs: DataFrame, max_gap: str = "1 day") -> DataFrame:
    """Merge each user's terms into continuous spells.

    Two terms link when each starts no later than ``max_gap`` after the
    other ends, so touching, overlapping and short gaps all link; a chain
    is a connected set of links. A start opens a chain exactly when all terms
    starting before it ended more than ``max_gap`` earlier. What a chain holds is
    the difference between the running totals at its opening and at the next one.
    A user's openings lie at least ``max_gap`` apart, which bounds their number.
    """
    parts = {"chain_end": F.max, "terms": F.sum, "paid_terms": F.sum}
    starts = (_valid_terms(subs).groupBy("user_id", F.col("term_start").alias("t"))
              .agg(F.max("term_end").alias("chain_end"), F.count(F.lit(1)).alias("terms"),
                   F.count_if(F.col("transaction_type") == PAID).alias("paid_terms")))
    before = running_totals(starts, parts, ["t"], own=False)
    last = F.col("so_far_chain_end")
    openings = (before.where(last.isNull() | (F.col("t") > last + F.expr(f"INTERVAL {max_gap}")))
                .select("user_id", "t", *[F.col(f"so_far_{c}").alias(c) for c in parts]))
    # The end of the timeline closes the last chain.
    close = starts.groupBy("user_id").agg(*[add(c).alias(c) for c, add in parts.items()]).withColumn(
        "t", F.lit(None).cast("timestamp_ntz"))
    order = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("t"))

    def held(count: str):
        return F.lead(count).over(order) - F.coalesce(count, F.lit(0))

    return (openings.unionByName(close)
            .select("user_id", F.col("t").alias("chain_start"), F.lead("chain_end").over(order).alias("chain_end"),
                    held("terms").alias("terms"), held("paid_terms").alias("paid_terms"))
            .where("chain_start is not null"))


def lapsed_users(subs: DataFrame) -> DataFrame:
    """Per month M, users active in the month before M and not in M.

    A user lapses where their coverage ends. The months reported follow every
    month with an active user, with 0 when nobody lapsed.
    """
    lapsed = (coverage_changes(subs).where("change < 0").groupBy("month")
              .agg(F.count(F.lit(1)).alias("lapsed")))
    months = distinct_users_by_month(subs).select(F.add_months("month", 1).alias("month"))
    return (months.join(lapsed, "month", "left")
            .select("month", F.coalesce("lapsed", F.lit(0).cast("bigint")).alias("lapsed")))


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Paying users by the month of their first paid term, and how many
    have a paid term touching the month k months later."""
    paid = subs.where(F.col("user_id").isNotNull() & (F.col("transaction_type") == PAID))
    cohorts = paid.groupBy("user_id").agg(F.min(month_of("term_start")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Changes per cohort and month, then a running sum: no user is expanded into months.
    deltas = (coverage_changes(paid).join(cohorts, "user_id").groupBy("cohort_month", "month")
              .agg(F.sum("change").alias("delta")))
    retained = expand_deltas(deltas, ["cohort_month"]).select(
        "cohort_month", months_between_starts("cohort_month", "month").alias("months_since"),
        F.col("subs").alias("retained"))
    return (retained.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int"), "cohort_size",
                    "retained"))


def trial_conversion(subs: DataFrame) -> DataFrame:
    """Per month of trial start: trials, how many were followed by a paid
    term of the same user starting at or after the trial's start, and the
    rate. Each trial counts once."""
    with_user = subs.where(F.col("user_id").isNotNull())
    # Trials are counted per user and start instant first, so repeated
    # trials of one account collapse map-side before the join.
    trials = (with_user.where(F.col("transaction_type") == FREE_TRIAL)
              .groupBy("user_id", "term_start").agg(F.count(F.lit(1)).alias("n")))
    last_paid = (with_user.where(F.col("transaction_type") == PAID).groupBy("user_id")
                 .agg(F.max("term_start").alias("last_paid_start")))
    assessed = trials.join(last_paid, "user_id", "left").withColumn(
        "converted", F.coalesce(F.col("last_paid_start") >= F.col("term_start"), F.lit(False)))
    return (assessed.groupBy(month_of("term_start").alias("month"))
            .agg(F.sum("n").alias("trials"),
                 F.sum(F.when(F.col("converted"), F.col("n")).otherwise(F.lit(0)))
                 .alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("trials")))


def paid_renewals(subs: DataFrame, grace: str = "1 day") -> DataFrame:
    """Per month of term end: paid terms ending, how many the same user
    renewed, and the rate.

    A paid term is renewed when the user has another paid term starting
    after it starts and no later than ``grace`` after it ends. With C(t) the
    user's paid starts at or before t, that is C(end + grace) > C(start):
    two probes into one pass of prefix sums, with no pairs formed.
    """
    grace_iv = F.expr(f"INTERVAL {grace}")
    paid = _valid_terms(subs).where(F.col("transaction_type") == PAID) \
        .select("user_id", "term_start", "term_end")
    reach = F.col("term_end") + grace_iv
    events = _events(paid, [(F.col("term_start"), 0, False, {"starts": F.lit(1)}),
                            (F.col("term_start"), 1, True, {}), (reach, 1, True, {})],
                     ["starts"])
    counts = cut_lineage(prefix_sums(events, ["starts"]).select("user_id", "t", "starts"))
    at_start = counts.select("user_id", F.col("t").alias("term_start"),
                             F.col("starts").alias("c_start"))
    at_reach = counts.select("user_id", F.col("t").alias("reach"),
                             F.col("starts").alias("c_reach"))
    # Identical terms share one answer: probe each distinct span once.
    spans = (paid.groupBy("user_id", "term_start", "term_end")
             .agg(F.count(F.lit(1)).alias("n")).withColumn("reach", reach))
    probed = (spans.join(at_start, ["user_id", "term_start"])
              .join(at_reach, ["user_id", "reach"]))
    return (probed.groupBy(month_of("term_end").alias("month"))
            .agg(F.sum("n").alias("ended"),
                 F.sum(F.when(F.col("c_reach") > F.col("c_start"), F.col("n"))
                       .otherwise(F.lit(0))).alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed") / F.col("ended")))


def churn_rate(subs: DataFrame) -> DataFrame:
    """Per month M: users active in the month before, how many of them
    lapsed in M, and the churn rate. Users are those of rows with a
    non-NULL user_id, active when one of their terms touches the month."""
    before = (distinct_users_by_month(subs)
              .select(F.add_months("month", 1).alias("month"),
                      F.col("subscribers").alias("active_before")))
    return (lapsed_users(subs).join(before, "month")
            .withColumn("churn_rate", F.col("lapsed") / F.col("active_before")))


def attribute_history(start: DataFrame, changes: DataFrame, key: str, at: str, seq: str,
                      attributes: list[str]) -> DataFrame:
    """The periods in which each key's attributes held: ``key, *attributes, valid_from, valid_to``.

    ``start`` has one row per key with its first attributes; each row of ``changes`` sets
    them all anew at ``at``. Of changes at one instant the greatest ``seq`` counts, changes
    of unknown keys and those that leave everything as it was do not. The first
    period starts at NULL and the last ends there.
    """
    now = F.struct(*attributes)
    within, along = Window.partitionBy(key, "day").orderBy(at), Window.partitionBy(key).orderBy("day")
    # Only the first and the last turn of a key's day depend on other days. So a task holds
    # one day of a key at most, or one row for each of its days.
    latest = (changes.where(F.col(key).isNotNull()).select(key, day_of(at).alias("day"), at, seq, now.alias("now"))
              .withColumn("later", F.lead(at).over(Window.partitionBy(key, "day").orderBy(at, seq)))
              .where(~F.col("later").eqNullSafe(F.col(at))))
    turns = (latest.withColumn("before", F.lag("now").over(within)).where(~F.col("now").eqNullSafe(F.col("before")))
             .select(key, "day", "before", F.struct(F.col(at).alias("since"), "now", F.lead(at).over(within).alias("until"))
                     .alias("turn")))
    inner = (turns.where("before is not null and turn.until is not null").select(key, "turn.*")
             .join(start.select(key), key, "left_semi"))

    days = turns.groupBy(key, "day").agg(F.min("turn").alias("opening"), F.max("turn").alias("closing"))
    first = F.lit(None).cast(turns.schema["turn"].dataType["since"].dataType)
    start = (start.select(key, F.lit(None).cast("date").alias("day"),
                          F.struct(first.alias("since"), now.alias("now"), first.alias("until")).alias("opening"))
             .withColumn("closing", F.col("opening")))
    # A key's start comes before its days; without one the key is unknown.
    known = F.first("day").over(along.rowsBetween(Window.unboundedPreceding, 0)).isNull()
    opens = ~F.col("opening.now").eqNullSafe(F.lag("closing.now").over(along))
    dated = (start.unionByName(days).withColumns({"known": known, "opens": opens}).where("known")
             .withColumn("since", F.when(F.col("opens"), F.col("opening.since")).otherwise(F.col("opening.until")))
             .where("day is null or since is not null").withColumn("next", F.lead("since").over(along)))
    outer = dated.select(key, F.explode(F.array(
        F.struct(F.col("opens").alias("holds"), "opening.since", "opening.now",
                 F.coalesce("opening.until", "next").alias("until")),
        F.struct((F.col("closing.since") > F.col("opening.since")).alias("holds"), "closing.since", "closing.now",
                 F.col("next").alias("until")))).alias("period")).where("period.holds").select(key, "period.*")
    return (outer.drop("holds").unionByName(inner)
            .select(key, "now.*", F.col("since").alias("valid_from"), F.col("until").alias("valid_to")))
