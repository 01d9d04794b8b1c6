"""Counts over time as they were: peaks, restated totals, past user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_of
from monthwise.operators import cleaning, intervals
from monthwise.operators.joins import user_attributes
from monthwise.operators.loading import quarantine_subscriptions, quarantine_users
from monthwise.operators.merge import UPSERT, apply_changes, upsert_latest
from monthwise.operators.sequences import attribute_history, prefix_sums
from monthwise.plans.changes import MERGED_SUBSCRIPTIONS_CTE
from monthwise.plans.loading import known_user_ids
from monthwise.plans.monthly import store_rollup
from monthwise.session import table_location
from monthwise.sources import snapshot
from monthwise.sources.tables import read_table

VERSION_COLUMNS = ("user_id", "term_start", "term_end")

PEAK_SUBSCRIPTIONS_BY_UNIVERSITY_SQL = """
WITH t AS (SELECT u.university_id, s.term_start, s.term_end
           FROM subscriptions s JOIN users u ON s.user_id = u.id
           WHERE u.university_id IS NOT NULL AND s.term_start < s.term_end),
e AS (SELECT university_id, t, SUM(d) AS d FROM (
        SELECT university_id, term_start AS t, 1 AS d FROM t
        UNION ALL SELECT university_id, term_end, -1 FROM t) GROUP BY ALL),
r AS (SELECT university_id, t, SUM(d) OVER (PARTITION BY university_id ORDER BY t) AS n FROM e)
SELECT university_id, CAST(MAX(n) AS BIGINT) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_start
FROM r GROUP BY university_id"""


def peak_subscriptions_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most subscriptions each university had running at one moment, and
    the first moment with that many.

    A term runs up to, but not including, its end. Starts and ends are added up
    per instant first, then along the university's timeline in two levels, so a
    large university does not meet in one task.
    """
    terms = (read_table(spark, data_dir, "subscriptions").where("term_start < term_end")
             .groupBy("user_id", "term_start", "term_end").agg(F.count(F.lit(1)).alias("n"))
             .join(user_attributes(read_table(spark, data_dir, "users"), ["university_id"]), "user_id")
             .where(F.col("university_id").isNotNull()))
    changes = terms.select("university_id", F.explode(F.array(
        F.struct(F.col("term_start").alias("t"), F.col("n").alias("running")),
        F.struct(F.col("term_end").alias("t"), (-F.col("n")).alias("running")))).alias("e"))
    events = changes.select("university_id", "e.*", F.lit(0).alias("r"), F.lit(True).alias("probe"))
    counts = prefix_sums(events, ["running"], key="university_id")
    peaks = counts.groupBy("university_id").agg(F.max("running").alias("peak"))
    return (counts.join(peaks, "university_id").where(F.col("running") == F.col("peak"))
            .groupBy("university_id", "peak").agg(F.min("t").alias("peak_start")))


MONTHLY_TOTALS_AS_REPORTED_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS reported
                FROM subscription_feed),
w AS (SELECT m.reported, f.* FROM months m JOIN subscription_feed f
      ON date_trunc('month', f.received_at) <= m.reported
      QUALIFY row_number() OVER (PARTITION BY m.reported, f.id ORDER BY f.feed_seq DESC) = 1),
k AS (SELECT m.reported, s.user_id, s.term_start, s.term_end FROM months m CROSS JOIN subscriptions s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.reported = m.reported AND w.id = s.id)
      UNION ALL SELECT reported, user_id, term_start, term_end FROM w WHERE op = 'upsert'),
t AS (SELECT k.reported, CAST(unnest(generate_series(date_trunc('month', term_start),
             date_trunc('month', term_end), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM k JOIN users u ON k.user_id = u.id)
SELECT reported, month, COUNT(*) AS total_subs FROM t GROUP BY ALL"""


def _turns(feed: DataFrame) -> DataFrame:
    """What the feed made of each subscription by the end of each month in which that changed.

    ``reported, id, row, former, best``: ``row`` is the deciding change by then, ``former``
    the one that decided before. Where ``best`` is NULL there was none, so the subscription
    was as in the loaded table.
    """
    latest = (feed.groupBy("id", month_of("received_at").alias("reported"))
              .agg(F.max_by(F.struct("feed_seq", "op", *VERSION_COLUMNS), "feed_seq").alias("row")))
    # At most one row per calendar month and id.
    upto = Window.partitionBy("id").orderBy("reported")
    seq = F.col("row.feed_seq")
    best = F.max(seq).over(upto.rowsBetween(Window.unboundedPreceding, -1))
    turns = latest.withColumn("best", best).where(F.col("best").isNull() | (seq > F.col("best")))
    return turns.withColumn("former", F.lag("row").over(upto))


def monthly_totals_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per month as they read at the end of each month in
    which changes came in.

    A change takes the touches of a subscription's former version away and adds
    those of the new one, from its reporting month on. These net changes are
    summed over the calendar, so the table is not rebuilt for each month.
    """
    subs = read_table(spark, data_dir, "subscriptions")
    users = read_table(spark, data_dir, "users")
    feed = read_table(spark, data_dir, "subscription_feed")
    turns = _turns(feed)

    def versions(name: str) -> DataFrame:
        return turns.where(F.col(f"{name}.op") == UPSERT).select("reported", f"{name}.*")

    first = turns.where("best is null").select("id", "reported")
    dims = ["reported"]
    deltas = intervals.combine_deltas(
        dims, intervals.monthly_deltas(versions("row"), users, dims),
        intervals.monthly_deltas(versions("former"), users, dims, sign=-1),
        intervals.monthly_deltas(subs.join(first, "id"), users, dims, sign=-1),
        intervals.monthly_deltas(subs, users, []).withColumn("reported", F.lit(None).cast("date")))
    # Both sides hold calendar months only.
    months = feed.select(month_of("received_at").alias("at")).distinct()
    known = deltas.join(F.broadcast(months), F.col("reported").isNull() | (F.col("reported") <= F.col("at")))
    known = known.groupBy(F.col("at").alias("reported"), "month").agg(F.sum("delta").alias("delta"))
    return intervals.expand_deltas(known, dims).select("reported", "month", F.col("subs").alias("total_subs"))


RESTATED_TOTALS_BY_CAUSE_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS reported
                FROM subscription_feed),
m AS (SELECT reported, later FROM months CROSS JOIN (VALUES (0), (1)) v(later)),
w AS (SELECT m.reported, m.later, f.* FROM m JOIN subscription_feed f
      ON date_trunc('month', f.received_at) < m.reported
      OR (m.later = 1 AND date_trunc('month', f.received_at) = m.reported)
      QUALIFY row_number() OVER (PARTITION BY m.reported, m.later, f.id ORDER BY f.feed_seq DESC) = 1),
k AS (SELECT m.reported, m.later, s.id, s.user_id, s.term_start, s.term_end
      FROM m CROSS JOIN subscriptions s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.reported = m.reported AND w.later = m.later AND w.id = s.id)
      UNION ALL SELECT reported, later, id, user_id, term_start, term_end FROM w WHERE op = 'upsert'),
p AS (SELECT reported, id, SUM(1 - later) AS was, SUM(later) AS is_now FROM k GROUP BY ALL),
t AS (SELECT k.reported, k.later, k.id, CAST(unnest(generate_series(date_trunc('month', term_start),
             date_trunc('month', term_end), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM k JOIN users u ON k.user_id = u.id),
d AS (SELECT reported, id, month, SUM(2 * later - 1) AS way FROM t GROUP BY ALL HAVING SUM(2 * later - 1) <> 0)
SELECT d.reported, d.month,
       CASE WHEN p.was = 0 THEN 'new' WHEN p.is_now = 0 THEN 'deleted' ELSE 'changed' END AS cause,
       COUNT(*) FILTER (WHERE way > 0) AS gained, COUNT(*) FILTER (WHERE way < 0) AS lost
FROM d JOIN p ON d.reported = p.reported AND d.id = p.id GROUP BY ALL"""


def restated_totals_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why monthly totals read differently from one month end with changes to the next:
    subscriptions that came new, were deleted or changed.

    Each change is a span of months before and one after. Both are counted per
    user and pair of spans first, so an account with very many seats is few rows
    when users are looked up. What lies in both spans is neither gained nor lost.
    """
    loaded = read_table(spark, data_dir, "subscriptions").select(
        "id", F.struct(F.lit(UPSERT).alias("op"), *VERSION_COLUMNS).alias("loaded"))
    turns = _turns(read_table(spark, data_dir, "subscription_feed")).join(loaded, "id", "left")

    def version(name: str, found) -> dict:
        # A version that is gone, has no user or touches no month has no span.
        first, last = month_of(found("term_start")), month_of(found("term_end"))
        there = (found("op") == UPSERT) & found("user_id").isNotNull() & (first <= last)
        return {name: F.when(there, F.struct(found("user_id").alias("user_id"), first.alias("first"),
                                             last.alias("last")))}

    def before(field: str):
        return F.when(F.col("best").isNull(), F.col(f"loaded.{field}")).otherwise(F.col(f"former.{field}"))

    was = F.coalesce(before("op") == UPSERT, F.lit(False))
    cause = F.when(~was, "new").when(F.col("row.op") != UPSERT, "deleted").otherwise("changed")
    spans = (turns.withColumns({"cause": cause, **version("old", before),
                                **version("new", lambda field: F.col(f"row.{field}"))})
             .where("old is not null or new is not null")
             .groupBy("reported", "cause", "old", "new").agg(F.count(F.lit(1)).alias("terms")))
    ids = read_table(spark, data_dir, "users").select(F.col("id").alias("user_id"))
    for side, other in (("old", "new"), ("new", "old")):
        # Without a span, the other side's user serves as key: no pile of rows without one.
        key = F.coalesce(f"{side}.user_id", f"{other}.user_id")
        known = ids.select(F.col("user_id").alias(f"{side}_user"), F.lit(True).alias(f"{side}_known"))
        spans = spans.withColumn(f"{side}_key", key).join(known, F.col(f"{side}_key") == F.col(f"{side}_user"), "left")
    spans = spans.withColumns({side: F.when(F.col(f"{side}_known"), F.col(side)) for side in ("old", "new")})

    def part(side: str, first, last, sign: int = 1):
        return F.struct(F.lit(side).alias("side"), first.alias("first_month"), last.alias("last_month"),
                        (F.col("terms") * sign).alias("terms"))

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    shared = (F.when(both, F.greatest("old.first", "new.first")), F.when(both, F.least("old.last", "new.last")))
    parts = F.array(part("gained", F.col("new.first"), F.col("new.last")), part("gained", *shared, -1),
                    part("lost", F.col("old.first"), F.col("old.last")), part("lost", *shared, -1))
    dims = ["reported", "cause", "side"]
    shapes = (spans.select("reported", "cause", F.explode(parts).alias("p")).select("reported", "cause", "p.*")
              .where("first_month <= last_month"))
    moved = intervals.expand_deltas(intervals.sweep_deltas(shapes, dims), dims)
    return moved.groupBy("reported", "month", "cause").agg(*[
        F.sum(F.when(F.col("side") == side, F.col("subs")).otherwise(F.lit(0))).alias(side)
        for side in ("gained", "lost")])


ROLLUP_WITH_USER_HISTORY_SQL = "WITH" + MERGED_SUBSCRIPTIONS_CTE + """,
t AS (SELECT m.id, m.user_id, m.transaction_type, u.program_year, u.university_id,
             CAST(unnest(generate_series(date_trunc('month', term_start),
                  date_trunc('month', term_end), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM merged m JOIN users u ON m.user_id = u.id),
c AS (SELECT id AS user_id, CAST(date_trunc('month', changed_at) AS DATE) AS since,
             program_year, university_id FROM user_feed
      QUALIFY row_number() OVER (PARTITION BY id, date_trunc('month', changed_at)
                                 ORDER BY changed_at DESC, feed_seq DESC) = 1),
h AS (SELECT t.transaction_type, t.month, CASE WHEN c.since IS NULL THEN t.program_year
             ELSE c.program_year END AS program_year,
             CASE WHEN c.since IS NULL THEN t.university_id ELSE c.university_id END AS university_id
      FROM t ASOF LEFT JOIN c ON t.user_id = c.user_id AND t.month >= c.since)
SELECT university_id, program_year, transaction_type, month, COUNT(*) AS subs FROM h GROUP BY ALL"""


def rollup_with_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rollup with each user's program year and university of that
    month, stored as a snapshot of its own.

    A user's changes become spans of months; each span takes the part of the
    user's terms that falls into it. Both are counted per user and month span
    first, so their number per user is bounded by the calendar.
    """
    subs = apply_changes(read_table(spark, data_dir, "subscriptions"),
                         read_table(spark, data_dir, "subscription_feed"))
    dims = ["program_year", "university_id"]
    current = read_table(spark, data_dir, "users").select(
        F.col("id").alias("user_id"), F.lit(None).cast("date").alias("since"), F.struct(*dims).alias("now"))
    changes = (read_table(spark, data_dir, "user_feed")
               .groupBy(F.col("id").alias("user_id"), month_of("changed_at").alias("since"))
               .agg(F.max_by(F.struct(*dims), F.struct("changed_at", "feed_seq")).alias("now"))
               .join(current.select("user_id"), "user_id", "left_semi"))
    order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("since"))
    spans = current.unionByName(changes).select(
        "user_id", "since", F.add_months(F.lead("since").over(order), -1).alias("until"), "now.*")
    shapes = intervals.term_shapes(subs.where(F.col("user_id").isNotNull())).join(spans, "user_id")
    shapes = (shapes.withColumn("first_month", F.greatest("first_month", "since"))
              .withColumn("last_month", F.least("last_month", "until"))
              .where("first_month <= last_month"))
    keys = list(intervals.ROLLUP_DIMS)
    rollup = intervals.expand_deltas(intervals.sweep_deltas(shapes, keys), keys)
    return store_rollup(spark, rollup, "monthly_rollup_with_user_history", data_dir)


BUILD_USER_HISTORY_SQL = """
WITH c AS (SELECT id, changed_at, program_year, university_id FROM user_feed
           WHERE id IN (SELECT id FROM users)
           QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY feed_seq DESC) = 1),
a AS (SELECT id, CAST(NULL AS TIMESTAMP) AS valid_from, program_year, university_id FROM users
      UNION ALL SELECT id, changed_at, program_year, university_id FROM c),
k AS (SELECT * FROM a WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
      QUALIFY valid_from IS NULL OR program_year IS DISTINCT FROM lag(program_year) OVER w
        OR university_id IS DISTINCT FROM lag(university_id) OVER w)
SELECT id AS user_id, program_year, university_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM k"""


def build_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store in which period each user had which program year and university.

    Every run starts from the users and their whole change feed, so a rerun writes
    the same table.
    """
    attributes = ["program_year", "university_id"]
    start = read_table(spark, data_dir, "users").select(F.col("id").alias("user_id"), *attributes)
    changes = read_table(spark, data_dir, "user_feed").withColumnRenamed("id", "user_id")
    history = attribute_history(start, changes, "user_id", "changed_at", "feed_seq", attributes)
    return spark.read.parquet(snapshot.publish(
        history, table_location(spark, "tables", "user_history", data_dir),
        range_by=("user_id", "valid_from"), sort_by=("user_id", "valid_from")))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring users and subscriptions up to date from both exports and the change
    feed, store them and the rejected export rows, and rebuild the rollup.

    Every step starts from the tables as given and publishes whole versions, so
    a rerun after a failure gives the same tables.
    """
    def publish(df: DataFrame, kind: str, name: str) -> DataFrame:
        return spark.read.parquet(snapshot.publish(df, table_location(spark, kind, name, data_dir)))

    users, raw_users = (read_table(spark, data_dir, t) for t in ("users", "users_raw"))
    triaged_users = publish(quarantine_users(raw_users, read_table(spark, data_dir, "universities")),
                            "staging", "refresh_users")
    triaged_subs = publish(quarantine_subscriptions(read_table(spark, data_dir, "subscriptions_raw"),
                                                    known_user_ids(users, raw_users)),
                           "staging", "refresh_subscriptions")
    for name, rows in (("users", triaged_users), ("subscriptions", triaged_subs)):
        publish(rows.where(F.col("reason").isNotNull()), "tables", f"refresh_{name}_quarantine")
    good_users = cleaning.clean_users(triaged_users.where(F.col("reason").isNull()).drop("reason"))
    good_subs = cleaning.clean_subscriptions(triaged_subs.where(F.col("reason").isNull()).drop("reason"))
    new_users = publish(upsert_latest(users, good_users), "tables", "refreshed_users")
    subs = read_table(spark, data_dir, "subscriptions").join(good_subs.select("id"), "id", "left_anti")
    merged = apply_changes(subs.select(*cleaning.SUBSCRIPTION_COLUMNS).unionByName(good_subs),
                           read_table(spark, data_dir, "subscription_feed"))
    new_subs = publish(merged, "tables", "refreshed_subscriptions")
    return store_rollup(spark, intervals.monthly_rollup(new_subs, new_users),
                        "monthly_rollup_refreshed", data_dir)
