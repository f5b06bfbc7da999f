"""Reports on whole visits: one row per session, and what visitors do across their sessions.

The export has one row per product hit. These jobs take cleaned rows (or the sessions made from them) and
survive a visitor or session that holds a large share of all rows: rows are combined per minute, hour or
session first, so what one task later sees of a visitor is bounded by the calendar, not by the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions.money import as_doubles, exact_sum

VISITOR, VISIT = "fullVisitorId", "visitId"
#: Channel of visitors who came by themselves, which earns no credit while another channel is known.
DIRECT = "Direct"
#: `eCommerceAction_type` of the steps to a purchase: product viewed, put in cart, checkout, purchase.
FUNNEL_STEPS = ("2", "3", "5", "6")


def with_keys(clean: DataFrame) -> DataFrame:
    return clean.where(F.col(VISITOR).isNotNull() & F.col(VISIT).isNotNull())


def _first_by_time(column: str) -> Column:
    """The column's value in the earliest row that has one; rows without time come last, ties go to the smaller text."""
    row = F.struct(F.col("time").isNull().alias("late"), "time", F.col(column).alias("value"))
    return F.min(F.when(F.col(column).isNotNull(), row))["value"]


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits over a row's values and over which of them are missing."""
    missing = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *missing).alias(f"_digest{seed}") for seed in (0, 1)]


def session_rollup(clean: DataFrame) -> DataFrame:
    """One row per session (visitor and visitId), so that totals repeated on every hit count once.

    Rows equal in all columns count as one. They are found by a digest of the row next to the few columns
    needed here, so page titles and other long text are not shuffled, and the rows of one large session
    are spread over all tasks until they are combined. date is the session's first; channelGrouping, country
    and landing_page come from the earliest hit that has them; revenue, time_on_site and pageviews are session
    totals, product_revenue and refund are summed over the hits.
    """
    used = [
        VISITOR, VISIT, "date", "time", "channelGrouping", "country", "pagePathLevel1", "totalTransactionRevenue",
        "timeOnSite", "pageviews", "productRevenue", "productRefundAmount",
    ]
    hits = with_keys(clean).select(*used, *row_digest(clean.columns)).distinct()
    return as_doubles(hits.groupBy(VISITOR, VISIT).agg(
        F.min("date").alias("date"),
        _first_by_time("channelGrouping").alias("channelGrouping"),
        _first_by_time("country").alias("country"),
        _first_by_time("pagePathLevel1").alias("landing_page"),
        F.count(F.lit(1)).alias("hits"),
        F.max("totalTransactionRevenue").alias("revenue"),
        F.max("timeOnSite").alias("time_on_site"),
        F.max("pageviews").alias("pageviews"),
        exact_sum("productRevenue").alias("product_revenue"),
        exact_sum("productRefundAmount").alias("refund"),
    ))


def last_touch_revenue(sessions: DataFrame, direct: str = DIRECT) -> DataFrame:
    """Purchases and their revenue by the channel that last brought the visitor in before or with the purchase.

    `sessions` has one row per session. Each purchase takes the latest session so far whose channel is known
    and not `direct`; without one it counts for `direct`. The latest such session is found within the hour
    of the purchase and, before that, among the visitor's hours. Sessions start at whole seconds, so an hour
    has 3,600 of them at most, however many hits the visitor has.
    """
    channel = F.col("channelGrouping")
    touch = F.when(channel != direct, F.struct(VISIT, channel.alias("channel")))
    timed = sessions.select(VISITOR, VISIT, "revenue", F.floor(F.col(VISIT) / 3600).alias("hour"), touch.alias("touch"))
    hours = timed.groupBy(VISITOR, "hour").agg(F.max("touch").alias("last"))
    before = Window.partitionBy(VISITOR).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(VISITOR, "hour", F.max("last").over(before).alias("earlier"))
    so_far = F.max("touch").over(Window.partitionBy(VISITOR, "hour").orderBy(VISIT))
    purchases = timed.withColumn("latest", so_far).where("revenue > 0")
    credited = purchases.join(earlier, [VISITOR, "hour"]).select(
        F.coalesce("latest.channel", "earlier.channel", F.lit(direct)).alias("channelGrouping"), "revenue"
    )
    return as_doubles(credited.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("purchases"), exact_sum("revenue").alias("credited_revenue")
    ))


def furthest_step(events: DataFrame, steps: int) -> DataFrame:
    """How many of the steps 1 to `steps` each visitor takes in their order: columns fullVisitorId and reached.

    `events` has fullVisitorId, moment (milliseconds) and step. A step counts if all earlier ones were taken
    at the same moment or before. A stretch of time is summed up by where it takes a visitor from each number of steps
    already taken. Stretches are combined in order: events to minutes, minutes to days, days to the whole.
    """
    start = F.array(*[F.lit(n) for n in range(steps + 1)])

    def take(reached: Column, event: Column) -> Column:
        return F.transform(reached, lambda n: F.when(event["step"] == n + 1, n + 1).otherwise(n))

    def follow(reached: Column, stretch: Column) -> Column:
        return F.transform(reached, lambda n: F.get(stretch["leads_to"], n))

    minute = F.floor(F.col("moment") / 60_000).alias("minute")
    in_order = F.sort_array(F.collect_set(F.struct("moment", "step")))
    stretches = events.groupBy(VISITOR, minute).agg(in_order.alias("events")).select(
        VISITOR, "minute", F.aggregate("events", start, take).alias("leads_to")
    )
    for keys in ([VISITOR, F.floor(F.col("minute") / 1440).alias("day")], [VISITOR]):
        ordered = F.sort_array(F.collect_list(F.struct("minute", "leads_to")))
        stretches = stretches.groupBy(*keys).agg(F.min("minute").alias("minute"), ordered.alias("parts")).select(
            VISITOR, "minute", F.aggregate("parts", start, follow).alias("leads_to")
        )
    return stretches.select(VISITOR, F.get("leads_to", F.lit(0)).alias("reached"))


def visitor_funnel(clean: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Visitors per acquisition channel who view a product, put it in the cart, check out and buy, in this order.

    The steps may lie in different sessions. Each visitor counts once, under the channel of the first session.
    Hits without time are no steps.
    """
    rows = with_keys(clean)
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("eCommerceAction_type")).cast("int")
    events = rows.where(F.col("time").isNotNull()).select(
        VISITOR, (F.col(VISIT) * 1000 + F.col("time")).alias("moment"), step.alias("step")
    ).where("step > 0")
    first = rows.groupBy(VISITOR, VISIT).agg(_first_by_time("channelGrouping").alias("channelGrouping")).groupBy(VISITOR).agg(
        F.min(F.struct(VISIT, "channelGrouping"))["channelGrouping"].alias("channelGrouping")
    )
    reached = first.join(furthest_step(events, len(steps)), VISITOR, "left")
    names = ("viewed", "carted", "checked_out", "purchased")
    return reached.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("visitors"), *[F.count_if(F.col("reached") >= n).alias(name) for n, name in enumerate(names, 1)]
    )


def calendar_day(column: str) -> Column:
    """The day that a text names as YYYYMMDD; NULL for any other text."""
    c = F.col(column)
    return F.when(c.rlike("^[0-9]{8}$"), F.regexp_replace(c, "^(.{4})(..)(..)$", "$1-$2-$3")).try_cast("date")


def visitor_retention(clean: DataFrame) -> DataFrame:
    """New visitors of each month, and how many of them come back so many months later.

    Rows without a visitor or without a calendar date written YYYYMMDD are left out. A visitor's months are
    collected as a set, which the calendar bounds. cohort_visitors is the number of visitors new in cohort_month.
    """
    day = calendar_day("date")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    visitors = clean.where(F.col(VISITOR).isNotNull()).select(VISITOR, month).where("month IS NOT NULL").groupBy(VISITOR).agg(
        F.min("month").alias("first"), F.collect_set("month").alias("months")
    )
    back = visitors.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("visitors"))
    # Every cohort has its own first month; the table holds one row per pair of months.
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("visitors"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return back.select(
        cohort.alias("cohort_month"), (F.col("month") - F.col("first")).alias("months_later"), "visitors", size.alias("cohort_visitors")
    )


def late_session_share(typed: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Sessions per date outside the main period (`first_day` to `last_day`, YYYYMMDD), and their share of all sessions.

    A session with hits on two dates counts on both. days_outside is the distance to the nearest day of the
    period; dates that are missing or name no calendar day are outside at no distance.
    """
    dated = with_keys(typed).select(VISITOR, VISIT, "date").distinct()
    sessions = dated.select(VISITOR, VISIT).distinct().agg(F.count(F.lit(1))).scalar()
    start, end = [F.to_date(F.lit(day), "yyyyMMdd") for day in (first_day, last_day)]
    outside = F.greatest(F.datediff(start, "day"), F.datediff("day", end))
    late = dated.withColumn("day", calendar_day("date")).withColumn("days_outside", outside)
    counts = late.where("days_outside IS NULL OR days_outside > 0").groupBy("date", "days_outside").agg(F.count(F.lit(1)).alias("sessions"))
    return counts.select("date", "sessions", (F.col("sessions") / sessions).alias("share"), "days_outside")


def page_flow(clean: DataFrame) -> DataFrame:
    """Moves from each part of the site to the next within sessions; NULL stands for outside the site.

    Views of one session at one time and page count once. They are put in order per minute first and the
    minutes are then joined up, so a session with very many hits is ordered by many tasks.
    """
    views = with_keys(clean).where("type = 'PAGE' AND time IS NOT NULL AND pagePathLevel1 IS NOT NULL")
    minute = F.floor(F.col("time") / 60_000).alias("minute")
    in_order = F.sort_array(F.collect_set(F.struct("time", "pagePathLevel1")))["pagePathLevel1"]
    minutes = views.groupBy(VISITOR, VISIT, minute).agg(in_order.alias("pages"))
    session = Window.partitionBy(VISITOR, VISIT).orderBy("minute")
    nowhere = F.lit(None).cast("string")
    before = F.lag(F.element_at("pages", -1)).over(session)
    leaves = F.lead("minute").over(session).isNull()
    path = minutes.select(F.concat(
        F.array(before), "pages", F.when(leaves, F.array(nowhere)).otherwise(F.array().cast("array<string>"))
    ).alias("path"))
    steps = F.zip_with(
        F.slice("path", 1, F.size("path") - 1), F.slice("path", 2, F.size("path") - 1),
        lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page")),
    )
    moves = path.select(F.inline(steps)).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))
