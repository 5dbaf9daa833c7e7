"""What pages have to do with each other and with purchases, from the page and event log ``page_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, parse_click_ts
from eventide.operators.ordered import with_bucket, with_running
from eventide.operators.sessions import DEFAULT_RULES, SessionRules
from eventide.plans.pages import SESSION, session_events, split_events
from eventide.sources.tables import read_table
from eventide.workspace import scratch_dir, stored

CREDIT_SECONDS = 7 * 86400
SHARE = "decimal(38,18)"


def related_pages(events: DataFrame, most: int = 10, min_sessions: int = 5) -> DataFrame:
    """For each page, the ``most`` pages whose sessions overlap most with its own.

    ``events`` have a page and their session. Similarity is the number of sessions that hold both pages, of all
    that hold either. Pairs with fewer than ``min_sessions`` in common are left out.

    Pages in too few sessions are dropped before pairs are formed, and sessions with the same set of pages
    are counted together, so that pairs are formed once for each distinct set.
    """
    visits = stored(events.select(*SESSION, "page").distinct())
    pages = visits.groupBy("page").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_sessions)
    sets = (visits.join(pages, "page").groupBy(*SESSION).agg(F.array_sort(F.collect_list("page")).alias("pages"))
            .where("size(pages) > 1").groupBy("pages").agg(F.count(F.lit(1)).alias("n")))
    firsts = sets.select("n", "pages", F.posexplode("pages").alias("at", "page"))
    pairs = firsts.select("n", "page", F.explode(F.slice("pages", F.col("at") + 2, F.size("pages"))).alias("related_page"))
    shared = pairs.groupBy("page", "related_page").agg(F.sum("n").alias("shared_sessions")).where(F.col("shared_sessions") >= min_sessions)
    either = F.col("sessions") + F.col("related_sessions") - F.col("shared_sessions")
    scored = (shared.join(pages, "page").join(pages.select(F.col("page").alias("related_page"), F.col("sessions").alias("related_sessions")), "related_page")
              .withColumn("similarity", F.col("shared_sessions") / either))
    columns = ["shared_sessions", "similarity"]
    both_ways = scored.select("page", "related_page", *columns).unionAll(scored.select("related_page", "page", *columns))
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_page")
    return both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("page", "rank", "related_page", *columns)


def purchase_credit(events: DataFrame, within: int = CREDIT_SECONDS) -> DataFrame:
    """Credit of pages for the purchases that follow a view of them within so many seconds.

    Every purchase gives one credit, in equal shares to the views before it. ``purchases`` counts those that
    gave the page a share. Purchases without such a view stand under a null page.

    No view is paired with a purchase. Each view opens a span that closes ``within`` seconds later, and a purchase
    shares its credit among the spans open at that moment. What a view earned is the running sum of shares at the
    close of its span less that at its opening. A page's purchases are counted the same way, over the
    stretches in which the user has at least one span of it open.
    """
    buyers = events.where("event_type = 'purchase'").select("user_id").distinct()
    events = events.where("event_type in ('view', 'purchase')").join(buyers, "user_id", "left_semi")
    views = events.where("event_type = 'view' and page is not null")
    opening = views.select("user_id", "page", F.lit(1).alias("opens"), F.lit(0).alias("closes"), "t", F.struct("t", F.lit(0).alias("late"), "event_id").alias("at"))
    closing = views.select("user_id", "page", F.lit(0).alias("opens"), F.lit(1).alias("closes"), F.col("t") + within,
                           F.struct((F.col("t") + within).alias("t"), F.lit(1).alias("late"), "event_id"))
    spans = with_bucket(opening.unionAll(closing)).withColumn("visit", F.struct("user_id", "page"))
    of_page = with_running(spans, "visit", "at", [("opened", F.col("opens"), "sum"), ("closed", F.col("closes"), "sum")])
    # The first of overlapping spans of one page begins a stretch, and the last one to close ends it.
    edge = F.col("opened") - F.col("closed") == F.col("opens")
    # Running sums read their input twice. Each result is stored, or the first would be computed again for every later one.
    marks = stored(of_page.select("user_id", "page", "opens", "closes", "at", "bucket", edge.alias("edge"), F.lit(0).alias("bought")))
    bought = with_bucket(events.where("event_type = 'purchase'")).select(
        "user_id", F.lit(None).cast("string"), F.lit(0), F.lit(0), F.struct("t", F.lit(0).alias("late"), "event_id"), "bucket", F.lit(False), F.lit(1))

    counted = stored(with_running(marks.unionAll(bought), "user_id", "at", [(name, F.col(c), "sum") for name, c in (("opened", "opens"), ("closed", "closes"), ("purchases", "bought"))]))
    open_spans = F.col("opened") - F.col("closed")
    share = F.when((F.col("bought") == 1) & (open_spans > 0), 1 / open_spans).otherwise(0).cast(SHARE)
    shared = stored(with_running(counted.withColumn("unseen", (F.col("bought") == 1) & (open_spans == 0)), "user_id", "at", [("credit", share, "sum")]))
    sign = F.col("closes") - F.col("opens")
    credited = (shared.where("bought = 0").groupBy("page")
                .agg(F.sum(F.when(F.col("edge"), sign * F.col("purchases"))).alias("purchases"), F.sum(F.when(F.col("closes") == 1, F.col("credit")).otherwise(-F.col("credit"))).alias("credit"))
                .where("purchases > 0").select("page", "purchases", F.col("credit").cast("double").alias("credit")))
    unseen = shared.where("unseen").agg(F.count(F.lit(1)).alias("purchases")).where("purchases > 0")
    return credited.unionAll(unseen.select(F.lit(None).cast("string"), "purchases", F.col("purchases").cast("double")))


def related_pages_job(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Store which pages visitors of each page also view, and return the stored table."""
    log = read_table(spark, tables_dir, "page_events").select("user_id", "page", epoch_seconds(parse_click_ts("click_ts")).alias("t"))
    events = session_events(log.dropna().distinct(), rules)
    target = f"{scratch_dir(spark, 'related-pages')}/pages"
    related_pages(events).write.parquet(target)
    return spark.read.parquet(target)


def purchase_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store which pages lead to purchases and return the stored table; unusable rows are stored beside it."""
    usable, aside = split_events(read_table(spark, tables_dir, "page_events"), ["user_id"])
    target = scratch_dir(spark, "purchase-credit")
    aside.write.parquet(f"{target}/rejects")
    purchase_credit(usable).write.parquet(f"{target}/pages")
    return spark.read.parquet(f"{target}/pages")
