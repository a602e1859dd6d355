"""Web-log jobs: parse raw access-log lines, geolocate client addresses,
classify user agents, build an enriched visits table and audience reports.

Flow: ``weblog_lines`` -> parse (quarantine the rest) -> one lookup per
distinct client address and one classification per distinct agent ->
visits keyed by a hashed visitor id -> reports.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import classify_text, ip_to_long, map_distinct, null_to_empty, visitor_id
from tessera.operators.joins import range_lookup
from tessera.operators.ranking import top_k
from tessera.operators.sessions import sessionize
from tessera.session import input_state, work_path
from tessera.sources.access_log import (
    read_parsed_log,
    read_quarantine,
    write_parsed_log,
)
from tessera.sources.files import read_table

# Browser families: (family, alternatives); an alternative is a list of
# substrings that must all occur in the agent. The first matching rule wins.
BROWSER_RULES = [
    ("Crawler", [["bot"], ["Crawler"], ["spider"]]),
    ("Edge", [["Edg/"]]),
    ("Opera", [["OPR/"]]),
    ("Chrome Mobile", [["CriOS/"], ["Chrome/", "Mobile"]]),
    ("Chrome", [["Chrome/"]]),
    ("Firefox", [["Firefox/"]]),
    ("Mobile Safari", [["Mobile/", "Safari/"]]),
    ("Safari", [["Safari/"]]),
    ("curl", [["curl/"]]),
]
# Operating-system families, same rule form.
OS_RULES = [
    ("Windows", [["Windows NT"]]),
    ("Android", [["Android"]]),
    ("iOS", [["iPhone"], ["iPad"]]),
    ("Mac OS X", [["Mac OS X"]]),
    ("Linux", [["Linux"]]),
]
OTHER = "Other"

SESSION_GAP_SECONDS = 30 * 60


# ---------------------------------------------------------------- building blocks

def country_lookup(countries: DataFrame) -> DataFrame:
    """One row per ``cca2``: when a code is listed twice, the row with the
    smaller country name (binary order) wins."""
    best = F.min(F.struct("country_name", "cca3"))
    return countries.where(F.col("cca2").isNotNull()).groupBy("cca2").agg(best.alias("_c")).select(
        "cca2", F.col("_c.cca3").alias("cca3"), F.col("_c.country_name").alias("country_name")
    )


def geolocate_ips(ips: DataFrame, ranges: DataFrame, countries: DataFrame, ip: str = "ip") -> DataFrame:
    """Country for each row of ``ips`` (expected distinct): the covering range
    with the largest ``ip_from`` gives the (upper-cased) code, then the
    country table its three-letter code and name."""
    points = ips.select(F.col(ip).alias("ip")).withColumn("ip_num", ip_to_long(F.col("ip")))
    matched = range_lookup(points, "ip_num", ranges.select("ip_from", "ip_to", "cca2"), "ip_from", "ip_to")
    # One row per address: the covering range with the largest start.
    best = matched.groupBy("ip", "ip_num").agg(F.max_by(F.upper("cca2"), "ip_from").alias("cca2"))
    return best.join(country_lookup(countries), "cca2", "left").select("ip", "ip_num", "cca2", "cca3", "country_name")


def classify_agents(agents: DataFrame, agent: str = "agent") -> DataFrame:
    """Browser and OS family for each row of ``agents`` (expected distinct)."""
    return agents.select(
        F.col(agent).alias("agent"),
        classify_text(F.col(agent), BROWSER_RULES, OTHER).alias("browser_family"),
        classify_text(F.col(agent), OS_RULES, OTHER).alias("os_family"),
    )


def _with_visitor(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ip1").isNotNull() & F.col("agent").isNotNull()).withColumn(
        "visitor_id", visitor_id("ip1", "agent")
    )


def visitor_pairs(parsed: DataFrame) -> DataFrame:
    """One row per distinct ``(visitor_id, ip1, agent)``, found by a
    map-side partial aggregation."""
    return _with_visitor(parsed).select("visitor_id", "ip1", "agent").distinct()


def visitor_dimension(pairs: DataFrame, ranges: DataFrame, countries: DataFrame) -> DataFrame:
    """Country and agent families per visitor: one lookup per distinct
    address and one classification per distinct agent of ``pairs``."""
    geo = geolocate_ips(pairs.select(F.col("ip1").alias("ip")).distinct(), ranges, countries)
    families = classify_agents(pairs.select("agent").distinct())
    return (
        pairs.join(geo.select(F.col("ip").alias("ip1"), "cca3"), "ip1", "left")
        .join(families, "agent")
        .select("visitor_id", "cca3", "browser_family", "os_family")
    )


def attach_visitors(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Visits: parsed rows with both keys, joined to the visitor dimension
    on the visitor id. Keying the join on the visitor rather than the
    address spreads a shared gateway address across many keys; adaptive
    execution splits any remaining hot partition."""
    return _with_visitor(parsed).join(dim, "visitor_id").select(
        "visitor_id", "cca3", "event_time", "browser_family", "os_family",
        "endpoint", "referrer", "method", "response_code", "content_size",
    )


def enrich_visits(parsed: DataFrame, ranges: DataFrame, countries: DataFrame) -> DataFrame:
    """Visits with visitor id, country and agent families, as one lazy plan
    (the log job writes the intermediate tables instead; see
    :func:`ingest_weblog`)."""
    return attach_visitors(parsed, visitor_dimension(visitor_pairs(parsed), ranges, countries))


def browser_report(visits: DataFrame, k: int | None = 10) -> DataFrame:
    """Distinct visitors and events per browser family; the top ``k`` by
    visitors (ties by family name) or all groups when ``k`` is None."""
    g = visits.groupBy("browser_family").agg(
        F.count_distinct("visitor_id").alias("users"), F.count(F.lit(1)).alias("events")
    )
    return top_k(g, "users", k, ["browser_family"]) if k else g


def os_report(visits: DataFrame, k: int = 10) -> DataFrame:
    """Distinct visitors per OS family, top ``k``."""
    g = visits.groupBy("os_family").agg(F.count_distinct("visitor_id").alias("users"))
    return top_k(g, "users", k, ["os_family"])


def country_report(visits: DataFrame) -> DataFrame:
    """Distinct visitors per three-letter country code, NULL group included."""
    return visits.groupBy("cca3").agg(F.count_distinct("visitor_id").alias("users"))


def hourly_profile(visits: DataFrame) -> DataFrame:
    """Visits per UTC hour of day, ascending; empty hours absent."""
    return (
        visits.groupBy(F.expr("CAST(pmod(floor(unix_seconds(event_time) / 3600), 24) AS int)").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("hour")
    )


def approx_browser_report(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`browser_report` for every family, with visitors estimated
    by HyperLogLog++ (relative standard deviation ``rsd``): one fixed-size
    sketch per group instead of a shuffle of every distinct visitor."""
    return visits.groupBy("browser_family").agg(
        F.approx_count_distinct("visitor_id", rsd).alias("users"), F.count(F.lit(1)).alias("events")
    )


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weblog_lines", ["log_file", "line"])


# Tables written by the log job, per (application, input folder): the
# reports of one session read the same parsed and visits tables instead of
# parsing the raw lines again.
_INGESTED: dict = {}


def _ingested(spark: SparkSession, root: str) -> dict[str, str]:
    key = input_state(spark, root, "weblog_lines", "ip_ranges", "country_codes")
    if key not in _INGESTED:
        _INGESTED[key] = ingest_weblog(spark, root, work_path(spark, "weblog"))
    return _INGESTED[key]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return read_parsed_log(spark, _ingested(spark, root)["parsed"])


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_ingested(spark, root)["visits"])


def ingest_weblog(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The whole log job: parse ``weblog_lines`` into ``out/parsed`` (with the
    quarantine in the same table), write the visitor dimension
    (``out/visitors``: country and agent families per visitor id), then the
    enriched visits (``out/visits``). A rerun replaces every table.

    Parsing is written out before anything filters on it: a filter over
    parsed fields would otherwise be pushed below the parse and repeat its
    regular expressions."""
    parsed_path = write_parsed_log(_lines(spark, root), f"{out}/parsed")
    parsed = read_parsed_log(spark, parsed_path)
    # The distinct pairs are written once, so the address and agent lookups
    # read this small table instead of scanning the parsed log again each.
    visitor_pairs(parsed).write.mode("overwrite").parquet(f"{out}/pairs")
    dim = visitor_dimension(
        spark.read.parquet(f"{out}/pairs"),
        read_table(spark, root, "ip_ranges", ["ip_from", "ip_to", "cca2"]),
        read_table(spark, root, "country_codes", ["country_name", "cca2", "cca3"]),
    )
    dim.write.mode("overwrite").parquet(f"{out}/visitors")
    attach_visitors(parsed, spark.read.parquet(f"{out}/visitors")).write.mode("overwrite").parquet(f"{out}/visits")
    return {"parsed": parsed_path, "visitors": f"{out}/visitors", "visits": f"{out}/visits"}


def weblog_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed access-log rows, from the table the log job wrote."""
    return _parsed(spark, root)


def weblog_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines no layout accepts, from the quarantine the log job wrote."""
    return read_quarantine(spark, _ingested(spark, root)["parsed"])


def ip_geolocate(spark: SparkSession, root: str) -> DataFrame:
    """Country of every distinct client address (``ip1``) in the parsed log."""
    ips = _parsed(spark, root).where(F.col("ip1").isNotNull()).select(F.col("ip1").alias("ip")).distinct()
    return geolocate_ips(
        ips,
        read_table(spark, root, "ip_ranges", ["ip_from", "ip_to", "cca2"]),
        read_table(spark, root, "country_codes", ["country_name", "cca2", "cca3"]),
    )


def agent_families(spark: SparkSession, root: str) -> DataFrame:
    """Browser and OS family of every distinct agent text in the parsed log."""
    agents = _parsed(spark, root).where(F.col("agent").isNotNull()).select("agent").distinct()
    return classify_agents(agents)


def weblog_enrich_visits(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole log job (once per session and input) and return the
    visits table it wrote."""
    return _visits(spark, root)


def users_by_browser(spark: SparkSession, root: str) -> DataFrame:
    """Top ten browser families by distinct visitors, with events."""
    return browser_report(_visits(spark, root), 10)


def users_by_os(spark: SparkSession, root: str) -> DataFrame:
    """Top ten OS families by distinct visitors."""
    return os_report(_visits(spark, root), 10)


def users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per country, unknown country included."""
    return country_report(_visits(spark, root))


def events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Visits per hour of day."""
    return hourly_profile(_visits(spark, root))


def weblog_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visitor sessions split at gaps longer than thirty minutes."""
    return sessionize(_visits(spark, root), "visitor_id", "event_time", SESSION_GAP_SECONDS, "endpoint")


def approx_users_by_browser(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors and exact events for every browser family."""
    return approx_browser_report(_visits(spark, root))


def endpoint_report(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints with the most visits, with distinct visitors;
    ties by endpoint. NULL endpoints are not counted."""
    g = visits.where(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("users")
    )
    return top_k(g, "visits", k, ["endpoint"])


def top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Top ten endpoints by visits, with distinct visitors."""
    return endpoint_report(_visits(spark, root), 10)


RETURN_DAYS = 7


def retention_report(visits: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per UTC day: distinct visitors, and how many of them come back within the
    next ``days`` days. A visitor has one row per day here, however many visits."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    seen = visits.select("visitor_id", day.alias("day")).where("day IS NOT NULL").distinct()
    following = F.lead("day").over(Window.partitionBy("visitor_id").orderBy("day"))
    back = seen.select("day", F.coalesce(F.datediff(following, "day") <= days, F.lit(False)).alias("back"))
    return back.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("back").alias("returned"), F.avg(F.col("back").cast("double")).alias("share")
    )


def weblog_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's visitors seen again within seven days."""
    return retention_report(_visits(spark, root))


def referring_site(referrer: str) -> str:
    """Host of a referrer in lower case, ``direct`` where it names none."""
    host = re.split("[/?#]", referrer.partition("://")[2], maxsplit=1)[0]
    return host.encode().lower().decode() or "direct"


def weblog_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per referring site, and the share that ends in a checkout.

    Leaves the view ``visits`` and the function ``referring_site`` in the
    session, for further SQL on the same visits."""
    _visits(spark, root).createOrReplaceTempView("visits")
    checkout = "method = 'POST' AND response_code < 400 AND substring_index(endpoint, '?', 1) = '/checkout'"
    sessions = sessionize(spark.table("visits"), "visitor_id", "event_time", SESSION_GAP_SECONDS, extremes={
        "first_event": (F.min, F.struct("event_time", null_to_empty("referrer").alias("referrer"))),
        "converted": (F.max, F.coalesce(F.expr(checkout), F.lit(False))),
    })
    sourced = map_distinct(sessions.select("first_event.referrer", "converted"), "referrer", referring_site, "referring_site")
    return sourced.groupBy(F.col("referring_site").alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted"), F.avg(F.col("converted").cast("double")).alias("rate")
    )


def page_flow(visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves from page to page within sessions, with their share of all moves from
    that page. The move to NULL is the end of a session. A page is an endpoint
    without its query string; events at equal times follow each other by page.

    Events less than a gap apart are in one session, so moves are first found
    within slots of ``gap_seconds``. Only the first and last event of each slot are
    then compared over a visitor's whole time, however many events a visitor has."""
    gap = gap_seconds * 1_000_000
    at = F.struct(F.unix_micros("event_time").alias("t"), F.substring_index("endpoint", "?", 1).alias("page"))
    events = visits.select("visitor_id", at.alias("at")).withColumn("slot", F.floor(F.col("at.t") / F.lit(gap)))
    following = F.lead("at").over(Window.partitionBy("visitor_id", "slot").orderBy("at"))
    inside = events.withColumn("next", following).where("next IS NOT NULL")
    edges = events.groupBy("visitor_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    later = F.lead("first").over(Window.partitionBy("visitor_id").orderBy("slot"))
    between = edges.withColumn("next", later).withColumn("next", F.when(F.col("next.t") - F.col("at.t") <= gap, F.col("next")))
    moves = (
        inside.select("at", "next").unionByName(between.select("at", "next"))
        .groupBy(F.col("at.page").alias("from_page"), F.col("next.page").alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def weblog_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors go next from each page, and the pages where they leave."""
    return page_flow(_visits(spark, root))
