"""Patterns of staged incidents in time and place: resolution times, neighbourhoods, near repeats, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.text import is_calendar_month, month_index, null_if_missing
from incidentlake.operators.manifest import current_data_files
from incidentlake.schemas import STREET_KIND
from incidentlake.sources.deliveries import Deliveries

# Outcomes that resolve a case: a charge or a disposal.
RESOLVING_PREFIXES = ("Suspect charged", "Offender ", "Defendant ")
RESOLVING_OUTCOMES = ("Local resolution", "Court result unavailable")

EARTH_RADIUS_M = 6_371_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL as a value of its own; the keys come from ``left``."""
    renamed = right.select(*(F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns))
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*(f"_right_{k}" for k in keys))


def resolution_times(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Months from an incident to its first charge or disposal, per crime type and district.

    An incident counts once in every (crime type, district) that its rows name. The median
    is exact: it is read from the number of incidents per lag, so no group of incidents is
    gathered, however large.
    """
    outcome = F.col("outcome_type")
    resolving = outcome.isin(*RESOLVING_OUTCOMES)
    for prefix in RESOLVING_PREFIXES:
        resolving = resolving | outcome.startswith(prefix)
    reported = places.where(is_calendar_month("month")).groupBy("crime_id").agg(F.min(month_index("month")).alias("reported"))
    resolved = outcomes.where(is_calendar_month("source_month") & resolving).groupBy("crime_id").agg(F.min(month_index("source_month")).alias("resolved"))
    lags = reported.join(resolved, "crime_id").select("crime_id", (F.col("resolved") - F.col("reported")).alias("lag"))

    keys = ["crime_type", "reported_by"]
    per_lag = places.select(*keys, "crime_id").distinct().join(lags, "crime_id", "left").groupBy(*keys, "lag").agg(F.count("*").alias("n"))
    known = F.when(F.col("lag").isNotNull(), F.col("n"))
    group = Window.partitionBy(*keys)
    up_to = F.sum(known).over(group.orderBy(F.col("lag").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = per_lag.withColumn("up_to", up_to).withColumn("total", F.sum(known).over(group))
    return ranked.groupBy(F.col("crime_type"), F.col("reported_by").alias("districtName")).agg(
        F.sum("n").alias("incidents"),
        F.coalesce(F.sum(known), F.lit(0)).alias("resolved"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum(known)).alias("mean_months"),
        # The middle two are the first lags that reach half of all incidents, and one more than half.
        ((F.min(F.when(F.expr("2 * up_to >= total"), F.col("lag"))) + F.min(F.when(F.expr("2 * up_to >= total + IF(total % 2 = 0, 2, 0)"), F.col("lag")))) / 2)
        .cast("double").alias("median_months"),
    )


def neighbourhood_profile(deliveries: Deliveries) -> DataFrame:
    """Incidents of each small area, those without a crime id included.

    Reads the current version of every street file as staging does, but keeps rows
    without a crime id (anti-social behaviour has none) and files with few rows. Areas are
    ranked within their district by incidents, ties sharing a rank; rows without an area
    code take no rank.
    """
    names = ("crime_id", "reported_by", "lsoa_code", "lsoa_name", "crime_type")
    files = current_data_files(deliveries, STREET_KIND).select("member_id")
    rows = deliveries.street_records.join(files, "member_id", "left_semi").select(*(null_if_missing(c).alias(c) for c in names))
    keyless = F.count_if(F.col("crime_id").isNull())
    incidents = keyless + F.count_distinct("crime_id")
    area = ["reported_by", "lsoa_code"]
    areas = rows.groupBy(*area).agg(F.min("lsoa_name").alias("lsoa_name"), incidents.alias("incidents"), keyless.alias("keyless"))
    types = rows.where("crime_type IS NOT NULL").groupBy(*area, "crime_type").agg(incidents.alias("n"))
    top = types.groupBy(*area).agg(F.min(F.struct((-F.col("n")).alias("n"), "crime_type")).alias("top"))
    has_code = F.col("lsoa_code").isNotNull()
    place = F.rank().over(Window.partitionBy("reported_by", has_code).orderBy(F.col("incidents").desc()))
    return null_safe_join(areas, top, area, "left").select(
        F.col("reported_by").alias("districtName"), "lsoa_code", "lsoa_name", "incidents", "keyless",
        F.col("top.crime_type").alias("top_crime_type"), F.when(has_code, place).alias("district_rank"),
    )


def near_repeats(places: DataFrame, within_m: tuple[int, ...] = (100, 200, 400), lag_months: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """How often incidents of one type happen close together in place and time, against chance.

    Locations become points on a sphere, in cubes a little wider than the largest distance. A
    point meets those of its own cube and of the neighbouring ones, so all near pairs meet
    once. They are counted as they meet and never written out. Incidents of one month at
    one location are one row with a count. A crowded cube is split by adaptive execution
    when it skews the join.

    ``expected`` is the number of pairs if place and time were unrelated; it needs only the
    number of incidents per month besides.
    """
    valid = F.col("crime_type").isNotNull() & is_calendar_month("month") & (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)
    incidents = places.where(valid).groupBy("crime_type", "crime_id").agg(
        F.min(F.struct("month", "longitude", "latitude")).alias("at"))
    spots = (
        incidents.select("crime_type", month_index(F.col("at.month")).alias("m"), F.radians("at.longitude").alias("lon"), F.radians("at.latitude").alias("lat"))
        .groupBy("crime_type", "m", "lon", "lat").agg(F.count("*").alias("n"))
    )
    side = max(within_m) * 1.001
    cube = {
        "x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat"),
    }
    spots = spots.select("*", *(F.floor(v * F.lit(EARTH_RADIUS_M / side)).alias(c) for c, v in cube.items()))
    # Half of the neighbours: each pair of cubes is joined once. Pairs within a cube come twice.
    steps = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if (a, b, c) >= (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip("abc", s, strict=True)), F.lit(2 if any(s) else 1).alias("w")) for s in steps)))
    visits = spots.withColumn("s", step).select(
        "crime_type", *((F.col(c) + F.col(f"s.{k}")).alias(c) for c, k in zip("xyz", "abc", strict=True)),
        F.col("s.w").alias("w"), *(F.col(c).alias(f"{c}2") for c in ("m", "lon", "lat", "n")))
    h = F.pow(F.sin((F.col("lat") - F.col("lat2")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon") - F.col("lon2")) / 2), 2)
    met = spots.join(visits, ["crime_type", "x", "y", "z"]).select(
        "crime_type", F.abs(F.col("m") - F.col("m2")).alias("lag"), (F.col("n") * F.col("n2") * F.col("w")).alias("twice"),
        (2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))).alias("meters"))
    near = met.where(F.col("meters") <= max(within_m)).groupBy("crime_type").agg(*(
        F.coalesce(F.sum(F.when((F.col("meters") <= d) & (F.lit(True) if lag is None else F.col("lag") == lag), F.col("twice"))), F.lit(0)).alias(f"near_{d}_{lag}")
        for d in within_m for lag in (None, *lag_months)))

    months = spots.groupBy("crime_type", "m").agg(F.sum("n").alias("n"))
    later = months.select("crime_type", F.col("m").alias("m2"), F.col("n").alias("n2"))
    n, n2 = (F.col(c).cast("double") for c in ("n", "n2"))
    times = months.join(later, "crime_type").where("m2 >= m").groupBy("crime_type").agg(
        F.sum(F.when(F.expr("m = m2"), F.col("n")).otherwise(0)).alias("total"),
        *(F.sum(F.when(F.col("m2") - F.col("m") == lag, n * (n2 - 1) / 2 if lag == 0 else n * n2).otherwise(0.0)).alias(f"lag_{lag}") for lag in lag_months))

    def pairs(d: int, lag: int | None):
        # An incident meets itself once, at distance and lag 0.
        return (F.col(f"near_{d}_{lag}") - (F.lit(0) if lag else F.col("total"))) / 2

    total = F.col("total").cast("double")
    rows = F.array(*(
        F.struct(F.lit(d).alias("within_m"), F.lit(lag).alias("lag_months"), pairs(d, lag).cast("bigint").alias("pairs"),
                 (pairs(d, None) * F.col(f"lag_{lag}") / (total * (total - 1) / 2)).alias("expected"))
        for d in within_m for lag in lag_months))
    return times.where("total >= 2").join(near, "crime_type").select("crime_type", F.explode(rows).alias("r")).select("crime_type", "r.*")


def month_text(index: str):
    """YYYY-MM of a month index."""
    return F.expr(f"format_string('%04d-%02d', {index} DIV 12, {index} % 12 + 1)")


def _forecast(counts: DataFrame, origin: int, first: int, horizon: int) -> DataFrame:
    """Expected incidents of the ``horizon`` months after ``origin``, from whole years up to it."""
    years = max(1, (origin - first + 1) // 12)
    known = counts.where(F.col("m").between(origin - 12 * years + 1, origin)).withColumn("year", F.floor((F.lit(origin) - F.col("m")) / 12))
    # How a crime type spreads over the year, from all districts together; each year weighs the same.
    by_month = known.groupBy("crime_type", "year", (F.col("m") % 12).alias("calendar")).agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("crime_type", "year"))
    seasons = by_month.withColumn("share", share).groupBy("crime_type", "calendar").agg(
        F.sum("share").alias("shares"))
    weight = known.select("crime_type", "year").distinct().groupBy("crime_type").agg(F.count("*").alias("years"))
    level = known.where("year = 0").groupBy("district", "crime_type").agg(F.sum("n").alias("year_total"))
    ahead = level.withColumn("m", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon)))).withColumn("calendar", F.col("m") % 12)
    seasonal = null_safe_join(null_safe_join(ahead, weight, ["crime_type"]), seasons, ["crime_type", "calendar"], "left")
    return seasonal.select("district", "crime_type", "m", (F.col("year_total") * F.coalesce(F.col("shares"), F.lit(0.0)) / F.col("years")).alias("forecast"))


def incident_forecast(places: DataFrame, horizon: int = 3) -> DataFrame:
    """Incidents expected in the next ``horizon`` months, per district and crime type.

    A group's last twelve months give its level. The seasons come from how its crime type
    spread over the year in all districts together, which small groups alone could not tell.
    ``error`` is the mean absolute error of the same forecast for the last ``horizon`` known months,
    made from the months before them; ``last_year_error`` is that of taking the same
    month of the year before. Both are NULL for groups that had no incidents in the year before.
    Columns: districtName, crime_type, month, forecast, error, last_year_error. Rows without a
    valid month are left out, and so are groups without incidents in the last year.
    """
    counts = (
        places.where(is_calendar_month("month"))
        .groupBy(F.col("reported_by").alias("district"), "crime_type", month_index("month").alias("m"))
        .agg(F.count_distinct("crime_id").alias("n"))
    )
    first, last = counts.agg(F.min("m"), F.max("m")).first()
    if last is None:
        first = last = 0
    keys = ["district", "crime_type"]
    held_back = null_safe_join(_forecast(counts, last - horizon, first, horizon), counts, [*keys, "m"], "left").withColumnRenamed("n", "actual")
    year_before = counts.select(*keys, (F.col("m") + 12).alias("m"), F.col("n").alias("before"))
    tested = null_safe_join(held_back, year_before, [*keys, "m"], "left").fillna(0, ["actual", "before"])
    errors = tested.groupBy(*keys).agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("error"), F.avg(F.abs(F.col("before") - F.col("actual"))).alias("last_year_error"))
    return null_safe_join(_forecast(counts, last, first, horizon), errors, keys, "left").select(
        F.col("district").alias("districtName"), "crime_type", month_text("m").alias("month"), "forecast", "error", "last_year_error")
