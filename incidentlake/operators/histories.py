"""Histories: every version of the staged incidents, and the way of cases from outcome to outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.stats import percent_half_up
from incidentlake.functions.text import null_if_missing
from incidentlake.operators.cleaning import keyed_row_counts, outcome_rows, place_rows
from incidentlake.operators.manifest import accepted_archives, data_files
from incidentlake.schemas import MIN_KEYED_ROWS, OUTCOMES_KIND, PLACE_COLUMNS, STREET_KIND
from incidentlake.sources.deliveries import Deliveries


def street_file_periods(deliveries: Deliveries, min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """When each street file was the current version of its path: member_id, source_month, since, until.

    A file counts from its arrival until the next delivery of its path, or for good (NULL).
    Of the versions that arrive at one moment, only the winner has a period. Files with
    fewer than ``min_rows`` keyed rows hold no staged rows and are left out.
    """
    files = data_files(deliveries.members).join(accepted_archives(deliveries), "archive_id").where(F.col("kind") == STREET_KIND)
    return _file_periods(files, F.col("received_at"), deliveries.street_records, min_rows)


def _file_periods(files: DataFrame, moment: Column, records: DataFrame, min_rows: int) -> DataFrame:
    winners = files.groupBy("member_path", moment.alias("since")).agg(
        F.max(F.struct("archive_id", "member_id", F.col("folder").alias("source_month"))).alias("v")
    )
    periods = winners.withColumn("until", F.lead("since").over(Window.partitionBy("member_path").orderBy("since")))
    kept = keyed_row_counts(records).where(F.col("keyed_rows") >= min_rows).select("member_id")
    return periods.select("v.member_id", "v.source_month", "since", "until").join(kept, "member_id", "left_semi")


def incident_versions(deliveries: Deliveries) -> DataFrame:
    """Every distinct staged incident row with the periods in which it was valid, and how often it stood then.

    Each file adds its rows when it arrives and takes them away when it is replaced. Rows
    that a new version of a file repeats cancel out, so only real changes start a period.
    Adds copies, valid_from and valid_to (NULL while the row is valid) to the staged columns.
    Repeated lines are summed before the window, which sees one row per change.
    """
    row = [*PLACE_COLUMNS, "source_month"]
    rows = place_rows(deliveries, street_file_periods(deliveries), "since", "until")
    change = F.explode(F.array(F.struct(F.col("since").alias("moment"), F.lit(1).alias("n")), F.struct(F.col("until").alias("moment"), F.lit(-1).alias("n"))))
    changes = (
        rows.select(*row, change.alias("change"))
        .where("change.moment IS NOT NULL")
        .groupBy(*row, F.col("change.moment").alias("valid_from"))
        .agg(F.sum("change.n").alias("n"))
        .where("n <> 0")
    )
    in_time = Window.partitionBy(*row).orderBy("valid_from")
    return (
        changes.withColumn("copies", F.sum("n").over(in_time))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .where("copies > 0")
        .select(*row, "copies", "valid_from", "valid_to")
    )


def incidents_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The staged incident rows as they stood at ``moment``, from the result of ``incident_versions``."""
    valid = versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return valid.withColumn("copies", F.explode(F.expr("sequence(1, copies)"))).select(*PLACE_COLUMNS, "source_month")


def _comings_and_goings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """When each distinct row appeared (change 1) and went (-1), from rows with their since and until."""
    ends = F.array(F.struct(F.col("since").alias("moment"), F.lit(1).alias("n")), F.struct(F.col("until").alias("moment"), F.lit(-1).alias("n")))
    changes = rows.select(*keys, F.inline(ends)).where("moment IS NOT NULL").groupBy(*keys, "moment").agg(F.sum("n").alias("n")).where("n <> 0")
    in_time = Window.partitionBy(*keys).orderBy("moment")
    stands = changes.withColumn("stands", (F.sum("n").over(in_time) > 0).cast("int"))
    return stands.withColumn("change", F.col("stands") - F.lag("stands", 1, 0).over(in_time)).where("change <> 0").drop("n", "stands")


def crime_type_history(deliveries: Deliveries, verdicts: DataFrame, archives: DataFrame, min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """The crime-type statistic as it stood after each of ``archives``: archive_id, crimeType, cases, percent.

    ``verdicts`` holds the archive_id, received_at and accepted of all archives so far,
    ``archives`` the archive_id and received_at of those to report. All of them are
    reported together: an incident counts once per change of its merged rows, not once per archive.
    """
    moment = F.struct("received_at", "archive_id")
    files = data_files(deliveries.members).join(verdicts.where("accepted").select("archive_id", "received_at"), "archive_id")
    street = _file_periods(files.where(F.col("kind") == STREET_KIND), moment, deliveries.street_records, min_rows)
    other = _file_periods(files.where(F.col("kind") == OUTCOMES_KIND), moment, deliveries.outcome_records, min_rows)
    pair = ["crime_id", "crime_type"]
    places = _comings_and_goings(place_rows(deliveries, street, "since", "until"), list(PLACE_COLUMNS)).select(*pair, "moment", "change")
    outcomes = _comings_and_goings(outcome_rows(deliveries, other, "since", "until"), ["crime_id", "outcome_type"])
    per_id = outcomes.groupBy("crime_id", "moment").agg(F.sum("change").alias("outcomes"))
    steps = (
        places.withColumn("outcomes", F.lit(0))
        .unionByName(places.select(*pair).distinct().join(per_id, "crime_id").withColumn("change", F.lit(0)))
        .groupBy(*pair, "moment").agg(F.sum("change").alias("places"), F.sum("outcomes").alias("outcomes"))
    )
    # An incident has a merged row for each pair of a place row and an outcome, or its place rows alone.
    in_time = Window.partitionBy(*pair).orderBy("moment")
    cases = F.sum("places").over(in_time) * F.greatest(F.sum("outcomes").over(in_time), F.lit(1))
    changes = (
        steps.withColumn("cases", cases)
        .withColumn("change", F.col("cases") - F.lag("cases", 1, 0).over(in_time))
        .groupBy(F.col("crime_type").alias("crimeType"), "moment").agg(F.sum("change").alias("change"))
    )
    reported = archives.select("archive_id", moment.alias("moment"), F.lit(0).alias("change"))
    grid = changes.select("crimeType").distinct().crossJoin(reported)
    so_far = F.sum("change").over(Window.partitionBy("crimeType").orderBy("moment"))
    return (
        grid.unionByName(changes, allowMissingColumns=True)
        .withColumn("cases", so_far)
        .where("archive_id IS NOT NULL AND cases > 0")
        .select("archive_id", "crimeType", "cases", percent_half_up("cases", F.sum("cases").over(Window.partitionBy("archive_id"))).alias("percent"))
    )


def case_pathways(outcome_log: DataFrame) -> DataFrame:
    """How often, and after how many days, one outcome of an incident follows another.

    Outcomes stand in order of their date, then of their text; entries equal in incident,
    outcome and date count once, incomplete ones not at all. An incident's last outcome
    leads to NULL. The median is exact and taken from the number of steps per
    duration, so a frequent step is never gathered in one task.
    """
    entries = outcome_log.select(
        null_if_missing("crime_id").alias("crime_id"), null_if_missing("outcome_type").alias("from_outcome"), F.col("outcome_date").alias("day")
    )
    in_order = Window.partitionBy("crime_id").orderBy("day", "from_outcome")
    steps = (
        entries.dropna().distinct()
        .withColumn("to_outcome", F.lead("from_outcome").over(in_order))
        .withColumn("days", F.date_diff(F.lead("day").over(in_order), "day"))
    )
    per_duration = steps.groupBy("from_outcome", "to_outcome", "days").agg(F.count("*").alias("n"))
    pairs = per_duration.groupBy("from_outcome", "to_outcome").agg(
        F.sum("n").alias("steps"), F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days")
    )
    share = F.col("steps") / F.sum("steps").over(Window.partitionBy("from_outcome"))
    return pairs.select("from_outcome", "to_outcome", "steps", share.alias("share"), "median_days")
