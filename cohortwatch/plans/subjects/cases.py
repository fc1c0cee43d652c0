"""Case listings and subject profiles for medical review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.functions.flags import is_fatal, is_serious, led_to_discontinuation
from cohortwatch.functions.subjects import study_day
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join, split_skewed_groups
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import stage

# JSON Lines. Rows are space-separated and contain explicit line breaks, so that one record can span multiple rows.
PROFILES = Table("profiles", format="text", options=(("lineSep", " "),))

# Listing categories, most serious first.
CATEGORIES = ("death", "serious", "discontinuation")

TIMELINE_FIELDS = (
    "row_id",
    "pt",
    "start_date",
    "end_date",
    "severity_label",
    "outcome",
)

_SUBJECT_COLUMNS = ("subject_id", "study_id", "sex", "age", "dose_mg")
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def significant_events(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """List each study's deaths, other serious events and discontinuations, numbered in that order.

    ``study_day`` is 1 on the day of the first dose and -1 on the day before; there is no day 0.
    """
    category_rank = (
        F.when(is_fatal(), 1).when(is_serious(), 2).when(led_to_discontinuation(), 3)
    )
    events = records.where(is_fatal() | is_serious() | led_to_discontinuation()).select(
        *(
            "row_id",
            "study_id",
            "subject_id",
            "randomisation_id",
            "pt",
            "start_date",
            "narrative",
        ),
        category_rank.alias("gravity"),
    )
    sort_keys = [
        F.asc_nulls_last(name)
        for name in ("gravity", "randomisation_id", "start_date", "row_id")
    ]
    subject_attrs = subjects.select("subject_id", "sex", "age", "first_dose_date")
    return skew_aware_join(
        number_rows(events, sort_keys, ["study_id"]),
        subject_attrs,
        "subject_id",
        "left",
    ).select(
        *("row_id", "study_id", "row_no"),
        F.element_at(F.lit(list(CATEGORIES)), F.col("gravity")).alias("category"),
        *("randomisation_id", "sex", "age", "pt", "start_date"),
        study_day("start_date").alias("study_day"),
        "narrative",
    )


def write_profiles(subjects: DataFrame, records: DataFrame, store: Store) -> DataFrame:
    """Write one JSON record per subject, with a ``timeline`` of their events sorted by start date, nulls last.

    Each subject is one line of ``PROFILES``, readable by ``spark.read.json`` or any JSON Lines reader. If a subject has
    too many events to collect, they are range-sorted into chunks, which are streamed into that line. Only the returned
    DataFrame ever holds such a timeline as a single value.
    """
    event = F.struct(*TIMELINE_FIELDS).alias("event")
    entries = filter_coded_events(records).select(
        "subject_id",
        F.struct(F.isnull("start_date"), "start_date", event).alias("entry"),
    )
    unskewed, skewed = split_skewed_groups(entries, ["subject_id"])
    timeline = F.sort_array(F.collect_list("entry"))["event"].alias("timeline")
    profiles = subjects.select(*_SUBJECT_COLUMNS).join(
        unskewed.groupBy("subject_id").agg(timeline), "subject_id", "left"
    )
    profiles = profiles.withColumn(
        "timeline", F.coalesce("timeline", F.array())
    ).selectExpr(
        *_SUBJECT_COLUMNS,
        "bigint(size(timeline)) AS n_events",
        "bigint(size(array_distinct(timeline.pt))) AS n_terms",
        "timeline",
    )
    if skewed is None:
        store.replace({PROFILES: _add_line_breaks(_json_records(profiles))})
        return profiles

    counts = skewed.groupBy("subject_id").agg(
        F.count("*"), F.count_distinct("entry.event.pt")
    )
    headers = stage(
        subjects.select(*_SUBJECT_COLUMNS).join(
            counts.toDF("subject_id", "n_events", "n_terms"), "subject_id"
        )
    )
    numbered = number_rows(
        skew_aware_join(skewed, headers, "subject_id", "left_semi"),
        ["entry"],
        ["subject_id"],
    )
    chunk_index = F.expr(
        f"(row_no - 1) div {limits.MAX_GROUP_ROWS.of(store.spark)}"
    ).alias("piece")
    chunks = stage(
        numbered.groupBy("subject_id", chunk_index).agg(
            timeline, F.max("row_no").alias("reached")
        )
    )
    profiles = profiles.join(headers, "subject_id", "left_anti")
    store.replace(
        {
            PROFILES: _add_line_breaks(
                _json_records(profiles).union(_json_fragments(headers, chunks))
            )
        }
    )
    full_timeline = F.flatten(
        F.sort_array(F.collect_list(F.struct("piece", "timeline")))["timeline"]
    ).alias("timeline")
    return profiles.union(
        headers.join(chunks.groupBy("subject_id").agg(full_timeline), "subject_id")
    )


def _add_line_breaks(fragments: DataFrame) -> DataFrame:
    """Prepend a line break to each fragment that ``opens`` a record, except the first in each file."""
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    return fragments.select(
        F.concat(F.when(~is_first & F.col("opens"), "\n").otherwise(""), "text").alias(
            "value"
        )
    )


def _json_records(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.lit(True).alias("opens"),
        F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS).alias("text"),
    )


def _json_fragments(headers: DataFrame, chunks: DataFrame) -> DataFrame:
    """Serialize timeline chunks as ordered fragments that concatenate into one JSON record per subject."""
    prefix = F.regexp_replace(
        F.to_json(F.struct(*headers.columns), _KEEP_NULLS_OPTIONS),
        r"}\z",
        ',"timeline":[',
    )
    events_json = F.array_join(
        F.transform("timeline", lambda event: F.to_json(event, _KEEP_NULLS_OPTIONS)),
        ",",
    )
    suffix = F.when(F.col("reached") == F.col("n_events"), "]}").otherwise(",")
    text = F.concat(
        F.when(F.col("piece") == 0, prefix).otherwise(""), events_json, suffix
    )
    fragments = skew_aware_join(chunks, headers, "subject_id").select(
        "subject_id", "piece", text.alias("text")
    )
    return (
        fragments.repartition("subject_id")
        .sortWithinPartitions("subject_id", "piece")
        .selectExpr("piece = 0", "text")
    )
