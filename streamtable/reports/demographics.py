"""Demographic reports: user location, age distribution and sign-up growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    row_number,
    trim,
    unix_date,
    upper,
    when,
)

from streamtable.functions.payloads import int_value, string_value
from streamtable.functions.text import (
    substring_after_last,
    normalize_text,
    null_if_empty,
)
from streamtable.functions.times import utc_date
from streamtable.operators.joins import with_group_total
from streamtable.operators.places import with_location
from streamtable.operators.records import with_payload
from streamtable.operators.writes import get_first_writes, get_latest_writes

MAX_AGE = 120
AGE_BAND_YEARS = 10


def compute_demographic_shares(writes: DataFrame) -> DataFrame:
    """Compute stored user counts and shares by gender, by city and by email domain, ignoring case."""
    dimensions = {
        "gender": normalize_text("gender"),
        "city": _extract_city(),
        "mail_domain": normalize_text(substring_after_last(col("email"), "@")),
    }
    counts = (
        get_latest_writes(writes, "gender", "address", "email")
        .withColumns(dimensions)
        .unpivot([], list(dimensions), "dimension", "dim_value")
        .groupBy("dimension", "dim_value")
        .agg(count("*").alias("n_users"))
    )
    return with_group_total(counts, "n_users", ["dimension"]).select(
        *counts.columns, (col("n_users") / col("total")).alias("share")
    )


def cube(writes: DataFrame, post_codes: DataFrame) -> DataFrame:
    """Count sign-ups and distinct emails for every grouping set of day, region and gender.

    An email that occurs in a single cell counts once in every rollup of that cell, so these can be
    summed. Only the few multi-cell emails need a distinct count across all eight grouping sets.
    """
    dimensions = ["ingest_date", "region_name", "gender"]
    users = get_latest_writes(writes, "created_at", "post_code", "gender", "email")
    email_counts = (
        with_location(users, post_codes)
        .withColumn("ingest_date", utc_date("created_at"))
        .groupBy(*dimensions, "email")
        .count()
        .withColumn("n_cells", count("*").over(Window.partitionBy("email")))
    )
    is_multi_cell = col("n_cells") > 1
    cells = email_counts.groupBy(
        *dimensions, when(is_multi_cell, col("email")).alias("spread")
    ).agg(
        F.sum("count").alias("n_signups"),
        count_if(~is_multi_cell & isnotnull("email")).alias("n_single"),
    )
    totals = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("n_signups").alias("n_signups"),
        (F.sum("n_single") + count_distinct("spread")).alias("n_emails"),
    )
    return totals.select("rollup_level", *dimensions, "n_signups", "n_emails")


def build_age_pyramids(messages: DataFrame) -> DataFrame:
    """Count typed profiles by nationality, gender and 10-year age band, with shares per nationality."""
    parsed = with_payload(
        messages, dict.fromkeys(["nationality", "gender", "age"], "variant")
    )
    age = int_value(col("payload.age"))
    profiles = parsed.filter(isnotnull("payload")).select(
        upper(null_if_empty(trim(string_value(col("payload.nationality"))))).alias(
            "nationality"
        ),
        normalize_text(string_value(col("payload.gender"))).alias("gender"),
        when(age.between(0, MAX_AGE), age).alias("age"),
    )
    age_band = (col("age") - col("age") % AGE_BAND_YEARS).alias("age_band")
    counts = profiles.groupBy("nationality", "gender", age_band).agg(
        count("*").alias("n_profiles"), avg("age").alias("mean_age")
    )
    share = (col("n_profiles") / col("total")).alias("share")
    return with_group_total(counts, "n_profiles", ["nationality"]).select(
        "nationality", "gender", "age_band", "n_profiles", share, "mean_age"
    )


def find_top_domains(writes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` email domains per city by distinct emails, breaking ties by name."""
    users = get_latest_writes(writes, "address", "email").select(
        _extract_city().alias("city"), normalize_text("email").alias("email")
    )
    counts = (
        users.withColumn(
            "mail_domain", null_if_empty(substring_after_last(col("email"), "@"))
        )
        .dropna()
        .groupBy("city", "mail_domain")
        .agg(count_distinct("email").alias("n_emails"))
    )
    # Spark pushes the rank limit down into each task before shuffling by city.
    rank_window = Window.partitionBy("city").orderBy(desc("n_emails"), "mail_domain")
    rank_no = row_number().over(rank_window).alias("rank_no")
    return counts.select("city", rank_no, "mail_domain", "n_emails").filter(
        col("rank_no") <= top_n
    )


def compute_signup_growth(writes: DataFrame) -> DataFrame:
    """Compute daily sign-ups, their 7-day moving average, and new, returning and cumulative users.

    Sign-ups are pre-aggregated by day and user, so each window partition has one row per day.
    """
    day = col("ingest_date")
    has_email = isnotnull("person")
    daily_user_signups = (
        get_first_writes(writes, "created_at", "email")
        .groupBy(
            utc_date("created_at").alias("ingest_date"),
            normalize_text("email").alias("person"),
        )
        .count()
        .withColumn("first_date", F.min(day).over(Window.partitionBy("person")))
    )
    daily_counts = daily_user_signups.groupBy("ingest_date").agg(
        F.sum("count").alias("n_signups"),
        count_if(has_email & (day == col("first_date"))).alias("n_new"),
        count_if(has_email & (day > col("first_date"))).alias("n_returning"),
    )
    date_window = Window.orderBy(unix_date(day))
    return daily_counts.withColumns(
        {
            "total_people": F.sum("n_new").over(date_window),
            "avg_signups_7d": F.sum("n_signups").over(date_window.rangeBetween(-6, 0))
            / 7,
        }
    )


def _extract_city() -> Column:
    return normalize_text(substring_after_last(col("address"), ","))
