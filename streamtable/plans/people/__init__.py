"""Plans for demographics and identity resolution of registered users."""

from pyspark.sql import DataFrame, SparkSession

from streamtable.operators.writes import get_latest_writes
from streamtable.reports import demographics, identity
from streamtable.sources.datasets import load


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of stored users by gender, city and email domain."""
    return demographics.compute_demographic_shares(load(spark, data_dir, "user_writes"))


def demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sign-ups by day, region and gender for drill-down analysis."""
    writes = load(spark, data_dir, "user_writes")
    return demographics.cube(writes, load(spark, data_dir, "post_codes"))


def age_bands_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age pyramid for each nationality from the typed profiles."""
    return demographics.build_age_pyramids(load(spark, data_dir, "profile_messages"))


def top_mail_domains_per_city(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Rank the most common email domains in each city."""
    return demographics.find_top_domains(load(spark, data_dir, "user_writes"), top)


def signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily sign-ups, new versus returning users, and user base growth."""
    return demographics.compute_signup_growth(load(spark, data_dir, "user_writes"))


def enrich_users_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add city, region and population to each stored user, keeping unmatched users."""
    users = get_latest_writes(
        load(spark, data_dir, "user_writes"), "email", "post_code"
    )
    return demographics.with_location(users, load(spark, data_dir, "post_codes"))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change history of each user's contact details from repeated sign-ups."""
    return identity.build_contact_history(load(spark, data_dir, "user_writes"))


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the user's post code and region as of the event time."""
    dataset_names = ("user_events", "user_accounts", "user_writes", "post_codes")
    return identity.enrich_events_with_location(
        *[load(spark, data_dir, name) for name in dataset_names]
    )


def match_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate users by fuzzy matching names at the same address."""
    return identity.find_similar_name_pairs(load(spark, data_dir, "user_writes"))


def resolve_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by transitively linking records that share an email or phone number."""
    return identity.resolve_identities(load(spark, data_dir, "user_writes"))
