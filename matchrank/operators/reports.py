"""Scorers' reports from the result feed: new games, corrections and cancellations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from matchrank.functions.parsing import parse_date
from matchrank.operators.validation import with_empty_as_null, with_scores
from matchrank.sources.tables import GAME_COLUMNS, SCHEMAS

QUARANTINE_SCHEMA = f"{SCHEMAS['result_feed']}, reason STRING"
TYPED_REPORT_SCHEMA = (
    "report_id BIGINT, game_id BIGINT, kind STRING, reported_at TIMESTAMP, played_on DATE, "
    "home_id BIGINT, away_id BIGINT, home_score DOUBLE, away_score DOUBLE, is_late BOOLEAN"
)

_LATE_THRESHOLD_MICROS = 3_600 * 1_000_000


def valid_reports(feed: DataFrame) -> DataFrame:
    """Return the reports with a valid ``kind`` and non-null ``game_id`` and ``reported_at``."""
    return feed.filter(_rejection_reason().isNull())


def invalid_reports(feed: DataFrame) -> DataFrame:
    """Return the reports that fail validation, unchanged except for an added rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def typed_reports(feed: DataFrame) -> DataFrame:
    """Add parsed scores, ``played_on``, and an ``is_late`` flag for reports received over an hour after being sent."""
    is_late = expr(
        f"unix_micros(received_at) - {_LATE_THRESHOLD_MICROS} > unix_micros(reported_at)"
    )
    return with_scores(feed).withColumns(
        {"played_on": parse_date(col("game_date")), "is_late": is_late}
    )


def latest_reports(feed: DataFrame) -> DataFrame:
    """Return the latest valid report for each game by ``reported_at``.

    Ties go to the higher ``report_id``. ``is_void`` marks cancellations.
    """
    report = struct(
        "reported_at", "report_id", expr("kind = 'void' AS is_void"), *GAME_COLUMNS
    )
    latest = (
        with_empty_as_null(valid_reports(feed))
        .groupBy("game_id")
        .agg(F.max(report).alias("report"))
    )
    return latest.select("game_id", "report.*")


def _rejection_reason() -> Column:
    return expr("""CASE
            WHEN kind IS NULL OR kind NOT IN ('result', 'void') THEN 'bad_kind'
            WHEN game_id IS NULL THEN 'missing_game_id'
            WHEN reported_at IS NULL THEN 'missing_reported_at' END""")
