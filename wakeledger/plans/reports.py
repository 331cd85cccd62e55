"""Filter noon reports and aggregate their readings to one value per report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from wakeledger.functions.numbers import is_finite
from wakeledger.functions.text import is_in_exact

# Event type codes of the reports used by the cylinder-oil jobs.
EVENT_TYPES = ("5", "6", "10", "13", "16")

# Sort order for a vessel's reports: by time, with the event id as tiebreaker.
REPORT_ORDER = ("reporttime", "eventid")

# Join key between feed-rate readings and reports: same vessel and exactly the same time.
FEED_KEY = ["imono", "reporttime"]


def filter_by_event_type(
    noon_reports: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return the reports whose event type exactly matches one of ``event_types``."""
    return noon_reports.filter(is_in_exact(col("eventtype"), event_types))


def filter_with_vessel_and_time(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null IMO number and report time."""
    return reports.filter("imono IS NOT NULL AND reporttime IS NOT NULL")


def get_max_engine_outputs(engine_info: DataFrame) -> DataFrame:
    """Return the maximum finite engine reading per ``eventid`` as ``output``."""
    readings = engine_info.filter(is_finite("aveoutput"))
    return readings.groupBy("eventid").agg(F.max("aveoutput").alias("output"))


def compute_mean_feed_rates(feed_rate: DataFrame) -> DataFrame:
    """Return the mean of the finite feed-rate readings per vessel and time as ``rate``."""
    return (
        feed_rate.filter(is_finite("qa")).groupBy(FEED_KEY).agg(avg("qa").alias("rate"))
    )
