"""Queries that backfill the streaming jobs from the stored tables.

Each query replays its input to the job in several batches. The job is stopped after each batch
and resumed from its checkpoint, and the query returns the job's output table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wakeledger.plans.history import import_history
from wakeledger.sources.inputs import Deliveries, ReportDatabase
from wakeledger.sources.markers import CONTROL_FEED, INCREMENT_FEED
from wakeledger.sources.scratch import scratch_folder
from wakeledger.sources.tables import read_validated, read_table, read_tables
from wakeledger.sources.warehouse import Warehouse
from wakeledger.streaming.consumption import BoilerAlerts, BoilerWindows, MachinesPerDay
from wakeledger.streaming.enrichment import EnrichedReports
from wakeledger.streaming.reports import PropellingTotals, ReportingGaps
