"""Small edge-case input tables with ties, duplicates, nulls and malformed values.

All values are synthetic, including the corrupted ones. They are sampled from short lists, so that
collisions that are rare in real data occur in nearly every row.
"""

import math
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

IMO_NUMBERS = [9999999] * 4 + [1, 2, 3, 4, 5, -6, None]
VESSEL_NAMES = ["ALBA"] * 4 + [
    "alba ",
    " ALBA",
    "ÉCLAIR",
    "éclair",
    'B, "C"',
    "missing",
    "",
    None,
]
DIVISIONS = ["Bulk"] * 3 + ["bulk", "Coastal, Short Sea", "", None]
CODES = ["1", "1", "a", "A", "a ", " a", "é", "É", "", None]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, None, 0.0, -1.5]
SPAN_TYPES = [3, 3, 3, 3, 1, None]
SPAN_TIMES = ["00:00:00"] * 5 + [
    "06:30:00",
    "23:59:59.999999",
    "00:00:00.5",
    "12:00:00",
]

# Daylight saving time starts on 10 March in America and on 31 March in Europe.
DAYS = [
    *(date(2024, 1, day) for day in (1, 2, 3, 4, 5, 6, 9)),
    *(date(2024, 3, day) for day in (1, 10, 29, 31)),
    date(2024, 2, 29),
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "11:30:00",
    "12:00:00",
    "12:00:00.25",
    "12:30:00",
]
