"""CSV layouts for daily deliveries and imported history files."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from wakeledger import headers, schemas
from wakeledger.functions.times import ISO_DATE_TEXT
from wakeledger.sources.csv_files import CsvLayout


def _drop_batch_date(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != "batch_date"])


DAILY_INPUT_LAYOUTS = {
    "consumption": CsvLayout(
        _drop_batch_date(schemas.CONSUMPTION),
        headers.CONSUMPTION_HEADERS,
        optional=["remarks"],
    ),
    "roster": CsvLayout(_drop_batch_date(schemas.ROSTER), headers.ROSTER_HEADERS),
    "active_voyages": CsvLayout(
        _drop_batch_date(schemas.ACTIVE_VOYAGES), headers.ACTIVE_VOYAGE_HEADERS
    ),
}
LEDGER = CsvLayout(schemas.LEDGER, headers.LEDGER_HEADERS, ["batch_date"])
BOILER_HISTORY = CsvLayout(
    schemas.BOILER_HISTORY, headers.BOILER_HISTORY_HEADERS, ["remarks", "batch_date"]
)


def hours_history(header_overrides: Mapping[str, str] | None = None) -> CsvLayout:
    """Return the 20-column hours history layout, with any site-specific ``header_overrides``."""
    return CsvLayout(
        schemas.extend_schema(schemas.FULL_HOURS_HISTORY, remarks=schemas.TEXT),
        headers.HOURS_HISTORY_HEADERS | dict(header_overrides or {}),
        optional=["remarks"],
        parsers={"delivery_date": ISO_DATE_TEXT.parse},
    )
