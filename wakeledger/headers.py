"""Mappings from column names to the headers of input and exported CSV files.

Offices and dashboards depend on these exact headers, so they must not change.
"""

from wakeledger.schemas import CONSUMPTION_FIELDS

CONSUMPTION_HEADERS = {name: header for name, header, _ in CONSUMPTION_FIELDS}

ROSTER_HEADERS = {"imono": "IMONo", "vessel_name": "VesselName", "division": "Division"}
ACTIVE_VOYAGE_HEADERS = {
    "voyage_id": "VoyageID",
    "voyage_no": "VoyageNo",
    "voyage_status": "Status",
    "vessel_name": "Vessel Name",
}

# In the ledger, MachineID holds a machine count, not an identifier.
LEDGER_HEADERS = {
    "imono": "IMONo",
    "vessel_name": "Vessel Name",
    "division": "Division",
    "reported_name": "VesselName_EO",
    "event_date": "Event Date",
    "machine_count": "MachineID",
    "report_status": "Report Status",
}
BOILER_HISTORY_HEADERS = CONSUMPTION_HEADERS | {"span_time3": "SpanTime3"}
BOILER_REPORT_HEADERS = CONSUMPTION_HEADERS | {
    "span_time": "Span Time",
    "machine_name": "Machine Name",
    "dg_using": "Dg Using",
    "oil_name": "Oil Name",
}

# Hours history columns not listed here use their column name as the header.
HOURS_HISTORY_HEADERS = {
    "vessel_kind": "VesselKind",
    "shipyard": "Shipyard",
    "ownership": "Ownership",
    "charterer": "Charterer",
    "delivery_date": "DeliveryDate",
    "ship_management": "ShipManagement",
    "me_name": "ME_Name",
    "me_type": "ME_Type",
    "feed_rate": "FeedRate",
    "last_span_type": "LastSpanType",
    "prop_hours": "PropHours",
    "hours": "NewPropHours",
    "cumulative_hours": "CumuPropHours",
    "remarks": "Remarks",
}
