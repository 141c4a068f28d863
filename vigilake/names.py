"""Column names, table names and coded values shared across the library."""

REPORT_KEY = "mdr_report_key"
TEXT_KEY = "mdr_text_key"

# Each source file is one partition. Data and metadata tables use different column names for it.
PARTITION_COLUMN = "_partition"
PARTITION_ID = "partition_id"

# Star schema tables.
EVENTS = "fact_adverse_event"
DEVICES = "dim_device"
NARRATIVES = "event_narrative"
PATIENTS = "patient_outcome"
PROBLEMS = "bridge_device_problem"
STAR_TABLES = (EVENTS, DEVICES, NARRATIVES, PATIENTS, PROBLEMS)

# Partition load statuses recorded in the ledger.
LOADED = "LOADED"
FAILED = "FAILED"
PENDING = "PENDING"

# Text type of the segment containing the reporter's description of the event.
DESCRIPTION_TEXT_TYPE = "Description of Event or Problem"
