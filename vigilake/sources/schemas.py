"""Explicit schemas for the tables the library reads and writes. Schemas are never inferred."""

from vigilake.names import DEVICES, EVENTS, NARRATIVES, PATIENTS, PROBLEMS

RAW = """
    report_key string, payload string, _partition string, _export_date date, _src_file string,
    _loaded_at timestamp_ntz"""

QUARANTINE = f"{RAW}, status string, current_partition string"

MANIFEST_PAGES = "page_id bigint, captured_at timestamp_ntz, raw_manifest string"

MANIFEST_HISTORY = """
    captured_at timestamp_ntz, export_date date, total_records bigint, partition_count bigint,
    recorded_at timestamp_ntz"""

ARCHIVES = "file_url string, http_status int, content binary"

STAGED_LINES = """
    partition_id string, export_date date, src_file string, line_no bigint, line_text string"""

REJECTED_DELIVERIES = """
    partition_id string, export_date date, error_message string, rejected_at timestamp_ntz"""

LEDGER = """
    partition_id string, file_url string, manifest_records bigint, loaded_records bigint,
    export_date date, status string, error_message string, load_ts timestamp_ntz"""

LOAD_OUTCOMES = f"outcome_id bigint, {LEDGER}"

PROGRESS = "_partition string, version string, recorded_at timestamp_ntz"

STAR = {
    EVENTS: """
        mdr_report_key string, event_type string, report_source_code string, source_type string,
        reporter_occupation_code string, adverse_event_flag string, product_problem_flag string,
        type_of_report string, manufacturer_name string, report_number string,
        number_devices_in_event bigint, number_patients_in_event bigint, date_received date,
        date_of_event date, date_report date, reporting_lag_days int, report_year int,
        _partition string, _export_date date""",
    DEVICES: """
        mdr_report_key string, device_sequence_number string, brand_name string,
        generic_name string, device_manufacturer_name string, model_number string,
        catalog_number string, lot_number string, product_code string, implant_flag string,
        udi_di string, device_class string, openfda_device_name string, medical_specialty string,
        regulation_number string, _partition string""",
    NARRATIVES: """
        mdr_report_key string, mdr_text_key string, text_type_code string, narrative_text string,
        narrative_length int, redaction_flag boolean, _partition string""",
    PATIENTS: """
        mdr_report_key string, patient_sequence_number string, patient_age string,
        patient_sex string, patient_weight string, patient_problems string, outcome_codes string,
        _partition string""",
    PROBLEMS: "mdr_report_key string, device_problem string, _partition string",
}

EVENT_STAR = """
    mdr_report_key string, event_type string, report_year int, date_received date,
    report_source_code string, reporter_occupation string, reporting_lag_days int,
    brand_name string, generic_name string, product_code string, device_class string,
    medical_specialty string, manufacturer_name string, patient_sex string"""

PROCESSED_LOADS = "_partition string, load_ts timestamp_ntz"

DELIVERED_LINES = f"line_no bigint, kind string, {STAR[EVENTS]}"

MONTHLY_COUNTS = """
    month_start date, product_code string, report_count bigint, death_count bigint,
    injury_count bigint, malfunction_count bigint, batch_id bigint"""

DOCUMENTS = """
    mdr_text_key string, mdr_report_key string, narrative_text string, text_type_code string,
    redaction_flag boolean, event_type string, report_year int, report_number string,
    product_code string, brand_name string, medical_specialty string, device_class string,
    citation_title string, source_url string, token_count int, _partition string"""

POSTINGS = "term string, mdr_text_key string, occurrences int, token_count int, _partition string"

CORPUS_TOTALS = "documents bigint, tokens bigint"

INDEXED_KEYS = "mdr_report_key string, mdr_text_key string, _partition string"

EMBEDDINGS = "mdr_text_key string, embedding array<float>"

VECTORS = f"{EMBEDDINGS}, _partition string"

MODEL_VECTORS = f"{EMBEDDINGS}, digest bigint, model string"

SEMANTIC_DOCUMENTS = (
    f"{DOCUMENTS.replace('narrative_text string', 'embedding array<float>')}, cell int"
)

ENCODER = "bucket int, vector array<float>"

EMBEDDING_CHECK = "segments bigint, same_mode double, different_modes double"

CELLS = "cell int, segments bigint, centre array<double>"

CELL_VECTORS = f"{EMBEDDINGS}, cell int"

THEME_CENTROIDS = "theme int, segments bigint, centre array<double>"

SEARCH_REQUESTS = """
    request_id bigint, query_text string,
    filters array<struct<attribute_name: string, wanted: string>>, embedding array<float>"""

ENRICHMENT = """
    mdr_text_key string, mdr_report_key string, failure_mode string, severity_bucket string,
    enriched_at timestamp_ntz"""

RETIRED_LABELS = "mdr_text_key string, enriched_at timestamp_ntz"

TEXT_DIGESTS = "mdr_text_key string, digest bigint, _partition string"

PROBLEM_SUMMARIES = "device_problem string, reports binary, _partition string"

MODELS = """
    taxonomy string, folder string, trained_at timestamp_ntz, accuracy double,
    confusion array<struct<given_label: string, predicted_label: string, segments: bigint>>"""

LABEL_CUES = "cue string, taxonomy string, label_name string, weight int"

MONITOR_RESULTS = """
    measurement_time timestamp_ntz, table_name string, metric_name string, column_name string,
    metric_value bigint"""
