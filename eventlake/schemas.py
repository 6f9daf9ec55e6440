"""Schema definitions. Files are always read with an explicit schema, never an inferred one."""

MESSAGE_SCHEMA = "message_id bigint, received_at timestamp, body string"

STAGED_OBJECT_SCHEMA = "object_key string, modified_at timestamp, payload string"

EVENT_SCHEMA = (
    "application string, timestamp timestamp, type string, data map<string,string>"
)

# Event fields that are always stored in the lake.
LAKE_EVENT_FIELDS = ("application", "timestamp", "type")

CALENDAR_KEYS = ("timestamp_year", "timestamp_month", "timestamp_day")
PARTITION_KEYS = ("application", *CALENDAR_KEYS)
_PARTITION_SCHEMA = (
    "application string, timestamp_year int, timestamp_month int, timestamp_day int"
)

# Files written without attributes have no data column, so it reads as null for those files.
LAKE_SCHEMA = f"timestamp timestamp, type string, data string, {_PARTITION_SCHEMA}"

SERVED_TABLE_SCHEMA = f"timestamp timestamp, type string, {_PARTITION_SCHEMA}"
SERVED_COLUMNS = ("timestamp", "type", *PARTITION_KEYS)
SERVED_YEARS = (2024, 2099)

LAKE_FILE_ROW_SCHEMA = f"file_name string, written_at timestamp, {SERVED_TABLE_SCHEMA}"

# Maps access log column names to field names in the gateway's JSON records.
ACCESS_LOG_FIELDS = {
    "request_id": "requestId",
    "ip": "ip",
    "user_name": "user",
    "caller": "caller",
    "request_time": "requestTime",
    "http_method": "httpMethod",
    "resource_path": "resourcePath",
    "status": "status",
    "protocol": "protocol",
    "response_length": "responseLength",
    "error_message": "errorMessage",
    "error_message_string": "errorMessageString",
    "error_type": "errorType",
    "error_cause": "errorCause",
    "integration_error": "integrationError",
    "integration_status": "integrationStatus",
}
GATEWAY_REQUEST_SCHEMA = ", ".join(f"{column} string" for column in ACCESS_LOG_FIELDS)
