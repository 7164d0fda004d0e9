"""Column names and declared schemas of the input tables."""

ACTIVE_POWER = "global_active_power"
REACTIVE_POWER = "global_reactive_power"
VOLTAGE = "voltage"
INTENSITY = "global_intensity"
CIRCUITS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")

MEASURES = (ACTIVE_POWER, REACTIVE_POWER, VOLTAGE, INTENSITY, *CIRCUITS)
SOURCE_FIELDS = ("reading_date", "reading_time", *MEASURES)

# Metadata columns added to readings delivered through the online feed.
DELIVERY_COLUMNS = ("reading_id", "meter_id", "received_at")

# Input features of the voltage models. Order matters: saved models reference features by index.
FEATURES = (ACTIVE_POWER, REACTIVE_POWER, INTENSITY)

# Layout of a meter's export file: the separator, the missing-value marker and the header names.
SEPARATOR = ";"
MISSING_MARKER = "?"
HEADER_NAMES = (
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
)
HEADER = SEPARATOR.join(HEADER_NAMES)

# The nine source fields remain strings until an operator parses them, so a malformed value never fails a read.
SOURCE_SCHEMA = ", ".join(f"{field} string" for field in SOURCE_FIELDS)
MEASURES_SCHEMA = ", ".join(f"{measure} double" for measure in MEASURES)

TREES_TYPE = (
    "array<struct<weight: double, nodes: array<struct<"
    "feature: int, threshold: double, left_child: int, right_child: int, leaf_value: double>>>>"
)

TABLE_SCHEMAS = {
    "meter_readings": f"reading_id bigint, meter_id bigint, {SOURCE_SCHEMA}, received_at timestamp_ntz",
    "reading_corrections": (
        f"correction_id bigint, meter_id bigint, change_kind string, {SOURCE_SCHEMA}, "
        "issued_at timestamp_ntz, note string"
    ),
    "export_files": "file_id bigint, meter_id bigint, file_name string, announced_at timestamp_ntz",
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "saved_models": (
        "model_id bigint, model_kind string, saved_at timestamp_ntz, settings_json string, "
        f"intercept double, coefficients array<double>, trees {TREES_TYPE}"
    ),
}
