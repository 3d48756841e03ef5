"""Input table schemas and lesson column definitions."""

LESSON_COLUMNS = ("student_id", "lesson_date", "lesson_type", "student_name")

# Natural key: rows that match on these columns represent the same lesson.
LESSON_KEY = ("student_id", "lesson_date", "lesson_type")

TABLE_SCHEMAS = {
    "students": "student_id bigint, student_name string, fee decimal(18,2), currency string",
    "lesson": "student_id bigint, lesson_date date, lesson_type string, student_name string",
    "sheet_rows": "sheet_id bigint, fetched_at timestamp, row_no bigint, cells array<string>",
    "sheet_exports": "path string, created_at timestamp, content string",
    "uploads": "upload_id bigint, path string, created_at timestamp, header array<string>",
    "upload_rows": (
        "upload_id bigint, row_no bigint, student_id string, lesson_date string, "
        "lesson_type string, student_name string"
    ),
    "drop_files": "path string, created_at timestamp, content binary",
    "fx_payloads": "payload_id bigint, fetched_at timestamp, http_status int, body string",
}
