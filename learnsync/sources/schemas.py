"""Schemas of the JSON bodies inside landed responses.

Scalars are read as strings whatever their JSON type (a JSON number becomes its text), and
converted later with ``try`` functions, so one dirty value never fails a job.
"""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


COURSE_DOCUMENT = StructType(
    _strings("id", "name", "code", "description")
    + [
        StructField("units", ArrayType(StructType(_strings("id", "type", "name")))),
        StructField("users", ArrayType(StructType(_strings("id", "name", "role")))),
    ]
)

COURSE_ENTRY = StructType(
    _strings(
        "id",
        "name",
        "role",
        "enrolled_on_timestamp",
        "completed_on_timestamp",
        "completion_status",
        "completion_percentage",
        "total_time",
        "total_time_seconds",
        "last_accessed_unit_url",
    )
)

USER_DOCUMENT = StructType(
    _strings(
        "id",
        "login",
        "first_name",
        "last_name",
        "email",
        "user_type",
        "status",
        "custom_field_4",
        "last_updated_timestamp",
    )
    + [StructField("courses", ArrayType(COURSE_ENTRY))]
)

ACK_PROPERTIES = StructType(_strings("user_id", "course_id"))

CRM_BATCH_BODY = StructType(
    _strings("status")
    + [
        StructField(
            "results",
            ArrayType(StructType(_strings("id") + [StructField("properties", ACK_PROPERTIES)])),
        )
    ]
)

CRM_SINGLE_BODY = StructType(
    _strings("id", "status", "category", "message")
    + [
        StructField("properties", ACK_PROPERTIES),
        StructField("context", StructType([StructField("id", ArrayType(StringType()))])),
    ]
)
