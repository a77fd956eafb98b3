"""Schemas and constraints for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Parquet does not enforce constraints, so the jobs validate them."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Stored tables also have the generated primary key ``id``.

    ``annotations`` are metadata columns that some jobs store with their rows to identify them later.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    byte_limits: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    annotations: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


STUDENT = TableSpec(
    "student",
    struct(id=BIGINT, name=TEXT, academic_status=TEXT, total_credits=INT),
    required=("name", "academic_status", "total_credits"),
    byte_limits={"name": 255, "academic_status": 50},
)
PROFESSOR = TableSpec(
    "professor",
    struct(id=BIGINT, name=TEXT, department=TEXT),
    required=("name", "department"),
    byte_limits={"name": 255, "department": 255},
)
COURSE = TableSpec(
    "course",
    struct(
        id=BIGINT,
        name=TEXT,
        credit_hours=INT,
        prerequisite_course_id=BIGINT,
        professor_id=BIGINT,
    ),
    required=("name", "credit_hours"),
    byte_limits={"name": 255},
    foreign_keys={"prerequisite_course_id": "course", "professor_id": "professor"},
)
REGISTRATION = TableSpec(
    "registration",
    struct(id=BIGINT, student_id=BIGINT, course_id=BIGINT),
    foreign_keys={"student_id": "student", "course_id": "course"},
)
EXAM = TableSpec(
    "exam",
    struct(id=BIGINT, course_id=BIGINT, exam_date=TIMESTAMP, exam_type=TEXT),
    required=("exam_date", "exam_type"),
    byte_limits={"exam_type": 50},
    foreign_keys={"course_id": "course"},
)
EXAM_RESULTS = TableSpec(
    "exam_results",
    struct(id=BIGINT, registration_id=BIGINT, score=INT, grade=TEXT, status=TEXT),
    byte_limits={"status": 50},
    foreign_keys={"registration_id": "registration"},
)
STUDENT_WARNING = TableSpec(
    "student_warning",
    struct(id=BIGINT, student_id=BIGINT, warning_reason=TEXT, warning_date=TIMESTAMP),
    required=("warning_date",),
    byte_limits={"warning_reason": 255},
    foreign_keys={"student_id": "student"},
)
AUDIT_TRAIL = TableSpec(
    "audit_trail",
    struct(
        id=BIGINT,
        table_name=TEXT,
        operation=TEXT,
        old_data=TEXT,
        new_data=TEXT,
        audit_ts=TIMESTAMP,
    ),
    byte_limits={"table_name": 255, "operation": 50, "old_data": 255, "new_data": 255},
    annotations=struct(change_id=BIGINT),
)

# Feeds contain unvalidated changes and may deliver duplicate rows.
REGISTER_CHANGES = TableSpec(
    "register_changes",
    struct(
        change_id=BIGINT,
        txn_id=BIGINT,
        op=TEXT,
        registration_id=BIGINT,
        student_id=BIGINT,
        course_id=BIGINT,
        change_ts=TIMESTAMP,
    ),
)
SCORE_UPDATES = TableSpec(
    "score_updates", struct(seq=BIGINT, batch_id=BIGINT, result_id=BIGINT, score=INT)
)
INTAKE_ROWS = TableSpec(
    "intake_rows",
    struct(
        line_id=BIGINT,
        load_id=BIGINT,
        target_table=TEXT,
        op=TEXT,
        student_id=BIGINT,
        course_id=BIGINT,
        registration_id=BIGINT,
        prerequisite_course_id=BIGINT,
        professor_id=BIGINT,
        name=TEXT,
        academic_status=TEXT,
        total_credits=INT,
        credit_hours=INT,
        exam_date=TEXT,
        exam_type=TEXT,
        scores=ArrayType(TEXT),
        statuses=ArrayType(TEXT),
        warning_reason=TEXT,
        set_columns=ArrayType(TEXT),
    ),
)

# Exports of the database servers' system views.
SESSION_SNAPSHOTS = TableSpec(
    "session_snapshots",
    struct(
        server_id=BIGINT,
        snapshot_ts=TIMESTAMP,
        sid=BIGINT,
        serial_no=BIGINT,
        status=TEXT,
        username=TEXT,
        blocking_session=BIGINT,
    ),
)
DB_ACCOUNTS = TableSpec(
    "db_accounts",
    struct(
        username=TEXT,
        server_id=BIGINT,
        account_type=TEXT,
        account_status=TEXT,
        sys_privs=ArrayType(struct(privilege=TEXT, admin_option=TEXT)),
        granted_roles=ArrayType(TEXT),
    ),
)

# Alternate student names, and a feed of raw names entered by applicants.
STUDENT_ALIASES = TableSpec(
    "student_aliases", struct(id=BIGINT, student_id=BIGINT, name=TEXT)
)
STUDENT_APPLICATIONS = TableSpec(
    "student_applications", struct(line_id=BIGINT, name=TEXT)
)

STORED_TABLES = (
    STUDENT,
    PROFESSOR,
    COURSE,
    REGISTRATION,
    EXAM,
    EXAM_RESULTS,
    STUDENT_WARNING,
    AUDIT_TRAIL,
)
FEEDS = (REGISTER_CHANGES, SCORE_UPDATES, INTAKE_ROWS, STUDENT_APPLICATIONS)
TABLE_SPECS = {
    spec.name: spec
    for spec in (
        *STORED_TABLES,
        *FEEDS,
        SESSION_SNAPSHOTS,
        DB_ACCOUNTS,
        STUDENT_ALIASES,
    )
}
