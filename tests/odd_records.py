"""Generate small test exports with deliberate data quality issues. All names and text are synthetic.

Keys have low cardinality, so collisions, duplicates and cycles are frequent, and each key is heavily
skewed towards one value. Nullable columns often contain nulls.
"""

import random
from datetime import datetime, timedelta

NAMES = [
    "Ana Río",
    "ana río",
    "Ana Río",
    "Bo Li ",
    " ",
    "é" * 127 + "x",
    'O\'Neil, "Kim"',
]
INVALID_NAMES = [None, "", "é" * 128]
STANDINGS = ["Enrolled", "Suspended", "suspended", "Suspended ", "s" * 50]
STATUSES = ["PASS"] * 4 + ["FAIL"] * 4 + ["pass", "PASS ", "FAIL ", "ABSENT", "", None]
SCORES = [
    None,
    -(2**31),
    -1,
    0,
    49,
    50,
    59,
    60,
    69,
    70,
    79,
    80,
    89,
    90,
    94,
    95,
    101,
    2**31 - 1,
]
SCORE_STRINGS = [
    *(
        "100",
        " 79.5 ",
        "-0.5",
        "+49.4999999999999999999999999999999999999999999",
        "999999999.5",
        "007",
        "-0.49",
    ),
    *(
        None,
        "",
        " ",
        "1e2",
        ".5",
        "5.",
        "1234567890",
        "7 9",
        "79\n",
        "\t79",
        "٧٩",
        "absent",
        "--1",
    ),
]
DATE_STRINGS = [
    *("2024-12-15", "2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31") * 2,
    *(
        None,
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-13-01",
        "2024-1-5",
        " 2024-12-15",
        "2024-12-15\n",
        "２０２４-12-15",
    ),
]
PRIVILEGES = [
    "CREATE TABLE",
    "CREATE TABLE ",
    "CREATE SESSION",
    "ALTER USER",
    "CREATE VIEW",
    None,
]
USERS = ["MANAGER", "manager", "USER1", "USER2"]
ROLES = [f"ROLE{number}" for number in range(7)]
NEW_YEAR = datetime(2025, 1, 1)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.students = [-4, *range(30), 2**40]
        self.professors = [1, 2, 3, 4]
        self.courses = [3, -2, *range(4, 26), 2**33]
        self.registrations = [-7, *range(1, 600, 2), 2**35]
        self.results = [*range(0, 900, 3), 2**34]

    def tables(self) -> dict[str, list]:
        pick, pick_key = self.pick, self.key
        return {
            "student": [
                (id, pick([*NAMES, ""]), pick(STANDINGS), pick([0, 17, -(2**31)]))
                for id in self.students
            ],
            "professor": [
                (id, pick(NAMES), pick(["Law", "law", "Law "]))
                for id in self.professors
            ],
            "course": [
                (
                    id,
                    pick(NAMES),
                    pick([0, 3, 2**31 - 1]),
                    self.prerequisite(id),
                    pick_key(self.professors),
                )
                for id in self.courses
            ],
            "registration": [
                (id, pick_key(self.students[:24]), pick_key(self.courses[:-4]))
                for id in self.registrations
            ],
            "exam": [
                (
                    id,
                    pick_key(self.courses[:-3]),
                    self.moment(hours=12),
                    pick(["Oral", "Oral "]),
                )
                for id in range(50)
            ],
            "exam_results": [
                (
                    id,
                    pick_key(self.registrations),
                    pick(SCORES),
                    pick([None, None, "", "B ", "F", "72"]),
                    pick(STATUSES),
                )
                for id in self.results
            ],
            "student_warning": [
                (
                    id,
                    pick_key(self.students[:26]),
                    pick([None, "", "Late"]),
                    self.moment(hours=18),
                )
                for id in range(-70, -5)
            ],
            "register_changes": self.delivered(
                [self.change(id) for id in range(-40, 1200, 4)]
            ),
            "score_updates": self.delivered(
                [
                    (
                        seq,
                        self.random.randrange(60),
                        pick_key(self.results[:40]),
                        pick(SCORES),
                    )
                    for seq in range(-9, 400, 3)
                ]
            ),
            "intake_rows": self.delivered(
                [self.line(id) for id in range(-20, 2400, 3)]
            ),
            "session_snapshots": self.delivered(list(self.sessions())),
            "db_accounts": list(self.accounts()),
        }

    def key(self, ids: list[int]) -> int | None:
        """Sample a foreign key: usually an existing ID, skewed towards the first, and sometimes null or orphaned."""
        return self.random.choices(
            [self.pick(ids), ids[0], None, self.pick([-999, 998])], [13, 5, 1, 1]
        )[0]

    def prerequisite(self, course_id: int) -> int | None:
        overrides = {3: None, 8: 8, 9: 11, 10: 9, 11: 10, 14: 998}
        return (
            overrides[course_id]
            if course_id in overrides
            else self.pick([None, course_id - 1, self.key(self.courses)])
        )

    def moment(self, **step: int) -> datetime:
        return NEW_YEAR + self.random.randrange(-4, 5) * timedelta(**step)

    def delivered(self, rows: list) -> list:
        """Return the rows in random order with duplicates added, including one heavily duplicated row."""
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [self.pick(rows)] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def change(self, change_id: int) -> tuple:
        op = self.pick(
            ["INSERT"] * 6 + ["DELETE"] * 3 + ["UPDATE"] * 3 + ["insert", "MERGE", None]
        )
        timestamp = self.moment(hours=71) + self.pick(
            [0, 1, 999_999, 1_000_000]
        ) * timedelta(microseconds=1)
        keys = (
            self.key(self.registrations[:40]),
            self.key(self.students),
            self.key(self.courses),
        )
        return (
            change_id,
            self.random.randrange(120),
            op,
            *keys,
            self.pick([timestamp] * 9 + [None]),
        )

    def line(self, line_id: int) -> dict:
        pick = self.pick
        pick_key = self.key
        pick_list = self.some
        table = pick(
            ["student"] * 5
            + ["course"] * 4
            + ["exam", "exam_results", "student_warning", "Student", None]
        )
        op = pick(["INSERT"] * 5 + ["UPDATE"] * 3 + ["DELETE"] * 2 + ["update", None])
        is_new_course = (
            table == "course" and op == "INSERT" and self.random.random() < 0.8
        )
        course_id = 5000 + line_id // 20 if is_new_course else pick_key(self.courses)
        columns = [
            "name",
            "academic_status",
            "total_credits",
            "credit_hours",
            "prerequisite_course_id",
            "professor_id",
        ]
        return {
            "line_id": line_id,
            "load_id": line_id // 30,
            "target_table": table,
            "op": op,
            "student_id": pick(
                [
                    pick_key(self.students[::-1]),
                    pick([50, 51, 2**41]),
                    pick([*self.students[26:], None]),
                ]
            ),
            "course_id": course_id,
            "registration_id": pick_key(self.registrations),
            "prerequisite_course_id": pick(
                [pick_key(self.courses)] * 3 + [course_id, 4999 + line_id // 20]
            ),
            "professor_id": pick_key(self.professors),
            "name": pick(NAMES * 3 + INVALID_NAMES),
            "academic_status": pick(STANDINGS * 4 + [None, "", "é" * 26]),
            "total_credits": pick([*range(12), None]),
            "credit_hours": pick([*range(12), None]),
            "exam_date": pick(DATE_STRINGS),
            "exam_type": pick(["Final", " ", "x" * 50] * 3 + [None, "", "x" * 51]),
            "scores": pick_list(SCORE_STRINGS),
            "statuses": pick_list([*STATUSES, "x" * 50, "é" * 26]),
            "warning_reason": pick([None, "", " Late ", "x" * 255, "x" * 256]),
            "set_columns": pick_list([*columns, "NAME", "id", None]),
        }

    def some(self, values: list, max_size: int = 6) -> list | None:
        return (
            None
            if self.random.random() < 0.1
            else self.random.choices(values, k=self.random.randint(0, max_size))
        )

    def sessions(self):
        for server in (1, 2, 9):
            timestamp = NEW_YEAR
            for _ in range(12):
                timestamp += timedelta(
                    seconds=self.pick([0.5, 30, 60, 90, 90.000001, 600])
                )
                for sid in self.random.sample(range(-1, 12), 11):
                    blocking_sid = self.pick(
                        [
                            None,
                            None,
                            sid + 1,
                            sid + 1,
                            sid - 1,
                            3,
                            self.random.randrange(14),
                        ]
                    )
                    username = self.pick([*USERS, ROLES[0], "NOBODY", None])
                    yield server, timestamp, sid, self.pick([1, 1, 1, 2]), self.pick(
                        ["ACTIVE", "KILLED"]
                    ), username, blocking_sid

    def accounts(self):
        grants = [
            {"privilege": name, "admin_option": admin}
            for name in PRIVILEGES
            for admin in ("YES", "NO", "yes")
        ]
        for server in range(1, 9):
            for name in self.random.sample(USERS + ROLES, 9):
                account_type = (
                    "ROLE"
                    if name in ROLES
                    else self.pick(["USER"] * 4 + ["ROLE", "user"])
                )
                status = self.pick(["OPEN", "OPEN", "LOCKED", "open", None])
                direct_grants = self.some(
                    [*grants, None, {"privilege": "ALTER USER", "admin_option": None}],
                    3,
                )
                yield name, server, account_type, status, direct_grants, self.some(
                    [*ROLES, "USER2", "GONE", None], 3
                )
