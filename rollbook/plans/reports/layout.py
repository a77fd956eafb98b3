"""Text report layouts. A report consists of ``section`` and ``line`` columns, ordered by section."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from rollbook.functions.text import render_template

HEADER, DETAILS, PASS_TOTAL, FAIL_TOTAL = range(4)

# Fixed report templates. Downstream consumers match on the exact text, including spacing and misspellings.
COURSE_HEADING = "{course_id}STUDENT_ID GRADE STATE"
RESULT_LINE = "{student_id}         {mark}      {status}"
PASS_LINE = "THE NUMBER OF STUDENTS HOW PASS = {pass_n}"
FAIL_LINE = "THE NUMBER OF STUDENTS HOW FAIL = {fail_n}"
NO_EXAMS = "NO EXAMS SCHEDUALED"
SCHEDULE_HEADING = "CourseName ExamDate ExamType"
EXAM_LINE = "{course_name}         {day}    {exam_type}"


def format_report_line(section: int, template: str, **values: Column) -> list[Column]:
    """Return the ``section`` and ``line`` columns, rendering ``template`` for each row."""
    return [
        lit(section).alias("section"),
        render_template(template, **values).alias("line"),
    ]
