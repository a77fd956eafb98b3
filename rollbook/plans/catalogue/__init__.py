"""Course catalogue analysis: prerequisite chains, course demand and co-enrolment."""
