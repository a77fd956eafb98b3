"""Course registration: prerequisite checks, changes to the registration table, and audit logging."""
