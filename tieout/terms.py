"""Constants for reconciliation sides, match statuses, report names and outcomes."""

GL = "GL"
DOWNSTREAM = "DOWNSTREAM"

MATCHED = "MATCHED"
GL_ONLY = "GL_ONLY"
DOWNSTREAM_ONLY = "DOWNSTREAM_ONLY"

DOWNSTREAM_TO_GL_REPORT = "downstream_to_gl"
GL_TO_DOWNSTREAM_REPORT = "gl_to_downstream"
REPORT_NAMES = (DOWNSTREAM_TO_GL_REPORT, GL_TO_DOWNSTREAM_REPORT)

INVALID_PERIOD = "INVALID_PERIOD"
SKIPPED_EMPTY_DOWNSTREAM = "SKIPPED_EMPTY_DOWNSTREAM"
NO_MISMATCHES = "NO_MISMATCHES"
MISMATCHES = "MISMATCHES"
