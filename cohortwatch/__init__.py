"""Adverse-event reporting and safety analytics for clinical trials, on Apache Spark."""

from cohortwatch.functions.flags import DEFAULT_FLAGS, LENIENT_FLAGS, Flag
from cohortwatch.plans.report.inputs import MissingColumnsError
from cohortwatch.plans.report.publishing import Report, create_report, read_report
from cohortwatch.plans.report.summaries import CohortFaultError
from cohortwatch.session import get_session

__all__ = [
    "DEFAULT_FLAGS",
    "LENIENT_FLAGS",
    "CohortFaultError",
    "Flag",
    "MissingColumnsError",
    "Report",
    "create_report",
    "get_session",
    "read_report",
]
