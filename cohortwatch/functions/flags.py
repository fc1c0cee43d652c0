"""Boolean safety flags evaluated for each subject."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Flag:
    """A safety flag with a column ``name``, a row ``label`` for the overview, and a SQL ``condition``.

    A subject is flagged if any record meets the condition or, with ``every_row``, if all records do.
    A condition that evaluates to null is treated as false.
    """

    name: str
    label: str
    condition: str
    every_row: bool = False

    def matches(self) -> Column:
        """Check whether a single record meets the condition."""
        return F.expr(f"({self.condition}) IS TRUE")

    def holds(self) -> Column:
        """Return an aggregate that evaluates the flag over a subject's records."""
        return (F.bool_and if self.every_row else F.bool_or)(self.matches())


# One flag per report row, matched on exact values. Note that discontinuation uses a lowercase "yes",
# and that a single record with a null term excludes a subject from "Any AE".
DEFAULT_FLAGS = (
    Flag("any_ae", "Any AE", "pt IS NOT NULL", every_row=True),
    Flag("any_ar", "Any AR", "causality_coded = 'Related'"),
    Flag("any_aesi", "Any AESI", "aesi = 'Yes'"),
    Flag("any_sae", "Any SAE", "sae = 'Yes'"),
    Flag("any_death", "Any AE leading to death", "outcome = 'Fatal'"),
    Flag(
        "any_discontinuation",
        "Any AE leading to discontinuation",
        "discontinuation = 'yes'",
    ),
)

# The same flags, ignoring case, surrounding spaces and null-term records for subjects with other events.
LENIENT_FLAGS = (
    Flag("any_ae", "Any AE", "pt IS NOT NULL"),
    Flag("any_ar", "Any AR", "lower(trim(causality_coded)) = 'related'"),
    Flag("any_aesi", "Any AESI", "lower(trim(aesi)) = 'yes'"),
    Flag("any_sae", "Any SAE", "lower(trim(sae)) = 'yes'"),
    Flag("any_death", "Any AE leading to death", "lower(trim(outcome)) = 'fatal'"),
    Flag(
        "any_discontinuation",
        "Any AE leading to discontinuation",
        "lower(trim(discontinuation)) = 'yes'",
    ),
)

_FLAGS_BY_NAME = {flag.name: flag for flag in DEFAULT_FLAGS}


def is_related() -> Column:
    return _FLAGS_BY_NAME["any_ar"].matches()


def is_special_interest() -> Column:
    return _FLAGS_BY_NAME["any_aesi"].matches()


def is_serious() -> Column:
    return _FLAGS_BY_NAME["any_sae"].matches()


def is_fatal() -> Column:
    return _FLAGS_BY_NAME["any_death"].matches()


def led_to_discontinuation() -> Column:
    return _FLAGS_BY_NAME["any_discontinuation"].matches()


def is_dose_limiting() -> Column:
    """Check whether a record is a treatment-related event that is serious or severe."""
    return is_related() & (is_serious() | F.expr("severity_label <=> 'Severe'"))
