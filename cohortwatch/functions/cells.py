"""Format count-and-percent cells such as ``" 2 (66.7%)"`` for fixed-width output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The count and the parenthesized percentage are right-aligned to these minimum widths and never truncated.
CELL_FORMAT = "%2d%8s"

# Placeholder shown when the denominator is zero.
NO_PERCENT = "(NA%)"


def rounded_percent(n: Column | str, denom: Column | str) -> Column:
    """Return ``n`` as a percentage of ``denom``, rounded to one decimal, or null if ``denom`` is 0.

    Rounds to the nearest tenth in double-precision arithmetic, with ties to even. ``round`` and
    ``bround`` use the decimal representation instead, and would give 6.3 for 1/16 and 0.2 for
    3/2000 where this gives 6.2 and 0.1.
    """
    percent = F.try_divide(n, denom) * 100
    floor_tenths = F.floor(percent * 10)
    direction = F.signum(
        (percent - floor_tenths / 10) - ((floor_tenths + 1) / 10 - percent)
    )
    round_up = 2 * direction + floor_tenths % 2 > 0
    return (floor_tenths + round_up.cast("int")) / 10


def count_percent_cell(n: Column | str, denom: Column | str) -> Column:
    """Format a count and its percentage, using one decimal place except for 100%."""
    percent_text = F.concat(
        F.lit("("), rounded_percent(n, denom).cast("string"), F.lit("%)")
    )
    display_text = F.replace(percent_text, F.lit("(100.0%)"), F.lit("(100%)"))
    return F.format_string(CELL_FORMAT, n, F.coalesce(display_text, F.lit(NO_PERCENT)))
