"""Job registry and the reference SQL that defines each job's expected output."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from cohortwatch.plans.corrections import jobs as corrections
from cohortwatch.plans.estimates import jobs as estimates
from cohortwatch.plans.incidence import jobs as incidence
from cohortwatch.plans.models import jobs as models
from cohortwatch.plans.quality import jobs as quality
from cohortwatch.plans.regulatory import jobs as regulatory
from cohortwatch.plans.report import jobs as report
from cohortwatch.plans.report import workings
from cohortwatch.plans.risk import jobs as risk
from cohortwatch.plans.subjects import jobs as subjects
from cohortwatch.plans.terms import jobs as terms
from cohortwatch.plans.timing import jobs as timing
from cohortwatch.plans.transfers import jobs as transfers
from cohortwatch.streaming import jobs as streaming

_MODULES = (
    *(report, workings, transfers, corrections, quality, incidence, risk),
    *(timing, terms, subjects, regulatory, estimates, models, streaming),
)

# A job takes a SparkSession and a data directory, and returns a DataFrame. Jobs that write tables also
# accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, expanding each ``{{other}}`` to a subquery from ``other.sql``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
