"""Small input tables for tests. All subjects, events and trials are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.sources.tables import (
    EVENT_FIELDS,
    FEED_FIELDS,
    REPORT_COLUMNS,
    SUBJECT_FIELDS,
)

FIELDS = FEED_FIELDS | {
    "csv_files": {
        "file_id": "bigint",
        "trial_code": "string",
        "received_at": "timestamp_ntz",
        "header_text": "string",
    },
    "subjects": {
        "subject_id": "string",
        "study_id": "bigint",
        "site_id": "bigint",
        **SUBJECT_FIELDS,
        "dose_mg": "double",
        "sex": "string",
        "age": "int",
        "weight_kg": "double",
        "first_dose_date": "date",
        "last_dose_date": "date",
        "last_contact_date": "date",
        "prior_subject_id": "string",
    },
    "studies": {
        "study_id": "bigint",
        "study_code": "string",
        "compound": "string",
        "opened_on": "date",
        "cutoff_date": "date",
    },
    "term_dictionary": {
        "pt": "string",
        "organ_class": "string",
        "replaced_by": "string",
    },
    "term_baskets": {
        "basket_id": "bigint",
        "basket_name": "string",
        "parent_basket_id": "bigint",
        "terms": "strings",
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "strings": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DAY_ZERO = date(2020, 3, 1)
MIDNIGHT = datetime(2020, 3, 1)


def day(offset: int) -> date:
    return DAY_ZERO + timedelta(days=offset)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``table_name``. Omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in FIELDS[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_records_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an ``ae_records`` DataFrame, defaulting to sequential row IDs and the first cohort of study 1."""
    defaults = {
        "study_id": 1,
        "group_number": 1,
        "group_label": "low",
        "entered_at": MIDNIGHT,
    }
    return frame(
        spark,
        "ae_records",
        ({"row_id": i, **defaults, **row} for i, row in enumerate(rows, start=1)),
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in FIELDS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_line(values: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


# Terms that differ only in case, spacing or Unicode form, that sort differently as UTF-8 and UTF-16,
# or that could be mistaken for report labels or CSV syntax.
TERMS = [
    *(
        "Head pain",
        "head pain",
        "Head pain ",
        "",
        "Number of subjects",
        "Number of adverse events",
        "All",
    ),
    *(
        "Élan",
        "E\u0301lan",
        "～ wave",
        "\U0001f912 fever",
        'Said "ow", twice',
        "Two\nlines",
        "a|b",
        "back\\",
    ),
    *(f"Term {number}" for number in range(25)),
]
LABELS = {1: "1.5 mg", 2: "5 mg, fed", 10: "50 µg", 99: "Not dosed"}


class EdgeCaseTrialGenerator:
    """Generate random tables that satisfy only the guarantees of the input data contract.

    The data has frequent nulls, out-of-order dates and cyclic references. It is also skewed: one subject,
    term, record, file and duplicate group each account for a large share of their table.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.subjects = [self._subject(i) for i in range(70)]

    def tables(self) -> dict[str, list[dict]]:
        records = self._records()
        return {
            "subjects": self.subjects + self._open_label_subjects(),
            "ae_records": records,
            "ae_changes": self._changes(records),
            "studies": self._studies(),
            "term_dictionary": self._dictionary(),
            "term_baskets": self._baskets(),
            **self._transfers(),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(None, *edge_cases)

    def some_day(self, min_offset: int, max_offset: int) -> date | None:
        return self.mostly(day(self.random.randint(min_offset, max_offset)))

    def _subject(self, index: int) -> dict:
        group = 99 if index > 66 else self.pick(1, 2, 10)
        prior_ids = {
            0: "S00",
            1: "S03",
            2: "S01",
            3: "S02",
            4: "S02",
            5: "gone",
            6: "gone",
        }
        prior_ids |= {i: f"S{i + 1:02d}" for i in range(10, 30)}
        return {
            "subject_id": f"S{index:02d}",
            "study_id": self.pick(1, 1, 1, 2, 3, 4, 5),
            "site_id": self.pick(1, 1, 2, 5),
            "randomisation_id": self.mostly(self.pick(9, 10, 99, 101, -1)),
            "group_number": self.mostly(group),
            "group_label": self.mostly(LABELS[group], "5 mg, fed"),
            "treatment_assignment": self.mostly(
                self.pick("Active", "Active", "Placebo"), "PLACEBO", "Placebo "
            ),
            "dose_mg": self.mostly(
                self.pick(0.0, 1.5, 5.0, 50.0), -2.0, float("nan"), float("inf")
            ),
            "sex": self.mostly(self.pick("F", "M"), " f", "x", "All"),
            "age": self.mostly(self.pick(20, 64, 65, 80)),
            "weight_kg": self.mostly(self.random.uniform(50, 100), float("nan")),
            "first_dose_date": self.some_day(0, 10),
            "last_dose_date": self.some_day(0, 20),
            "last_contact_date": self.some_day(5, 60),
            "prior_subject_id": prior_ids.get(index),
        }

    def _open_label_subjects(self) -> list[dict]:
        """Derive the subjects of study 8, which has no placebo arm, from those of the other studies."""
        overrides = {
            "study_id": 8,
            "treatment_assignment": "Active",
            "prior_subject_id": None,
        }
        return [
            subject | overrides | {"subject_id": f"T{i:02d}"}
            for i, subject in enumerate(self.subjects[:20])
        ]

    def _content(self) -> dict:
        """Generate a study ID and values for the sixteen report columns."""
        subject = (
            self.subjects[7]
            if self.random.random() < 0.3
            else self.pick(*self.subjects)
        )
        subject_values = {name: subject[name] for name in ("study_id", *SUBJECT_FIELDS)}
        key_override = self.pick(
            *[{}] * 16, {"subject_id": None}, {"subject_id": "s01"}, {"study_id": 6}
        )
        subject_values |= key_override | self.pick(
            *[{}] * 12, {"treatment_assignment": "placebo"}
        )
        if subject["group_number"] == 99 or self.random.random() < 0.05:
            return subject_values | dict.fromkeys(EVENT_FIELDS)
        return subject_values | {
            "pt": self.mostly(
                self.pick("Head pain", *self.random.sample(TERMS, 2)),
                f"Rare {self.random.random()}",
            ),
            "start_date": self.some_day(-10, 70),
            "start_time": self.mostly(
                "08:30:00", "24:00:00", "UNK", "08:30", "08:30:00\n"
            ),
            "end_date": self.some_day(-10, 50),
            "end_time": self.mostly("23:59:59", "23:59:60"),
            "outcome": self.mostly(
                self.pick("Recovered", "Recovered", "Ongoing"), "Fatal", "fatal"
            ),
            "severity_label": self.mostly(
                self.pick("Mild", "Moderate", "Severe"), " SEVERE", "Mild\t", "Grade 4"
            ),
            "causality_coded": self.mostly(
                self.pick("Related", "Not related"), "related "
            ),
            "aesi": self.mostly("No", "Yes", "YES"),
            "sae": self.mostly(self.pick("No", "No", "No", "Yes"), "yes"),
            "discontinuation": self.mostly("no", "yes", "Yes"),
        }

    def _records(self) -> list[dict]:
        payloads = [self._content() for _ in range(350)]
        payloads += [payloads[0] | {"pt": "Term 1"}] * 60 + self.random.sample(
            payloads, 20
        )
        self.random.shuffle(payloads)
        delays = [
            timedelta(
                days=self.random.randint(-5, 90), microseconds=self.pick(0, -1, 10**9)
            )
            for _ in payloads
        ]
        reported_terms = [
            self.mostly(self.pick("sore head", " Sore HEAD", "term 3"), "", " ", "?")
            for _ in payloads
        ]
        return [
            {
                "row_id": 3 * i - 10,
                "reported_term": term,
                "narrative": term,
                "entered_at": MIDNIGHT + delay,
            }
            | payload
            for i, (payload, term, delay) in enumerate(
                zip(payloads, reported_terms, delays)
            )
        ]

    def _changes(self, records: list[dict]) -> list[dict]:
        hot_record = next(record for record in records if record["sae"] == "Yes")
        changes = []
        for change_id in range(150):
            record = self.pick(
                hot_record, self.pick(*records), self.pick(*records[:20])
            )
            change_kind = self.pick("update", "update", "insert", "delete", "amend")
            unchanged = {name: record[name] for name in ("study_id", *REPORT_COLUMNS)}
            payload = (
                {"study_id": 1}
                if change_kind == "delete"
                else self.pick(self._content(), unchanged)
            )
            changed_at = record["entered_at"] + timedelta(
                hours=self.pick(0, 1, 360, 900), microseconds=self.pick(-1, 0, 1)
            )
            received_at = MIDNIGHT + timedelta(days=self.random.randint(0, 99))
            row_id = record["row_id"] + self.pick(0, 0, 0, 0, 1)
            changes.append(
                {"change_id": change_id, "change_kind": change_kind, "row_id": row_id}
                | {"changed_at": changed_at, "received_at": received_at}
                | payload
            )
        changes += self.random.sample(changes, 15) + changes[:1] * 30
        return self.random.sample(changes, len(changes))

    def _studies(self) -> list[dict]:
        compounds = {1: "A", 2: "A", 3: "A", 4: "B", 7: "C", 8: "A"}
        return [
            {"study_id": study_id, "study_code": "code", "compound": compound}
            | ({} if study_id == 3 else {"cutoff_date": day(30)})
            | ({} if study_id in (2, 4) else {"opened_on": day(10 * study_id - 1080)})
            for study_id, compound in compounds.items()
        ]

    def _dictionary(self) -> list[dict]:
        replacements = {
            f"Term {number}": f"Term {number + 1}"
            for number in (*range(11), 12, 13, 14, 16)
        }
        replacements |= {
            "Term 15": "Term 13",
            "Term 17": "gone",
            "Term 18": "Term 18",
            "head pain": "Head pain",
        }
        return [
            {
                "pt": term,
                "organ_class": self.pick("Head", "Skin", "Unclassified"),
                "replaced_by": replacements.get(term),
            }
            for term in TERMS
            if term not in ("Head pain ", "Term 24")
        ]

    def _baskets(self) -> list[dict]:
        tree = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 2, 15: 1}
        cycles = {8: 10, 9: 8, 10: 9, 11: 9, 12: 12}
        parents = tree | cycles | {13: 404, 14: 404}
        basket_terms = {
            basket: [self.mostly(self.pick(*TERMS), "gone") for _ in range(4)]
            for basket in parents
        }
        basket_terms |= {1: None, 13: [], 15: None, 6: ["Head pain", "Head pain"]}
        return [
            {
                "basket_id": basket,
                "basket_name": "name",
                "parent_basket_id": parent,
                "terms": basket_terms[basket],
            }
            for basket, parent in parents.items()
        ]

    def _transfers(self) -> dict[str, list[dict]]:
        """Generate CSV files with one edge case each, mostly successive transfers of the same trial."""
        edge_cases = [
            *(
                {},
                {},
                {"randomisation_id": "007"},
                {"randomisation_id": 2**63},
                {"start_date": "2020-03"},
            ),
            *(
                {"end_date": "2021-02-30"},
                {"group_number": "B", "group_label": "b"},
                {"group_label": "All"},
            ),
            *({"group_number": None}, {"group_number": 0, "group_label": "none"}),
            {"group_number": 3, "group_label": "1.5 MG"},
            *({}, {}, {}, {}),
        ]
        row_pool = [
            self._content() | {"group_number": self.pick(1, 2, 10)} for _ in range(40)
        ]
        files, lines = [], [{"file_id": 404, "line_text": text} for text in ("a,b", "")]
        for file_id, edge_case in enumerate(edge_cases):
            rows = [
                dict(self.pick(*row_pool))
                for _ in range({0: 120, 11: 0}.get(file_id, 15))
            ]
            for row in rows:
                row["group_label"] = LABELS[row["group_number"]]
                if file_id in (1, 6):
                    row |= {
                        "treatment_assignment": "Active",
                        "start_date": self.pick(9, 10, None),
                    }
            if rows:
                rows[0] |= edge_case | {"treatment_assignment": "Active"}
            columns = self.random.sample(REPORT_COLUMNS, 14 if file_id == 12 else 16)
            format_name = self.pick(
                str.upper, str.title, lambda name: name.title().replace("_", "")
            )
            header = csv_line(
                [
                    *map(format_name, columns),
                    "Note, free",
                    "note free",
                    "",
                    "note_free_2",
                ],
                csv.QUOTE_ALL,
            )
            trial_code = {11: "emptied", 13: "emptied", 14: "alone"}.get(
                file_id, "busy"
            )
            received_at = MIDNIGHT + timedelta(
                days=9 if file_id == 11 else self.random.randint(0, 4)
            )
            files.append(
                {
                    "file_id": file_id,
                    "trial_code": trial_code,
                    "received_at": received_at,
                }
                | {"header_text": self.pick("", "\N{BYTE ORDER MARK}") + header}
            )
            texts = [self._line([row[name] for name in columns]) for row in rows]
            # Deliberately malformed lines: empty, blank, too few fields, too many fields, and an unterminated quote.
            malformed = (
                [
                    "",
                    " ",
                    "a,b",
                    texts[0] + ",extra",
                    "," * (len(columns) + 3) + '"open',
                ]
                if texts
                else []
            )
            lines += [
                {"file_id": file_id, "line_text": text} for text in texts + malformed
            ]
        self.random.shuffle(lines)
        return {
            "csv_files": files,
            "csv_lines": [{"line_id": i, **line} for i, line in enumerate(lines)],
        }

    def _line(self, values: list) -> str:
        padding = self.pick("", "", "", " ", "\t")
        fields = [
            self.pick("", "NA", " NA") if value is None else f"{value}{padding}"
            for value in values
        ]
        return csv_line(
            [*fields, 'a "b", c', "", "", "z"],
            self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
