"""A small trial dataset and its four expected report tables, calculated by hand."""

from pyspark.sql import DataFrame

# Synthetic trial with eight subjects.
TRIAL = """\
Row ID,Subject ID,Randomisation ID,Group Number,Group Label,Treatment Assignment,PT,Start Date,Start Time,\
End Date,End Time,Outcome,Severity Label,Causality (coded),AESI,SAE,Discontinuation
1,S01,101,1,1.5 mg,Active,Headache,2020-03-02,14:00:00,2020-03-02,18:00:00,Recovered,Mild,Related,No,No,no
2,S01,101,1,1.5 mg,Active,Headache,2020-03-02,08:00:00,2020-03-02,09:00:00,Recovered,Mild,Related,No,No,no
3,S01,101,1,1.5 mg,Active,Nausea,2020-03-01,10:00:00,2020-03-03,10:00:00,Recovered,Moderate,Not related,No,No,no
4,S02,99,1,1.5 mg,Active,Rash,,,,,Ongoing,Mild,Not related,Yes,No,Yes
5,S02,99,1,1.5 mg,Active,Rash,2020-03-04,07:00:00,2020-03-05,07:00:00,Recovered,Mild,related,No,No,no
6,S03,103,1,1.5 mg,,,,,,,,,,,,
7,S04,104,1,1.5 mg,Placebo,Headache,2020-03-06,12:00:00,2020-03-06,13:00:00,Recovered,Mild,Not related,No,No,no
8,S05,201,2,5 mg,Active,Nausea,2020-04-01,09:00:00,2020-04-04,09:00:00,Recovered,Severe,Related,No,Yes,yes
9,S06,202,2,5 mg,Active,Sepsis,2020-04-02,22:00:00,2020-04-09,03:00:00,Fatal,Severe,Not related,No,Yes,no
10,S06,202,2,5 mg,Active,NA,,,,,,,,,,
11,S07,203,2,5 mg,PLACEBO,,,,,,,,,,,
12,S08,1001,10,50 mg,Active,,,,,,,,,,,
"""

EXPECTED = {
    "table_1": [
        "item|Placebo|1.5 mg|50 mg|5 mg|All",
        "Number of subjects| 2  (100%)| 3  (100%)| 1  (100%)| 2  (100%)| 8  (100%)",
        "Any AE| 1 (50.0%)| 2 (66.7%)| 0  (0.0%)| 1 (50.0%)| 4 (50.0%)",
        "Any AR| 0  (0.0%)| 1 (33.3%)| 0  (0.0%)| 1 (50.0%)| 2 (25.0%)",
        "Any SAE| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 2  (100%)| 2 (25.0%)",
        "Any AE leading to death| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 1 (50.0%)| 1 (12.5%)",
        "Any AE leading to discontinuation| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 1 (50.0%)| 1 (12.5%)",
        "Any AESI| 0  (0.0%)| 1 (33.3%)| 0  (0.0%)| 0  (0.0%)| 1 (12.5%)",
    ],
    "table_2": [
        "pt|Placebo|1.5 mg|50 mg|5 mg|All",
        "Number of subjects| 2  (100%)| 3  (100%)| 1  (100%)| 2  (100%)| 8  (100%)",
        "Headache| 1 (50.0%)| 1 (33.3%)| 0  (0.0%)| 0  (0.0%)| 2 (25.0%)",
        "Nausea| 0  (0.0%)| 1 (33.3%)| 0  (0.0%)| 1 (50.0%)| 2 (25.0%)",
    ],
    "table_3": [
        "pt|Placebo|1.5 mg|50 mg|5 mg|All",
        "Number of adverse events| 1  (100%)| 5  (100%)| 0   (NA%)| 2  (100%)| 8  (100%)",
        "Headache| 1  (100%)| 2 (40.0%)| 0   (NA%)| 0  (0.0%)| 3 (37.5%)",
        "Nausea| 0  (0.0%)| 1 (20.0%)| 0   (NA%)| 1 (50.0%)| 2 (25.0%)",
    ],
    "table_4": [
        "Group|Rnd. ID|PT|Start Date|Start Time|End Date|End Time|Outcome|Severity|Causality",
        "Placebo|104|Headache|2020-03-06|12:00:00|2020-03-06|13:00:00|Recovered|Mild|Not related",
        "1.5 mg|99|Rash|2020-03-04|07:00:00|2020-03-05|07:00:00|Recovered|Mild|related",
        "1.5 mg|99|Rash|||||Ongoing|Mild|Not related",
        "1.5 mg|101|Nausea|2020-03-01|10:00:00|2020-03-03|10:00:00|Recovered|Moderate|Not related",
        "1.5 mg|101|Headache|2020-03-02|14:00:00|2020-03-02|18:00:00|Recovered|Mild|Related",
        "1.5 mg|101|Headache|2020-03-02|08:00:00|2020-03-02|09:00:00|Recovered|Mild|Related",
        "5 mg|201|Nausea|2020-04-01|09:00:00|2020-04-04|09:00:00|Recovered|Severe|Related",
        "5 mg|202|Sepsis|2020-04-02|22:00:00|2020-04-09|03:00:00|Fatal|Severe|Not related",
    ],
}


def printed(table: DataFrame) -> list[str]:
    return [
        "|".join("" if value is None else str(value) for value in row)
        for row in [table.columns, *table.collect()]
    ]
