"""Model tests: test set accuracy, label leakage and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwatch.catalog import load_sql
from cohortwatch.errors import ConvergenceError
from cohortwatch.plans.models import clustering, jobs, scoring
from cohortwatch.plans.models.autocoding import TermCoder
from cohortwatch.sources.store import Store
from cohortwatch.sources.tables import read_table, read_tables
from tests.comparing import connect_duckdb
from tests.inventing import day, frame, make_records_df


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_discontinuation_risk_auc_and_calibration(spark, sample_dir):
    risks = jobs.discontinuation_risk(spark, sample_dir).toPandas()
    test = risks[risks.split == "test"]
    train = risks[risks.split == "train"]
    assert area_under_curve(test.risk, test.discontinued) >= 0.62
    assert train.risk.mean() == pytest.approx(train.discontinued.mean(), rel=0.02)


def test_triage_auc_and_calibration(spark, sample_dir):
    scores = jobs.serious_event_triage(spark, sample_dir).where("split = 'test'")
    test = (
        scores.join(read_table(spark, sample_dir, "ae_records"), "row_id")
        .select("score", "sae")
        .toPandas()
    )
    assert area_under_curve(test.score, test.sae == "Yes") >= 0.8
    assert test.score.mean() == pytest.approx((test.sae == "Yes").mean(), rel=0.3)


def test_triage_scores_every_event_without_label_leakage(spark, awkward_dir):
    records, subjects = read_tables(spark, awkward_dir, "ae_records", "subjects")
    relabeled = records.withColumn(
        "sae", F.expr("IF(row_id % 5 = 0 AND sae = 'No', 'Yes', sae)")
    )
    scores = dict(
        scoring.predict_seriousness(records, subjects).drop("split").collect()
    )
    assert len(scores) == records.where("pt IS NOT NULL").count() and all(
        0 < score < 1 for score in scores.values()
    )
    assert dict(
        scoring.predict_seriousness(relabeled, subjects).drop("split").collect()
    ) == pytest.approx(scores)


def test_discontinuation_risk_scores_every_dosed_subject(
    spark, awkward_dir, awkward_tables
):
    risks = {
        row.subject_id: row
        for row in jobs.discontinuation_risk(spark, awkward_dir).collect()
    }
    discontinued = {
        record["subject_id"]
        for record in awkward_tables["ae_records"]
        if record["discontinuation"] == "yes"
    }
    dosed = [
        subject for subject in awkward_tables["subjects"] if subject["first_dose_date"]
    ]
    assert len(risks) == len(dosed)
    for subject in dosed:
        row = risks[subject["subject_id"]]
        assert (row.split == "test", row.discontinued) == (
            subject["site_id"] == 5,
            row.subject_id in discontinued,
        )
        assert 0 < row.risk < 1


@pytest.mark.parametrize(("site_id", "risk"), [(1, 0.0), (5, 0.5)])
def test_risk_is_constant_for_single_class_or_empty_training_set(spark, site_id, risk):
    subjects = frame(
        spark,
        "subjects",
        [{"subject_id": "a", "site_id": site_id, "first_dose_date": day(0)}],
    )
    assert (
        scoring.predict_discontinuation_risk(subjects, make_records_df(spark, []))
        .first()
        .risk
        == risk
    )


@pytest.mark.parametrize(("size", "accuracy"), [("sf0.01", 0.8), ("sf0.1", 0.85)])
def test_autocoding_accuracy_on_held_out_events(spark, data_root, size, accuracy):
    data_dir = str(data_root / size)
    coded = jobs.term_autocoding(spark, data_dir).join(
        read_table(spark, data_dir, "ae_records"), "row_id"
    )
    assert (
        coded.where("split = 'test'")
        .selectExpr("avg(int(pt = predicted_pt))")
        .first()[0]
        >= accuracy
    )


def test_autocoding_maps_each_reported_term_to_one_dictionary_term(
    spark, awkward_dir, awkward_tables
):
    records_with_term = [
        record
        for record in awkward_tables["ae_records"]
        if record["reported_term"] is not None
    ]
    reported_terms = {
        record["row_id"]: record["reported_term"] for record in records_with_term
    }
    coded = jobs.term_autocoding(spark, awkward_dir).collect()
    assert sorted(row.row_id for row in coded) == sorted(reported_terms)
    predictions = {
        (reported_terms[row.row_id].strip(" ").lower(), row.predicted_pt)
        for row in coded
    }
    assert len(predictions) == len(dict(predictions))
    assert {term for _, term in predictions} <= {
        entry["pt"] for entry in awkward_tables["term_dictionary"]
    }


def test_saved_coder_handles_synonyms_typos_and_unseen_terms(spark, store):
    body_parts = ["Head", "Knee", "Elbow", "Wrist", "Ankle", "Shoulder"]
    dictionary = [
        {"pt": f"{part} {symptom}"}
        for part in body_parts
        for symptom in ("pain", "swelling", "rash")
    ]
    # Synthetic reported terms; the typos in `expected` are intentional. No training example mentions the shoulder.
    synonyms = {"pain": "sore", "swelling": "puffy", "rash": "spots"}
    labeled = [
        (f"left {part} {synonym}", f"{part} {symptom}")
        for part in body_parts[:5]
        for symptom, synonym in synonyms.items()
    ]
    labeled += [("head sore", "Head pain")] * 9 + [("gonalgia", "Knee pain")]
    expected = {
        " PUFFY shoulder ": "Shoulder swelling",
        "left wirst, sore": "Wrist pain",
        "elbow sweling today": "Elbow swelling",
        "kneespots": "Knee rash",
        "left gonalgia again today": "Knee pain",
        "knee " + "and so on " * 5000 + "puffy": "Knee swelling",
        "???": "Head pain",
        "": "Head pain",
    }
    train_df = spark.createDataFrame(labeled, "reported_term string, pt string")
    TermCoder.train(train_df, frame(spark, "term_dictionary", dictionary)).save(store)
    test_df = spark.createDataFrame(zip(expected), "reported_term string")
    assert (
        dict(TermCoder.load(Store(spark, store.path)).code(test_df).collect())
        == expected
    )


def test_coder_handles_long_tokens_and_long_reported_terms(spark):
    # Synthetic terms with an intentional typo.
    long_token = "hypercholesterolaemicencephalomyelopathic"
    tokens = [f"w{i}x{i}y{i}" for i in range(32)]
    terms = ["Head pain", f"{long_token}al", " ".join(tokens), *tokens]
    expected = {f"{long_token}l": terms[1], f"{terms[2]} pain": terms[2]}
    train_df = spark.createDataFrame(
        [("head pain", "Head pain")] * 9, "reported_term string, pt string"
    )
    coder = TermCoder.train(
        train_df, frame(spark, "term_dictionary", ({"pt": term} for term in terms))
    )
    assert len(long_token) > 40
    assert (
        dict(
            coder.code(
                spark.createDataFrame(zip(expected), "reported_term string")
            ).collect()
        )
        == expected
    )


def test_risk_is_sensitive_to_small_body_weight_differences(spark):
    defaults = {"site_id": 1, "first_dose_date": day(0)}
    subject_rows = (
        {"subject_id": str(i), "weight_kg": 70 + i / 10, **defaults} for i in range(20)
    )
    subjects = frame(spark, "subjects", subject_rows)
    discontinued = make_records_df(
        spark,
        ({"subject_id": str(i), "discontinuation": "yes"} for i in (9, 15, 17, 18, 19)),
    )
    risks = {
        int(row.subject_id): row.risk
        for row in scoring.predict_discontinuation_risk(
            subjects, discontinued
        ).collect()
    }
    assert risks[0] < risks[10] < risks[19]


def test_each_term_has_unique_feature_index(spark):
    records = spark.range(70_000).selectExpr(
        "string(id % 700) AS subject_id", "concat('term ', id) AS pt"
    )
    vectors = [row.features for row in clustering.build_term_vectors(records).collect()]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(70_000)
    )
    assert all(vector.norm(2) == pytest.approx(1) for vector in vectors)


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(ConvergenceError):
        clustering.assign_safety_clusters(
            read_table(spark, sample_dir, "ae_records"), max_steps=1
        )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_converged(spark, data_root, size):
    data_dir = str(data_root / size)
    with connect_duckdb(data_dir) as connection:
        subject_terms = connection.sql(load_sql("subject_terms")).df()
    term_matrix = pd.crosstab(subject_terms.subject_id, subject_terms.pt)
    clusters = (
        jobs.subject_safety_clusters(spark, data_dir).toPandas().set_index("subject_id")
    )
    assert clusters.n_terms.to_dict() == term_matrix.sum(axis=1).to_dict()
    vectors = term_matrix.div(np.sqrt(term_matrix.sum(axis=1)), axis=0)
    centroids = vectors.groupby(clusters.cluster_no).mean()
    assert set(centroids.index) <= set(range(1, 9))
    sq_dists = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_sq_dists = pd.Series(
        {
            subject: sq_dists.at[subject, cluster]
            for subject, cluster in clusters.cluster_no.items()
        }
    )
    assert (assigned_sq_dists - sq_dists.min(axis=1) < 1e-12).mean() >= 0.95
    assert assigned_sq_dists.sum() <= 0.97 * len(vectors) * (
        1 - (vectors.mean() ** 2).sum()
    )


def test_identical_vectors_share_cluster_with_fewer_vectors_than_clusters(spark):
    terms = {"a": ["x", "y"], "b": ["y", "x", "x"], "c": [""], "d": [None], None: ["x"]}
    records = make_records_df(
        spark,
        (
            {"subject_id": subject, "pt": term}
            for subject in terms
            for term in terms[subject]
        ),
    )
    clusters = {
        row.subject_id: row
        for row in clustering.assign_safety_clusters(records).collect()
    }
    assert {subject: row.n_terms for subject, row in clusters.items()} == {
        "a": 2,
        "b": 2,
        "c": 1,
    }
    assert (
        clusters["a"].cluster_no == clusters["b"].cluster_no != clusters["c"].cluster_no
    )
