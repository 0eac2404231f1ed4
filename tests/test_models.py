"""Test model accuracy on held-out rows and check that those rows do not leak into training."""

import os

import pytest

from colophon.models import paper_risks
from colophon.plans import predictions
from colophon.schemas import CHECKS, TABLE_SCHEMAS
from tests import plain
from tests.support import (
    author,
    make_df,
    load,
    paper,
    make_registration,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(scored):
    positive = [score for label, score in scored if label is True]
    negative = [score for label, score in scored if label is False]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    return concordant_pairs / (len(positive) * len(negative))


def write_modified_copy(data_dir, output_dir, table_name, transform):
    tables = {name: load(data_dir, name) for name in TABLE_SCHEMAS}
    return write_tables(
        output_dir, **{**tables, table_name: map(transform, tables[table_name])}
    )


def test_title_match_is_accurate(spark, large_dir):
    scored = collect_rows(predictions.title_match_model(spark, large_dir))
    assert area_under_curve([row[2:4] for row in scored]) > 0.9
    assert all(predicted == (score >= 0.5) for *_, score, predicted in scored)


def test_no_show_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = collect_rows(
        predictions.no_show_risk_model(spark, large_dir), "unregistered", "risk"
    )
    assert area_under_curve(scored) > 0.7
    assert abs(sum(risk - label for label, risk in scored)) / len(scored) < 0.03


def test_check_failure_risk_meets_auc_threshold(spark, large_dir):
    scored = collect_rows(
        predictions.check_failure_model(spark, large_dir), "failed", "risk"
    )
    assert area_under_curve(scored) > 0.7


def test_country_predictions_are_accurate(spark, sample_dir):
    rows = collect_rows(predictions.missing_country_model(spark, sample_dir))
    is_correct = [
        stated == predicted for _, _, stated, predicted, _ in rows if stated is not None
    ]
    assert len(is_correct) > 500 and sum(is_correct) / len(is_correct) > 0.9


def test_title_match_scores_held_out_pairs_with_consistent_labels(spark, awkward_dir):
    reg_ids = {form["reg_id"] for form in load(awkward_dir, "registrations")}
    paper_keys = {record["paper_key"] for record in load(awkward_dir, "papers")}
    labelled_pairs = {
        tuple(label.values()) for label in load(awkward_dir, "match_labels")
    }
    expected = [
        (reg_id, key, label)
        for reg_id, key, label in labelled_pairs
        if label is not None and (reg_id, key, not label) not in labelled_pairs
        if reg_id % 5 == 0 and reg_id in reg_ids and key in paper_keys
    ]
    scored = collect_rows(predictions.title_match_model(spark, awkward_dir))
    assert sorted(row[:3] for row in scored) == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in scored)


def test_held_out_checks_do_not_affect_risk_scores(spark, awkward_dir, tmp_path):
    def fail_held_out_checks(row):
        held_out = row["paper_key"] is not None and row["paper_key"] % 5 == 0
        return {**row, **dict.fromkeys(CHECKS, "FALSE")} if held_out else row

    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "review_rows", fail_held_out_checks
    )
    before, after = (
        dict(
            collect_rows(
                predictions.check_failure_model(spark, input_dir), "paper_key", "risk"
            )
        )
        for input_dir in (awkward_dir, modified_dir)
    )
    assert after == pytest.approx(before)
    assert all(0 <= risk <= 1 for risk in before.values())


def test_held_out_labels_do_not_affect_title_scores(spark, awkward_dir, tmp_path):
    def flip_held_out_label(label):
        held_out = label["reg_id"] % 5 == 0 and label["is_match"] is not None
        return {**label, "is_match": not label["is_match"]} if held_out else label

    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "match_labels", flip_held_out_label
    )
    before, after = (
        {
            row[:2]: row[3]
            for row in collect_rows(predictions.title_match_model(spark, input_dir))
        }
        for input_dir in (awkward_dir, modified_dir)
    )
    assert before and after == pytest.approx(before)


def test_held_out_registrations_do_not_affect_risk_scores(spark, tmp_path_factory):
    def predict_risks(registered_keys):
        forms = [make_registration(key, f"Title {key}") for key in registered_keys]
        data_dir = write_tables(
            tmp_path_factory.mktemp("forms"), papers=papers, registrations=forms
        )
        risks = collect_rows(
            predictions.no_show_risk_model(spark, data_dir), "paper_key", "risk"
        )
        return dict(risks)

    papers = [
        paper(key, f"Title {key}", author("Ann"), tag=f"t{key % 3}")
        for key in range(60)
    ]
    training_keys = [key for key in range(0, 60, 3) if key % 5]
    before = predict_risks(training_keys)
    assert before and predict_risks(
        [*training_keys, *range(0, 60, 5)]
    ) == pytest.approx(before)


def test_held_out_countries_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    def replace_held_out_countries(record):
        authors = [
            {**person, "country": "Atlantis"} for person in plain.get_authors(record)
        ]
        return (
            {**record, "authors": [{"author": authors}]}
            if record["paper_key"] % 5 == 0
            else record
        )

    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "papers", replace_held_out_countries
    )
    before, after = (
        sorted(
            collect_rows(
                predictions.missing_country_model(spark, input_dir).drop(
                    "stated_country"
                )
            )
        )
        for input_dir in (awkward_dir, modified_dir)
    )
    assert after == before
    assert all(
        country is not None and 0 < confidence < 1 for *_, country, confidence in before
    )
    assert [row[:2] for row in before] == sorted(
        (record["paper_key"], position)
        for record in load(awkward_dir, "papers")
        for position, person in enumerate(plain.get_authors(record), start=1)
        if record["paper_key"] % 5 == 0 or person["country"] in (None, "None")
    )


def test_model_trained_on_single_class_can_score(spark, tmp_path):
    papers = [paper(key, "Title", author("Ann")) for key in range(1, 9)]
    train_df, test_df = (
        paper_risks.build_features(make_df(spark, "papers", records))
        for records in (papers, [paper(9, None, authors=None)])
    )
    labelled_df = paper_risks.with_no_show_label(
        train_df, make_df(spark, "registrations", [])
    )
    paper_risks.train(labelled_df, "unregistered", str(tmp_path))
    [(risk,)] = collect_rows(paper_risks.score(test_df, str(tmp_path)), "risk")
    assert 0 < risk < 1
