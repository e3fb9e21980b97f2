import hashlib
import math
from statistics import mean

import pytest
from pyspark.sql.functions import col, md5, when

from prosemill.operators import classifier
from prosemill.plans import learning
from prosemill.queries import files_sql, language, language_sql
from prosemill.sources.tables import read_table
from tests.support import make_df, collect_rows, run_sql, read_table_rows


def is_held_out(text):
    return hashlib.md5(text.encode()).hexdigest()[0] in "0123"


def test_saved_model_predicts_held_out_labels_and_routes_files(
    spark, large_sample_dir, output
):
    manifest_df = read_table(spark, large_sample_dir, "filter_manifest")
    training_result = learning.learn_language_verdict(spark, manifest_df, output)
    predictions = collect_rows(training_result.rows)
    assert [row[:2] for row in predictions] == sorted(
        (row["row_id"], row["is_relevant"])
        for row in read_table_rows(large_sample_dir, "filter_manifest")
        if None not in (row["is_relevant"], row["ocr_text"])
        and is_held_out(row["ocr_text"])
    )
    assert all(
        0 <= score <= 1 and pred == (score >= 0.5) for _, _, score, pred in predictions
    )
    accuracy = mean(label == pred for _, label, _, pred in predictions)
    assert accuracy >= 0.85 and training_result.report["accuracy"] == pytest.approx(
        accuracy
    )

    collated_df = read_table(spark, large_sample_dir, "collated_files")
    routing_result = learning.route_uncertain_verdicts(
        spark, collated_df, f"{output}/model.json", output
    )
    documents = run_sql(
        language_sql.stop_word_scores_sql(files_sql.PDF_TEXT), large_sample_dir
    )
    rule_labels = {
        row["path"]: row["accepted"]
        for row in documents.drop_columns(["words", "ocr_text"]).to_pylist()
        if row["path"].endswith(".pdf")
        and 3 <= row["page_count"] < 500
        and not row["error"]
    }
    routes = sorted(
        collect_rows(routing_result.rows), key=lambda row: (abs(row[2] - 0.5), row[0])
    )
    uncertain_count = math.ceil(len(rule_labels) / 10)
    assert sorted(row[0] for row in routes) == sorted(rule_labels)
    assert [row[3] for row in routes] == ["ask"] * uncertain_count + [
        "accept" if row[2] >= 0.5 else "reject" for row in routes[uncertain_count:]
    ]
    assert (
        mean(
            rule_labels[row[0]] == (row[3] == "accept")
            for row in routes[uncertain_count:]
        )
        >= 0.8
    )
    assert routing_result.report == {"to_ask": uncertain_count}


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_dir, output):
    manifest_df = read_table(spark, awkward_dir, "filter_manifest")
    label = col("is_relevant")
    flipped_label = when(md5("ocr_text").rlike("^[0-3]"), ~label).otherwise(label)
    mislabelled_df = manifest_df.withColumn("is_relevant", flipped_label)
    result = learning.learn_language_verdict(spark, mislabelled_df, output)
    scores = dict(
        collect_rows(
            language.learn_language_verdict(spark, awkward_dir), "row_id", "score"
        )
    )
    assert scores and dict(
        collect_rows(result.rows, "row_id", "score")
    ) == pytest.approx(scores)


@pytest.mark.parametrize(
    ("examples", "score"),
    [
        ([], 0.5),
        ([(True, "dan")], 1.0),
        ([(False, "the")], 0.0),
        ([(True, ""), (False, "1"), (False, "2"), (False, "")], 0.25),
    ],
)
def test_degenerate_training_data_falls_back_to_base_rate(spark, examples, score):
    schema = "is_relevant boolean, ocr_text string"
    model = classifier.train(make_df(spark, examples, schema))
    assert collect_rows(
        model.score(make_df(spark, [(None, "yang")], schema)), "score"
    ) == [(score,)]
