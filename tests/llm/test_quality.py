import math
from importlib.resources import files
from itertools import accumulate

import duckdb
from pyspark.sql import functions as F

from fleetcast.llm import quality, queries
from tests.helpers import assert_rows_equal, collect_as_pandas, make_df
from tests.llm.corpus import prose, collect_sorted_rows, with_conflicting_columns

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def test_sample_verdicts_match_reference_sql_and_keep_good_documents(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            (files("fleetcast.llm") / "quality_counts.sql").read_text()
        ).to_arrow_table()
    assert_rows_equal(verdicts.drop("kept", "reason"), expected)
    labelled = collect_as_pandas(
        verdicts.where("NOT base_failed").join(
            queries.read_table(spark, corpus_dir, "labels"), "doc_id"
        )
    )
    pass_rates = labelled.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.5


def test_max_allowed_rejections_matches_binomial_cdf(spark):
    def compute_expected(n):
        log_probs = (
            math.log(math.comb(n, k)) + k * math.log(0.05) + (n - k) * math.log(0.95)
            for k in range(n // 15 + 1)
        )
        return sum(cdf <= 0.01 for cdf in accumulate(map(math.exp, log_probs))) - 1

    trials = [0, 1, 89, 90, 500, 30_000]
    trials_df = make_df(spark, "n long", [(n,) for n in trials])
    result = trials_df.select(
        "n", quality.max_allowed_rejections(F.col("n"), 0.05, F.lit(0.01))
    )
    assert collect_sorted_rows(result) == [(n, compute_expected(n)) for n in trials]


def test_thresholds_are_calibrated_per_stratum_from_labels(spark):
    # Synthetic low-quality documents have a symbol after every word, as do 20% of the good "code" documents.
    rows, labels = [], []
    for lang, n_good, n_good_with_symbols in [
        ("prose", 200, 0),
        (None, 200, 0),
        ("code", 160, 40),
        ("scarce", 20, 0),
    ]:
        doc_specs = (
            [(" ", 1)] * n_good
            + [("# ", 1)] * n_good_with_symbols
            + [("# ", 0)] * 80
            + [("# ", None), (" ", None)]
        )
        for separator, label in doc_specs:
            labels.append((len(rows), label))
            rows.append((len(rows), prose(len(rows), 30).replace(" ", separator), lang))
    verdicts = quality.evaluate_quality(
        make_df(spark, DOCS, rows), make_df(spark, LABELS, labels)
    )
    unlabelled = verdicts.where(
        F.col("doc_id").isin([doc_id for doc_id, label in labels if label is None])
    )
    assert [
        reason for _, reason in collect_sorted_rows(unlabelled, "doc_id", "reason")
    ] == ["symbols", None] * 2 + [None] * 4


def test_handles_edge_case_rows(spark):
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    rows = [
        (1, None, None),
        (2, "", "en"),
        (3, boundary_text, "en"),
        (3, boundary_text, "en"),
        (3, "x " * 50_000, "en"),
    ]
    rows += [
        (4, prose(2, 100_000), None),
        (5, "é|\n \n \né|\né|\r", "en"),
        (None, boundary_text, "en"),
        (None, "x", "en"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS, rows))
    labels = make_df(spark, LABELS, [(3, 1), (3, 0), (None, 1), (4, None)])
    counts = collect_sorted_rows(
        quality.compute_quality_metrics(docs),
        "doc_id",
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts[:5] == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        *[(3, 50, 0, 0, 10)] * 2,
        (3, 50_000, 0, 0, 50_000),
    ]
    assert counts[5:7] == [(4, 100_000, 0, 0, 0), (5, 3, 3, 1, 0)]
    filtered_rows = collect_sorted_rows(
        quality.filter_by_quality(docs, labels), "doc_id", "text", "lang", "rejected"
    )
    assert filtered_rows == [(*rows[index], "mine") for index in (2, 3, 5, 7)]


def test_quality_metrics_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = (
        quality.compute_quality_metrics(
            queries.read_table(spark, corpus_dir, "documents")
        )
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Python" not in plan.toString() and "Exchange" not in plan.toString()
