from pyspark.sql import functions as F

import corpus_pipeline
from fleetcast.session import materialize
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def write_dataset(spark, output_dir, rows):
    docs_df = make_documents(spark, rows).withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
    )
    with_conflicting_columns(docs_df).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    first, second, third, fourth = (prose(seed, 200) for seed in range(4))
    # The email address is fictitious.
    texts = [
        first,
        None,
        "too short",
        first,
        f"{second}\n{first}",
        f"{first} again",
        f"{third} jo@example.com",
    ]
    docs_df = write_dataset(spark, tmp_path, [*texts, (0, first), (None, fourth)])
    schema, doc_ids_by_stage = docs_df.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.schema == schema
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [0, 0, 3, 4, 5, 6, None],
        [0, 0, 4, 5, 6, None],
        [0, 0, 4, 6, None],
        [0, 0, 4, 6, None],
    ]

    expected_docs = zip(
        doc_ids_by_stage[-1], [first, first, second, f"{third} [EMAIL]", fourth]
    )
    expected = [
        (doc_id, text, len(text), "mine", "mine") for doc_id, text in expected_docs
    ]
    assert (
        collect_sorted_rows(docs_df, "doc_id", "text", "n_chars", "spans", "row")
        == expected
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(packed_df, "doc_id", "piece") == [
        (doc_id, 0) for doc_id in doc_ids_by_stage[-1]
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_dataset(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
