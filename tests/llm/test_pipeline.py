import random

import pytest

import corpus_pipeline
from staycast.sources.scratch import materialize
from tests.llm.support import (
    collect_column,
    collect_sorted,
    generate_prose,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def planted(spark, tmp_path):
    """Write 20 clean documents plus test cases for each stage (IDs from 100) and return the data directory."""
    rng = random.Random(0)
    texts = {n: f"{generate_prose(rng)}\n{generate_prose(rng)}" for n in range(20)}
    benchmark_text = generate_prose(rng, 2)
    duplicate_line = texts[2].split("\n")[1]
    texts |= {
        100: None,
        101: generate_prose(rng).upper().replace(" ", "!! "),
        102: texts[0],
        103: f"{generate_prose(rng)}\n{duplicate_line}",
        104: texts[1].replace("\n", " Indeed.\nMoreover, "),
        105: f"{generate_prose(rng)} {benchmark_text}",
    }
    rows = [
        (n, text, None, [None, "books", "web"][n % 3], text and len(text))
        for n, text in texts.items()
    ]
    docs_with_duplicate_df = spark.createDataFrame(rows + rows[5:6], SCHEMA)
    with_clashing_columns(docs_with_duplicate_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df = original_df = spark.read.parquet(f"{planted}/documents.parquet")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[100, 101], [102], [5, 104], [105]]
    ):
        input_ids = collect_column(docs_df, "doc_id")
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == original_df.dtypes
        assert sorted(collect_column(docs_df, "doc_id") + removed_ids) == input_ids
    *clean_rows, deduplicated_row = collect_sorted(docs_df)
    assert clean_rows == collect_sorted(original_df.distinct())[:20]
    assert "\n" not in deduplicated_row["text"] and deduplicated_row["n_chars"] == len(
        deduplicated_row["text"]
    )


def test_full_pipeline_produces_weighted_mix(spark, planted):
    words_by_source = dict(
        corpus_pipeline.run(spark, planted).groupBy("source").sum("taken").collect()
    )
    assert words_by_source == {"books": 3075, "web": 1230, None: 615}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_empty_and_all_null_input(spark, planted, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    all_null_df = spark.createDataFrame([(None,) * 5], SCHEMA)
    assert stage(spark, all_null_df.limit(0), planted).collect() == []
    assert len(stage(spark, all_null_df, planted).collect()) == (
        name not in ("quality_rules", "source_mixing")
    )
