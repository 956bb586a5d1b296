import random

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text


def write_pipeline_inputs(spark, data_dir, docs_df, n_trusted, benchmark_text):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.range(n_trusted, numPartitions=1).selectExpr(
        "id AS doc_id", "1 AS quality"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    benchmark_df = spark.sql(
        "SELECT 0L AS item_id, :item AS text", {"item": benchmark_text}
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 150) for _ in range(100)] + [
        generate_text(rng, 20_000)
    ]
    benchmark_text = generate_text(rng, 25)
    injected_texts = {
        200: "### $$$ ".join(clean_texts[0].upper().split()),
        201: clean_texts[1],
        202: clean_texts[2] + " Kaka lolo.",
        203: f"{generate_text(rng, 90)} {benchmark_text}",
        204: None,
        205: "",
    }
    texts = [*clean_texts, *injected_texts.values(), clean_texts[3], clean_texts[4]]
    doc_ids = [*range(101), *injected_texts, 3, None]
    docs_df = make_documents_df(
        spark, texts, doc_ids, [None, *["en"] * (len(texts) - 1)]
    )
    data_dir = write_pipeline_inputs(spark, tmp_path, docs_df, 80, benchmark_text)

    dropped_by_stage, remaining_ids = {}, set(doc_ids)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, data_dir)
        assert output_df.schema == docs_df.schema
        output_ids = [row.doc_id for row in output_df.collect()]
        dropped_by_stage[name], remaining_ids, docs_df = (
            remaining_ids - set(output_ids),
            set(output_ids),
            output_df,
        )

    assert dropped_by_stage == {
        "quality": {200, None},
        "near_duplicates": {201, 202, 205},
        "decontamination": {203},
    }
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == [*range(101), 204]


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_pipeline_inputs(
        spark, tmp_path, make_documents_df(spark, []), 0, ""
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
