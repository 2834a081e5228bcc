from footfall.llm.__main__ import main


def test_query_writes_result_to_parquet(spark, sample_dir, sample_texts, tmp_path):
    main(["secret_spans", "--data-dir", sample_dir, "--write-to", f"{tmp_path}/spans"])
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(sample_texts)
