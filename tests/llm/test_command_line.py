import pyarrow.parquet as pq

from broadsheet.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, samples, tmp_path):
    main(
        [
            "page_texts",
            "--data",
            str(samples / "sf0.001"),
            "--output",
            str(tmp_path / "texts"),
        ]
    )
    output_table = pq.read_table(tmp_path / "texts")
    assert output_table.column_names == ["page_id", "url", "text", "n_chars"]
    assert (
        output_table.num_rows
        == pq.read_table(samples / "sf0.001" / "pages.parquet").num_rows
    )
