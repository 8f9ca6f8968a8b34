from random import Random

import pytest

import corpus_pipeline
from broadsheet.llm.tables import read_table
from tests.llm.prose import collect_by_id, prose, rude

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_lines string, score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the test corpus and return its directory.

    IDs 0-299 are clean, 300-359 are toxic, and the rest each exercise a specific stage or edge case.
    """
    rng = Random(26)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = f"{prose(rng, 25)}? {prose(rng, 8)}."
    shared_line = prose(rng, 60)
    texts = {doc_id: f"{prose(rng, 60)}\n{prose(rng, 60)}" for doc_id in range(300)}
    texts |= {doc_id: rude(rng, 120) for doc_id in range(300, 360)}
    texts |= {
        400: f"{shared_line}\n{prose(rng, 50)}",
        401: f"{prose(rng, 50)}\n{shared_line}!",
        402: texts[0],
        403: texts[1].replace("\n", " "),
        404: f"{prose(rng, 40)} {benchmark_item} {prose(rng, 40)}",
        405: None,
        406: "",
        407: prose(rng, 40_000),
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None, "x", "y")
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": spark.createDataFrame(
            [*rows, rows[5], (None, "ba fi", *rows[0][2:])], SCHEMA
        ),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id >= 300)) for doc_id in range(0, 360, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item), (1, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, folder, tmp_path):
    docs_df = read_table(spark, folder, "documents")
    expected_dtypes, removed_ids, remaining_docs = docs_df.dtypes, {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining_docs = {row.doc_id: row for row in docs_df.collect()}
        removed_ids[name] = input_ids - set(remaining_docs)
        assert docs_df.dtypes == expected_dtypes
    assert list(removed_ids.values()) == [
        set(range(300, 360)),
        {402, None},
        {403},
        {404},
    ]
    assert collect_by_id(docs_df) == remaining_docs
    assert [remaining_docs[doc_id].text.count("\n") for doc_id in (400, 401)] == [1, 0]
    assert remaining_docs[401][4:] == (len(remaining_docs[401].text), "x", "y")

    words_by_source = dict(
        corpus_pipeline.run(spark, folder).groupBy("source").sum("words").collect()
    )
    three_epoch_words = 3 * 100 * 120
    remaining_words = (
        sum(len((row.text or "").split()) for row in remaining_docs.values())
        - three_epoch_words
    )
    assert words_by_source == pytest.approx(
        {
            "a": remaining_words / 3,
            "b": remaining_words * 2 / 3,
            None: three_epoch_words,
        },
        abs=0.5,
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).collect() == []
