"""The documents and insults in this file are synthetic test data."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, drop_repeated_lines, run
from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    replace_random_words,
    make_labels,
    make_edge_case_documents,
    make_prose,
)
from wardlake.llm.corpus import (
    DOCUMENT_COLUMNS,
    SMALL_ARROW_BATCHES_CONF,
    checkpoint_step,
    read_documents,
)

FOOTER = "Sent from the reading room."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {i: f"{make_prose(i, 100)}\n{FOOTER}" for i in range(10, 40)}
    texts |= {i: f"{make_prose(i, 100)} You nitwit." for i in range(40, 50)}
    texts |= {
        50: texts[10],
        51: replace_random_words(texts[11], 0, 2),
        52: make_prose(52, 30_000),
        53: "",
    }
    make_documents(spark, texts).union(make_edge_case_documents(spark)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = make_labels(spark, [0] * 40 + [1] * 10).withColumnRenamed(
        "label", "toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = read_documents(spark, corpus)
    outputs = {}
    for name, stage in STAGES:
        outputs[name] = docs_df = checkpoint_step(stage(spark, docs_df, corpus))
    id_counts = {
        name: Counter(i for (i,) in rows(df, "doc_id")) for name, df in outputs.items()
    }
    assert all(
        tuple(outputs[name].columns) == DOCUMENT_COLUMNS for name, _ in STAGES[:-1]
    )

    assert set(id_counts["toxicity"]) == {None, 1, 2, 3, *range(10, 40), 50, 51, 52, 53}
    assert set(id_counts["toxicity"]) - set(id_counts["line_dedup"]) == {None, 2, 50}
    assert rows(
        outputs["line_dedup"].filter(f"contains(text, '{FOOTER}')"), "doc_id"
    ) == [(10,)]
    assert rows(outputs["line_dedup"].filter("doc_id = 11"), "n_chars") == [
        (len(make_prose(11, 100)),)
    ]
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == {51: 1}
    assert set(id_counts["mixing"].values()) == {1, 2}
    first_chunks_df = outputs["packing"].filter("start = 0")
    assert Counter(i for (i,) in rows(first_chunks_df, "doc_id")) == id_counts["mixing"]


def test_empty_corpus_produces_empty_output(spark, corpus, out):
    for table in ("documents", "labels"):
        empty_df = spark.read.parquet(f"{corpus}/{table}.parquet").limit(0)
        empty_df.write.parquet(f"{out}/{table}.parquet")
    assert rows(run(spark, out)) == []


def test_line_dedup_drops_near_duplicate_and_keeps_half_unique_document(spark):
    lines = [make_prose(i, 20) for i in range(10)]
    near_duplicate = [*lines[:9], replace_random_words(lines[9], 0, 2)]
    half_unique = [lines[0], "z" * (len(lines[0]) + 1)]
    docs_df = make_documents(
        spark, ["\n".join(text) for text in (lines, near_duplicate, half_unique)]
    )
    assert rows(drop_repeated_lines(spark, docs_df, ""), "doc_id") == [(0,), (2,)]


def test_run_removes_intermediate_output_and_restores_spark_conf(
    spark, corpus, tmp_path, monkeypatch
):
    temp_dirs = (str(tmp_path / str(i)) for i in range(1000))
    monkeypatch.setattr(
        "wardlake.sources.folder.new_shared_folder", lambda *_: next(temp_dirs)
    )
    (conf_key,) = SMALL_ARROW_BATCHES_CONF
    spark.conf.unset(conf_key)
    assert run(spark, corpus).count() > 0
    assert len(list(tmp_path.iterdir())) == 1
    assert spark.conf.get(conf_key, None) is None
