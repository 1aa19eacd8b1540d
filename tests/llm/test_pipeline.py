"""End-to-end pipeline tests on the sample corpus with injected cases. All insults and credentials are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattshed.llm import bpe
from wattshed.llm.queries import read_table
from wattshed.llm.shuffles import materialize
from wattshed.runtime import create_small_dataframe

TOXIC, ORIGINAL, NEAR_COPY, LEAK, SECRET, NULL, EMPTY = range(5000, 5007)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, sample_texts):
    """Return the pipeline input and each stage's output, keyed by name."""

    def generate_text(seed):
        return " ".join(random.Random(seed).choices(sample_texts[4].split(), k=150))

    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    injected_texts = {
        TOXIC: f"{generate_text(1)} you 1d10t, you m o r o n, you l0ser",
        ORIGINAL: generate_text(2),
        NEAR_COPY: f"{generate_text(2).encode().upper().decode()} and more",
        LEAK: f"{generate_text(3)} {benchmark_text} {generate_text(4)}",
        SECRET: f"{generate_text(5)} password=made-up-for-a-test signing_key: Zq8Lm3Xv9Rt2Kw7Jh5Bn4Yp6 end",
        NULL: None,
        EMPTY: "",
    }
    docs_df = read_table(spark, sample_dir, "documents")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), (ORIGINAL, generate_text(2))]
    ]
    docs_df = docs_df.union(
        create_small_dataframe(spark, rows, docs_df.schema.toDDL())
    ).withColumn("score", F.lit("taken"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, sample_dir), name)
    return results


def collect_injected_ids(docs_df):
    return sorted(
        row.doc_id
        for row in docs_df.filter(F.col("doc_id") >= TOXIC).select("doc_id").collect()
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(stages):
    assert collect_injected_ids(stages["toxicity"]) == [
        ORIGINAL,
        ORIGINAL,
        NEAR_COPY,
        LEAK,
        SECRET,
        NULL,
        EMPTY,
    ]
    assert collect_injected_ids(stages["near_dedup"]) == [
        ORIGINAL,
        LEAK,
        SECRET,
        NULL,
        EMPTY,
    ]
    for name in ("decontamination", "secret_scan", "byte_bpe"):
        assert collect_injected_ids(stages[name]) == [ORIGINAL, SECRET, NULL, EMPTY]
    assert all(
        docs_df.dtypes == stages["input"].dtypes
        for docs_df in list(stages.values())[:-1]
    )
    assert stages["decontamination"].exceptAll(stages["input"]).isEmpty()
    assert stages["byte_bpe"].count() > 750


def test_tokens_decode_to_redacted_text(stages):
    redacted_row = stages["secret_scan"].filter(F.col("doc_id") == SECRET).first()
    assert redacted_row.text.endswith("password=<SECRET> signing_key: <SECRET> end")
    assert redacted_row.n_chars == len(redacted_row.text)
    decoded_df = bpe.decode(stages["byte_bpe"], bpe.Vocabulary.read()).select(
        "doc_id", F.col("decoded").cast("string")
    )
    assert decoded_df.exceptAll(
        stages["secret_scan"].fillna("").select("doc_id", "text")
    ).isEmpty()


def test_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
