"""End-to-end tests of the jobs and the pipeline on sample and empty tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fraudsieve.llm import jobs, jobs_sql
from fraudsieve.storage.releases import get_current_release
from tests.llm.brute_force import are_near_duplicates, find_pii_spans
from tests.llm.support import assert_contiguous_packing, prose, words_in
from tests.support import assert_same_table, run_sql

TABLES = ("documents", "benchmark", "pages", "labels", "embeddings")


@pytest.fixture(scope="module")
def sample(data_dir):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, "left").set_index("doc_id")


def join_with_sample(result_df, sample):
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.doc_id) == sorted(sample.index)
    return result_pdf.join(sample, "doc_id")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.license_labels, jobs_sql.BASE_LICENSE_PHRASES),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES),
        (jobs.repeated_lines, jobs_sql.REPEATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_exact_jobs_match_sql(spark, data_dir, job, sql):
    expected = run_sql(sql, data_dir)
    assert_same_table(
        job(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_pii_spans_match_reference_patterns(spark, data_dir, sample):
    for row in join_with_sample(
        jobs.personal_data(spark, data_dir), sample
    ).itertuples():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pii_spans(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_quality_scores_agree_with_held_out_manual_labels(spark, data_dir, sample):
    result_pdf = join_with_sample(jobs.quality_scores(spark, data_dir), sample).dropna(
        subset="quality"
    )
    assert ((result_pdf.score >= 0.5) == result_pdf.quality).groupby(
        result_pdf.quality
    ).mean().min() >= 0.95
    assert (
        result_pdf.kept[(result_pdf.quality == 1) & (result_pdf.toxic == 0)].mean()
        >= 0.98
    )


def test_predicts_language_of_held_out_documents(spark, data_dir, sample):
    result_pdf = join_with_sample(jobs.predicted_languages(spark, data_dir), sample)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.97


def test_clusters_near_duplicates_but_not_unrelated_documents(spark, data_dir, sample):
    result_pdf = join_with_sample(jobs.near_duplicates(spark, data_dir), sample)
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}
        for words in map(words_in, result_pdf.text)
    ]
    for shingles, text, class_id, class_size in zip(
        shingle_sets, result_pdf.text, result_pdf.class_id, result_pdf.class_size
    ):
        intersection_sizes = np.array([len(shingles & other) for other in shingle_sets])
        jaccard = intersection_sizes / (
            len(shingles) + np.array(list(map(len, shingle_sets))) - intersection_sizes
        )
        assert set(result_pdf.class_id[jaccard >= 0.8]) == {class_id}
        if class_size > 1 and (jaccard >= 0.5).sum() == 1:
            members = map(words_in, result_pdf.text[result_pdf.class_id == class_id])
            assert (
                sum(are_near_duplicates(words_in(text), words) for words in members) > 1
            )
    assert (result_pdf.kept == (result_pdf.doc_id == result_pdf.class_id)).all()


def test_packed_pieces_match_tokenizer_output(spark, data_dir, sample):
    packed_pdf = jobs.packed_pieces(spark, data_dir).toPandas()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    token_ids = sample.text.map(
        lambda text: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
    )
    assert (
        packed_pdf.groupby("doc_id").length.sum().to_dict()
        == token_ids.map(len).to_dict()
    )
    for row in packed_pdf.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert_contiguous_packing(packed_pdf, max_waste=0.005)


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path, job):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic documents, with each group targeting one pipeline stage.
    clean = {n: f"{prose(n, 120)}\nAll about us" for n in range(40)} | {
        40: prose("long", 60_000)
    }
    low_quality = {n: prose(n).replace(" ", "### ") for n in range(100, 115)} | {
        115: None,
        116: "",
    }
    duplicates = {
        200: clean[5].upper().lower(),
        201: clean[6].replace(".", " indeed.", 1),
    }
    contaminated = {300: f"{prose(300)} {prose('question', 20)}"}
    boilerplate_only = {400: "All about us\n"}
    texts = clean | low_quality | duplicates | contaminated | boilerplate_only
    docs_pdf = pd.DataFrame(
        {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": None,
            "kept": "mine",
        }
    )
    pd.concat([docs_pdf, docs_pdf[7:8]]).astype({"lang": "string"}).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    pd.DataFrame({"item_id": [1], "text": [prose("question", 20)]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    packed_pdf = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    release = get_current_release(spark, f"{tmp_path}/out")
    filtered_pdf, line_deduped_pdf, deduped_pdf, decontaminated_pdf = (
        release.read(name).toPandas() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(pdf) == list(docs_pdf)
        for pdf in (filtered_pdf, line_deduped_pdf, deduped_pdf, decontaminated_pdf)
    )
    assert sorted(filtered_pdf.doc_id) == sorted(
        [*line_deduped_pdf.doc_id, *boilerplate_only]
    )
    assert sorted(line_deduped_pdf.doc_id) == sorted(
        [*clean, 7, *duplicates, *contaminated]
    )
    assert line_deduped_pdf.doc_id[
        line_deduped_pdf.text.str.contains("about us")
    ].tolist() == [0]
    assert sorted(deduped_pdf.doc_id) == [*clean, *contaminated]
    assert (
        sorted(decontaminated_pdf.doc_id)
        == sorted(packed_pdf.doc_id[packed_pdf.piece == 0])
        == list(clean)
    )
    assert_contiguous_packing(packed_pdf, max_waste=0.35)


def test_line_deduplication_does_not_mask_near_duplicates_or_contamination(
    spark, tmp_path
):
    lines = [prose(f"line {n}", 15) for n in range(20)]
    question = prose("question", 20)
    near_duplicates = {
        n: "\n".join([*lines[:n], f"{lines[n]} Indeed.", *lines[n + 1 :]])
        for n in range(12)
    }
    contaminated = {
        n: f"{prose(n)}\n{question}\n{prose(-n, 9)}" for n in range(100, 112)
    }
    clean = {200: prose(200), None: prose("no id")}
    texts = near_duplicates | contaminated | clean
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    decontaminated_df = get_current_release(spark, f"{tmp_path}/out").read(
        "decontamination"
    )
    assert dict(decontaminated_df.collect()) == {0: near_duplicates[0]} | clean
    assert {row.doc_id for row in packed_df.collect()} == {0, *clean}
