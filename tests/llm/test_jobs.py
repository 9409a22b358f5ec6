"""Test the jobs and the corpus pipeline against the sample tables."""

import html
import re
import zlib
from collections import Counter, defaultdict
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leafledger.cli import build_parser
from leafledger.llm import jobs
from leafledger.llm.recipe import read_table
from leafledger.llm.tokenizing import ID_TYPE, read_tokenizer_definition
from leafledger.llm.warc_writer import write_archives
from leafledger.operators.lineage import materialize
from leafledger.plain_sql import read_job_sql
from tests.llm.corpus import (
    make_documents_df,
    pages,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [jobs.exact_top_k, jobs.near_duplicates, jobs.warc_round_trip, jobs.collocations],
)
def test_job_matches_reference_sql(spark, medium_folder, job):
    assert_matches_sql(job(spark, medium_folder), read_job_sql(job), medium_folder)


def test_shard_metadata_matches_text_and_resharding_moves_only_to_new_shard(
    spark, small_folder
):
    texts = dict(
        collect_rows(read_table(spark, small_folder, "documents"), "doc_id", "text")
    )
    for row in jobs.document_shards(spark, small_folder).collect():
        content = (texts.pop(row.doc_id) or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
    assert not texts


def test_main_texts_match_article_content(spark, medium_folder):
    expected = []
    for page_id, page in collect_sorted_rows(
        read_table(spark, medium_folder, "pages"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert (
        collect_sorted_rows(jobs.main_texts(spark, medium_folder), "page_id", "text")
        == expected
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, medium_folder):
    scores_df = jobs.toxicity_scores(spark, medium_folder).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, medium_folder, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_cli_parses_job_and_options():
    options = build_parser([jobs]).parse_args(
        ["packed_pieces", "in", "--tokenizer", "own.json"]
    )
    assert (options.job, options.tokenizer) == (jobs.packed_pieces, "own.json")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "zyxxer" is a synthetic placeholder for a toxic word.
    clean = [
        (doc_id, random_text(100, doc_id) + ".", "ab"[doc_id % 2])
        for doc_id in range(60)
    ]
    toxic = [
        (doc_id, f"{random_text(100, doc_id)}. Zyxxer!", "a")
        for doc_id in range(100, 130)
    ]
    duplicates = [
        (200, clean[0][1], "b"),
        (201, "One more. " + clean[1][1], "a"),
        clean[2],
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(40), *range(100, 120))]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df = make_documents_df(spark, [*clean, *toxic, *duplicates, (300, None, None)])
    docs_df, ids_by_stage = with_conflicting_columns(docs_df, "score", "size"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["toxicity"] == Counter([*range(60), 2, 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == Counter([*range(60), 300])
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["packing"]
        == {doc_id: 2 - doc_id % 2 for doc_id in range(60)}
    )


def test_pipeline_packs_sample_with_very_long_and_empty_texts(
    spark, small_folder, tmp_path
):
    sample_df = read_table(spark, small_folder, "documents").select(
        "doc_id", "text", "source"
    )
    long_text = random_text(150_000, 1)
    source = sample_df.agg(F.min("source")).first()[0]
    extra_df = make_documents_df(
        spark, [(-1, long_text, source), (-2, long_text, source), (-3, "", source)]
    )
    sample_df.union(extra_df).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, small_folder, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    chunks_by_doc = defaultdict(dict)
    sequence_lengths = Counter()
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("offset").collect():
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.offset + row.length <= 2048
        )
        sequence_lengths[row.sequence_id] += row.length
        chunks_by_doc[row.doc_id][row.piece] = np.frombuffer(row.ids, ID_TYPE).tolist()
    texts = dict(collect_rows(sample_df.union(extra_df), "doc_id", "text"))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, chunks in chunks_by_doc.items():
        token_ids = [
            token for chunk_idx in sorted(chunks) for token in chunks[chunk_idx]
        ]
        assert token_ids == [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            0,
        ]
    assert [doc_id for doc_id in chunks_by_doc if doc_id < 0] == [-2]
    assert len({texts[doc_id] for doc_id in chunks_by_doc}) == len(chunks_by_doc) > 20


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_readme_example_converts_archives_to_shards(spark, tmp_path):
    archives_path = str(tmp_path / "archives")
    output_path = str(tmp_path / "shards")
    rows = [
        (page_id, None, f"<p>{random_text(9, page_id % 2)}") for page_id in range(4)
    ]
    write_archives(pages(spark, rows), archives_path)
    readme = (files("leafledger.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "archives": archives_path, "output": output_path})
    assert [len(row.doc_ids) for row in spark.read.parquet(output_path).collect()] == [
        2
    ]
