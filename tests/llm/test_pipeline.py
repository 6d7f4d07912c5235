import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cardmart.session import materialize
from tests.llm.support import (
    make_document_table,
    make_documents_df,
    collect_doc_ids,
    generate_edge_case_rows,
    generate_text,
)


def write_corpus(folder, rows, benchmark_item):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item, texts = generate_text(rng, 20), [
        generate_text(rng, 100) for _ in range(40)
    ]
    texts += [
        "12 345 !!!",
        texts[0].replace(" ", "", 5),
        texts[1] + " and more",
        f"{generate_text(rng, 50)} {benchmark_item} {generate_text(rng, 50)}",
    ]
    rows = [
        (n, text, "en", "web" if n % 8 else "books") for n, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, [*rows, *generate_edge_case_rows(rng)])
    folder = write_corpus(tmp_path, [], benchmark_item)
    expected_dtypes = docs_df.dtypes

    remaining_ids = collect_doc_ids(docs_df)
    removed_ids_by_stage = [[-3, -2, -1, 40, None], [-6, -5, 41, None], [42], [43]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder), "stage")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            collect_doc_ids(docs_df) == remaining_ids
            and docs_df.dtypes == expected_dtypes
        )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert {row.doc_id for row in mixed_rows} <= set(remaining_ids)
    assert sum(row.source == "books" for row in mixed_rows) == 4 * 5


def test_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item"))
    assert (
        mixed_df.isEmpty()
        and mixed_df.columns[:5] == make_document_table([]).column_names
    )
