"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from colophon.llm import queries
from colophon.storage.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tests.support import collect_rows


def write_corpus(output_dir, records, trusted_ids, benchmark_texts):
    def write_table(name, **columns):
        column_types = {"text": pa.string(), "lang": pa.string()}
        arrays = {
            column: pa.array(values, column_types.get(column, pa.int64()))
            for column, values in columns.items()
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")

    doc_ids, texts = ([record[i] for record in records] for i in (0, 1))
    null_columns = dict.fromkeys(
        ("lang", "n_chars", *CONFLICTING_COLUMNS), [None] * len(records)
    )
    write_table("documents", doc_id=doc_ids, text=texts, **null_columns)
    write_table(
        "labels",
        doc_id=trusted_ids,
        quality=[1] * len(trusted_ids),
        toxic=[0] * len(trusted_ids),
    )
    write_table("benchmark", item_id=range(len(benchmark_texts)), text=benchmark_texts)
    return str(output_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    # Include the fake secret in trusted text so the quality filter does not reject it as noise.
    fake_secret = "0123456789abcdef0123"
    texts = [generate_text(rng, 200) for _ in range(150)]
    texts += [f"{fake_secret} {generate_text(rng, 9)}" for _ in range(50)]
    benchmark_text = " ".join(texts[7].split()[50:80])
    injected_docs = {
        300: texts[0].upper().replace(" ", "!! "),
        301: texts[1],
        302: f"{texts[2]} ka lo",
        303: f"{generate_text(rng, 200)} {benchmark_text}",
    }
    records = [
        *enumerate(texts),
        (3, texts[3]),
        *injected_docs.items(),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(tmp_path, records, range(200), [benchmark_text])

    docs_df = queries.read(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(collect_rows(docs_df, "doc_id", "text", "n_chars"))
    filtered_ids, deduplicated_ids, decontaminated_ids, redacted_ids = (
        {row[0] for row in rows} for rows in stage_outputs
    )
    assert {1, 2, 3, 7, 301, 302, 303} <= filtered_ids and filtered_ids.isdisjoint(
        [300, 9001, 9002, 9005]
    )
    assert len(filtered_ids & set(range(200))) > 190
    assert filtered_ids - deduplicated_ids == {301, 302} and len(
        stage_outputs[1]
    ) == len(deduplicated_ids)
    assert (
        deduplicated_ids - decontaminated_ids == {7, 303}
        and redacted_ids == decontaminated_ids
    )
    expected = {
        doc_id: text.replace(fake_secret, "<SECRET>")
        for doc_id, text, _ in stage_outputs[2]
    }
    assert set(stage_outputs[3]) == {
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    }
    assert any("<SECRET>" in text for text in expected.values())

    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded_rows = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "doc_id", "piece_ids"
    )
    assert {doc_id: processor.decode(ids) for doc_id, ids in encoded_rows} == expected


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])))
        == []
    )
