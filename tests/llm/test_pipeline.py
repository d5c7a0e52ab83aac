"""Test the pipeline on a sample corpus with injected test documents and on an empty corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.support import run_duckdb_query, collect_sorted_rows


def copy_dataset(data_dir: str, output_dir, transform_docs) -> str:
    for name in ("documents", "labels", "benchmark"):
        source = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            transform_docs(source) if name == "documents" else source,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, medium_data, tmp_path
):
    def get_first_text(condition: str) -> str:
        long_english_filter = "lang = 'en' AND n_chars > 2000"
        sql = f"SELECT text FROM documents JOIN labels USING (doc_id) WHERE {long_english_filter} AND {condition}"
        return run_duckdb_query(medium_data, f"{sql} ORDER BY doc_id LIMIT 1")["text"][
            0
        ].as_py()

    def shuffle_words(text: str, seed: int) -> str:
        return " ".join(
            random.Random(seed).sample(words := text.split(" "), len(words))
        )

    clean_text = get_first_text("quality = 1 AND toxic = 0")
    ((benchmark_text,),) = collect_sorted_rows(
        run_duckdb_query(medium_data, "SELECT min(text) FROM benchmark")
    )
    injected_texts = {
        -9: shuffle_words(clean_text, 1),
        -8: shuffle_words(clean_text, 2),
        -7: shuffle_words(clean_text, 2),
        -6: shuffle_words(clean_text, 2) + " and a little more",
        -5: f"{shuffle_words(clean_text, 3)} {benchmark_text}",
        -4: shuffle_words(get_first_text("quality = 1 AND toxic = 1"), 4),
        -3: shuffle_words(get_first_text("quality = 0 AND toxic = 0"), 5),
    }

    def inject_docs(source: pa.Table) -> pa.Table:
        rows = [
            {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
        ]
        docs = pa.concat_tables(
            [source, pa.Table.from_pylist([*rows, rows[0], {}], source.schema)]
        )
        return docs.append_column("score", docs["lang"]).append_column(
            "row", docs["doc_id"]
        )

    packed = corpus_pipeline.run(
        spark, copy_dataset(medium_data, tmp_path, inject_docs)
    )
    assert collect_sorted_rows(
        packed.filter("doc_id < 0 AND piece = 0").select("doc_id")
    ) == [(-9,), (-8,)]
    assert 600 < packed.select("doc_id").distinct().count() < 850


def test_empty_corpus_produces_empty_output(spark, small_data, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, copy_dataset(small_data, tmp_path, lambda docs: docs[:0])
        ).count()
        == 0
    )
