"""Jobs that run each corpus operator on a full table in a data directory and return a compact result for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import tables
from millrace.llm.chat_format import format_chats
from millrace.llm.decontamination import find_contamination
from millrace.llm.frames import null_to_empty
from millrace.llm.html_extraction import extract_main_text
from millrace.llm.near_duplicates import Similarity, find_near_duplicate_components
from millrace.llm.neighbours import find_nearest_neighbours
from millrace.llm.packing import split_documents, pack
from millrace.llm.quality import MIN_QUALITY_SCORE, fit_quality, quality_score
from millrace.llm.reply_trees import build_reply_chains
from millrace.llm.sharding import assign_shards
from millrace.llm.tables import (
    QUALITY_TARGET,
    SEQUENCE_TOKENS,
    TOXICITY_TARGET,
    Target,
    read_documents,
    read_table,
    tokenizer_path,
)
from millrace.llm.token_counts import count_tokens
from millrace.llm.toxicity import (
    DEFAULT_THRESHOLD,
    apply_thresholds,
    calibrate_thresholds,
    fit_toxicity,
    toxicity_score,
)
from millrace.operators.skew import ensure_min_parallelism
from millrace.sources.scratch import materialize


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose three-word shingles have Jaccard similarity >= 0.85."""
    return find_near_duplicate_components(
        read_documents(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    tokenizer_file = tokenizer_path(tables.PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_documents(
        docs, tokenizer_file, SEQUENCE_TOKENS, tables.END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = ensure_min_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).withColumn(
        "n_chars", F.expr("bigint(length(text))")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag those that exceed the sequence length."""
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path(tables.COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = F.expr(f"n_tokens > {SEQUENCE_TOKENS} AS over_limit")
    return token_counts.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to every conversation and return the text with its loss spans."""
    formatted = format_chats(
        build_reply_chains(read_table(spark, data_dir, "conversations"))
    )
    return formatted.selectExpr("tree_id AS conv_id", "part", "text", "loss_spans")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of those whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``predicted`` uses a 0.5 threshold and ``rejected`` a per-language one."""
    labels = TOXICITY_TARGET.training_labels(spark, data_dir)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    docs = read_documents(spark, data_dir, "lang")
    scored = materialize(
        docs.select("doc_id", "lang", toxicity_score("text", model).alias("score"))
    )
    classified = apply_thresholds(scored, calibrate_thresholds(scored, labels))
    return classified.select(
        *_prediction_columns(TOXICITY_TARGET, DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    model = fit_quality(
        read_table(spark, data_dir, "documents"),
        QUALITY_TARGET.training_labels(spark, data_dir),
    )
    scored = read_documents(spark, data_dir).withColumn(
        "score", quality_score("text", model)
    )
    return scored.select(*_prediction_columns(QUALITY_TARGET, MIN_QUALITY_SCORE))


def balanced_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to 40 shards of near-equal size, co-locating identical texts. Row sizes include a 16-byte header.

    ``law`` names the balance guarantee that readers can rely on. Shards cannot grow in place, so ``grown_shard`` is null.
    """
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path(tables.COUNTING_TOKENIZER, tokenizer_dir),
    )
    doc_stats = token_counts.select(
        "doc_id",
        (_text_bytes() + 16).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.md5(null_to_empty("text")).alias("text_md5"),
        "n_tokens",
    )
    sharded = assign_shards(
        doc_stats,
        40,
        size=F.col("size"),
        tokens=F.col("n_tokens"),
        group=F.col("text_md5"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def _text_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")


def _prediction_columns(target: Target, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        target.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


# Job registry for the CLI and other callers. Each job is called as ``job(spark, data_dir)``.
JOBS = {
    job.__name__: job
    for job in (
        benchmark_overlap,
        near_duplicate_groups,
        packed_pieces,
        page_texts,
        document_tokens,
        formatted_conversations,
        embedding_neighbours,
        toxicity_scores,
        quality_scores,
        balanced_shards,
    )
}
