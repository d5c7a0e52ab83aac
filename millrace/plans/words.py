"""Batch word count jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.functions.times import utc_day
from millrace.operators.rankings import top_per_key
from millrace.operators.scans import row_count, scan
from millrace.operators.skew import find_hot_keys, ensure_min_parallelism
from millrace.sources.logs import DOCUMENTS, TEXT_LINES
from millrace.sources.scratch import Workspace, resolve_output_dir
from millrace.sources.segments import segment_filters
from millrace.sources.stores import KeyedTable

# A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size. This many
# counters per reportable word keep the error below a quarter of the reporting threshold.
COUNTERS_PER_FREQUENT_WORD = 16
SKETCH_MERGE_GROUPS = 256


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents.

    Words are lowercased sequences of ASCII letters, digits and underscores. A text that is empty, or has a
    separator before its first word, also produces one empty token.
    """
    texts = ensure_min_parallelism(DOCUMENTS.read(spark, data_dir).select("text"))
    return (
        texts.select(F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence with the running count for that word.

    This is what a streaming count would emit if it never merged updates. Occurrences are ordered by the
    line's ``pos``, then by ``word_no``, the zero-based index within the line.
    """
    lines = TEXT_LINES.read(spark, data_dir)
    order_columns = ["pos", "word_no"]
    hot_keys = find_hot_keys(lines, ["word"], order_columns, expand=_explode_words)
    return scan(
        _explode_words(ensure_min_parallelism(lines)),
        ["word"],
        order_columns,
        hot_keys,
        n=row_count(),
    )


def _explode_words(lines: DataFrame) -> DataFrame:
    exploded = lines.select("pos", F.posexplode(words("text")).alias("word_no", "word"))
    return exploded.withColumn("word_no", F.expr("bigint(word_no)"))


class WordCountTable:
    """Persistent word counts, loaded incrementally from the text log in ``pos`` order.

    Each merge writes ``applied_pos``, the high-water mark of the log, atomically with the counts.
    This makes loads idempotent: replaying all or part of a load never double counts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(
            spark,
            location,
            "word string, n long, last_pos long, applied_pos long",
            ["word"],
        )

    def applied_pos(self) -> int | None:
        latest_change = self._table.last_changes().select("applied_pos").first()
        return latest_change.applied_pos if latest_change else None

    def add_load(self, lines: DataFrame) -> None:
        high_water_mark = self.applied_pos()
        if high_water_mark is not None:
            lines = lines.filter(F.col("pos") > high_water_mark)
        occurrences = lines.select("pos", F.explode(words("text")).alias("word"))
        with Workspace(lines.sparkSession) as workspace:
            increments = workspace.save(
                occurrences.groupBy("word").agg(
                    F.count("*").alias("n"), F.max("pos").alias("last_pos")
                )
            )
            max_pos = increments.agg(F.max("last_pos")).first()[0]
            if max_pos is None:
                return
            existing_counts = self._table.read_matching(increments)
            merged = increments.join(
                existing_counts.selectExpr("word", "n AS known"), "word", "left"
            ).selectExpr(
                "word",
                "n + coalesce(known, 0) AS n",
                "last_pos",
                f"{max_pos}L AS applied_pos",
            )
            self._table.merge(self._table.next_batch(), merged)

    def read(self) -> DataFrame:
        return self._table.read().select("word", "n", "last_pos")


def word_count_increments(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Update the stored word counts from the text log in incremental loads, and return them."""
    lines = TEXT_LINES.read(spark, data_dir)
    table = WordCountTable(spark, f"{resolve_output_dir(spark, output)}/word_counts")
    for load_filter in segment_filters(lines, "pos", loads):
        table.add_load(lines.filter(load_filter))
    return table.read()


def top_words_daily(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent words per UTC day, with their counts from the previous day.

    Lines are assigned to days by event time, however late they arrive. Ties are broken by word, ascending.
    """
    daily_counts = (
        ensure_min_parallelism(
            TEXT_LINES.read(spark, data_dir).select(
                utc_day("ts").alias("utc_day"), "text"
            )
        )
        .select(
            "utc_day", F.explode(words("text", with_empty_word=False)).alias("word")
        )
        .groupBy("utc_day", "word")
        .agg(F.count("*").alias("n"))
    )
    # Each word has only one row per day here, so frequent words do not skew the window.
    previous_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("utc_day")).rangeBetween(-1, -1)
    )
    with_previous_day = daily_counts.withColumn(
        "n_day_before", F.coalesce(F.sum("n").over(previous_day_window), F.lit(0))
    )
    ranked = top_per_key(with_previous_day, ["utc_day"], [F.desc("n"), "word"], count)
    return ranked.select("utc_day", "place", "word", "n", "n_day_before")


def approx_frequent_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the words that make up at least ``1 / one_in`` of the text log, using bounded memory.

    There are no false negatives, and no word below half the threshold is reported. The estimation error is
    less than a quarter of the threshold. Each task builds one sketch, and the sketches are merged in two stages.
    """
    num_counters = COUNTERS_PER_FREQUENT_WORD * one_in
    texts = ensure_min_parallelism(TEXT_LINES.read(spark, data_dir).select("text"))
    occurrences = texts.select(
        F.explode(words("text", with_empty_word=False)).alias("word")
    )
    sketches = (
        occurrences.withColumn(
            "merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would attempt on an empty partition.
    summary = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    return summary.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, n_estimate)",
        "n_total",
    ).filter(f"n_estimate >= 0.75D * n_total / {one_in}")
