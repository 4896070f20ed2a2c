"""Jobs over the stored text tables.

Each takes the session and the folder that holds the tables as
``<name>.parquet``, runs one operator over the whole table and returns a row
per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, line_dedup, near_dedup, packing, page_text, passage_index, personal_data, quality, source_mix, token_alignment, token_counts
from riskloom.llm.common import word_count

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_exact_duplicates(_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the 49k word vocabulary in ``tokenizer_dir`` (else ``TOKENIZER_DIR``)."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), token_counts.vocabulary_file(tokenizer_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the pattern kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    fixed = F.filter("spans", lambda s: ~s.learned)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.PATTERN_KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(_table(spark, sf_dir, "pages"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (source_mix.mix_sources(docs).groupBy("doc_id")
            .agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                 F.sum("words").alias("taken")))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has too."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document by three-word shingles and at most three differing bits."""
    return near_dedup.group_near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows that are not held out."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, sf_dir, "labels").where(f"not ({HELD_OUT})"))
    return quality.score_quality(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Batch and place of every document, measured and cut in tokens."""
    return packing.pack_by_length(document_tokens(spark, sf_dir, tokenizer_dir).withColumnRenamed("n_tokens", "length"))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens aligned between the 50k byte-level and the 32k piece vocabulary."""
    return token_alignment.align_tokens(_table(spark, sf_dir, "documents"), *token_alignment.vocabulary_files(tokenizer_dir))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item, with the items' digest."""
    found = passage_index.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
