"""Jobs that run each operator with its production parameters on the ``documents`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from tonnewise.llm.collocations import mine_collocations
from tonnewise.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    text_or_empty,
    split_words,
)
from tonnewise.llm.decontamination import remove_benchmark_spans
from tonnewise.llm.importance import ResamplingConfig, is_sampled, resample_documents
from tonnewise.llm.jaccard_join import find_similar_documents
from tonnewise.llm.mixing import plan_mix
from tonnewise.llm.packing import pack_documents
from tonnewise.llm.quality_rules import clean_documents
from tonnewise.llm.substring_dedup import remove_repeated_passages
from tonnewise.llm.suffix_dedup import remove_repeated_bytes
from tonnewise.llm.token_counts import count_tokens
from tonnewise.llm.token_store import build_token_manifest, write_token_store
from tonnewise.llm.tokenizing import resolve_tokenizer_path
from tonnewise.sources.folders import resolve_output_folder

# Mixing weights, assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as good, which are the quality classifier's target set."""
    return read_labels(spark, data_dir).where("quality = 1").select("doc_id")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's near-duplicate group, linking at a Jaccard similarity of 0.8 over five-word shingles.

    ``count_links`` adds each document's link count, which requires pairwise comparison of loosely similar clusters.
    """
    return find_similar_documents(
        read_documents(spark, data_dir), count_links=count_links
    ).drop("leader")


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes covered by duplicate 200-byte substrings, and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Return each document's importance weight relative to the good documents, and two weighted-sample flags.

    ``sampled`` marks a sample of ``fraction`` of the corpus, and ``kept`` marks the largest statistically sound sample.
    """
    docs = read_documents(spark, data_dir)
    target_ids = read_good_documents(spark, data_dir)
    ranked_df = resample_documents(
        docs, target_ids, settings=ResamplingConfig(seed=seed)
    ).drop("member")
    return ranked_df.withColumn("sampled", is_sampled(fraction))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, how much the line-level rules remove, and whether it passes the filter."""
    return clean_documents(read_documents(spark, data_dir)).drop("clean_text")


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Report each document's byte-level BPE token count and whether it exceeds a model's ``max_tokens``."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_direct", "n_merged"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by duplicate 35-word passages, and a digest of the remaining words."""
    remaining_words = concat_ws(" ", split_words(text_or_empty()))
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as word-level BPE token ids, each terminated by id 1, and return the file manifest."""
    output_dir = resolve_output_folder(spark, output, "token_ids")
    write_token_store(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        1,
    )
    return build_token_manifest(spark, output_dir)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mix, along with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "document.source",
        "copies",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-word sequences and return the position of each document chunk."""
    return pack_documents(read_documents(spark, data_dir))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most strongly associated bigrams and trigrams with at least ten occurrences."""
    return mine_collocations(read_documents(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and a digest of the matched benchmark items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_benchmark_spans(docs, read_benchmark(spark, data_dir)).selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
