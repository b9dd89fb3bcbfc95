"""Build token id sequences from documents by combining token counting, sequence packing and the token store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tonnewise.llm.corpus import text_or_empty
from tonnewise.llm.packing import DEFAULT_CAPACITY, fill_sequences, pack_documents
from tonnewise.llm.token_counts import count_tokens
from tonnewise.llm.token_store import read_token_store, write_token_store


def pack_tokens(
    docs: DataFrame, tokenizer_path: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Run ``pack_documents`` on token counts plus one EOS token, so even a null text gets a position.

    Tokens are counted map-side, so the text is never shuffled.
    """
    # count_tokens passes doc_id through, so nesting the metadata in it avoids a join back to the documents.
    metadata = struct("doc_id", "source", xxhash64(text_or_empty()).alias("cluster"))
    counts_df = count_tokens(
        docs.select(metadata.alias("doc_id"), "text"), tokenizer_path
    )
    sizes_df = counts_df.selectExpr(
        "doc_id.*", "n_tokens + 1 AS size", "string(NULL) AS text"
    )
    return pack_documents(sizes_df, capacity, size=col("size"), cluster=col("cluster"))


def build_training_sequences(
    docs: DataFrame,
    packing: DataFrame,
    store_path: str,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Write token ids to ``store_path``, then populate the ``pack_tokens`` layout from it with ``fill_sequences``."""
    write_token_store(docs, store_path, tokenizer_path, eos_id)
    return fill_sequences(
        packing, read_token_store(docs.sparkSession, store_path), capacity
    )
