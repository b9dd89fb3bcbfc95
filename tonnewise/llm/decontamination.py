"""Benchmark decontamination of training documents using native Spark expressions (Brown et al., 2020).

The benchmark's normalised word windows (n-grams) are broadcast as a table keyed by hash. Each document window probes
that table by hash, and only hash matches are converted to strings and compared, to rule out collisions. Only verified
hits are shuffled out of the task that read the document.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tonnewise.llm.corpus import index_range, member_key, evaluate_once, text_or_empty
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.sources.folders import checkpointed

# All non-alphanumeric ASCII characters separate words. They are listed individually because Java's regex engine
# matches listed characters with a single table lookup, but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

WINDOW_WORDS = 10

# Maximum size of one broadcast, and the estimated overhead per row or array element, excluding its text.
BROADCAST_BYTES = 256 << 20
ENTRY_BYTES = 96


def remove_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every word covered by a matching window from ``benchmark_df``, which has ``item_id`` and ``text``.

    A window is ``width`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII case,
    and ASCII whitespace and punctuation act only as separators. Windows are matched against the original text, not
    against the text that remains after removal.

    Returns one row per input row: ``document`` (a struct of the input columns), ``n_words``, ``spans`` (maximal runs of
    matched words, 0-based with an exclusive ``end``), ``n_hit``, ``items`` (matched item ids as sorted strings) and
    ``text`` (the original text with the spans removed).

    In either table, null or empty text has no words and is left unchanged. Duplicate rows and null ids are allowed:
    benchmark rows that share an id form one item, and an item with a null id is removed but not listed. An empty corpus
    yields no rows and an empty benchmark no hits. Other columns do not affect matching. Task memory scales with the
    longest text. If the benchmark windows exceed ``broadcast_bytes``, they are matched in batches of that size, with
    one corpus scan per batch.
    """
    if width < 1:
        raise ValueError("width must be positive")
    contamination_df = _compute_contamination(
        docs_df, benchmark_df, width, broadcast_bytes
    )
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    keyed_df = docs_df.select(
        member_key().alias("member"),
        struct("*").alias("document"),
        n_words.alias("n_words"),
    )
    text = col("document.text")
    spans = col("spans")
    return join_skewed_lookup(keyed_df, contamination_df, ["member"]).select(
        "document",
        "n_words",
        coalesce(spans, array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array()).alias("items"),
        when(spans.isNull(), text).otherwise(_remove_spans(text, spans)).alias("text"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    max_hit_share: float = 0.0,
) -> DataFrame:
    """Return the original rows in which ``remove_benchmark_spans`` matches at most ``max_hit_share`` of the words."""
    annotated_df = remove_benchmark_spans(docs_df, benchmark_df, width)
    return annotated_df.where(col("n_hit") <= max_hit_share * col("n_words")).select(
        "document.*"
    )


def build_benchmark_windows(benchmark_df: DataFrame, width: int) -> DataFrame:
    """Return the distinct windows of each item: ``item``, ``window`` (as a string), ``width`` and ``hash``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string").alias("item"), _normalised_words().alias("words")
    )
    words = _window_columns(width)
    return (
        _explode_word_windows(items_df, "item", width)
        .where((col("start") == 0) | words[-1].isNotNull())
        .select(
            "item",
            concat_ws(" ", *words).alias("window"),
            size(array_compact(array(*words))).alias("width"),
            window_hash(words).alias("hash"),
        )
        .distinct()
    )


def window_hash(words: list[Column]) -> Column:
    """Hash a window to its join key in the broadcast table. Trailing nulls do not affect the hash."""
    return xxhash64(*words)


def _compute_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``spans``, ``n_hit`` and ``items`` per contaminated ``member``, with a broadcast hint if small enough."""
    windows_df = checkpointed(build_benchmark_windows(benchmark_df, width))
    total_bytes, widths = windows_df.selectExpr(
        f"coalesce(sum(octet_length(concat_ws('', item, window)) + {ENTRY_BYTES}), 1)",
        "collect_set(width)",
    ).first()
    num_batches = ceil(total_bytes / broadcast_bytes)
    batch_id = pmod(xxhash64("hash", "item"), lit(num_batches))
    hit_dfs = [
        _find_verified_hits(docs_df, windows_df.where(batch_id == i), widths or [1])
        for i in range(num_batches)
    ]
    # Materialise each batch before the next one is broadcast.
    grouped_hits_df = (
        union_all([*map(checkpointed, hit_dfs[:-1]), hit_dfs[-1]])
        .groupBy("member")
        .agg(
            expr("collect_set(struct(start, width)) AS hits"),
            expr("sort_array(collect_set(item)) AS items"),
        )
    )
    hit_positions = "sort_array(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.width - 1)))))"
    span_starts = (
        "filter(places, (place, i) -> get(places, i - 1) IS DISTINCT FROM place - 1)"
    )
    span_ends_inclusive = (
        "filter(places, (place, i) -> get(places, i + 1) IS DISTINCT FROM place + 1)"
    )
    contamination_df = checkpointed(
        grouped_hits_df.selectExpr("*", f"{hit_positions} AS places").selectExpr(
            "member",
            f"zip_with({span_starts}, {span_ends_inclusive}, (a, b) -> struct(bigint(a) AS start, b + 1L AS end)) AS spans",
            "bigint(size(places)) AS n_hit",
            "items",
        )
    )
    row_bytes = f"{ENTRY_BYTES}L * (1 + size(spans) + size(items)) + octet_length(concat_ws('', items))"
    is_broadcastable = (
        contamination_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= broadcast_bytes
    )
    return broadcast(contamination_df) if is_broadcastable else contamination_df


def _find_verified_hits(
    docs_df: DataFrame, windows_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``member, start, width, item`` for each occurrence of the windows, whose sizes are ``widths``."""
    tokenised_df = docs_df.select(
        member_key().alias("member"), _normalised_words().alias("words")
    )
    hashes = array(*[window_hash(_window_columns(width)) for width in sorted(widths)])
    probes_df = _explode_word_windows(tokenised_df, "member", max(widths)).withColumn(
        "probe", explode(hashes)
    )
    window_text = concat_ws(
        " ", F.slice(array(*_window_columns(max(widths))), 1, col("width"))
    )
    is_hit = (col("probe") == col("hash")) & (window_text == col("window"))
    return probes_df.join(broadcast(windows_df), is_hit).select(
        "member", "start", "width", "item"
    )


def _normalised_words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _explode_word_windows(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Return one row per word with its ``start`` index and ``run``, the ``width`` words from there, null-padded.

    Output rows omit the full word array, which would make the cost quadratic in the text length.
    """
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(f"word{offset}")
        for offset in range(width)
    ]
    return rows.select(
        key, posexplode(arrays_zip(*shifted_words)).alias("start", "run")
    )


def _window_columns(width: int) -> list[Column]:
    return [col(f"run.word{offset}") for offset in range(width)]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the text from the first through the last word of each span."""

    def build_remaining_text(tokens: Column) -> Column:
        def build_segment(start: Column, end: Column) -> Column:
            segment_tokens = transform(
                index_range(end - start), lambda offset: tokens[start + offset]
            )
            token_texts = transform(
                segment_tokens, lambda token: concat(token["gap"], token["word"])
            )
            return concat_ws("", token_texts, tokens[end]["gap"])

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens) - 1)
        return concat_ws("", zip_with(starts, ends, build_segment))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return evaluate_once(
        arrays_zip(split(text, WORD_PATTERN).alias("gap"), words.alias("word")),
        build_remaining_text,
    )
