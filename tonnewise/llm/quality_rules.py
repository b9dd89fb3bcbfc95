"""Line-level quality filtering of web text using native Spark expressions.

Each line is checked independently and dropped if it violates a rule. A document is rejected if this removes too much
of its text, as in RefinedWeb (Penedo et al., 2023), or if the original text is too short or too repetitive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tonnewise.llm.corpus import (
    WORD_PATTERN,
    index_range,
    evaluate_once,
    text_or_empty,
    word_window_at,
    split_words,
)
from tonnewise.operators.frames import with_pushdown_barrier

SYMBOLS = "#*$%&|<>"

# Sentence-ending punctuation in Latin, Chinese, Japanese, Arabic and Devanagari scripts.
SENTENCE_END_PATTERN = r"[.!?…。！？؟।]"

# Separators between menu or breadcrumb entries. A middle dot inside a word is part of its spelling and is excluded.
MENU_SEPARATOR_PATTERN = r"[|>»›•·](?<!\S·)"

# Opening guillemets. If a line contains one, the closing guillemet is a quotation mark rather than a menu separator.
OPENING_QUOTE_PATTERN = r"[«‹]"

# Link and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    Attributes:
        max_noise_share: maximum fraction of a line's characters that are symbols or repeated ``!`` and ``?``.
        min_menu_marks: minimum number of separators for a line with short entries to count as a menu.
        max_menu_entry_chars: maximum mean entry length for a line to count as a menu.
        max_notice_chars: maximum length of a boilerplate line; longer lines with such a phrase are treated as prose.
        max_lost_share: maximum fraction of a document's line characters that may be dropped.
        min_words: minimum number of words per document.
        repeat_window: size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: maximum percentage of a document's words covered by repeated n-grams.
    """

    max_noise_share: float = 0.1
    min_menu_marks: int = 2
    max_menu_entry_chars: int = 30
    max_notice_chars: int = 300
    max_lost_share: float = 0.5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


DEFAULT_RULES = QualityRules()


def clean_documents(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Drop the lines that violate a rule and flag whether each document should be kept.

    Returns one row per input row with ``doc_id`` and:

    - counts for the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram);
    - ``base_failed`` (too short or too repetitive) and ``kept`` (not ``base_failed`` and within ``max_lost_share``);
    - ``lost_share``, the number of lines dropped by each rule (``n_navigation_lines``, ``n_boilerplate_lines`` and
      ``n_punctuation_lines``) and ``clean_text``, which preserves blank lines.

    Null text is treated as empty and fails. Rows are processed independently with no shuffle, so ids may be duplicated
    or null. Other columns are ignored, and empty input returns no rows. Each text takes O(n log n) time in its length.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    rows = with_pushdown_barrier(
        docs.select("doc_id", text_or_empty().alias("text")), "words", split_words(text)
    )
    labeled_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        ),
    )
    rows = with_pushdown_barrier(rows, "lines", labeled_lines)

    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    passed_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
    counts = {
        "n_words": size(words),
        "word_chars": _total_length(words),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": evaluate_once(
            non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
        ),
        "n_repeat_words": count_repeated_words(words, rules.repeat_window),
    }
    dropped_counts = {
        f"n_{rule}_lines": size(lines) - size(array_remove(lines["fault"], rule))
        for rule in ("navigation", "boilerplate", "punctuation")
    }
    metrics = struct(
        *[
            count.cast("long").alias(name)
            for name, count in (counts | dropped_counts).items()
        ],
        coalesce(
            try_divide(_total_length(failed_lines), _total_length(lines["text"])),
            lit(0.0),
        ).alias("lost_share"),
    )
    rows = with_pushdown_barrier(rows, "measures", metrics)
    rows = rows.select(
        "doc_id", "measures.*", array_join(passed_lines, "\n").alias("clean_text")
    )

    base_failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return rows.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "lost_share",
        *dropped_counts,
        "clean_text",
    )


def first_line_violation(line: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return the first rule that a line violates, or null if it passes all rules or is blank.

    - ``navigation``: short entries between menu separators, or a navigation phrase with no other words in any script.
    - ``boilerplate``: a short line containing a boilerplate phrase (case-insensitive).
    - ``punctuation``: no sentence-ending punctuation, or too high a proportion of symbols.
    """
    length = F.length(line)

    def is_menu(separator_count: Column) -> Column:
        return (separator_count >= rules.min_menu_marks) & (
            length <= (separator_count + 1) * rules.max_menu_entry_chars
        )

    link_pattern = (
        rf"(?iU)^\W*+(?:{_build_phrase_pattern(rules.navigation_phrases)})\W*+$"
    )
    is_navigation = (
        evaluate_once(regexp_count(line, lit(MENU_SEPARATOR_PATTERN)), is_menu)
        & ~line.rlike(OPENING_QUOTE_PATTERN)
    ) | line.rlike(link_pattern)
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    has_phrase = evaluate_once(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    has_sentence_end = line.rlike(rf"{SENTENCE_END_PATTERN}(?![\p{{Alnum}}])")
    # A regex that starts with a single character class scans prose faster than one that starts with an alternation.
    noise_count = regexp_count(
        line, lit(rf"[{SYMBOLS}!?](?:(?<![!?])|(?=[!?])|(?<=[!?][!?]))")
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_navigation, "navigation")
        .when((length <= rules.max_notice_chars) & has_phrase, "boilerplate")
        .when(
            ~has_sentence_end | (noise_count > rules.max_noise_share * length),
            "punctuation",
        )
    )


def count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    Candidate duplicates are found by hash and then compared as text to rule out collisions.
    """

    def hash_ngram(start: Column) -> Column:
        # Pack the position into the low 32 bits so that a single integer sort groups equal hashes together.
        return (
            shiftleft(xxhash64(*word_window_at(words, start, ngram_size)), 32) + start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *word_window_at(words, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngram_hashes = transform(index_range(size(words) - (ngram_size - 1)), hash_ngram)
    candidates = transform(
        _filter_duplicates_by_key(ngram_hashes, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    return evaluate_once(
        sort_array(
            _filter_duplicates_by_key(candidates, lambda ngram: ngram["text"])["start"]
        ),
        count_covered_words,
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` occurs more than once. The elements must sort primarily by ``key``."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return evaluate_once(sort_array(values), keep_adjacent_duplicates)


def _total_length(texts: Column) -> Column:
    return F.length(concat_ws("", texts))


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
