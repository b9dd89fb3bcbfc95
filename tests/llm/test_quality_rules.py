"""Tests for line-level quality rules, document filtering and the underlying metrics."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    find_repeated_positions,
    generate_texts_with_duplicates,
    words,
)
from tests.support import get_executed_plan
from tonnewise.llm.corpus import read_labels
from tonnewise.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    QualityRules,
    clean_documents,
    first_line_violation,
)
from tonnewise.llm.queries import quality_rule_report

# All lines are synthetic test data, including the legal notices.
EXPECTED_LINE_VIOLATIONS = {
    "The council met on Tuesday.": None,
    "She asked: “Is it done?”": None,
    "Prices rose by 5% & more. Nobody minded": None,
    "会议在星期二举行。": None,
    "Нажмите клавишу Home, чтобы вернуться к началу длинного документа.": None,
    "Πατήστε το κουμπί Next για να συνεχίσετε.": None,
    "请按 Home 键返回文件的开头。": None,
    "Он сказал «да», а она «нет».": None,
    "约翰·史密斯和玛丽·琼斯都来了。": None,
    "Главная · Новости · Контакты": "navigation",
    "« Previous": "navigation",
    " \t": None,
    "Home | News | About us | Contact.": "navigation",
    "Start > Climate > Plans": "navigation",
    "  Read more…": "navigation",
    "ALL RIGHTS RESERVED.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "They argued about the privacy policy. " * 9: None,
    "A heading": "punctuation",
    "see example.org or version 1.5": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big*** today###.": "punctuation",
}


def test_reports_first_violated_rule_per_line(frame):
    lines_df = frame("line string", [(line,) for line in EXPECTED_LINE_VIOLATIONS])
    assert (
        dict(lines_df.select("line", first_line_violation(col("line"))).collect())
        == EXPECTED_LINE_VIOLATIONS
    )
    lenient_rules = QualityRules(navigation_phrases=(), boilerplate_phrases=())
    assert (
        lines_df.where(
            first_line_violation(col("line"), lenient_rules) == "boilerplate"
        ).count()
        == 0
    )


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(documents):
    body = generate_text(random.Random(1), 30)
    menu = " | ".join(f"entry{i}" for i in range(60))
    texts = [
        f"Home | News | Shop\n{body}\n\nAll rights reserved.\nno end",
        f"{menu}\n{body}",
        "Too short.",
    ]
    low_loss, high_loss, too_short = (
        clean_documents(documents(texts)).orderBy("doc_id").collect()
    )
    assert low_loss.kept and low_loss.clean_text == f"{body}\n"
    assert (
        low_loss.n_navigation_lines,
        low_loss.n_boilerplate_lines,
        low_loss.n_punctuation_lines,
    ) == (1, 1, 1)
    assert (high_loss.base_failed, high_loss.kept, high_loss.clean_text) == (
        False,
        False,
        body,
    )
    assert (too_short.base_failed, too_short.kept, too_short.lost_share) == (
        True,
        False,
        0,
    )


def test_counts_match_brute_force(documents):
    rng = random.Random(2)
    texts = [
        *generate_texts_with_duplicates(2),
        "a\n\n\n \n \na\na\r\n#<b>|",
        *("\n".join(rng.choices("ab", k=n)) for n in range(30)),
    ]
    rows = clean_documents(documents([*enumerate(texts), (0, texts[0])])).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        doc_words = tuple(words(text))
        lines = [line for line in text.split("\n") if words(line)]
        n_repeated = sum(find_repeated_positions([doc_words], 5)[0])
        n_symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert row[1:6] == (
            len(doc_words),
            sum(map(len, doc_words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        assert row.base_failed == (
            len(doc_words) < 10 or 100 * n_repeated > 20 * len(doc_words)
        )
        assert not (row.base_failed and row.kept)


def violates_line_rule(line: str) -> bool:
    n_separators = sum(line.count(separator) for separator in "|>»›•") + len(
        re.findall(r"(?a)(?:^|\s)·", line)
    )
    is_menu = (
        n_separators >= 2
        and len(line) <= 30 * (n_separators + 1)
        and not set(line) & set("«‹")
    )
    is_link = re.sub(r"^\W+|\W+$", "", line).lower() in NAVIGATION_PHRASES
    is_boilerplate = len(line) <= 300 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    )
    n_noise_chars = sum(character in "#*$%&|<>" for character in line) + sum(
        map(len, re.findall(r"[!?]{2,}", line))
    )
    ends_sentence = re.search(r"[.!?…。！？؟।](?![0-9A-Za-z])", line)
    return bool(words(line)) and (
        is_menu
        or is_link
        or is_boilerplate
        or not ends_sentence
        or n_noise_chars > 0.1 * len(line)
    )


def test_clean_text_and_kept_flag_match_python_reference(documents, sample_data):
    rng = random.Random(3)
    texts = (
        pq.read_table(f"{sample_data}/sf0.01/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [
        "\n".join(rng.sample(list(EXPECTED_LINE_VIOLATIONS), rng.randrange(1, 9)))
        for _ in range(300)
    ]
    rows = sorted(clean_documents(documents(texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        lines = (text or "").split("\n")
        valid_lines = [line for line in lines if not violates_line_rule(line)]
        assert row.clean_text == "\n".join(valid_lines)
        assert row.kept == (
            not row.base_failed
            and 2 * sum(map(len, valid_lines)) >= sum(map(len, lines))
        )
    assert {(row.base_failed, row.kept) for row in rows} == {
        (False, True),
        (False, False),
        (True, False),
    }


def test_empty_input_and_null_id(documents):
    assert clean_documents(documents([])).collect() == []
    assert [
        (row.doc_id, row.kept)
        for row in clean_documents(documents([(None, None)])).collect()
    ] == [(None, False)]


def test_report_agrees_with_labels_without_udfs_or_shuffles(spark, sample_data):
    report_df = quality_rule_report(spark, f"{sample_data}/sf0.01")
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(report_df))
    labeled_df = report_df.where("NOT base_failed").join(
        read_labels(spark, f"{sample_data}/sf0.01"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1
