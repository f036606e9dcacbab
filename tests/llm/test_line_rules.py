"""The web pages in this file are synthetic test data."""

import random
import re
import textwrap

from tests.compare import rows
from tests.llm.texts import make_documents, make_edge_case_documents, make_prose
from wardlake.llm.line_rules import (
    BOILERPLATE,
    MENU_ITEMS,
    clean_lines,
    with_text_statistics,
)

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_removes_noise_lines_and_keeps_article(spark):
    article = [
        make_prose(1),
        "",
        f"{make_prose(2)} Read our privacy policy.",
        "He said “stop.” me@x.test",
    ]
    noise_lines = [
        "Home | News | TV.",
        "[Log in].",
        "All rights reserved.",
        "### x. ###",
        "Wow!!!",
    ]
    page = "\n".join([*noise_lines[:2], *article, *noise_lines[2:], "no sentence here"])
    (result,) = clean_lines(make_documents(spark, [page])).collect()
    assert result.clean_text == "\n".join(article)
    assert result.broken_rules == [
        "navigation",
        "navigation",
        "boilerplate",
        "symbols",
        "punctuation_runs",
        "no_sentence",
    ]
    assert result.kept


def test_rejects_documents_exceeding_max_loss(spark):
    texts = [
        "abcde.\nx",
        "abcde.\nxy",
        "no sentence",
        None,
        "",
        " \n",
        f"{make_prose(3)}\n" * 5000,
    ]
    cleaned_df = clean_lines(make_documents(spark, texts), max_loss=0.25)
    actual = rows(cleaned_df.selectExpr("doc_id", "round(lost_share, 2)", "kept"))
    assert [row[1:] for row in actual] == [
        (0.25, True),
        (0.33, False),
        (1, False),
        (0, False),
        (0, False),
        (0, False),
        (0, True),
    ]


def test_text_statistics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "é#\x0b\xa0|\n \n \né#\x0b\xa0|",
        "a a a a",
        "a a a",
        None,
    ]
    texts.append("ab " * 300_000)
    assert rows(
        with_text_statistics(make_documents(spark, texts)), *STATISTICS_COLUMNS
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 8, 4, 1, 0),
        (2, 4, 4, 0, 0, 4),
        (3, 3, 3, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
        (5, 300_000, 600_000, 0, 0, 300_000),
    ]


def test_evaluates_all_edge_case_rows_and_preserves_extra_columns(spark):
    cleaned_df = clean_lines(with_text_statistics(make_edge_case_documents(spark)))
    assert rows(cleaned_df, "n_words", "kept", "score") == [
        (0, False, "clash"),
        (1, False, "clash"),
        *[(60, True, "clash")] * 5,
    ]
    assert rows(clean_lines(with_text_statistics(make_documents(spark, [])))) == []


def test_keeps_non_latin_and_hard_wrapped_text(spark):
    sentences = " ".join(make_prose(i, 40).replace(".", "") + "." for i in range(5))
    texts = [
        "Нажмите кнопку share, чтобы отправить.",
        "请点击menu按钮。",
        textwrap.fill(sentences, 72),
    ]
    cleaned_df = clean_lines(make_documents(spark, [*texts, "abcdef.\nxy"]))
    assert rows(cleaned_df, "lost_share", "kept") == [(0, True)] * 3 + [(0.3, True)]


def test_flags_long_notice_as_boilerplate(spark):
    notice = (
        "This site uses cookies, as the cookie policy and the terms of use explain. "
        * 9
    )
    assert rows(clean_lines(make_documents(spark, [notice])), "broken_rules") == [
        (["boilerplate"],)
    ]


def reference_clean_text(text):
    def has_sentence_end(line):
        return any(word.rstrip(")").endswith((".", "!")) for word in line.split())

    def reaches_sentence_end(lines):
        return bool(lines) and (
            has_sentence_end(lines[0])
            or len(lines[0]) >= 40
            and reaches_sentence_end(lines[1:])
        )

    def is_noise(line):
        return (
            re.sub(r"^\W+|\W+$", "", line.lower()) in MENU_ITEMS
            or line.count("|") + 1 > max(len(line) / 30, 2)
            or 15 * sum(line.lower().count(p) * len(p) for p in BOILERPLATE)
            >= len(line)
            or 10 * sum(map(line.count, "#|")) > len(line)
            or "!!!" in line
        )

    lines = text.split("\n")
    return "\n".join(
        line
        for n, line in enumerate(lines)
        if not line.strip()
        or not is_noise(line)
        and reaches_sentence_end(lines[n : n + 13])
    )


def test_clean_lines_matches_reference_implementation(spark):
    rng = random.Random(8)
    fragments = [*"|#.!) я\n\n\n", "Menu", "Lorem ipsum", "end. ", "!!"]
    fragments += ["some longer words " * 2] * 4
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1000)]
    actual = rows(clean_lines(make_documents(spark, texts)), "doc_id", "clean_text")
    assert [text for _, text in actual] == [
        reference_clean_text(text) for text in texts
    ]
