"""Line-level cleaning: remove lines that fail a rule, then reject documents that lost too much text.

Filtering lines first separates a good article from its menu and footer, which document-level rules
would either let through or reject together with the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.corpus import WHITE_SPACE, WORD_PATTERN, text_or_empty

LineRule = Callable[[Column], Column]

SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›•·"

# Link and button labels, matched against the whole line.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "subscribe",
    "share",
    "contact us",
    "about us",
)

# Phrases from legal notices and site templates.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
)

# If these phrases cover less than 1/N of a line's characters, it is prose that just mentions them.
BOILERPLATE_ONE_IN = 15

SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
NO_SENTENCE = "no_sentence"

# Minimum length and maximum count of the lines that precede a sentence end in hard-wrapped prose.
MIN_WRAPPED_CHARS = 40
MAX_WRAPPED_LINES = 12


def count_occurrences(text: Column, characters: str) -> Column:
    """Count the occurrences of any of ``characters`` in the text."""
    n_bytes = F.octet_length(text)
    char_counts = (
        (n_bytes - F.octet_length(F.replace(text, F.lit(c)))) / len(c.encode())
        for c in characters
    )
    return sum(char_counts).cast("long")


def ends_no_sentence(line: Column) -> Column:
    """Check whether the line contains no sentence terminator."""
    return ~line.rlike(SENTENCE_END_PATTERN)


def is_wrapped(lines: Column, index: Column) -> Column:
    """Check whether the line at zero-based ``index`` is full-length and its sentence ends later."""
    lookahead = F.array_join(F.slice(lines, index + 1, MAX_WRAPPED_LINES + 1), "\n")
    return lookahead.rlike(
        rf"\A(?:[^\n]{{{MIN_WRAPPED_CHARS},}}+\n)+[^\n]*?(?:{SENTENCE_END_PATTERN})"
    )


def has_punctuation_runs(line: Column) -> Column:
    return line.contains("!!!") | line.contains("???")


def is_symbol_heavy(line: Column) -> Column:
    """Check whether more than 10% of the line's characters are markup symbols."""
    return 10 * count_occurrences(line, SYMBOLS) > F.length(line)


def is_navigation(line: Column) -> Column:
    """Match a single menu item, or three or more delimited items averaging under 30 characters."""
    n_items = count_occurrences(line, MENU_SEPARATORS) + 1
    non_alnum = r"[^\p{L}\p{N}]*+"
    is_menu_item = line.rlike(f"(?i)^{non_alnum}(?:{'|'.join(MENU_ITEMS)}){non_alnum}$")
    return is_menu_item | (n_items > F.greatest(F.length(line) / 30, F.lit(2)))


def is_boilerplate(line: Column) -> Column:
    phrases = F.regexp_extract_all(line, F.lit(f"(?i){'|'.join(BOILERPLATE)}"), 0)
    return F.length(F.array_join(phrases, "")) >= F.length(line) / BOILERPLATE_ONE_IN


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "symbols": is_symbol_heavy,
    "punctuation_runs": has_punctuation_runs,
    NO_SENTENCE: ends_no_sentence,
}


def clean_lines(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, max_loss: float = 0.3
) -> DataFrame:
    """Apply the line rules and add the results, overwriting columns of the same names.

    ``clean_text`` holds the lines that pass every rule; blank lines and wrapped prose are retained.
    ``broken_rules`` lists the first rule that each removed line failed. ``lost_share`` is the
    fraction of characters removed. ``kept`` is true if that is at most ``max_loss`` and at least
    one word remains.

    Rows are evaluated independently and in full, without a shuffle, so duplicate rows get the same
    results and other columns may hold anything. Null and empty texts have a ``lost_share`` of 0
    and are not kept.
    """
    # This output column is reused for intermediate values: first the lines, then (line, rule) structs.
    lines = F.col("broken_rules")

    def evaluate_line(line: Column, index: Column) -> Column:
        violations = {name: rule(line) for name, rule in rules.items()}
        if NO_SENTENCE in violations:
            violations[NO_SENTENCE] &= ~is_wrapped(lines, index)
        failed_rules = [
            F.when(is_violated, name) for name, is_violated in violations.items()
        ]
        first_failed = F.when(
            line.rlike(WORD_PATTERN),
            F.coalesce(*failed_rules, F.lit(None).cast("string")),
        )
        return F.struct(line.alias("line"), first_failed.alias("rule"))

    valid_lines = F.filter(lines, lambda result: result["rule"].isNull())
    # Divide integer counts only once, so that a loss of exactly 30% compares equal to 0.3.
    n_chars = F.length(text_or_empty())
    lost_share = F.zeroifnull(F.try_divide(n_chars - F.length("clean_text"), n_chars))
    return (
        docs.withColumn("broken_rules", F.split(text_or_empty(), "\n"))
        .withColumn("broken_rules", F.transform(lines, evaluate_line))
        .withColumn("clean_text", F.array_join(valid_lines["line"], "\n"))
        .withColumn("lost_share", lost_share)
        .withColumn(
            "kept",
            (F.col("lost_share") <= max_loss) & F.col("clean_text").rlike(WORD_PATTERN),
        )
        .withColumn("broken_rules", F.array_compact(lines["rule"]))
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each full ``text`` (0 for null), overwriting columns of the same names.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` counts markup
    symbols, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """

    @F.arrow_udf("struct<words: long, repeated: long>")
    def count_words(texts: pa.Array) -> pa.Array:
        tokenized = (text.as_py().split() for text in texts)
        counts = [
            (len(words), _count_words_in_repeated_phrases(words)) for words in tokenized
        ]
        return pa.array(
            counts, pa.struct({"words": pa.int64(), "repeated": pa.int64()})
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return docs.withColumn("n_words", count_words(text.cast("binary"))).withColumns(
        {
            "n_words": F.col("n_words.words"),
            "word_chars": F.length(text) - count_occurrences(text, WHITE_SPACE),
            "n_symbols": count_occurrences(text, SYMBOLS),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
            "n_repeat_words": F.col("n_words.repeated"),
        }
    )


def _count_words_in_repeated_phrases(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})
