import random

from tests.compare import rows
from tests.llm.texts import make_documents, make_edge_case_documents, make_prose
from wardlake.llm.line_dedup import remove_repeated_lines


def is_within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        len(b) - len(a) <= 1
        and b[prefix_len + 1 :] == a[prefix_len + (len(a) == len(b)) :]
    )


def brute_force(texts, min_fuzzy_chars):
    seen, result = [], []
    for doc_id, text in enumerate(texts):
        kept_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            fuzzy_candidates = [
                prev for prev in seen if min(len(prev), len(line)) >= min_fuzzy_chars
            ]
            is_duplicate = line in seen or any(
                is_within_one_edit(line, prev) for prev in fuzzy_candidates
            )
            (
                removed_indices.append(index)
                if is_duplicate and line.strip()
                else kept_lines.append(line)
            )
            seen += [line] * bool(line.strip())
        result.append((doc_id, text and "\n".join(kept_lines), removed_indices))
    return result


def test_matches_brute_force_with_small_alphabet(spark, monkeypatch, as_if_large):
    monkeypatch.setattr("wardlake.llm.line_dedup.BLOCK_CHARS", 3)
    monkeypatch.setattr("wardlake.llm.corpus.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(2)
    lines = ["".join(rng.choices("aé😀 ", k=rng.randrange(11))) for _ in range(900)]
    texts = [
        "\n".join(lines[i : i + 5] + ["in every text"]) for i in range(0, 900, 5)
    ] + [None, ""]
    result = remove_repeated_lines(make_documents(spark, texts), min_fuzzy_chars=4)
    assert rows(result) == brute_force(texts, 4)


def test_detects_single_edit_anywhere_in_very_long_line(spark):
    line = make_prose(1, 10_000)
    texts = [line, line[1:], line + "!", line[:64] + "#" + line[65:], f"##{line[2:]}"]
    result = remove_repeated_lines(make_documents(spark, texts))
    assert rows(result.drop("text")) == [(0, []), (1, [0]), (2, [0]), (3, [0]), (4, [])]


def test_edge_case_rows_and_empty_input(spark):
    result = remove_repeated_lines(
        make_edge_case_documents(spark), carry=["source", "lines"]
    )
    assert rows(result) == [
        (1, make_prose(1), "web", "clash", []),
        (2, "", "web", "clash", [0]),
        (3, None, None, "clash", []),
    ]
    assert rows(remove_repeated_lines(make_documents(spark, []))) == []


def test_fuzzy_matches_short_lines_by_default(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdé😀 ", k=rng.randint(1, 5))) for _ in range(300)]
    lines.sort(key=len, reverse=True)
    texts = ["Read more\nShare this", "Read more!\nShare thi", *lines]
    expected = brute_force(texts, 0)
    assert expected[1] == (1, "", [0, 1])
    assert rows(remove_repeated_lines(make_documents(spark, texts))) == expected
