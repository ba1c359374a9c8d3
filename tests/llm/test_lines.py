import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii, assign_doc_ids
from tramline.llm.lines import remove_common_lines


def brute_force(texts, min_documents, min_length):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key for lines in lines_by_doc.values() for key in set(map(normalize, lines))
    )
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < min_length or doc_freq[normalize(x)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("min_documents, min_length", [(10, 1), (2, 5)])
def test_remove_common_lines_matches_brute_force(
    spark, no_broadcast, min_documents, min_length
):
    rng = random.Random(1)
    sample_lines = [
        "Menu",
        " menu\r",
        "MENU\x0b",
        "menu ",
        "",
        " ",
        "Été",
        "été",
        "😀",
        *"abcdefgh",
    ]
    texts = [
        "\n".join(rng.choices(sample_lines, k=rng.randint(1, 6))) for _ in range(40)
    ]
    texts += ["nine times"] * 9 + ["ten times"] * 10 + ["alone\n" * 30]
    texts += ["\n".join(f"line {number}\nmenu" for number in range(20_000))]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    result = remove_common_lines(documents(spark, texts), min_documents, min_length)
    assert_same_rows(result, brute_force(texts, min_documents, min_length))


def test_preserves_requested_columns_and_uses_no_python_udfs(spark, capsys):
    result = remove_common_lines(
        documents(spark, {1: "a\nb", 2: "A"}), 2, keep=["lines", "lang"]
    )
    assert_same_rows(
        result, [(1, 2, 1, "b", "clash", None), (2, 1, 1, "", "clash", None)]
    )
    result.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
