"""Document helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The operators' internal and output column names. Extra input columns with these names must not
# affect the results.
CONFLICTING_COLUMNS = (
    "row count position start words lines shared owner component_id item_id n_words n_lines"
    " n_dropped ids pool id host declared score rank vector part side _salt _position"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é x   😀\x00y\x1cz\x85",
    "\nedges\n\n",
    "same " * 60,
    "w" * 5000 + " " + "w" * 4999 + "v",
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign random ids to the texts, including the minimum and maximum bigint values."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 10**6), len(texts))][
        : len(texts)
    ]
    return dict(sorted(zip(rng.sample(ids, len(ids)), texts)))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, adding dirty data that operators must ignore.

    Adds a row with a null id, a duplicate row, a duplicate id with null text, and extra columns.
    """
    rows = list(texts.items())
    if rows:
        rows += [(None, rows[-1][1]), rows[0], (rows[-1][0], None)]
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(set(CONFLICTING_COLUMNS) - set(df.columns), lit("clash"))
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
