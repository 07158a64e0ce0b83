"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltsift.llm.tokens import DEFAULT_TOKENIZER
from voltsift.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard row _row size score start fingerprint count label copies entry address features weight target ids taken "
    "shard_id n_bytes _range content Leader"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "!",
    "Two  words ",
    " leading and trailing  ",
    "it's  they're\n\n new \n line \xa0 no-break \u2003 wide\u3000 \x85 x \x1c y",
    "Žluťoučký KŮŇ 你好 世界 🙂 🙂🙂 \x00 nul",
    "before  <|endoftext|> after\n <|endoftext|><b>",
    "x" * 5000,
]


def generate_text(
    seed: int, n_words: int, vocabulary: str = "ba de ki lo mu na po ri su ta"
) -> str:
    rng = random.Random(seed)
    syllables = vocabulary.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50, 40_000)),
        *[(doc_id, generate_text(doc_id, 60)) for doc_id in range(60, 70)],
    ]
    return [
        *rows,
        rows[-1],
        (60, generate_text(1, 30)),
        (80, generate_text(61, 60)),
        (None, generate_text(2, 30)),
        (None, None),
        (-5, "minus"),
    ]


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source). Some rows have null ``lang`` and ``n_chars``."""
    document_rows = [
        (
            doc_id,
            text,
            "en" if doc_id else None,
            source[0] if source else None,
            len(text) if doc_id and text else None,
        )
        for doc_id, text, *source in rows
    ]
    df = create_small_dataframe(spark, document_rows, DOCUMENTS_SCHEMA).coalesce(2)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("kept") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Return a document's reference token IDs by calling the tokenizer directly and appending the terminator, 0."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
