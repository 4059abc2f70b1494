"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """id row size queue copies weight label bucket position place rank part vector score
    lang_pred n_tokens spans sanitised term kept lot word scale count start offset""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  ÉTÉ, n'est-ce pas ? ΟΔΟΣ İstanbul é ́x",
    "a<|endoftext|>b  <|endoftext|>\n\n<|startoftext|> <|ENDOFTEXT|>",
    "中文 没有　空格 😀😀 \x00 nul\x1cfield \x85 next\x0bline ﻿mark",
    "x" * 3000 + " 1234567890" * 20,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate text from seeded random words, nearly all of them unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a corpus from ``(doc_id, text, lang, source, ...)`` tuples; omitted fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("extra")))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
