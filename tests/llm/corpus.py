"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "It's 3.14, isn't it?  They'll   say so.\n\n\nEND ",
    "ÉCOLE école İstanbul ΣΟΦΟΣ straße",
    "漢字とかな 한글 \U0001f600\U0001f44d\U0001f3fd e\u0301 \U00020000",
    "nul\x00byte \x1c\x85\xa0\u2028\u3000 ▁mark▁▁",
    "<s></s> <unk> <0x41> <|endoftext|>",
    "1234567890 !!! ???",
    " " * 70 + "x" + " " * 33,
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def read_parquet_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def generate_text(
    seed: int | str, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
