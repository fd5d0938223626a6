"""Small test corpora. All content is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "cell",
    "copies",
    "count",
    "counts",
    "digest",
    "faithful",
    "fingerprint",
    "fit",
    "key",
    "leaf",
    "length",
    "lot",
    "node",
    "original",
    "payload",
    "rank",
    "rendered",
    "row",
    "score",
    "size",
    "spans",
    "turns",
    "word",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns whose names collide with those the operators use."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def generate_text(
    rng: random.Random,
    word_count: int,
    syllables: str = "ka to mi ra su ne lo vi pe du",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def read_parquet_rows(
    data_root: str, table_name: str, scale: str = "sf0.001"
) -> list[dict]:
    return pq.read_table(f"{data_root}/{scale}/{table_name}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
