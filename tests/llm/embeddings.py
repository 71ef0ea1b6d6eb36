"""Small synthetic embedding tables for tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

# Column names that the vector operators use internally.
CLASHING_NAMES = "x point rank part parent pos col cell total count length code error whitened deviation n".split()


def invalid_vectors(dim: int) -> list[list[float | None] | None]:
    return [
        None,
        *(
            [0.5] * (dim - 1) + [invalid_value]
            for invalid_value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]


def store_embeddings(
    spark: SparkSession, output_dir: Path, rows: Iterable[tuple]
) -> str:
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>, label int"
    )
    df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES}).write.parquet(
        str(output_dir / "embeddings.parquet")
    )
    return str(output_dir)
