"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ka lo mi ren tu sha vel or un pre dis é ñu zo the ba".split()

Rows = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_prose(seed: int, n_words: int = 120) -> str:
    """Generate random text with nine words per sentence and three sentences per line."""
    words = random_words(seed, n_words)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def edge_case_rows() -> Rows:
    """Return edge cases: null and extreme ids; null, blank and very long texts; unusual characters; duplicate ids and rows."""
    return [
        (100, None),
        (101, ""),
        (102, " \t\r\n\x0b\x0c "),
        (103, "One"),
        (104, "Ünï İ çode joined 😀 \x00 ΣΑΣ ﻿ 漢字\x1f\x85x\r\n"),
        (105, random_prose(105)),
        (105, random_prose(105)),
        (105, random_prose(106)),
        (None, random_prose(105)),
        (None, random_prose(107)),
        (None, None),
        (-(2**63), random_prose(108)),
        (2**63 - 1, "  " + random_prose(108) + "\n"),
        (109, random_prose(109, 170_000)),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    columns = list(zip(*rows)) or [[]] * len(column_types)
    return spark.createDataFrame(pa.table(columns, pa.schema(column_types))).coalesce(3)


def documents(spark: SparkSession, rows: Rows, clashing: str = "") -> DataFrame:
    """Build a documents DataFrame, adding a wrongly typed column for each name in ``clashing`` to test name collisions."""
    docs = make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs.withColumns(
        {name: create_map(lit("was"), lit(name)) for name in clashing.split()}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
