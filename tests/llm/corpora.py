"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row row_key kept hash content count size position fingerprint label words spans ids score "
    "stratum bucket start root target `a.b`"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, row[1] and len(row[1]) or None)))
        for row in padded_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a labels DataFrame from (doc_id, quality) or (doc_id, quality, toxic) tuples."""
    return spark.createDataFrame(
        [(*row, 0)[:3] for row in rows], "doc_id long, quality int, toxic int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("clash").alias(name.strip("`")) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate words from random syllables, 12 words per line."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[offset : offset + 12]) for offset in range(0, n_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicates.

    The duplicates cover ids, texts and entire rows.
    """
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "en", None),
        (4, "One", "en", "books"),
        (5, "ONE", "en", "books"),
        (6, generate_text(6), "en", "web"),
        (6, generate_text(6), "en", "web"),
        (6, generate_text(7), "de", "web"),
        (None, generate_text(8), "en", "web"),
        (None, generate_text(6), None, None),
        (None, None, None, None),
        (-7, "ÄÖ İ ΟΔΟΣ \U0001f600 x\x00y \x1c z w é", "el", "É"),
        (2**63 - 1, generate_text(9, 70_000), "en", "books"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
