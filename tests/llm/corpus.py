"""Small test corpora. All texts, addresses, numbers and keys in this directory are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.compare import physical_plan

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one two",
    "ÉCOLE école İß \x00 nul\x1csep\x85next\xa0nbsp\u2028line",
    "\ufeff📦 𝔘𝔫𝔦 漢字かな किताब e\u0301",
    "same line\nsame line\n\n \n \nsame line \nsame line\r",
    "12345 !!! 67.89",
    "x" * 50_000,
    "7" * 50_000,
    "again and " * 5_000,
]
# Extra input columns whose names collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "fingerprint score lang_pred row identity label size key position epoch copies secrets findings found terms "
    "digest content n_words failures token_ids n_tokens decoded is_training block count _salt file first a.b"
).split()


def words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall("[^\x20\x09-\x0d]+", normalized)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def prose(
    seed: int, length: int = 120, syllables: str = "ka lo mi ne su ta ri vo be du"
) -> str:
    """Generate `length` random words of one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(length)
    )


def make_documents(texts: Iterable[str | None], **common_fields: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: list[dict], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from rows. Missing fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"map('own', '{name}') AS `{name}`" for name in CLASHING_COLUMNS]
    )


def count_shuffles_by(df: DataFrame, column: str) -> int:
    """Count the exchanges in the physical plan that hash-partition by the given column."""
    return len(
        re.findall(rf"Arguments: hashpartitioning\(.*\b{column}#", physical_plan(df))
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows covering edge-case texts, nulls in every column, a duplicate row and a duplicate id."""
    base_row = {
        "doc_id": 100,
        "text": prose(1),
        "lang": "en",
        "source": "web",
        "n_chars": 0,
    }
    return [
        *make_documents(EDGE_CASE_TEXTS, lang="en", source="web"),
        base_row,
        base_row,
        {**base_row, "text": prose(2), "source": ""},
        {"doc_id": -5, "text": prose(3)},
        {"text": prose(4), "lang": "fr"},
        {},
    ]
