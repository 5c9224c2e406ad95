"""Small test corpora. All texts and URLs are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "kept",
    "keep_id",
    "hash",
    "content",
    "rank",
    "count",
    "line",
    "host",
    "position",
    "words",
    "spans",
    "ids",
    "n_tokens",
    "score",
    "bucket",
    "first",
    "root",
    "payload",
    "size",
    "cue",
    "removed_lines",
    "depleted",
    "_",
    "a.b",
    "c`d",
)


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_sentence(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def mutate_words(words: list[str], seed: int, num_changes: int) -> list[str]:
    indices = set(random.Random(seed).sample(range(len(words)), num_changes))
    return [f"x{seed}-{i}" if i in indices else word for i, word in enumerate(words)]


def documents(texts, source: str | None = "site") -> list[dict]:
    """Build document rows from a list of texts or a dict of texts keyed by id."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return [
        dict(
            doc_id=doc_id, text=text, lang=None, source=source, n_chars=len(text or "")
        )
        for doc_id, text in pairs
    ]


def table(spark: SparkSession, docs: list[dict], num_partitions: int = 3) -> DataFrame:
    return make_df(spark, docs, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def write_corpus(output_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case texts and unique ids, including the int64 extremes."""
    base_words = random_words(1, 120)
    passage = random_sentence(2, 60)
    footer = "All rights reserved by nobody at all."
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "one two",
        "\0 \x01",
        "İSTANBUL straße ΟΔΟΣ",
        "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
        "e\u0301 é \u0301alone 漢字 🙂🙂 ﬁ",
        "<|endoftext|> it's we'll 12345 x<|startoftext|>y",
        "# * $ % & | < > " * 3,
        "a" * 70_000,
        "ha " * 3000,
        "line\nline\r\n line\nline\n\n \nline",
        random_sentence(3, 30_000),
        " ".join(base_words),
        " ".join(base_words),
        "  ".join(base_words) + "\n",
        " ".join(base_words).upper(),
        *(
            " ".join(mutate_words(base_words, seed, num_changes))
            for seed, num_changes in enumerate([1, 3, 6, 7, 12])
        ),
        *(
            f"{random_sentence(10 + i, 20 + i)} {passage} {random_sentence(30 + i, i)}"
            for i in range(8)
        ),
        *(
            f"{random_sentence(50 + i, 40)}\n{footer}\n\n{random_sentence(80 + i, 9)}"
            for i in range(24)
        ),
        *(f"{footer.upper()}\n{random_sentence(110 + i, 3)}" for i in range(3)),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    docs = documents(dict(zip(ids, texts, strict=True)))
    return [doc | {"source": ("a", "b", None)[i % 3]} for i, doc in enumerate(docs)]


def make_edge_case_pages() -> list[dict]:
    bodies = [
        None,
        "",
        *["<p>é🙂</p>"] * 2,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * 300_000,
        "\0",
        None,
    ]
    bodies += [f"<p>{random_sentence(seed % 40, 50)}</p>" for seed in range(60)]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: revisit",
        "https://b.example/ü?q=1",
    ]
    ids = random.Random(1).sample(range(-100, 100), len(bodies))
    return [
        dict(page_id=page_id, url=urls[i % 4], html=html)
        for i, (page_id, html) in enumerate(zip(ids, bodies))
    ]
