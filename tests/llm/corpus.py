"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.jobs import read_table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}
# Added to every table to catch name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "copy",
    "score",
    "shard",
    "words",
    "hash",
    "parts",
    "prediction",
    "training",
    "id",
    "vector",
)

SYLLABLES = {
    "north": "sk vi or um ja ek hal tr øy bj".split(),
    "south": "la mi que ro sa ñe do ci pa llo".split(),
    "east": "ка ли ро жу ны ше во ст".split(),
}


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return (id, text) rows with exact/near duplicates, shared passages, periodic/blank text and odd whitespace."""
    passage = generate_text("passage", 60)
    original = generate_text("original", 400)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "one",
            "Two WORDS",
            "two words",
            "Ä K İ no break \U0001f600 nul\x00byte",
        ),
        *(
            original,
            original,
            original.upper(),
            original.replace(" ", " \r\n\x0b"),
            f"{original} and more",
        ),
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30, 'east')}"
            for n in range(1, 6)
        ),
        *(
            f"{generate_text('twice', 50, 'south')} " * 2,
            "ab " * 500,
            "é" * 999,
            "x" * 100,
            "x" * 99,
            generate_text("long", 30_000),
        ),
        *(generate_text(n, 5 * n) for n in range(10, 30)),
    ]
    ids = random.Random(0).sample(range(-20, 1_000), len(texts))
    return list(zip(ids, texts))


def write(base_dir: Path, name: str, rows: Iterable[Sequence], n_files: int = 3) -> str:
    """Write a Parquet table as `n_files` files and return `base_dir`. Omitted trailing columns are null."""
    schema, rows = SCHEMAS[name], list(rows)
    (base_dir / f"{name}.parquet").mkdir(parents=True)
    for file_index in range(n_files):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows[file_index::n_files]], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, base_dir / f"{name}.parquet" / f"{file_index}.parquet")
    return str(base_dir)


def table(
    spark: SparkSession,
    base_dir: Path,
    rows: Iterable[Sequence],
    name: str = "documents",
) -> DataFrame:
    return read_table(spark, write(base_dir, name, rows), name)


def read_sample_rows(source: str | Path, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(source, f"{name}.parquet")).to_pylist()
    ]


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of true values."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *mask], [*mask, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
