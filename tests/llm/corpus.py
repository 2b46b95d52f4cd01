"""Small corpora for the tests. All texts and addresses are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "bucket component_id copy count given host key rank row salt score shard start".split()

SYLLABLES = {
    "en": "th he in er an ing tion ly wh sh ou ed".split(),
    "de": "sch ein ber ung keit ü ö ß ver ge tz pf".split(),
    "fr": "eau oi é è ç ment que aux ier ê le ré".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "two WORDS",
    "İstanbul ǅ ΟΔΥΣΣΕΥΣ J\u030c e\u0301 \u0301x",
    "no\u00a0break\u2003wide\x1cseparator\x00nul\x85next",
    "it's 3.14... <|endoftext|> don't!'s a'",
    "汉字没有空格 😀😀 ﬁn",
    "-" * 3000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from a language's syllables."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write Parquet tables, padding short rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column_name in CONFLICTING_COLUMNS:
            table = table.append_column(column_name, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
