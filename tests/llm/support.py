"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re

import pyarrow.parquet as pq

from loadloom.sources.tables import from_records, table_location

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "pi", "dal")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "﻿Été ß 😀\x00\x1c\x85 é 漢字",
    "x" * 70_000,
]

# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    *(
        "score",
        "row",
        "row_no",
        "spans",
        "key",
        "size",
        "salt",
        "count",
        "copies",
        "copy_no",
        "fingerprint",
    ),
    *(
        "found",
        "outcome",
        "n_cut",
        "sanitised",
        "label",
        "encoded",
        "digest",
        "document",
        "Target",
        "a.b",
    ),
)


def make_documents(spark, texts, **overrides):
    """Create a documents DataFrame from texts. ``doc_id`` is the 0-based index unless overridden."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        | {name: values[i] for name, values in overrides.items()}
        for i, text in enumerate(texts)
    ]
    return from_records(spark, rows, DOCUMENT_TYPES).coalesce(2)


def with_clashing_columns(table, names=CLASHING_NAMES):
    return table.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def generate_text(n_words, seed):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(words))


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def read_table_rows(data_dir, table):
    return pq.read_table(table_location(data_dir, table)).to_pylist()


def by_id(table, key="doc_id"):
    return {row[key]: row for row in table.toArrow().to_pylist()}


def reference_connected_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
