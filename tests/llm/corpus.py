"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key node size score words position line block secrets overlaps component_id _ a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n ",
    "one",
    "one",
    "It's  we'll\n\n  they've 12345 ok?!   ",
    "Ünïcödé ÉTÉ straße 日本語のテキスト 😀😀 a\u00a0b \u2003 c \u3000\u0085d \x1c\x1f e\x00f",
    "<|endoftext|> is only text",
    "x" * 20_000,
]


def words(seed, count, vocab_size=3000):
    """Generate synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "an ber co da el fi go han il jo ka lu mer no or pa".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return ["".join(syllables[int(digit, 16)] for digit in f"{n:x}") for n in word_ids]


def prose(seed, count):
    return " ".join(words(seed, count)).capitalize() + "."


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows():
    """Return edge-case rows plus a very long text, a duplicate row, a reused id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose("long", 60_000)]))
    return [*rows, rows[6], (7, "same id, other text"), (None, "no id"), (None, None)]


def collect_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
