"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er an in ing ed ly ou wh sh tion ble".split(),
    "de": "ung keit sch ich ver ge ü ä pf tz ein lich".split(),
    "fr": "eau é è oi que ment aux ç eux ier elle tre".split(),
}

# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = (
    "key row size count kept score position block digest copy bucket node findings blob_id queue target weight taken "
    "n_words n_tokens held_out class_id lang_pred ticket first last part fork chosen id terms tile grade _lane _range"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=120, lang="en"):
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(6, 14))
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(
            " ".join(words).capitalize() + rng.choice([". ", ". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).rstrip()


def replace_words(text, *indices):
    """Return ``text`` with the words at ``indices`` replaced by placeholder words."""
    return " ".join(
        f"new{index}x{indices[0]}" if index in indices else word
        for index, word in enumerate(split_words(text))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words\n",
    "no break   wide 😀 字字字 İ ß\r\nsame line\nsame line\nsame line\r\n\n\n \n \n",
    "a b c a b c a b\n" * 30,
    "12345 67890 \x00 \x1f",
    "x" * 200_000,
    "é" * 100 + "\n" + "é" * 100 + " " + "é" * 99 + "è",
    prose("long", 60_000),
]

# Covers nulls in every column, a duplicate row, one id with two texts, one text with two ids, and min/max int64 ids.
EDGE_CASE_ROWS = [
    *((1_000 + index, text, "en", "odd") for index, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None),
    (None, prose("no id"), "en", "odd"),
    (2_000, prose("no source"), None, None),
    *[(2_001, prose("twice"), "en", "odd")] * 2,
    (2_002, prose("first"), "en", "odd"),
    (2_002, prose("second"), "en", "odd"),
    (-(2**63), prose("shared"), "en", ""),
    (2**63 - 1, prose("shared"), "en", ""),
]


def as_table(rows):
    """Build an Arrow table from ``(doc_id, text, lang, source)`` tuples or plain texts, which use their index as id."""
    rows = [
        row if isinstance(row, tuple) else (index, row, "en", "web")
        for index, row in enumerate(rows)
    ]
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows_with_length], SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(as_table(rows))


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in COLLIDING_COLUMNS}
    )


def collect_records(df, *sort_columns):
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def count_row_occurrences(df, *columns):
    return Counter(
        tuple(record.values())
        for record in collect_records(df.select(*columns or df.columns))
    )
