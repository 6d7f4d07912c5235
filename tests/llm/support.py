"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "the ing ough wh st ly er an sh ed ow ight".split(),
    "pt": "ção lh ão nh que men de os ra ci vo ás".split(),
    "fi": "kää ssa inen yy ki lla tt uo vä mi ko ja".split(),
}

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "rank",
    "count",
    "label",
    "score",
    "kept",
    "winner",
    "text_sha256",
    "component",
    "pool",
    "block",
    "draw",
    "start",
    "offset",
    "host",
    "_key",
    "_salt",
    "_ways",
    "a.b",
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(generate_words(rng, num_words, language))


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, ...) tuples; omitted columns default to null."""
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that may collide with an operator's own."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(make_document_table(rows))
        .coalesce(3)
        .withColumns(extra_columns)
    )


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate null, empty, blank and very long texts, a duplicate row and ID, and null IDs."""
    duplicate_text = generate_text(rng, 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, generate_text(rng, 60_000)),
        *[(-5, duplicate_text)] * 2,
        (-6, "a " + generate_text(rng, 20)),
        (-6, "b " + generate_text(rng, 20)),
        (None, duplicate_text),
        (None, None),
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, bytes]:
    """Map each non-null ID to its lexicographically greatest text as bytes, ordered by ID."""
    return dict(
        sorted((row[0], (row[1] or "").encode()) for row in rows if row[0] is not None)
    )


def collect_doc_ids(docs_df: DataFrame) -> list:
    return sorted(
        (row.doc_id for row in docs_df.collect()), key=lambda x: (x is None, x)
    )


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words
