"""Helpers for building small test corpora. All texts defined here are synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Force large-table plans (salted keys and shuffle joins) on small inputs.
CLUSTER_PLAN_CONF = {
    "spark.trilane.minSliceRows": "4",
    "spark.trilane.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key kept hash content count score shard_of fingerprint label words position seed marks "
    "ids spans n_tokens toxic terms version _block _set _salt"
).split()

# Covers null, empty and blank text, and unusual whitespace, casing and Unicode scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "One  TWO\n",
    " one two three",
    "no break em\x85next\x1cfile​zero",
    "ΟΔΟΣ İstanbul STRAßE ǅ é K ́x",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff\U000f0000 \x00 nul",
    "it's we'll 12345 3.14 ½ <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s> ▁▁a",
]


def generate_words(seed, n_words, vocabulary=5000):
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [_make_word(rng.randrange(vocabulary)) for _ in range(n_words)]


def generate_text(seed, n_words, vocabulary=5000):
    return " ".join(generate_words(seed, n_words, vocabulary))


def _make_word(word_id):
    syllables = "ka lo mi nu pe ra si to ve zu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_edge_case_rows():
    """Return edge-case texts, a very long text, null ids, a duplicate id and a duplicate row."""
    duplicate_row = (103, generate_text("repeated", 60))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text("long", 150_000)),
        (None, generate_text("no id", 50)),
        (None, generate_text("no id either", 50)),
        (None, None),
        (-102, generate_text("first", 50)),
        (-102, generate_text("second", 50)),
        duplicate_row,
        duplicate_row,
    ]


def create_docs_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = frame(spark, DOCS_SCHEMA, rows).repartition(3)
    conflicting_cols = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        conflicting_cols | {"meta": create_map(lit("lang"), lit("en"))}
    )


def read_table_rows(sf_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(query, documents):
    """Run a DuckDB query against an Arrow table of documents and return all rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pa.table(documents))
        return connection.sql(query).fetchall()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
