"""Helpers for building and reading small test corpora."""

from random import Random

import duckdb
import pyarrow.parquet as pq

from chartferry.definitions import load_sql_definition
from tests.support import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu sa ne lo pi".split(),
    "bb": "sch ung ber ein tz ach pf keit".split(),
    "cc": "eau oi qué lle ment ou aux tré".split(),
}


def generate_text(seed, n_words, language="aa"):
    """Generate random words in a synthetic language."""
    rng = Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents_df(spark, rows):
    """Create a DataFrame of document IDs and texts."""
    return make_df(spark, "doc_id long, text string", rows)


def read_table_rows(folder, table):
    """Read a corpus table as a list of dictionaries."""
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def run_sql_definition(folder, table, name):
    """Run the named SQL definition on one corpus table in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(folder / f"{table}.parquet"))
        return connection.sql(load_sql_definition(name)).to_arrow_table()
