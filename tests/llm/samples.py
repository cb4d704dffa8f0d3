"""Small inputs for the corpus tests. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lapledger.llm.tables import TABLE_SCHEMAS

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c\n",
    "one",
    "Two words",
    "two\tWORDS\n",
    "no\u00a0break\u2003space\u0085here and\x1fhere",
    "İstanbul ÉCOLE école école 😀😀 汉字文本 \x00 \U0010ffff",
    "a a a a a a",
    "# * $ % & | < > <|endoftext|> it's   12345 \r\n\r\n",
]

# Column names that the operators use internally, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row document line position lost fingerprint least key size copies target epoch row_id n_lines
    N_Dropped kept score label lot example spans number part place digest node tile side odd.name
""".split()


def generate_prose(seed, words=80, line_words=12):
    """Generate lines of prose-like text from random pseudo-words and stop words."""
    rng = random.Random(seed)
    syllables = "ba ko ri lu men sta vo pe dun ya zi wor".split()
    stop_words = "the of and to in is that".split()
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, words, line_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        [
            (doc_id, text, text and "en", source, None if text is None else len(text))
            for doc_id, text, source in rows_with_source
        ],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(rows):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns]
    return rows.select("*", *[lit("extra").alias(name) for name in names])


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql, tables=tuple(TABLE_SCHEMAS)):
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
