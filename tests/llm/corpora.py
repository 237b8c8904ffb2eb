"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources.scratch import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 ... !!",
    "Ünïcode ΣΊΣΥΦΟΣ İstanbul J̌ é ́a 日本語 😀😀",
    "no break    em line 　 \x85 \x1c\x00nul",
    "two  spaces,\n\n\nthree feeds \n and a trailing one \n",
    "it's they'LL 'd a.b,c; <|endoftext|> a\n\n<|endoftext|>b <|startoftext|> <|endoftext",
    "ab" * 20_000,
]


def generate_text(seed, num_words):
    """Generate deterministic random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


LEAKED_ITEM = generate_text("item", 30)

EDGE_CASE_ROWS = [
    *((doc_id, text, "en", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, "one\nrow\nthree times", "en", "a")] * 3,
    (20, generate_text("long", 40_000), None, "b"),
    (None, LEAKED_ITEM, "de", "a"),
    *[(None, None, None, None)] * 2,
]

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score Predicted kept size copies count node weight content_hash group_size n_tokens removed_spans held_out "
    "lang_pred _added _score _kept _content _copies _its_doc_id dotted.name"
).split()


def write_corpus(folder, rows, labels=((3, 1), (4, 0), (20, 1), (None, None))):
    """Write the ``documents`` (with ``CONFLICTING_COLUMNS`` added), ``labels`` and ``benchmark`` tables to a folder."""
    long_type, string_type = pa.int64(), pa.string()
    document_columns = {"doc_id": long_type} | dict.fromkeys(
        ["text", "lang", "source", *CONFLICTING_COLUMNS], string_type
    )
    tables = {
        "documents": (
            document_columns,
            [(*row, *["clash"] * len(CONFLICTING_COLUMNS)) for row in rows],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": (
            {"item_id": long_type, "text": string_type},
            [(1, LEAKED_ITEM), (None, None)],
        ),
    }
    for name, (columns, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in table_rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples with at least ``doc_id`` and ``text``. Omitted fields are null."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    ).repartition(partitions)


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def collect_by_doc_id(df, column=None):
    """Collect rows, or the values of one column, into a dict keyed by ``doc_id``."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def count_rows_by(df, *columns):
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
