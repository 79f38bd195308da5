"""Small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from storepulse.llm.tokens import DEFAULT_TOKENIZER

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "re", "sa", "no", "vi", "pe", "du"),
    "bb": ("schr", "ung", "öß", "ach", "zw", "eit", "ü", "pf", "gre", "hof"),
    "cc": ("ды", "жа", "ло", "ни", "щу", "ва", "ре", "ко", "мя", "те"),
}


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(text: str | None, size: int) -> list[str]:
    tokens = words(ascii_lower(text or ""))
    return [
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]


def jaccard(left, right) -> float:
    left, right = set(left), set(right)
    return len(left & right) / len(left | right) if left | right else 1.0


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text: str | None, eos_id: int = 0) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def table(rows) -> pa.Table:
    """Build a documents table from (`doc_id`, `text`) tuples with optional trailing `lang` and `source`."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def create_documents_df(spark, rows):
    return spark.createDataFrame(table(rows))


def write_corpus(corpus_dir, rows, labels=()) -> str:
    """Write the documents and (`doc_id`, `quality`) labels to `corpus_dir` as Parquet and return its path."""
    os.makedirs(corpus_dir, exist_ok=True)
    pq.write_table(table(rows), f"{corpus_dir}/documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


EDGE_CASE_ROWS = [
    (-(2**63), generate_text("first", 70)),
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one", "aa", None),
    (5, "Two WORDS É\n\n😀 <|endoftext|> \x00 \x1c #$%"),
    (6, generate_text("repeated row", 80)),
    (6, generate_text("repeated row", 80)),
    (7, generate_text("repeated id", 60), None, "books"),
    (7, generate_text("repeated id, other text", 60, "bb"), "bb", "books"),
    (None, generate_text("no id", 55)),
    (None, generate_text("repeated row", 80)),
    (8, "\n".join(generate_text(line, 300) for line in range(200)), "aa", "Ärchive"),
    (9, "la " * 20_000),
    (10, "x" * 50_000),
    (11, "123 456 !!!"),
    (2**63 - 1, generate_text("first", 70)),
]
