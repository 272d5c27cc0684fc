"""Small edge-case corpora and naive reference implementations of shared steps."""

import random
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from churnlens.llm.corpus import tokenizer_path
from tests.support import make_df

END_ID = 2

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "It's 1,000.50 -- they'll say: we've won.  Really?\n\n  Yes, really. ",
    "naïve ÉTÉ ΟΔΟΣ. İstanbul é ́x    y 　 \u0085 z\x1c \x00",
    "日本語のテキスト、そして emoji 🙂👩‍👩‍👧 也有。",
    "<|endoftext|> is plain text, <|startoftext|>.",
    "ab" * 3000,
    " ".join(f"word{i % 977}." for i in range(60_000)),
]

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row fingerprint identity repeat root node bucket block key place redacted".split()
)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from document IDs and texts, plus the colliding columns."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in COLLIDING_COLUMNS),
        ]
    )
    return make_df(spark, schema, [(*row, *COLLIDING_COLUMNS) for row in rows])


def read_documents(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = "ba ko mi tu ler san".split()
) -> str:
    """Generate synthetic sentences from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 9, ",", "."]) for word in words)


def make_shingles(text: str | None, length: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - length + 1, 1)) if words else []
    return [" ".join(words[start : start + length]) for start in starts]


def find_connected_components(
    items: dict, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all value pairs."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and has_edge(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def encode_with_reference_tokenizer(
    file_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text in a single ``tokenizers`` call and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def crc_of(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
