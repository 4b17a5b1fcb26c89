import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents
from tillroll.llm import byte_bpe, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TEXTS = [
    *ODD,
    "It's  12 o'clock, they'll say;\n\n   \tnon breaking  wide \x85 \x1c x",
    "a" * 700 + " " * 300 + "!?" * 90,
    "<|endoftext|> <|ENDOFTEXT|>x<|startoftext|>",
    "<|endoftext|> Hello WORLD, Again.",
    "İstanbul ΟΔΟΣ ΟΔΟΣ. Å é x́ ½ ² 日本語 한국어",
    "word, word. don't stop!? U.S.A. e.g., 3.14",
]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, TEXTS)
    encoded = byte_bpe.encode(docs, ranks)
    decoded = byte_bpe.decode(encoded, ranks).select("row.row.doc_id", "row.tokens", "decoded").collect()
    assert len(decoded) == len(TEXTS)
    for r in decoded:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert r.decoded.decode() == text
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_workers_take_large_batches_in_small_parts():
    n = 2 * byte_bpe.TEXTS_AT_ONCE + 1
    row = pa.array([{"doc_id": i, "tokens": bytes([i % 256])} for i in range(n)])
    sizes = []

    def work(values):
        sizes.append(len(values))
        return values

    for columns in ({"row": row}, {"row": row, "tokens": row.field("tokens")}):
        sizes.clear()
        parts = list(byte_bpe.in_parts(iter([pa.RecordBatch.from_pydict(columns)]), "tokens", "same", work))
        assert sizes == [byte_bpe.TEXTS_AT_ONCE, byte_bpe.TEXTS_AT_ONCE, 1]
        made = pa.Table.from_batches(parts).to_pylist()
        assert [(r["row"]["doc_id"], r["same"]) for r in made] == [(i, bytes([i % 256])) for i in range(n)]


def test_long_words_merge_as_short_ones():
    draw = random.Random(1)
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    words = [bytes(draw.choices(b"theandring ", k=draw.randrange(1, 60))) for _ in range(500)]
    packed = byte_bpe.merge_words(words, ranks, byte_bpe.Merges(ranks))
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [byte_bpe.merge_long(w, ranks) for w in words]


def test_counts_equal_the_library_in_one_piece_and_in_chunks(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, " ".join(TEXTS[-5:]) * 3]
    for chunk, overlap in ((32_768, 1_024), (40, 8)):
        counted = token_count.count_tokens(documents(spark, texts), path, chunk, overlap).collect()
        assert len(counted) == len(texts)
        for r in counted:
            text = texts[r.row.doc_id] or ""
            assert r.n_bytes == len(text.encode())
            assert r.n_tokens == len(library.encode(text, add_special_tokens=False)), text[:50]
