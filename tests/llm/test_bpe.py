"""Test the streaming BPE encoder and decoder against the tokenizers library and whole-word merging."""

import hashlib
import random
from dataclasses import replace

import numpy as np
import pytest

from playtally.llm import bpe, queries
from playtally.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from tests.llm.corpus import make_documents_df, extra_columns_preserved

TEXT_FRAGMENTS = [
    *"  \n\t'srelv19!<|é字🎮\x1c\x85\xa0 ",
    "'ll",
    " the",
    "tion",
    "<|endoftext|>",
    "<|endof",
    "=" * 700,
    " " * 700,
]


def encode_in_chunks(
    encoder: StreamEncoder, text: str, rng: random.Random, max_chunk_size: int
) -> list[int]:
    ids = []
    while text:
        size = rng.randint(0, max_chunk_size)
        ids += encoder.feed(text[:size]).tolist()
        text = text[size:]
    return ids + encoder.feed("", final=True).tolist()


def make_vocabulary(merges: list[tuple[bytes, bytes]]) -> Vocabulary:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    return Vocabulary.from_merges(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )


def test_encoding_matches_library_for_any_chunking(vocabulary, library_tokenizer):
    rng = random.Random(0)
    encoder = StreamEncoder(vocabulary)
    for _ in range(300):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40)))
        expected = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected
        assert encode_in_chunks(encoder, text, rng, rng.choice([1, 5, 90])) == expected


def test_encodes_long_word_in_constant_memory(vocabulary, library_tokenizer):
    word = "".join(
        random.Random(1).choices(["the", "ing", "a", "é", "字", "tion"], k=20_000)
    )
    encoder, ids = StreamEncoder(vocabulary), []
    for start in range(0, len(word), 100):
        ids += encoder.feed(word[start : start + 100]).tolist()
        assert encoder.pending <= 2 * vocabulary.lookahead + 20
    assert (
        ids + encoder.feed("", final=True).tolist()
        == library_tokenizer.encode(word).ids
    )


def test_chained_merges_require_full_lookahead():
    letters = "abcdefghij"
    chained_vocab = make_vocabulary(
        [(a.encode(), b.encode()) for a, b in zip(letters[-2::-1], letters[:0:-1])]
    )
    texts = [
        "z" * offset + letters[start:] + "z" * 30
        for offset in range(20)
        for start in (0, 1)
    ]
    expected = [chained_vocab.merge(text.encode()) for text in texts]
    assert chained_vocab.lookahead == 9
    assert [
        StreamEncoder(chained_vocab).encode(text).tolist() for text in texts
    ] == expected
    assert [
        StreamEncoder(replace(chained_vocab, lookahead=6)).encode(text).tolist()
        for text in texts
    ] != expected


def test_lookahead_is_sufficient_for_random_merges():
    rng = random.Random(2)
    for _ in range(200):
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(rng.randint(0, 25)):
            pair = tuple(
                rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
            )
            if b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        random_vocab = make_vocabulary(merges)
        word = b"".join(rng.choices(tokens, k=80))
        assert encode_in_chunks(
            StreamEncoder(random_vocab), word.decode(), rng, 7
        ) == random_vocab.merge(word)


def test_rejects_merge_of_undefined_tokens():
    with pytest.raises(ValueError, match="earlier merges"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


def test_incremental_decoding_matches_library(vocabulary, library_tokenizer):
    rng = np.random.default_rng(3)
    decoder = StreamDecoder(vocabulary)
    for _ in range(300):
        ids = rng.choice([*range(90, 260), 50_256, 60_000, 262], 12)
        streamed_text = "".join(
            decoder.feed(ids[i : i + 1], final=i == 11) for i in range(12)
        )
        assert (
            streamed_text
            == decoder.decode(ids)
            == library_tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long 🎮 " * 100_000),
    ]
    decoded_rows = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary).drop("text"), vocabulary
    ).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert extra_columns_preserved(decoded_rows)
    assert (
        queries.tokenize_and_digest(make_documents_df(spark, []), vocabulary).collect()
        == []
    )
    invalid_df = spark.sql(
        "SELECT explode(array(NULL, array(64, NULL, -1))) AS token_ids"
    )
    assert [row.text for row in bpe.decode(invalid_df, vocabulary).collect()] == [
        "",
        "a",
    ]


def test_sample_digests_match_library(spark, sample_dir, library_tokenizer):
    def compute_expected_digests(text: str) -> tuple:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = queries.read_table(spark, sample_dir, "documents").collect()
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_digests(spark, sample_dir).collect()
    }
    assert actual == {row.doc_id: compute_expected_digests(row.text) for row in docs}
