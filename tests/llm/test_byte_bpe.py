import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortlens.llm.byte_bpe import RankedVocabulary, decode, encode
from cohortlens.llm.merge_replay import MergeTable, apply_bpe_merges
from cohortlens.llm.vocabularies import resolve_vocabulary_path
from tests.llm import plain
from tests.support import make_df

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
SHORT_TOKENS = [
    bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
]


def reference_bpe_encode(word: bytes, tokens: list[bytes]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (tokens.index(pair), pos)
            for pos, pair in enumerate(pairs)
            if pair in tokens
        ]
        if not candidates:
            return list(map(tokens.index, parts))
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [pairs[pos]]


@settings(max_examples=400)
@given(
    st.lists(st.sampled_from(SHORT_TOKENS), unique=True),
    st.lists(st.text("ab", max_size=24).map(str.encode), max_size=8),
)
def test_bpe_merges_match_reference_with_out_of_order_ranks(merged_tokens, words):
    tokens = BYTE_TOKENS + merged_tokens
    actual = apply_bpe_merges(pa.array(words, pa.binary()), MergeTable(tokens))
    assert actual.to_pylist() == [reference_bpe_encode(word, tokens) for word in words]


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = RankedVocabulary.from_file(resolve_vocabulary_path(name))
    rng = random.Random(5)
    fragments = [token.decode(errors="ignore") for token in vocabulary.tokens if token]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    texts += [text.replace(" ", "") for text in texts[:100]] + [
        fragment * 9 for fragment in fragments[::7]
    ]
    texts += [
        " ".join(map(chr, range(0x800))),
        "  \n\n \t x  ",
        "ab" * 20_000,
        " " * 5000,
        "",
    ]
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    df = df.withColumn("ids", encode(col("text"), vocabulary))
    encoding = plain.build_byte_encoding(name)
    for row in df.withColumn("decoded", decode(col("ids"), vocabulary)).collect():
        assert row.ids == encoding.encode_ordinary(row.text)
        assert row.decoded == row.text.encode()


def test_piece_in_vocabulary_is_encoded_without_merges(spark):
    vocabulary = RankedVocabulary((*BYTE_TOKENS, b"xyz"))
    df = make_df(spark, [("xyz xyz",), (None,)], "text string")
    actual = df.select(encode(col("text"), vocabulary)).collect()
    assert actual == [([256, *b" xyz"],), ([],)]


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[97, 257], [], None, [97, None], [256], [258], [-1]]
    df = make_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = df.select(
        decode(col("ids"), RankedVocabulary((*BYTE_TOKENS, None, b"bc")))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"abc",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]
