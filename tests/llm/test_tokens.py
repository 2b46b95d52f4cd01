"""Test token IDs against the reference tokenizer, and round trips through the token store."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boretrace.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = tokens.make_text_encoder(spark, path, end_id=7)
    tokenizer = Tokenizer.from_file(path)
    parts = (
        st.sampled_from([*"aBÉßÿ×'s.!7 \n\u0301\u00a0", "<|endoftext|>", "the"])
        | st.text()
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(parts, max_size=20).map("".join), min_size=1, max_size=5))
    def check_encoding(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, lengths = encode(pa.array(["skipped", *texts])[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


@pytest.mark.parametrize("added", ["boretrace", "a boretrace", "e,", "<b>"])
def test_encoder_supports_added_tokens(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_TOKENIZER}"
    )
    tokenizer.add_tokens([added])
    tokenizer.save(f"{tmp_path}/added.json")
    text = "a boretrace, b<b> Boretraces"
    ids, _ = tokens.make_text_encoder(spark, f"{tmp_path}/added.json", end_id=7)(
        pa.array([text])
    )
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert tokenizer.token_to_id(added) in ids


@pytest.mark.parametrize(
    "count, alphabet", [(1, 1), (2, 9), (513, 3), (70_001, 300_000)]
)
def test_block_encoding_round_trips(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count, dtype=np.uint32)
    block = tokens.encode_block(np.array([-5]), np.array([count]), ids)
    doc_ids, lengths, decoded = tokens.decode_block(block)
    assert (doc_ids.tolist(), lengths.tolist(), decoded.tolist()) == (
        [-5],
        [count],
        ids.tolist(),
    )


def test_each_context_model_order_improves_compression():
    rng = np.random.default_rng(9)
    order0_ids = rng.choice([5, 50, 500, 5000], 200_000)
    order1_ids = np.resize(rng.permutation(1000), 200_000)
    # Each of the 31 IDs has many successors, but two consecutive IDs almost always determine the next.
    order2_ids = [0, 1]
    for is_noise in rng.random(200_000) < 0.002:
        order2_ids.append((order2_ids[-1] + 7 * order2_ids[-2] + int(is_noise)) % 31)
    for ids, max_bits_per_token in (
        (order0_ids, 2.8),
        (order1_ids, 1),
        (np.array(order2_ids), 1),
    ):
        block = tokens.encode_block(
            np.array([0]), np.array([len(ids)]), ids.astype(np.uint32)
        )
        assert 8 * len(block) / len(ids) < max_bits_per_token
        assert (tokens.decode_block(block)[2] == ids).all()


def test_decode_block_detects_corruption_in_any_byte():
    block = tokens.encode_block(
        np.array([1]), np.array([20]), np.arange(20, dtype=np.uint32)
    )
    # These blocks are corrupted on purpose.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-3], b""]:
        with pytest.raises(ValueError, match="damaged"):
            tokens.decode_block(corrupt_block)


def test_token_store_round_trips_all_documents_in_order(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 30_000)
    rng = random.Random(10)
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), *sample_texts]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows.append(rows[-1])
    data_dir = write_tables(tmp_path, documents=[*rows, (None, "without an id")])

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_TOKENIZER}"
    )
    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert (
        sorted(tokens.token_files(spark, data_dir, f"{tmp_path}/store").collect())
        == expected
    )


def test_empty_table_produces_empty_store(spark, no_corpus):
    assert tokens.token_files(spark, no_corpus).collect() == []
