"""Tests for byte-level BPE via merge replay and the plane file format for token IDs."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import bpe
from blotter.llm.pieces import ID_TYPE, SPLIT_PATTERN, PieceEncoder, split_into_pieces
from blotter.llm.planes import Layout, PlaneReader, PlaneWriter
from blotter.llm.queries import TOKENIZER_FILE, tokenizer_path
from blotter.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, random_text, table

ALPHABET = "ast'lvé1.,- \n\t\r\x0b\x1c\x85  　ßà東🙂"
TEXTS = st.lists(st.text(ALPHABET, max_size=40), max_size=8)

_rng = random.Random(5)
TRICKY_ROWS = [
    (1, "It's they'll <|endoftext|>   spaces \n\n  ....... ------- aaaaaaa 1234567"),
    *((doc_id, "".join(_rng.choices(ALPHABET, k=200))) for doc_id in range(2, 200)),
    *(
        (doc_id, text and text[:20_000] if doc_id == 9008 else text)
        for doc_id, text in EDGE_CASE_ROWS
    ),
]


def pack_token_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


def create_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_split_into_pieces_preserves_pretokenization(texts):
    pieces, offsets = split_into_pieces(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        pretokens = [
            regex.findall(SPLIT_PATTERN, p.decode())
            for p in pieces[start:end].to_pylist()
        ]
        assert sum(pretokens, []) == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aab ", max_size=60), min_size=1, max_size=6),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, texts):
    token_bytes = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    actual = bpe.encode_pieces(bpe.Vocabulary.from_ranks(ranks), pa.array(texts))
    assert actual.to_pylist() == list(
        map(create_tiktoken_encoder(ranks).encode_ordinary, texts)
    )


def test_piece_cache_eviction_does_not_change_encoding(ranks):
    vocabulary = bpe.Vocabulary.from_ranks(ranks)
    texts = [random_text(seed % 9) for seed in range(20)]
    encoder = PieceEncoder(
        lambda pieces: bpe.encode_pieces(vocabulary, pieces), 500, 2000
    )
    batches = encoder.encode(pa.record_batch({"text": [text, ""]}) for text in texts)
    expected = map(create_tiktoken_encoder(ranks).encode_ordinary, texts)
    assert [batch["ids"].to_pylist() for batch in batches] == [
        [pack_token_ids(ids), b""] for ids in expected
    ]


def generate_unicode_texts():
    """Embed each character of Unicode planes 0-3 in text where its class determines the split."""
    code_points = [cp for cp in range(0x40000) if not 0xD800 <= cp < 0xE000]
    snippets = [f"a{chr(cp)}'s {chr(cp)} \n" for cp in code_points]
    return [
        (start, "".join(snippets[start : start + 256]))
        for start in range(0, len(code_points), 256)
    ]


def test_unicode_tokenization_matches_tiktoken(spark, ranks):
    rows = generate_unicode_texts()
    encode = create_tiktoken_encoder(ranks).encode_ordinary
    encoded_df = bpe.encode_documents(
        table(spark, rows), bpe.Vocabulary.from_ranks(ranks)
    )
    actual = dict(encoded_df.select("doc_id", "ids").collect())
    assert [
        doc_id
        for doc_id, text in rows
        if actual[doc_id] != pack_token_ids(encode(text))
    ] == []


def test_stored_unicode_tokens_match_huggingface_tokenizer(spark, target):
    rows = generate_unicode_texts()
    path = tokenizer_path(TOKENIZER_FILE)
    write_token_files(table(spark, rows), target, path, end_id=0)
    actual = dict(read_token_files(spark, target).select("doc_id", "ids").collect())
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        [text for _, text in rows], add_special_tokens=False
    )
    expected = {
        doc_id: pack_token_ids([*encoding.ids, 0])
        for (doc_id, _), encoding in zip(rows, encodings)
    }
    assert [doc_id for doc_id in expected if actual[doc_id] != expected[doc_id]] == []


def test_document_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    vocabulary = bpe.Vocabulary.from_ranks(ranks)
    encode = create_tiktoken_encoder(ranks).encode_ordinary
    encoded_df = bpe.encode_documents(
        table(spark, TRICKY_ROWS), vocabulary, round_trip=True
    )
    decoded_df = encoded_df.withColumn("again", bpe.decode(F.col("ids"), vocabulary))
    reference_rows = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in TRICKY_ROWS
    ]
    expected = [
        (doc_id, pack_token_ids(ids), content, len(ids), content)
        for doc_id, ids, content in reference_rows
    ]
    assert to_multiset(decoded_df) == to_multiset(expected)
    assert bpe.encode_documents(table(spark, []), vocabulary).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1) | st.just(0), max_size=30), max_size=6),
    st.builds(Layout, st.integers(1, 20), st.sampled_from([1, 8])),
    st.data(),
)
def test_plane_file_supports_arbitrary_range_reads(documents, layout, data):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for doc_id, ids in enumerate(documents):
        writer.add(pa.array([doc_id]), pa.array([pack_token_ids(ids)]))
    writer.finish()
    reader = PlaneReader(pa.BufferReader(sink.getvalue()))
    all_ids = sum(documents, [])
    start, end = sorted(data.draw(st.integers(0, len(all_ids))) for _ in range(2))
    assert reader.ids(start, end).tolist() == all_ids[start:end]
    assert reader.documents["n_tokens"].to_pylist() == list(map(len, documents))


def test_rejects_truncated_or_corrupt_plane_files():
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, Layout())
    writer.add(
        pa.array([1]),
        pa.array([pack_token_ids(random.Random(0).choices(range(50_000), k=999))]),
    )
    writer.finish()
    content = bytearray(sink.getvalue())
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    content[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content)).ids(0, 1)


@pytest.mark.parametrize(
    ("name", "layout"),
    [(TOKENIZER_FILE, Layout(1000)), ("word_bpe_49k.json", Layout(4096, 1))],
)
def test_token_files_contain_all_documents_in_order(spark, target, name, layout):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    write_token_files(
        table(spark, TRICKY_ROWS[::-1]), target, tokenizer_path(name), 7, layout
    )
    actual = read_token_files(spark, target).orderBy("start").collect()

    def encode_text(text):
        return pack_token_ids(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        )

    expected = [(doc_id, encode_text(text)) for doc_id, text in TRICKY_ROWS]
    assert to_multiset([(row.doc_id, row.ids) for row in actual]) == to_multiset(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id),
    ]
    end_offsets = np.cumsum([len(row.ids) // 4 for row in actual]).tolist()
    assert [(row.start, row.start + row.n_tokens) for row in actual] == list(
        zip([0, *end_offsets], end_offsets)
    )
    assert read_manifest(spark, target).count() > 1


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    path = tmp_path / "two words"
    tokenizer_file = tokenizer_path(TOKENIZER_FILE)
    (path / "data").mkdir(parents=True)
    (path / "data" / "000000-lost.planes").write_bytes(b"half a file")
    write_token_files(table(spark, [(1, None)]), str(path), tokenizer_file, 0)
    assert to_multiset(read_token_files(spark, str(path))) == to_multiset(
        [(1, 0, 1, pack_token_ids([0]))]
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(path), tokenizer_file, 0)


def test_empty_corpus_produces_no_tokens(spark, target):
    write_token_files(table(spark, []), target, tokenizer_path(TOKENIZER_FILE), 0)
    assert read_token_files(spark, target).count() == 0
