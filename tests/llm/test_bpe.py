import os
import unicodedata
from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from rungwise.llm import queries
from rungwise.llm.bpe import SPLIT_PATTERN, ByteTokenizer, decode_tokens
from rungwise.llm.corpus import TOKENIZER_FILE, load_default_tokenizer
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_column,
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(expected_ids):
    rng = Random(0)
    assigned_chars = [
        char
        for char in map(chr, range(0x20000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [f"a{char}1{char}  {char}'s" for char in assigned_chars]
    texts += [
        "".join(rng.choices("aet =-\n\t'sl0é🙂", k=length)) for length in range(300)
    ]
    texts += [
        unit * length
        for unit in ("a", " ", "=", "ab", "漢")
        for length in (*range(70), 511, 512, 513, 20_000)
    ]
    texts += [
        "".join(rng.choices("etaoinsh", k=length)) for length in (500, 600, 5000)
    ] + ["<|endoftext|>"]
    tokenizer = load_default_tokenizer()
    ids = tokenizer.encode(pa.array(texts))
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != expected_ids(text)
    ] == []
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_for_arbitrary_rank_order(seed):
    rng = Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*multibyte_tokens, *(bytes([byte]) for byte in range(256))]
        )
    }
    texts = [
        "".join(rng.choices("abc", k=length)) for length in [*range(40)] * 5 + [700]
    ]
    assert ByteTokenizer(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [10**6], [127]]
    encoded = spark.createDataFrame(
        list(enumerate(token_id_lists)), "id INT, token_ids ARRAY<INT>"
    )
    assert collect_by_id(
        decode_tokens(encoded, load_default_tokenizer()), "decoded"
    ) == [b"ab", b"", b"", *[None] * 3, b"\xc3"]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        ByteTokenizer({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, data_root, tmp_path, expected_ids
):
    def expected_row(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = read_column(data_root / "sf0.01", "documents", "text") + EDGE_CASE_TEXTS
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(
        queries.token_round_trip(spark, str(tmp_path)),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [expected_row(text or "") for text in texts]
