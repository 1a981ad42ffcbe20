"""Tokenizer parity with reference libraries, and round trips through token IDs and files."""

import base64
import heapq
import json
import random
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from iocflow.llm.byte_bpe import ByteBpe, build_tokenizer_json
from iocflow.llm.huffman import HuffmanCode
from iocflow.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from iocflow.llm.token_files import read_token_files, write_token_files
from iocflow.llm.tokenizing import SPACE_KEEPING_PATTERN, Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, get_physical_plan, collect_rows

STRIP_NORMALIZER = {"type": "Strip", "strip_left": True, "strip_right": True}


@pytest.fixture(scope="module")
def ranks():
    lines = map(
        bytes.split, get_tokenizer_path(BYTE_RANKS_FILE).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    options = {
        "pat_str": SPACE_KEEPING_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@pytest.fixture(scope="module")
def tricky_texts():
    """Split-pattern edge cases: all short boundary-character sequences, plus longer samples."""
    characters = " \n\t\xa0\u2003aS's7.\xe9\xc9\xd7\u0301Σ漢\x1c"
    rng = random.Random(0)
    short = [
        "".join(chars)
        for size in range(4)
        for chars in product(characters, repeat=size)
    ]
    longer = ["".join(rng.choices(characters + "    lr", k=30)) for _ in range(2_000)]
    latin = [f" a{chr(codepoint)}b{chr(codepoint)}." for codepoint in range(0x250)]
    return short + longer + latin + [text for text in EDGE_CASE_TEXTS if text]


def _make_reference_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def _encode_texts(encoder, texts):
    ids, offsets = encoder(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize(
    ("file", "change"),
    [
        (WORD_TOKENIZER_FILE, {}),
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"normalizer": STRIP_NORMALIZER}),
    ],
    ids=["drops space", "keeps space", "unknown cuts"],
)
def test_chunked_encoding_matches_full_text(
    spark, tricky_texts, monkeypatch, file, change
):
    monkeypatch.setattr("iocflow.llm.tokenizing._MEMO_BYTES", 50_000)
    tokenizer_json = json.dumps(
        json.loads(get_tokenizer_path(file).read_bytes()) | change
    )
    encode = _make_reference_encoder(tokenizer_json)
    expected = [encode(text).ids for text in tricky_texts]
    for _ in range(2):
        assert _encode_texts(Encoder(spark, tokenizer_json), tricky_texts) == expected


def test_tokenizer_built_from_ranks_matches_tiktoken(
    spark, ranks, by_tiktoken, tricky_texts
):
    codepoints = [*range(0x250, 0xD800, 7), *range(0xE000, 0x32400, 13)]
    texts = [
        *tricky_texts,
        "".join(f" {chr(cp)}'s" for cp in codepoints),
        "=" * 99 + "a" * 99,
    ]
    encoder = Encoder(spark, build_tokenizer_json(ranks))
    assert _encode_texts(encoder, texts) == list(map(by_tiktoken, texts))


def test_edge_case_rows_round_trip_losslessly(spark, table, ranks, by_tiktoken):
    rows = make_edge_case_rows()
    bpe = ByteBpe.from_file(spark, get_tokenizer_path(BYTE_RANKS_FILE))
    encode = _make_reference_encoder(build_tokenizer_json(ranks))
    encoded = bpe.encode(table(rows), round_trip=True)
    assert "Exchange" not in get_physical_plan(encoded)
    assert_same_rows(
        [
            (r.doc_id, *r.ids, *zip(r.starts, r.ends), bytes(r.decoded))
            for r in encoded.collect()
        ],
        [
            (
                doc_id,
                *by_tiktoken(text or ""),
                *encode(text).offsets,
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )
    decoded = bpe.decode(encoded).select("doc_id", "text")
    assert_same_rows(decoded.collect(), [(doc_id, text or "") for doc_id, text in rows])
    assert collect_rows(bpe.decode(bpe.encode(table([])))) == []


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, table):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids = _make_reference_encoder(path.read_text())("a\U0001f600").ids
    rows = enumerate([ids, ids[:-1], None, [], [ids[0], None, -1, 10**9]])
    decoded = ByteBpe.from_file(spark, path).decode(
        table(rows, "doc_id bigint, ids array<int>")
    )
    assert collect_rows(decoded) == [
        (0, b"a\xf0\x9f\x98\x80", "a\U0001f600"),
        (1, b"a\xf0\x9f\x98", "a\ufffd"),
        (2, b"", ""),
        (3, b"", ""),
        (4, "a\ufffd\ufffd\ufffd".encode(), "a\ufffd\ufffd\ufffd"),
    ]


def test_byte_bpe_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="changes texts"):
        ByteBpe.from_file(spark, get_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.mark.parametrize("seed", range(5))
def test_encoded_size_matches_standard_huffman_when_limit_is_not_reached(seed):
    counts = np.random.default_rng(seed).integers(0, 1_000, 300)
    heap = sorted(counts[counts > 0].tolist())
    expected_bits = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        expected_bits += merged
        heapq.heappush(heap, merged)
    assert counts @ HuffmanCode.for_counts(counts, 24).lengths == expected_bits


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 3, 5, 8, 40])
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        counts @ code for code in candidates if sum(0.5**bits for bits in code) <= 1
    )
    lengths = HuffmanCode.for_counts(counts, max_bits).lengths
    assert (counts @ lengths, lengths.max(), sum(0.5**lengths)) == (
        min_cost,
        max_bits,
        1,
    )
    with pytest.raises(ValueError, match="2 bits"):
        HuffmanCode.for_counts(counts, 2)


def test_code_words_are_canonical():
    bits, _ = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(np.arange(4), 4)
    assert f"{int.from_bytes(bits):016b}" == "10" + "0" + "110" + "111" + "0000000"


@pytest.mark.parametrize(
    ("alphabet", "size"), [(1, 1), (1, 64), (2, 33), (40, 1_000), (9_000, 50_001)]
)
def test_blocks_decode_independently(alphabet, size):
    ids = np.random.default_rng(size).zipf(1.3, size) % alphabet
    code = HuffmanCode.for_counts(np.bincount(ids), 14)
    bits, checkpoints = code.encode(ids, 16)
    assert code.decode(bits, checkpoints, 16).ravel()[:size].tolist() == ids.tolist()
    last_block = ids[(len(checkpoints) - 1) * 16 :].tolist()
    assert (
        code.decode(bits, checkpoints[-1:], 16)[0, : len(last_block)].tolist()
        == last_block
    )


def test_token_files_store_all_rows_in_doc_id_order(spark, table, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (i * 37 % 101 - 50, generate_prose(i, i)) for i in range(101)
    ] + make_edge_case_rows()
    path = str(tmp_path / "tokens")
    encoder = Encoder.from_file(spark, get_tokenizer_path(WORD_TOKENIZER_FILE))
    write_token_files(table(rows), encoder, path, end_id=2)

    encode = _make_reference_encoder(
        get_tokenizer_path(WORD_TOKENIZER_FILE).read_text()
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [(*encode(text).ids, 2) for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(seq), seq)
        for row, start, seq in zip(sorted_rows, starts, ids)
    ]
    tokens_df = read_token_files(spark, path)
    assert_same_rows(
        [(*row[:3], tuple(row.ids)) for row in tokens_df.collect()], expected
    )
    assert "Exchange" not in get_physical_plan(tokens_df)
    files = list((tmp_path / "tokens").rglob("*.parquet"))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < sum(map(len, ids)) * 1.2
    with pytest.raises(FileExistsError):
        write_token_files(table(rows), encoder, path, end_id=2)


def test_read_distinguishes_empty_corpus_from_incomplete_write(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    encoder = Encoder.from_file(spark, get_tokenizer_path(WORD_TOKENIZER_FILE))
    write_token_files(table([]), encoder, str(tmp_path), end_id=2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
