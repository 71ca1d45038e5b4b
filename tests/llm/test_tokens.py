"""Tokenizers against their own libraries, and stored codes by exact round trips."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from candlekit.llm import byte_bpe, pieces, token_counts, token_store
from candlekit.session import new_work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    draw, signs = random.Random(2), list("  \n\t\r\x1c\x85 　abé'sdl12漢😀.,!-_́")
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000)]
    return [*texts, "a" * 3000, " " * 3000, "!?" * 2000, "", " a", "a  b", "<|endoftext|>"]


def test_segment_tree_merges_like_the_library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.load(RANKS)
    for text, ids in zip(odd_texts(), bpe.cache.ids(odd_texts())):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_cached_pieces_encode_like_whole_texts():
    library = Tokenizer.from_file(FILE)
    library.encode_special_tokens = True
    found = token_store._cache(FILE).ids(odd_texts())
    assert [x.tolist() for x in found] == [x.ids for x in library.encode_batch(odd_texts(), add_special_tokens=False)]


def test_plain_words_need_only_the_merges():
    own, seen = token_store.FileTokenizer(FILE), []
    library = own.tokenizer

    class Watched:
        model = library.model

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return library.encode_batch_fast(texts, **options)

    own.tokenizer = Watched()
    words = [" wordless", "Word", " 2025", "'s", " #!", " ", "  ", " \u00e9t\u00e9", "\n"]
    expected = [np.array(library.encode(word, add_special_tokens=False).ids, np.uint32).tobytes() for word in words]
    assert own.encode(words) == expected
    assert seen == [" \u00e9t\u00e9", "\n"]


def test_words_in_use_are_encoded_once():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return [np.array([len(word)], np.uint32).tobytes() for word in words]

    cache = pieces.PieceCache(encode, most=20)
    for i in range(100):
        assert [x.tolist() for x in cache.ids([f"the {'x' * i}y, the"])] == [[3, i + 2, 1, 4]]
    assert encoded.count(" the") == encoded.count("the") == encoded.count(",") == 1
    assert len(cache.words) + len(cache.older) < 30


def test_any_code_is_read_alone():
    values = np.random.default_rng(0).integers(0, 1 << 18, 3000).astype(np.uint32)
    codes = token_store.AddressableCodes(token_store.AddressableCodes.encode(values))
    assert codes.all().tolist() == values.tolist() == [codes.at(i) for i in range(len(values))]
    assert not len(token_store.AddressableCodes(token_store.AddressableCodes.encode(values[:0])).all())


def test_stored_documents_come_back_in_order(spark, odd, empty):
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(odd, path, FILE, 2)
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in found]
    assert ids == sorted((row.doc_id for row in odd.collect()), key=lambda i: (i is not None, i))
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()
    texts = {row.doc_id: row.text or "" for row in odd.collect()}
    for row in found:
        expected = [*Tokenizer.from_file(FILE).encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert row.ids == expected and row.ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
    path = new_work_dir(spark, "test-no-tokens")
    token_store.write_tokens(empty, path, FILE, 2)
    assert token_store.read_tokens(spark, path).count() == 0


def test_texts_decode_to_themselves(odd, empty):
    found = byte_bpe.encode_texts(odd, RANKS).collect()
    assert sorted(bytes(row.decoded) for row in found) == sorted((row.text or "").encode() for row in odd.collect())
    assert byte_bpe.encode_texts(empty, RANKS).count() == 0


def test_merges_alone_give_the_number_of_tokens(odd, empty):
    texts = [*odd_texts(), "a<|endoftext|> b<|endoftext|>", "x  \n y", " \n", "a \n"]
    library = Tokenizer.from_file(FILE)
    counts = [token_counts.counter(FILE).count(text) for text in texts]
    assert counts == [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    found = token_counts.count_tokens(odd, FILE, limit=30_000).collect()
    expected = [(row.doc_id, len((row.text or "").encode()), len(library.encode(row.text or "", add_special_tokens=False).ids)) for row in odd.collect()]
    assert sorted(str(tuple(row)) for row in found) == sorted(str((*x, x[2] > 30_000)) for x in expected)
    assert token_counts.count_tokens(empty, FILE).count() == 0


def test_counts_start_over_when_too_many_words_are_known():
    small = token_counts.MergeCounter(FILE, most=3)
    assert [small.count(text) for text in odd_texts()[:200]] == [token_counts.counter(FILE).count(text) for text in odd_texts()[:200]]
