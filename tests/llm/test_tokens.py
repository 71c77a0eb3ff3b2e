"""Token ids against plain calls of the tokenizer, on made-up texts with odd characters and spaces."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from riskdesk.llm.common import materialise
from riskdesk.llm.packing import pack_pieces, packed_sequences, tokenized_pieces
from riskdesk.llm.tokens import PlainEncoder, default_tokenizer

BITS = ["the", "é", "🙂", "漢字", " ", "  ", "\n", "\t", "a", "I'm", "<|endoftext|>", "<s>", "naïve", "123", "...", "\r\n", "x",
        "ﬁ", "\x00", "\x85", "é", " \n ", "\x1c", "​"]


def _texts():
    rng = random.Random(3)
    return ["", " ", "a", " a", "a ", "\n"] + [
        "".join(rng.choice(BITS) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for _ in range(1500)]


def test_ids_equal_plain_calls():
    encoder, plain = PlainEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in _texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_text(spark):
    texts = [*_texts()[:80], None, "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = materialise(tokenized_pieces(docs, default_tokenizer(), with_ids=True), "test/pieces")
    placed = pack_pieces(pieces).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in placed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = plain.encode(text, add_special_tokens=False).ids + [2] if text else [2]
        assert [i for r in own for i in r["ids"]] == ids
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] <= 1024 for r in own)
        assert all(r["length"] == 1024 for r in own[1:])
    sequences = {r["sequence_id"]: r["ids"] for r in packed_sequences(pack_pieces(pieces)).collect()}
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in placed)
    assert all(sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["ids"] for r in placed)
