"""Byte pair encoding against a plain encoder of the same ranks, on texts made up here."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from reelstat.llm import bytepairs

TEXTS = [
    None,
    "",
    " ",
    "\n \n",
    "It's they'll WE'RE  two  spaces\n\n next\t\ttab \n x ",
    "<|endoftext|> stays text",
    "a\x1cb \x1c c\x85d ​ f  \x1f\x1f g　h  i᠎",
    "naïve 漢字かな交じり文 🙂🙂🏽 é \U0010ffff \x00",
    "supercalifragilistic" * 40,
    "12345678901234567890 ½ ٣ x²",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def encoder():
    ranks = bytepairs.Vocabulary(bytepairs.default_ranks()).ranks
    return tiktoken.Encoding("ranks", pat_str=bytepairs.PIECES, mergeable_ranks=ranks, special_tokens={})


def made_texts() -> list[str | None]:
    random = np.random.default_rng(5)
    signs = list("aetions'sTHE  \n\t.,-019éß漢🙂 ")
    return [*TEXTS, *("".join(random.choice(signs, random.integers(1, 300))) for _ in range(200))]


def test_ids_equal_the_plain_encoder_and_decode_to_the_text(spark, encoder):
    texts = made_texts()
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "no id", "clash")], "doc_id long, text string, ids string")
    got = bytepairs.encode_texts(docs)
    found = bytepairs.decode_texts(got.withColumn("kept", got.ids)).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.kept == encoder.encode_ordinary(text), text
        assert row.text == text.encode()
    assert bytepairs.token_round_trip(docs.limit(0)).count() == 0


def test_round_trip_digests(spark, encoder):
    docs = spark.createDataFrame([(1, "Some words, some more."), (2, None)], "doc_id long, text string")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    ids = encoder.encode_ordinary("Some words, some more.")
    assert sorted(map(tuple, bytepairs.token_round_trip(docs).collect())) == [
        (1, len(ids), digest(" ".join(map(str, ids)).encode()), digest(b"Some words, some more.")),
        (2, 0, digest(b""), digest(b"")),
    ]


def test_words_are_forgotten_when_there_are_too_many(monkeypatch, encoder):
    monkeypatch.setattr(bytepairs, "KNOWN_WORDS", 20)
    monkeypatch.setattr(bytepairs, "QUERY_BYTES", 50)
    known = bytepairs.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in filter(None, made_texts()):
        assert np.frombuffer(known.encode([text])[0], np.int32).tolist() == encoder.encode_ordinary(text)
