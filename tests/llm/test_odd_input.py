"""Texts and columns that once went wrong; all made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverwise.llm import language, mixing, quality, shared_lines, token_files


def test_pieces_encode_like_whole_texts():
    tokenizer = token_files.default_tokenizer()
    pieces, plain = token_files.PieceEncoder(tokenizer), token_files.Tokenizer.from_file(tokenizer)
    draw = random.Random(3)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\0", "!", "é", " ", " ", "\x85", "12", "'s", "<|endoftext|>", "字", "🙂", "\r\n"]
    texts = ["\x1c!\x1ca", *("".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000))]
    found = [np.frombuffer(ids, pieces.type).tolist() for ids in pieces.encode(texts)]
    assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_each_word_is_encoded_once():
    # Made-up text: 50 words, each followed by other punctuation every time.
    words, ends = [f"w{'abcde'[k % 5] * (k // 5 + 1)}" for k in range(50)], [",", ".", "!", "?", ";", ":", ")", "..."]
    pieces = token_files.PieceEncoder(token_files.default_tokenizer())
    text = " " + " ".join(word + end for end in ends for word in words)
    assert pieces.encode([text]) == [np.array(pieces.tokenizer.encode(text, add_special_tokens=False).ids, pieces.type).tobytes()]
    assert len(pieces.known) == len(words) + len(ends)


def test_all_kinds_of_characters_encode_like_whole_texts():
    pieces = token_files.PieceEncoder(token_files.default_tokenizer())
    draw = random.Random(5)
    texts = ["".join(chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x1FFFF), 32, draw.randrange(0x250)])) for _ in range(9)) for _ in range(20_000)]
    found = [np.frombuffer(ids, pieces.type).tolist() for ids in pieces.encode(texts)]
    assert found == [e.ids for e in pieces.tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["share", "period", "nth", "until", "lines", "quality", "hashes", "size"])
def test_other_columns_may_have_any_name(spark, scratch, name):
    docs = spark.createDataFrame([(1, "one line", "a", "x"), (2, "another", None, "y")], f"doc_id long, text string, source string, {name} string")
    field = quality.train_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    for found in (mixing.mixed_documents(docs, f"{scratch}/m"), shared_lines.without_shared_lines(docs, f"{scratch}/s"), quality.scored(docs, field)):
        assert {r.doc_id: r[name] for r in found.collect()} == {1: "x", 2: "y"}


def test_number_signs_are_no_language(spark, scratch):
    docs = spark.createDataFrame([(1, "le chat dort", "fr"), (2, "½ ² Ⅷ", None), (3, "chat", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, F.lit(True), f"{scratch}/l").collect()}
    assert found[2] == "und"
