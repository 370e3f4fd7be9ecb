"""The encoder gives what the SentencePiece library gives, and decoding gives the text back."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tesserae.llm import pieces

ODD = [
    "", " ", "  two  spaces  ", "line\nbreak\r\n\ttab", "naïve café – “quotes”", "中文字符 and Ελληνικά и русский", "😀 beyond 👩‍👩‍👧 the plane",
    "\x00 control \x07", "aaaaaaaaaaaaaaaaaaaaaaaa", "ththththththth " * 40, "<s> </s> <unk> <0x41>", "１２３ ⅷ ﬁ", "x" * 30_000,
]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, model_file, prose):
    texts = [*ODD, *(prose(i, 60) for i in range(30)), None]
    model = pieces.read_model(model_file)
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    found = df.withColumn("ids", pieces.encode(F.col("text"), model)).withColumn("back", pieces.decode(F.col("ids"), model))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for n, text, ids, back in found.collect():
        assert ids == (None if text is None else library.encode(text)), n
        assert back == text


def test_a_unigram_model_takes_the_lightest_path(spark):
    from sentencepiece import sentencepiece_model_pb2 as pb

    spec = pb.ModelProto()
    spec.trainer_spec.model_type = pieces.UNIGRAM
    spec.normalizer_spec.remove_extra_whitespaces = False
    kinds = pb.ModelProto.SentencePiece
    for piece, score, kind in [("<unk>", 0, kinds.UNKNOWN), ("▁", -3, kinds.NORMAL), ("a", -4, kinds.NORMAL), ("b", -4, kinds.NORMAL),
                               ("ab", -5, kinds.NORMAL), ("▁a", -4, kinds.NORMAL), ("ba", -9, kinds.NORMAL)]:
        spec.pieces.add(piece=piece, score=score, type=kind)
    model = pieces.Transducer(spec.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    for text in ("ab", "aab", "abab ba", "bbaab", "a b"):
        assert model.encode(text).tolist() == library.encode(text), text


def test_an_empty_table_gives_no_rows(spark, model_file):
    model = pieces.read_model(model_file)
    assert spark.createDataFrame([], "text string").select(pieces.encode(F.col("text"), model)).count() == 0
