import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from rolewatch.llm.pieces import PieceModel, decoded, encode_pieces
from tests.llm.support import make_documents_df, edge_case_rows, assert_rows_equal

FRAGMENTS = [
    *"ab Z\t\n\x00\x01\xa0\u3000\u200b\ufffd▁ﬁ㍿Ａ½¨é😀𠜎",
    "  ",
    "e\u0301",
    "ｶﾞ",
    "\u1112\u1161\u11ab",
    "<ﬁx>",
]


def make_model_variant(
    rule=None, squeeze=False, dummy=True, suffix=False, byte_fallback=True, symbol=None
):
    """Return a copy of the public SentencePiece model with the given normalization settings."""
    proto = ModelProto.FromString(PieceModel.load().serialized)
    if rule:
        rule_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        )
        proto.normalizer_spec.precompiled_charsmap = rule_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    proto.normalizer_spec.add_dummy_prefix = dummy
    proto.trainer_spec.treat_whitespace_as_suffix = suffix
    if not byte_fallback:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    if symbol:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    return PieceModel(proto.SerializeToString())


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"squeeze": True},
        {"rule": "nmt_nfkc", "squeeze": True},
        {"rule": "nmt_nfkc"},
        {"rule": "nfkc_cf", "dummy": False},
        {"rule": "nmt_nfkc_cf", "squeeze": True, "suffix": True},
        {"rule": "nfkc", "squeeze": True, "byte_fallback": False, "symbol": "<ﬁx>"},
    ],
    ids=str,
)
def test_ids_and_spans_match_sentencepiece(settings):
    model = make_model_variant(**settings)
    rng = random.Random(1)
    for text in [
        "\x01",
        " ",
        "▁",
        *("".join(rng.choices(FRAGMENTS, k=size % 12)) for size in range(1500)),
    ]:
        ids, offsets = model.encode(text.encode(), begin_and_end=False)
        expected = model.processor.encode(text, out_type="proto").pieces
        assert list(zip(ids, offsets, offsets[1:], strict=False)) == [
            (p.id, p.begin, p.end) for p in expected
        ], text


def test_spans_refer_to_text_before_normalization():
    model = make_model_variant("nmt_nfkc", squeeze=True)
    text = "  ﬁnal   Ｔｅｓｔ ".encode()
    ids, offsets = model.encode(text)
    spans = [
        text[start:end].decode()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert model.processor.id_to_piece(ids.tolist()) == [
        "<s>",
        "▁final",
        "▁Test",
        "</s>",
    ]
    assert spans == ["  ", "ﬁnal", "   Ｔｅｓｔ", " "]


def test_edge_case_encoding_packing_and_decoding_match_sentencepiece(spark):
    model = PieceModel.load()
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    expected, expected_packed = [], []
    for doc_id, text in edge_case_rows():
        ids = model.processor.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (
                doc_id,
                ids,
                model.processor.decode(ids),
                len((text or "").encode()),
                "theirs",
            )
        )
        expected_packed.append(
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids),
                model.processor.decode(ids),
            )
        )
    encoded_df = encode_pieces(docs, model).selectExpr("*", "offsets[n_tokens] AS size")
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", decoded("ids", model), "size", "score"),
        expected,
    )
    packed_df = encode_pieces(docs, model, pack=True, round_trip=True)
    assert_rows_equal(
        packed_df.select("doc_id", "n_tokens", "ids", "decoded"), expected_packed
    )


def test_invalid_utf8_null_ids_and_empty_tables(spark):
    model = PieceModel.load()
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text"
    )
    assert_rows_equal(
        encode_pieces(invalid_utf8_df, model).select(decoded("ids", model)), [("a�b",)]
    )
    missing_ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert_rows_equal(missing_ids_df.select(decoded("ids", model)), [("",)] * 2)
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []
