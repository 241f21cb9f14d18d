"""Encode text columns as SentencePiece ids and decode them back to text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeweir.llm.batches import with_arrow_columns
from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.llm.piece_model import PieceModel
from changeweir.llm.piece_transducer import Decoder, Encoder

_DECODING_CHUNK_SIZE = 1 << 20


def with_piece_ids(
    docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Tokenize each full text into ``ids_col`` with a unigram or BPE model, without a shuffle.

    The ids match the sentencepiece library's, without BOS and EOS tokens; special token names in
    the input are treated as ordinary text. Null or empty text produces no ids. All rows are
    preserved, including duplicates, and an existing ``ids_col`` column is overwritten.

    User-defined pieces, such as chat markers, are not split. Ties between equally likely unigram
    encodings are broken by floating-point rounding, so the library may choose a different one.
    """
    encode = Encoder(PieceModel.load(model_path))
    schema = f"`{ids_col}` array<int>"
    return with_arrow_columns(
        docs, [sanitised_text_col(text_col)], lambda texts: [encode(texts)], schema
    )


def with_checked_piece_ids(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Like ``with_piece_ids``, but add ``round_trip``: whether ``token_ids`` decode to the input.

    Encoding and decoding run in one step, so the ids are transferred from Python only once.
    """
    model = PieceModel.load(model_path)
    encode, decode = Encoder(model), Decoder(model)

    def encode_and_verify(texts: pa.Array) -> list:
        ids = encode(texts)
        return [ids, pc.equal(decode(ids), texts)]

    schema = "token_ids array<int>, round_trip boolean"
    return with_arrow_columns(
        docs, [sanitised_text_col(text_col)], encode_and_verify, schema
    )


def with_decoded_text(
    docs: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of ids into ``text_col``, without a shuffle.

    The result is the normalised form of the original text; a literal U+2581 decodes to a space.
    A null or empty list gives an empty string. Control tokens are skipped, null or
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    All rows are preserved, and an existing ``text_col`` column is overwritten.
    """
    decode = Decoder(PieceModel.load(model_path))
    schema = f"`{text_col}` string"
    return with_arrow_columns(
        docs,
        [quoted_col(ids_col)],
        lambda ids: [decode(ids)],
        schema,
        _DECODING_CHUNK_SIZE,
    )
