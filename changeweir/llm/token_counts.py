"""Exact token counting that skips the BPE merges for most words.

A tokenizer never merges across pre-token boundaries, so a text's token count is the sum over its
pre-tokens. Before the job runs, each vocabulary entry is encoded on its own to find those that
produce a single token. Vocabulary membership is not enough, as the merges may never reach an entry.
During the job, these single-token words count as one each, and only the remaining distinct
pre-tokens in a batch go through the merges.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeweir.llm.batches import flatten_lists, segment_sums, with_arrow_columns
from changeweir.llm.columns import sanitised_text_col
from changeweir.llm.piece_model import BYTE, NORMAL, PieceModel, PreTokenizer

_CHUNK_SIZE = 12 << 20
_MERGE_BATCH_SIZE = 20_000

# Protobuf fields that disable the normaliser's rules, dummy prefix and extra-whitespace removal.
# Appending them to a model overrides its settings, for pre-tokens that are already normalised.
_WITHOUT_NORMALISER = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


class _PieceTokenizer:
    """Adapter for a SentencePiece ``.model`` file."""

    def __init__(self, path: str):
        model = PieceModel.load(path)
        if not model.ids_of(BYTE):
            raise ValueError(
                f"{path} has no byte fallback, so unknown runs may span pre-tokens"
            )
        self.vocabulary = list(model.ids_of(NORMAL))
        self.pre_tokens = PreTokenizer(model)
        merge_only_proto = Path(path).read_bytes() + _WITHOUT_NORMALISER
        self._merger = SentencePieceProcessor(model_proto=merge_only_proto)

    def merged_sizes(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, self._merger.encode(pre_tokens, num_threads=1)))

    def uncut_counts(self, texts: pa.Array) -> dict[int, int]:
        return {}


class _JsonTokenizer:
    """Adapter for a Hugging Face tokenizers ``.json`` file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self.vocabulary = sorted(
            {t.removesuffix(suffix) for t in self._tokenizer.get_vocab()}
        )
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _normalised(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)

    def _cut(self, text: str) -> list[str]:
        splitter = self._tokenizer.pre_tokenizer
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = (self._cut(self._normalised(text)) for text in texts.to_pylist())
        return flatten_lists(
            pa.concat_arrays([pa.array([w], pa.list_(pa.string())) for w in words])
        )

    def merged_sizes(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, map(self._tokenizer.model.tokenize, pre_tokens)))

    def uncut_counts(self, texts: pa.Array) -> dict[int, int]:
        """Return token counts by row index for texts that contain an added token.

        These texts need a full encode, as added tokens are extracted before pre-tokenization.
        """
        return {
            row: len(self._tokenizer.encode(text, add_special_tokens=False))
            for row, text in enumerate(texts.to_pylist())
            if any(
                t in form
                for form in (text, self._normalised(text))
                for t in self._added
            )
        }


class TokenCounter:
    """Token counter backed by a ``.model`` or ``.json`` tokenizer file.

    ``whole`` holds the vocabulary entries verified to encode to a single token.
    """

    def __init__(self, path: str):
        self._tokenizer = (
            _JsonTokenizer(path) if path.endswith(".json") else _PieceTokenizer(path)
        )
        vocabulary = self._tokenizer.vocabulary
        counts = self._tokenizer.merged_sizes(vocabulary)
        self.whole = pa.array(
            [word for word, n in zip(vocabulary, counts) if n == 1], pa.string()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the number of tokens counted without merging."""
        words, offsets = self._tokenizer.pre_tokens(texts)
        is_whole = pc.is_in(words, self.whole)
        to_merge = words.filter(pc.invert(is_whole)).dictionary_encode()
        merged_counts = np.zeros(len(to_merge.dictionary), np.int64)
        for start in range(0, len(merged_counts), _MERGE_BATCH_SIZE):
            block = slice(start, start + _MERGE_BATCH_SIZE)
            merged_counts[block] = self._tokenizer.merged_sizes(
                to_merge.dictionary[block].to_pylist()
            )
        is_whole = is_whole.to_numpy(zero_copy_only=False)
        tokens_per_word = np.ones(len(words), np.int64)
        tokens_per_word[~is_whole] = merged_counts[to_merge.indices.to_numpy()]
        n_tokens = segment_sums(tokens_per_word, offsets)
        n_whole = segment_sums(is_whole, offsets)
        for row, count in self._tokenizer.uncut_counts(texts).items():
            n_tokens[row], n_whole[row] = count, 0
        return n_tokens, n_whole


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for each full text and ``n_whole_tokens``, those counted without merging.

    Counts match the tokenizer's own library, without BOS/EOS tokens, truncation or padding. No
    shuffle is needed. Null or empty text has zero tokens. Every row is kept, including duplicates,
    and existing columns with these two names are replaced.
    """
    counter = TokenCounter(str(tokenizer_file))
    schema = "n_tokens bigint, n_whole_tokens bigint"
    return with_arrow_columns(
        docs, [sanitised_text_col(text_col)], counter, schema, _CHUNK_SIZE
    )
