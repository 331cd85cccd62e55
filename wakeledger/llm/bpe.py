"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wakeledger.llm.arrays import lengths_to_offsets, portions, concat_ranges
from wakeledger.llm.documents import nest_document, text_or_empty, unnest_document
from wakeledger.llm.pair_index import MergeRules, apply_merges
from wakeledger.llm.pre_tokens import PreTokenizer
from wakeledger.llm.staging import limit_arrow_batch_size
from wakeledger.operators.in_task import runs_in_task

# Chunk sizes: bytes of text per pair index when encoding, and token ids per call when decoding.
PORTION_BYTES = 5 * 2**20
PORTION_IDS = 2**17

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


@runs_in_task
class Vocabulary:
    """A BPE tokenizer, loaded from a file on the driver and serialized to the executors.

    Results match the ``tokenizers`` package with padding, truncation, and the adding and skipping
    of special tokens all disabled. Files for which this cannot be guaranteed are rejected.
    """

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is not a plain BPE model")
        if "ByteLevel" not in str(config["pre_tokenizer"]) or decoder not in (
            None,
            "ByteLevel",
        ):
            raise ValueError(f"{path} is not a byte-level tokenizer")

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._splitter = PreTokenizer(tokenizers.Tokenizer.from_str(raw_json))

        alphabet = _byte_alphabet()
        self._symbols = np.zeros((2, max(alphabet) + 1), np.int32)
        for code_point in alphabet:
            self._symbols[:, code_point] = (
                vocab[chr(code_point)],
                vocab[chr(code_point) + word_suffix],
            )

        # Without a decoder, tokens are output as they appear in the vocabulary, space-separated.
        def token_to_bytes(token: str) -> bytes:
            return (
                token.translate(alphabet).encode("latin-1")
                if decoder
                else token.encode()
            )

        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in self._splitter.special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)]
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        segments, text_offsets = self._splitter.stretches(texts.cast(pa.string()))
        dict_array = segments.dictionary_encode()
        tokens, offsets = self._encode_distinct(
            dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = dict_array.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        ids = tokens[concat_ranges(offsets[indices], lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[text_offsets].astype(np.int32), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        grouped = pa.ListArray.from_arrays(
            valid_offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(grouped, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_distinct(
        self, segments: Iterable[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces: list[str | int] = []
        piece_offsets = [0]
        for segment in segments:
            pieces += self._splitter.pieces(segment)
            piece_offsets.append(len(pieces))

        # Replace each special token with a one-symbol placeholder word, so it is never merged.
        special_ids = {
            i: piece for i, piece in enumerate(pieces) if isinstance(piece, int)
        }
        for i in special_ids:
            pieces[i] = "!"
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._symbols[0, code_points]
        symbols[last_indices] = self._symbols[1, code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        tokens, offsets = apply_merges(self._merges, symbols, lengths)
        return tokens, offsets[piece_offsets]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full ``text``, without a shuffle.

    Null and empty texts produce no tokens. A special token that appears literally in a text is
    mapped to its id. Each row is encoded independently of the others.
    """
    encode_udf = _make_chunked_udf(vocabulary.encode, "array<int>", PORTION_BYTES)
    return limit_arrow_batch_size(docs).withColumn(
        "token_ids", encode_udf(text_or_empty())
    )


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``token_ids``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes become replacement characters.
    """
    decode_udf = _make_chunked_udf(vocabulary.decode, "string", PORTION_IDS)
    return limit_arrow_batch_size(rows).withColumn(
        "decoded", decode_udf(col("token_ids"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode_texts` then `decode_tokens`, in one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = [
            vocabulary.decode(ids[chunk]) for chunk in portions(ids, PORTION_IDS)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(decoded)], ["token_ids", "decoded"]
        )

    round_trip_udf = _make_chunked_udf(
        encode_and_decode, "token_ids array<int>, decoded string", PORTION_BYTES
    )
    nested = nest_document(
        limit_arrow_batch_size(docs), both=round_trip_udf(text_or_empty())
    )
    return unnest_document(nested.select("document", "both.*"), "token_ids", "decoded")


def _make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int
) -> Callable[[Column], Column]:
    @arrow_udf(return_type)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in portions(batch, limit):
                yield func(batch[chunk])

    # Mark the UDF nondeterministic so the optimizer does not re-run it for each use of its result.
    return chunked_udf.asNondeterministic()


def _byte_alphabet() -> dict[int, int]:
    """Map code points to bytes. Visible bytes map to themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | dict(enumerate(remapped, 256))
