"""Split texts into pre-tokens, the units within which BPE merges apply."""

import re

import numpy as np
import pyarrow as pa
import tokenizers

from wakeledger.operators.in_task import runs_in_task

# Fast path: most segments are a plain word, a single pre-token that can be mapped per character.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_PROBE_TEXT = "It's  DÉJÀ vu,\n\n\tisn't it...\r\ncamelCase 12,345.6 é   x. 'll.\nEnd "


@runs_in_task
class PreTokenizer:
    """Apply a tokenizer's special tokens, normaliser and pre-tokenization rule.

    Text is first split into roughly word-sized segments (see `stretches`), at boundaries that no
    pre-token crosses and whose two sides are independent. Each distinct segment then needs to be
    pre-tokenized only once, using the Unicode tables of the ``tokenizers`` package.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        self._plain = {ord(letter): "".join(self._split(letter)) for letter in letters}
        self._plain[ord(" ")] = "".join(self._split(" a"))[:-1]
        self._cuts_before = self._cut_table()

        probe_segments = self.stretches(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if [
            piece for segment in probe_segments for piece in self.pieces(segment)
        ] != self._split(_PROBE_TEXT):
            raise ValueError("this tokenizer does not split texts word by word")
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized
            for t in added_tokens.values()
        ):
            raise ValueError("special tokens must be matched literally")
        if any(re.search(r"[\s,.]", token) for token in self.special_ids):
            raise ValueError(
                "special tokens must be free of white space, commas and full stops"
            )

    def stretches(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split non-null texts into segments and return them flattened, with per-text offsets."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        split_codes = self._cuts_before[
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        ]
        is_boundary[: len(split_codes)] = split_codes == 1
        is_boundary[1 : len(split_codes) + 1] |= split_codes == 2
        is_boundary[bounds - bounds[0]] = True
        split_offsets = np.flatnonzero(is_boundary).astype(np.int32) + bounds[0]
        segments = pa.StringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), data
        )
        return segments, np.searchsorted(split_offsets, bounds)

    def pieces(self, segment: str) -> list[str | int]:
        """Return a segment's pre-tokens in the vocabulary's alphabet, and special tokens as ids."""
        if _PLAIN_WORD.fullmatch(segment) and not self._special.search(segment):
            return [segment.translate(self._plain)]
        pre_tokens: list[str | int] = []
        for i, part in enumerate(self._special.split(segment)):
            pre_tokens += [self.special_ids[part]] if i % 2 else self._split(part)
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            piece for piece, _ in self._splitter.pre_tokenize_str(normalized) if piece
        ]

    def _cut_table(self) -> np.ndarray:
        """Build a byte-pair lookup table: 1 to split before the first, 2 before the second, else 0.

        Splits fall before the last whitespace preceding a word, which some vocabularies treat as
        part of the word, and between a letter and a comma or full stop.
        """
        unsafe_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self.special_ids),
        }
        word_starts = [byte for byte in range(0x21, 0x100) if byte not in unsafe_bytes]
        letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
        table = np.zeros((256, 256), np.uint8)
        table[np.ix_(list(b" \t\r\n"), word_starts)] = 1
        table[np.ix_(letters, list(b",."))] = 2
        return table.ravel()
