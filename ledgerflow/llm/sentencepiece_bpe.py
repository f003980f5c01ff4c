"""Exact SentencePiece BPE encoding by backtracking, and decoding.

BPE merges pairs in order of score, yet its result can be found from left to
right: a sequence of pieces is the BPE result exactly if every two neighbours,
merged again from scratch, stay as they are. The encoder takes the longest piece
at each position, steps back to a shorter one where neighbours do not fit, and
marks positions from which no way leads on, so that none is tried twice.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.memo import Memo
from ledgerflow.session import bound_batches

SPACE = "▁"
#: Each word with the run of spaces before it, and spaces at the end.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Parts of a text that no piece crosses: ``WORDS``, cut after letters too if no piece goes on there.

    Then "word" and "word," share the part "word", which is remembered once.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}

    def going_on(letter: str) -> set[str]:
        return {a for a, b in pairs if re.match(letter, a) and not re.match(letter, b)}

    # A few characters, like a superscript two, count as letters to ``re`` but do go on.
    letter = rf"[^\W\d_{re.escape(''.join(sorted(going_on(r'[^\W\d_]'))))}]"
    if going_on(letter):
        return WORDS
    return re.compile(rf"{SPACE}*{letter}+|{SPACE}*[^{SPACE}]+?(?:{letter}+|(?={SPACE})|\Z)|{SPACE}+")


class PieceEncoder:
    """Encoder of one SentencePiece BPE model without sampling."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        if any(p.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        plain = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.scores = {p.id_to_piece(i): p.get_score(i) for i in plain}
        bytes_ = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_ids = bytes_ if all(p.is_byte(i) for i in bytes_) else None
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            # A piece that its own merges do not produce can never be part of a result.
            if self.merge(piece) == [piece]:
                self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        # The next shorter piece that a longer one starts with; a single character always remains.
        self.shorter = {piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.pieces), 1)
                        for piece in self.scores if len(piece) > 1}
        # Where no piece holds a space after another character, no merge crosses the start of a run of spaces.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.fits = Memo(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), limit=200_000)
        self.words = Memo(self.encode_word, limit=300_000)
        self.find_words = word_pattern(self.scores).findall

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored pair, the leftmost of equals, until none is left. For short texts."""
        parts, score, none = list(text), self.scores.get, -math.inf
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; a character without a piece stands alone."""
        size, fits, longest_from, shorter = len(text), self.fits, self.pieces.iter_long, self.shorter
        result, last, at, failed = [], "", 0, set()
        # The longest pieces, one after the other; searched anew only behind a step back.
        ahead = longest_from(text) if text else iter(())
        while at < size:
            end, length = next(ahead, (size, 0))
            if end - length + 1 != at:
                length, ahead = 1, longest_from(text, at + 1) if at + 1 < size else iter(())
            piece = text[at:at + length]
            stepped = False
            while at + length in failed or last and not fits[last, piece]:
                stepped = True
                length = shorter[piece] if length > 1 else 0
                while not length:
                    failed.add(at)
                    piece = result.pop()
                    last = result[-1] if result else ""
                    at -= len(piece)
                    length = shorter[piece] if len(piece) > 1 else 0
                piece = piece[:length]
            result.append(piece)
            last = piece
            at += length
            if stepped and at < size:
                ahead = longest_from(text, at)
        return result

    def encode_word(self, word: str) -> bytes:
        pieces = self.split(word)
        ids = list(map(self.ids.get, pieces))
        if None in ids:
            known, ids = ids, []
            for piece, found in zip(pieces, known):
                if found is not None:
                    ids.append(found)
                elif self.byte_ids:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
                elif not ids or ids[-1] != self.processor.unk_id():
                    ids.append(self.processor.unk_id())
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin and end ids."""
        text = self.processor.normalize(text)
        if not self.by_word or not self.byte_ids:
            return np.frombuffer(self.encode_word(text), "<i4")
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.find_words(text))), "<i4")


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def decoder_of(model: bytes):
    """The library's own decoder; it needs none of the encoder's tables."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def pieces_codec(spark: SparkSession, model_file: str):
    """Two column functions: text to ids (``array<int>``), and ids to text.

    The model file is read once, on the driver. Null texts and null id lists count as empty.
    """
    bound_batches(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model.value)
        for texts in batches:
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, np.int32))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoder_of(model.value)
        for lists in batches:
            yield pa.array([decoder.decode(ids) if ids else "" for ids in (x.values.to_numpy().tolist() if x.is_valid else [] for x in lists)],
                           pa.string())

    return encode, decode
