"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

Works with byte-pair models of the public ``.model`` format. White space is
marked with U+2581 and no piece reaches over the start of a marked word, so the
distinct words of a batch are encoded once each. Sorted, they are a trie walked
depth first: the forward states of a common prefix are computed once and kept
on a stack while its words pass.

In a byte-pair model a segmentation is the encoding exactly if every two
neighbouring pieces are what their own concatenation encodes to. That is the
transition rule of the search, so each prefix has one valid last piece.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from earshot.llm.words import small_batches

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_MOST_SEAMS = 400_000
# What remembered words may take in one Python process, and about what one takes beside its characters and ids.
_CACHE_BYTES, _WORD_BYTES = 64 << 20, 200
_UNKNOWN, _START = -1, -2


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.unknown = source.unk_id()
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_ids = [source.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.pieces = [b""] * size
        for at in range(size):
            piece = source.id_to_piece(at)
            if source.is_byte(at):
                self.pieces[at] = bytes([int(piece[3:5], 16)])
            elif source.is_unknown(at):
                self.pieces[at] = " ⁇ ".encode()
            elif not source.is_control(at):
                self.pieces[at] = piece.replace(MARK, " ").encode()
                if not source.is_unused(at):
                    self.ids[piece] = at
                    self.rank[piece] = -source.get_score(at)
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces of this model reach over the start of a word")
        self.names = {at: piece for piece, at in self.ids.items()}
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, (self.ids[piece], len(piece)))
        self.finder.make_automaton()
        self.longest = max(map(len, self.ids))
        self.seams: dict[str, tuple[bool, list, list]] = {}
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _seams(self, piece: str) -> tuple[bool, list, list]:
        """How a piece is built from its characters by joining the best-ranked pair each time.

        Whether it can be built at all, and the growing parts at its left and at its
        right edge, each with the rank at which it is joined into the next one.
        """
        if piece not in self.seams:
            parts, left, right, worst = list(piece), [], [], -np.inf
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, np.inf), at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == np.inf:
                    break
                worst = max(worst, rank)
                if at == 0:
                    left.append((parts[0], worst))
                if at == len(parts) - 2:
                    right.append((parts[-1], worst))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            left.append((parts[0], np.inf))
            right.append((parts[-1], np.inf))
            self.seams[piece] = len(parts) == 1, left, right
        return self.seams[piece]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two pieces side by side encode to just these two: no join over the seam comes first.

        ``left`` may be ``_START`` or ``_UNKNOWN``, which join with nothing.
        """
        whole, starts, _ = self._seams(self.names[right])
        if not whole or left < 0:
            return whole
        _, _, ends = self._seams(self.names[left])
        at = to = 0
        while True:
            (end, end_rank), (start, start_rank) = ends[at], starts[to]
            across = self.rank.get(end + start, np.inf)
            if across < end_rank and across <= start_rank:
                return False
            if end_rank == start_rank == np.inf:
                return True
            if end_rank <= start_rank:
                at += 1
            else:
                to += 1

    def _encode_words(self, words: list[str]) -> None:
        """Add the ids of ``words`` to the cache, in one walk over their trie.

        ``last`` and ``sizes`` hold, for every prefix of the current word, the id
        and the length of its last piece.
        """
        last, sizes, previous, follows, base = [_START], [0], "", self.follows, len(self.pieces)
        for word in sorted(words):
            done, most = 0, min(len(word), len(previous))
            while done < most and word[done] == previous[done]:
                done += 1
            del last[done + 1:], sizes[done + 1:]
            # Pieces come by their last character, the longest first; one of them fits.
            for at, (piece, size) in self.finder.iter(word, max(0, done - self.longest + 1)):
                if at < done:
                    continue
                while done < at:
                    last.append(_UNKNOWN)
                    sizes.append(1)
                    done += 1
                left = last[done + 1 - size]
                seam = left * base + piece
                fits = follows.get(seam)
                if fits is None:
                    if len(follows) >= _MOST_SEAMS:
                        follows.clear()
                    fits = follows[seam] = self._may_follow(left, piece)
                if fits:
                    last.append(piece)
                    sizes.append(size)
                    done += 1
            while done < len(word):
                last.append(_UNKNOWN)
                sizes.append(1)
                done += 1
            previous, ids = word, []
            while done:
                if last[done] == _UNKNOWN:
                    ids.extend(reversed(self._fallback(word[done - 1])))
                else:
                    ids.append(last[done])
                done -= sizes[done]
            ids.reverse()
            self.words[word] = array("i", ids).tobytes()
            self.held += _WORD_BYTES + 4 * len(word) + 4 * len(ids)

    def _fallback(self, char: str) -> tuple[int, ...]:
        ids = tuple(self.byte_ids[value] for value in char.encode("utf-8", "replace"))
        return (self.unknown,) if self.unknown in ids else ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The piece ids of each text; null and empty texts have none."""
        split = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        new = set(chain.from_iterable(split)) - self.words.keys()
        if self.held > _CACHE_BYTES:
            self.forget()
            new = set(chain.from_iterable(split))
        self._encode_words(list(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def forget(self) -> None:
        """Drop the remembered words."""
        self.words.clear()
        self.held = 0

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding puts in front."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, decoded: bool) -> Iterator[pa.RecordBatch]:
    # Building one takes a fraction of a second; kept, it would hold memory in a worker that has other tasks next.
    codec = PieceCodec(model)
    for batch in small_batches(batches, "text"):
        ids = codec.encode(batch.column("text").to_pylist())
        offsets = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
        added = {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))}
        if decoded:
            added["decoded"] = pa.array(map(codec.decode, ids), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None
                     for ids in part.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             [*part.schema.names, "decoded"])


def encode_pieces(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """``docs`` plus ``token_ids``, the SentencePiece encoding of ``text``.

    With ``decoded``, the same step also adds the text that the ids give back, as
    ``decode_pieces`` does, but empty for null texts. The model file is read once, where
    the job is planned. Texts that are null or empty get an empty list. Earlier
    columns of these names are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())][:1 + decoded]
    docs = docs.drop(*(field.name for field in added))
    return docs.mapInArrow(partial(_encode, model=model, decoded=decoded), T.StructType([*docs.schema.fields, *added]))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` plus ``decoded``, the text of its ``token_ids`` (null for null).

    Decoding gives back the encoded text exactly, except that U+2581 itself
    comes back as a space.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(partial(_decode, model=model), schema)
