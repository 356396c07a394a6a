"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of the model.  While it reads a text, its output
links name all pieces that end at the current character.  The scores of a BPE model
are the order of its merges: starting from single characters, the two neighbours that
form the piece with the highest score are joined, the leftmost first, until no two
form a piece.  The scores of other models are log-probabilities, and a Viterbi pass
finds the pieces with the highest sum.  Characters without a piece of their own become
byte pieces, so decoding gives back the exact text.

No piece goes on after a space inside a text, so the segmentation of a text is
that of its words one by one.  Each task remembers the words it has seen and
reads the new words of a batch in step, one character of all of them at a time.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 48
TABLE_CHARACTERS = 255
BATCH_CHARACTERS = 250_000
WORDS_IN_STEP = 10_000


class Automaton:
    """Aho-Corasick automaton: ``follow`` a character, then walk ``output`` and ``link`` over the pieces that end there."""

    def __init__(self, pieces: list[tuple[str, float, int]], frequent: str):
        self.children: list[dict[str, int]] = [{}]
        length, score, piece_id = [0], [0.0], [-1]
        for piece, value, number in pieces:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    length.append(0), score.append(0.0), piece_id.append(-1)
                node = self.children[node][c]
            length[node], score[node], piece_id[node] = len(piece), value, number
        n = len(self.children)
        self.fail, self.output, self.link = [0] * n, [-1] * n, [-1] * n
        column = {c: k + 1 for k, c in enumerate(frequent)}
        self.table = np.zeros((n, len(frequent) + 1), np.min_scalar_type(n))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            back = self.fail[node]
            if node:
                self.link[node] = self.output[back]
                self.table[node] = self.table[back]
            self.output[node] = node if piece_id[node] >= 0 else self.link[node]
            for c, child in self.children[node].items():
                self.fail[child] = self.follow(back, c) if node else 0
                if c in column:
                    self.table[node, column[c]] = child
                queue.append(child)
        self.length, self.score, self.piece_id = length, score, piece_id
        self.arrays = [np.array(x) for x in (self.output, self.link, length)] + [np.array(score), np.array(piece_id, np.int32)]

    def follow(self, node: int, c: str) -> int:
        while node and c not in self.children[node]:
            node = self.fail[node]
        return self.children[node].get(c, 0)


class PieceModel:
    """A SentencePiece model with byte pieces, without text normalisation."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size = model.get_piece_size()
        self.bytes_of, self.byte_ids, pieces = [], [0] * 256, []
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                pieces.append((piece.replace("▁", " "), model.get_score(i), i))
                self.bytes_of.append(pieces[-1][0].encode())
        self.merges = ModelProto.FromString(proto).trainer_spec.model_type == TrainerSpec.BPE
        # by piece id: its turn in the order of merges; the last entry, also reached by -1, stands for no piece
        self.turn = np.full(self.size + 1, self.size, np.int64)
        self.turn[[i for _, _, i in pieces]] = np.unique([-s for _, s, _ in pieces], return_inverse=True)[1]
        self.turns = self.turn.tolist()
        self.width = max(len(p) for p, _, _ in pieces) + 1
        self.single = {p for p, _, _ in pieces if len(p) == 1}
        self.missing = min(s for _, s, _ in pieces) - 10
        uses = Counter(c for p, _, _ in pieces for c in p if c in self.single)
        frequent = "".join(c for c, _ in uses.most_common(TABLE_CHARACTERS))
        self.automaton = Automaton(pieces, frequent)
        self.column = np.zeros(0x110000, np.int16)
        self.column[[ord(c) for c in frequent]] = np.arange(len(frequent)) + 1
        # a text may be cut where no piece can go across
        inner, line = any(" " in p.lstrip(" ") for p, _, _ in pieces), any("\n" in p for p, _, _ in pieces)
        self.words = re.compile(r"(?s).+" if inner else r" *[^ ]+| +" if line else r"\n| *[^ \n]+| +")
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """The model's own piece ids of a text."""
        return self.joined(text) if self.merges else self.likeliest(text)

    def joined(self, text: str) -> list[int]:
        """The piece ids that are left when no two neighbours form a piece any more."""
        a, node, width, n = self.automaton, 0, self.width, len(text)
        found = array("i", [-1]) * (n * width)  # by start and length
        for end, c in enumerate(text, 1):
            node = a.follow(node, c)
            piece = a.output[node]
            while piece >= 0:
                length = a.length[piece]
                found[(end - length) * width + length] = a.piece_id[piece]
                piece = a.link[piece]
        size, before = [1] * n, list(range(-1, n - 1))  # by start of a piece: its length and the start of the one before
        agenda = [(self.turns[found[i * width + 2]], i, 1, 1) for i in range(n - 1) if found[i * width + 2] >= 0] if width > 2 else []
        heapify(agenda)
        while agenda:
            _, start, left, right = heappop(agenda)
            if size[start] != left or size[start + left] != right:
                continue
            size[start + left], size[start] = 0, left + right
            after = start + left + right
            if after < n:
                before[after] = start
            for i, j in ((before[start], start), (start, after)):
                if i >= 0 and j < n and size[i] + size[j] < width and (piece := found[i * width + size[i] + size[j]]) >= 0:
                    heappush(agenda, (self.turns[piece], i, size[i], size[j]))
        ids = []
        for i, length in enumerate(size):
            if length:
                piece = found[i * width + length]
                ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in text[i].encode()])
        return ids

    def likeliest(self, text: str) -> list[int]:
        """The piece ids of the segmentation with the highest sum of scores."""
        a, node = self.automaton, 0
        best, back = [0.0], [(0, -1)]
        for end, c in enumerate(text, 1):
            node = a.follow(node, c)
            top, how = (float("-inf"), (1, -1)) if c in self.single else (best[-1] + self.missing, (1, -1))
            piece = a.output[node]
            while piece >= 0:
                score = best[end - a.length[piece]] + a.score[piece]
                if score > top:
                    top, how = score, (a.length[piece], a.piece_id[piece])
                piece = a.link[piece]
            best.append(top), back.append(how)
        ids, end = [], len(text)
        while end:
            length, piece = back[end]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[end - 1].encode())])
            end -= length
        return ids[::-1]

    def segment_all(self, words: list[str]) -> list[bytes]:
        """``segment`` of many words as bytes of 32-bit ids; characters outside the table are left to ``segment``."""
        size = np.array([len(w) for w in words], np.int64)
        codes = self.column[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = np.cumsum(size) - size
        alone = np.minimum.reduceat(codes, starts) == 0
        alone |= size > REMEMBERED_LENGTH
        out: list = [None] * len(words)
        for i in np.flatnonzero(alone).tolist():
            out[i] = np.array(self.segment(words[i]), np.int32).tobytes()
        order = np.flatnonzero(~alone)
        if not len(order):
            return out
        order = order[np.argsort(-size[order], kind="stable")]
        ids, counts = (self.joined_all if self.merges else self.likeliest_all)(codes, starts[order], size[order])
        ids, ends, start = ids.tobytes(), (4 * np.cumsum(counts)).tolist(), 0
        for i, end in zip(order.tolist(), ends):
            out[i] = ids[start:end]
            start = end
        return out

    def joined_all(self, codes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``joined`` of words by falling size: all ids, and how many each word has."""
        output, link, length, _, piece_id = self.automaton.arrays
        base = np.cumsum(size) - size
        total, width = int(size.sum()), self.width
        found = np.full(total * width, -1, np.int32)  # by start and length
        node = np.zeros(len(size), np.int64)
        for end in range(1, size[0] + 1):
            m = int(np.searchsorted(-size, -end, side="right"))  # words that have this character
            node = self.automaton.table[node[:m], codes[starts[:m] + end - 1]]
            at, piece = base[:m] + end, output[node]
            while len(at):
                long = length.take(piece)
                found[(at - long) * width + long] = piece_id.take(piece)
                piece = link.take(piece)
                more = piece >= 0
                at, piece = at[more], piece[more]
        # each round joins two neighbours in every word that still has such
        own = np.ones(total, np.int64)
        at, counts, row, turn = np.arange(total), size, np.arange(total), self.turn * total
        while len(at):
            ends = np.cumsum(counts)
            both = own.take(at)
            both[:-1] += both[1:]
            both[ends - 1] = 0
            both *= both < width
            key = turn.take(found.take(at * width + both))
            key += row[:len(at)]
            best = np.minimum.reduceat(key, ends - counts)
            going = best < self.size * total
            left = best[going] % total
            own[at[left]] = both[left]
            own[at[left + 1]] = 0
            keep = np.repeat(going, counts)
            keep[left + 1] = False
            at, counts = at[keep], counts[going] - 1
        at = np.flatnonzero(own)
        return found[at * width + own[at]], np.add.reduceat(own > 0, base, dtype=np.int64)

    def likeliest_all(self, codes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``likeliest`` of words by falling size: all ids, and how many each word has."""
        n = len(size)
        output, link, length, score, piece_id = self.automaton.arrays
        best = np.full((size[0] + 1, n), -np.inf)
        best[0] = 0
        step, piece = np.zeros((size[0] + 1, n), np.int8), np.zeros((size[0] + 1, n), np.int32)
        node = np.zeros(n, np.int64)
        for end in range(1, size[0] + 1):
            m = int(np.searchsorted(-size, -end, side="right"))  # words that have this character
            node = self.automaton.table[node[:m], codes[starts[:m] + end - 1]]
            who, found = np.arange(m), output[node]
            while len(who):
                now = best[end - length[found], who] + score[found]
                better = now > best[end, who]
                at, by = who[better], found[better]
                best[end, at], step[end, at], piece[end, at] = now[better], length[by], piece_id[by]
                found = link[found]
                more = found >= 0
                who, found = who[more], found[more]
        # from the last piece back to the first
        at, rows, ids = size.copy(), [], []
        who = np.arange(n)
        while len(who):
            rows.append(who)
            ids.append(piece[at[who], who])
            at[who] -= step[at[who], who]
            who = who[at[who] > 0]
        rows, ids = np.concatenate(rows)[::-1], np.concatenate(ids)[::-1]
        return ids[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=n)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; a space goes before the first word, as in all words after it."""
        split = [self.words.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = list(set().union(*split))
        if new:
            for at in range(0, len(new), WORDS_IN_STEP):
                some = new[at:at + WORDS_IN_STEP]
                self.known.update(zip(some, self.segment_all(some)))
        found = self.known.__getitem__
        return [np.frombuffer(b"".join(map(found, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(proto: bytes) -> PieceModel:
    """The model, built once per worker."""
    return PieceModel(proto)


def read_model(path: str) -> bytes:
    """The model file's bytes, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(doc_ids, texts) of some rows at a time, with about ``BATCH_CHARACTERS`` characters in total."""
    for batch in batches:
        ids, texts, start, total = batch.column("doc_id"), [], 0, 0
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            total += len(texts[-1] or "")
            if total >= BATCH_CHARACTERS or i == len(batch) - 1:
                yield ids.slice(start, len(texts)), texts
                texts, start, total = [], i + 1, 0


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, exact) of each document's whole text.

    ``exact`` tells whether decoding the ids gives back the text.  A null text has
    null ids and no pieces, an empty one an empty list; both are exact.  Repeated
    rows and ids are encoded one by one, an empty table gives an empty result, and
    other columns are ignored.
    """
    proto = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(proto)
        for doc_ids, texts in in_parts(batches):
            ids = model.encode_all([t or "" for t in texts])
            exact = [model.decode(i) == (t or "") for i, t in zip(ids, texts)]
            size = np.array([len(i) for i in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(size), pa.array(exact)], ["doc_id", "piece_ids", "n_pieces", "exact"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, n_pieces long, exact boolean")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from ``piece_ids``; null ids give a null text."""
    proto = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(proto)
        for batch in batches:
            texts = [None if ids is None else model.decode(np.array(ids, np.int32)) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
