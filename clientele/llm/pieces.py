"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them.

A text starts as single characters.  An agenda holds every adjacent pair whose
concatenation is a piece, ordered by the piece's score (leftmost first among equals); the
best pair is merged until none is left.  Characters without a piece become byte pieces.

No piece of such a vocabulary reaches over the start of a word, so texts are cut there and
each distinct chunk is encoded once per worker.  Chunks of equal length run their agendas
side by side as columns of one array.  Every new chunk is also compared with the
``sentencepiece`` library, whose ids count where the two differ.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, widened

SPACE = "▁"
#: Distinct chunks that a worker remembers; beyond that it starts afresh with those of the texts at hand.
REMEMBERED = 800_000
#: Characters of text that are encoded together, to bound a worker's memory.
CHARS_AT_ONCE = 4_000_000
#: Longer chunks run an agenda of their own, as a heap.
LONGEST_ROW = 24
NONE = np.iinfo(np.int32).max


class Pieces:
    """A vocabulary with its merges, and the chunks encoded so far."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = lib.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(n)]
        ordinary = [i for i in range(n) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(n) if lib.is_byte(i)}
        self.shown = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in self.byte_ids.items():
            self.shown[i] = bytes([b])
        ids = {self.pieces[i]: i for i in ordinary}
        self.extra = sorted({c for p in ids for c in p} - ids.keys())  # characters that only occur inside pieces
        self.symbols = ids | {c: n + k for k, c in enumerate(self.extra)}
        self.cuts = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids)

        by_score = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in ordinary}, reverse=True))}
        self.rank = np.full(n + len(self.extra) + 1, NONE, np.int32)  # the last stands for "no piece"
        for i in ordinary:
            self.rank[i] = by_score[lib.get_score(i)]
        self.merges = {
            (self.symbols[p[:k]], self.symbols[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols
        }
        pairs = sorted((a << 20 | b, i) for (a, b), i in self.merges.items())
        self.pair_codes = np.array([c for c, _ in pairs] + [1 << 62], np.int64)
        self.pair_ids = np.array([i for _, i in pairs] + [-1], np.int32)
        self.of_char = np.full(0x110000, -1, np.int32)
        for c, i in self.symbols.items():
            if len(c) == 1:
                self.of_char[ord(c)] = i
        self.names = [str(i) for i in range(n)]
        self.known: dict[str, str] = {}
        self.lossy: dict[str, str] = {}
        self.differing = 0

    def start(self, text: str) -> list[int]:
        """Symbols of single characters; those without one are negative."""
        return [self.symbols.get(c, -ord(c) - 1) for c in text]

    def finish(self, symbols: list[int]) -> list[int]:
        """Piece ids, with characters that have no piece as bytes."""
        n, out = len(self.pieces), []
        for s in symbols:
            if 0 <= s < n:
                out.append(s)
            else:
                out += [self.byte_ids.get(b, self.library.unk_id()) for b in (chr(-s - 1) if s < 0 else self.extra[s - n]).encode()]
        return out

    def agenda(self, text: str) -> list[int]:
        """Ids of one chunk, merged in the order of a heap of adjacent pairs."""
        symbols = self.start(text)
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = [(int(self.rank[m]), i, symbols[i], symbols[i + 1], m) for i in range(len(symbols) - 1) if (m := self.merges.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = merged, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (m := self.merges.get((symbols[x], symbols[y]))) is not None:
                    heapq.heappush(heap, (int(self.rank[m]), x, symbols[x], symbols[y], m))
        return self.finish([s for s in symbols if s is not None])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or -1."""
        codes = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) << 20 | right)
        at = np.searchsorted(self.pair_codes, codes)
        return np.where(self.pair_codes[at] == codes, self.pair_ids[at], -1)

    def agendas(self, texts: list[str]) -> list[list[int]]:
        """Ids of chunks of one length; in each round every chunk merges its best pair."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), -1)
        symbols = self.of_char[points]
        symbols = np.where(symbols < 0, -points.astype(np.int32) - 1, symbols)
        pairs, rows, out = self.merged(symbols[:, :-1], symbols[:, 1:]), np.arange(len(texts)), [None] * len(texts)
        while len(rows):
            ranks = self.rank[pairs]
            at = ranks.argmin(axis=1) if pairs.shape[1] else np.zeros(len(rows), int)
            going = ranks[np.arange(len(rows)), at] != NONE if pairs.shape[1] else np.zeros(len(rows), bool)
            for r, ids in zip(rows[~going].tolist(), symbols[~going].tolist()):
                out[r] = ids
            rows, symbols, pairs, at = rows[going], symbols[going], pairs[going], at[going]
            if not len(rows):
                break
            k = np.arange(len(rows))
            symbols[k, at] = pairs[k, at]
            keep = np.ones(symbols.shape, bool)
            keep[k, at + 1] = False
            symbols = symbols[keep].reshape(len(rows), -1)
            keep = np.ones(pairs.shape, bool)
            keep[k, at] = False
            pairs = pairs[keep].reshape(len(rows), -1)
            for shift in (-1, 0):  # the pairs on both sides of what was merged
                own = k[(at + shift >= 0) & (at + shift < pairs.shape[1])]
                i = at[own] + shift
                pairs[own, i] = self.merged(symbols[own, i], symbols[own, i + 1])
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, without the space that encoding puts first."""
        return self.surface(ids).removeprefix(" ")

    def surface(self, ids: list[int]) -> str:
        return b"".join([self.shown[i] for i in ids]).decode("utf-8", "replace")

    def learn(self, chunks: list[str]) -> None:
        """Encode, check and remember new chunks (written without their first space mark)."""
        by_length: dict[int, list[str]] = {}
        for c in chunks:
            by_length.setdefault(len(c) + (c[:1] != "\n"), []).append(c)
        n = len(self.pieces)
        for length, group in by_length.items():
            full = [c if c[:1] == "\n" else SPACE + c for c in group]
            found = self.agendas(full) if length <= LONGEST_ROW else map(self.agenda, full)
            for c, text, ids, expected in zip(group, full, found, self.library.encode(group, num_threads=1)):
                if min(ids) < 0 or max(ids) >= n:
                    ids = self.finish(ids)
                if text[0] == "\n":
                    expected = expected[1:]  # the library puts a space first
                if ids != expected and c:
                    self.differing += 1
                    ids = expected
                self.known[c] = ",".join([self.names[i] for i in ids])
                if (shown := self.surface(ids)) != text.replace(SPACE, " ", 1) or SPACE in c:
                    self.lossy[c] = shown

    def chunks(self, text: str) -> list[str]:
        """``text`` cut at word starts and line ends; a chunk's first space mark is left out."""
        if not self.cuts:
            return [text.replace(" ", SPACE)] if text else []
        spaced = text.replace("\n", " \n")
        if "  " not in spaced and SPACE not in text and spaced[:1] != " " and spaced[-1:] != " ":
            return spaced.split(" ") if text else []
        found = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*", SPACE + text.replace(" ", SPACE)) if text else []
        return [c.removeprefix(SPACE) for c in found]

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by commas, and the text that they decode to."""
        cut = [self.chunks(t) for t in texts]
        needed = set().union(*cut)
        new = [c for c in needed if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            self.lossy.clear()
            new = [*needed]
        self.learn(new)
        for text, chunks in zip(texts, cut):
            plain = SPACE not in text and self.lossy.keys().isdisjoint(chunks)
            shown = text if plain else "".join([self.lossy.get(c) or (c if c[:1] == "\n" else f" {c}") for c in chunks]).removeprefix(" ")
            yield ",".join(map(self.known.__getitem__, chunks)), shown


_LOADED: dict[bytes, Pieces] = {}


def encode_texts(docs: DataFrame, text: str, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` (decimal ids joined by commas), ``n_tokens`` and ``decoded``.

    model: the content of a merge-type SentencePiece model file.  No begin or end ids.
    Null and empty texts have no tokens and decode to an empty text.  Columns of those
    three names are replaced; all others are kept.  :func:`token_array` gives ids as numbers.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded")
    schema = widened(docs, "token_ids string, n_tokens bigint, decoded string")
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _LOADED:
            _LOADED[model] = Pieces(model)
        pieces = _LOADED[model]
        for batch in batches:
            first, held = 0, 0
            lengths = [len(x) for x in (t or "" for t in batch.column(at).to_pylist())]
            for last, length in enumerate(lengths, 1):
                held += length
                if held >= CHARS_AT_ONCE or last == len(lengths):
                    part = batch.slice(first, last - first)
                    ids, shown = zip(*pieces.encode([t or "" for t in part.column(at).to_pylist()]))
                    counts = [i.count(",") + 1 if i else 0 for i in ids]
                    more = [pa.array(ids, pa.string()), pa.array(counts, pa.int64()), pa.array(shown, pa.string())]
                    yield pa.RecordBatch.from_arrays([*part.columns, *more], names=schema.names)
                    first, held = last, 0

    return docs.mapInArrow(encode, schema)


def token_array(ids: str = "token_ids") -> Column:
    """Joined ids as an array of integers; an empty array for an empty text."""
    return F.when(F.col(ids) == "", F.array().cast("array<int>")).otherwise(F.split(ids, ",").cast("array<int>"))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every whole document and digests of its ids and of the decoded text."""
    docs = read_rows(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, "text", read_model())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
