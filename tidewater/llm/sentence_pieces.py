"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The ids are those of the byte-pair rule that SentencePiece models of this kind
follow: adjacent pieces merge, best score first. Instead of merging, the
search walks over the characters once. For the text up to each character it
keeps the last piece of the best segmentation and a pointer back to where that
piece begins. A piece may follow another only if merging their joined text
gives back these two, which is looked up once for every pair. Only positions
within the longest piece's length can still be built on. Once the pointers of
all of them lead through one boundary, the ids before it are final: they are
handed out, and the search forgets them. So memory is bounded for any text.

Texts are cut first where no piece of the model can lie across, so that most
spans are short and repeat. Short spans are searched side by side, in arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.piece_ids import PieceIds
from tidewater.llm.tables import small
from tidewater.llm.words import U64, mix, slices, span_hashes, text_buffer

SPACE = "▁"
SHORT = 24
SLICE = 1 << 18
KEPT_PAIRS = 1 << 18
_SIGN = 21  # bits of a character's number
_UNSET = -2


class PieceModel:
    """Pieces of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=path)
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) for i in range(len(sp))]
        self.ids = {sp.id_to_piece(i): i for i in range(len(sp)) if not special[i]}
        self.text = [sp.id_to_piece(i) for i in range(len(sp))]
        self.score = [sp.get_score(i) for i in range(len(sp))]
        self.byte = {int(self.text[i][1:-1], 16): i for i in range(len(sp)) if sp.is_byte(i)}
        self.window = max(map(len, self.ids), default=1)
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            sizes.setdefault(piece[-3:], set()).add(len(piece))
        # sizes of the pieces that end in up to three given signs, longest first
        self.sizes = {tail: sorted(set().union(*(sizes.get(tail[k:], ()) for k in range(len(tail)))), reverse=True)
                      for tail in sizes}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.reached: dict[int, bool] = {}
        # a tree of all beginnings of pieces: steps from node to node by the next sign, and the piece that ends there
        nodes = {"": 0}
        for piece in self.ids:
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        steps = sorted((nodes[t[:-1]] << _SIGN | ord(t[-1]), node) for t, node in nodes.items() if t)
        self.steps, self.node = np.array(steps or [(-1, 0)], np.int64).T.copy()
        self.piece = np.array([self.ids.get(t, -1) for t in nodes], np.int64)
        self.known = np.full(4 * KEPT_PAIRS, -1, np.int64)

    def halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge gives this one; None for a single sign and for a piece no merge reaches."""
        if piece not in self.parts:
            parts, made = list(self.text[piece]), None
            while len(parts) > 1:
                score, k = max(((self.score[self.ids[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                                if a + b in self.ids), default=(0.0, 1))
                if k > 0:
                    break
                made = self.ids[parts[-k]], self.ids[parts[1 - k]]
                parts[-k:2 - k] = [parts[-k] + parts[1 - k]]
            self.parts[piece] = made if len(parts) == 1 else None
            self.reached[piece] = len(parts) == 1
        return self.parts[piece]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces keeps the boundary between them.

        Undoes the merges next to the boundary, latest first, and looks for a merge across it that
        would have come earlier. ``left`` is -1 at the start of a text.
        """
        self.halves(right)
        if left < 0 or not self.reached[right]:
            return self.reached[right]
        score, text, limit, tie = self.score, self.text, -np.inf, False
        while True:
            across = self.ids.get(text[left] + text[right])
            if across is not None and (score[across] > limit or tie and score[across] == limit):
                return False
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and score[left] < score[right]:
                limit, tie, left = score[left], False, a[1]
            else:
                limit, tie, right = score[right], True, b[0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already written as the space sign."""
        ids, done, last, size = [], 0, [-1], [0]
        pieces, pairs, sizes = self.ids, self.pairs, self.sizes
        for end, sign in enumerate(text, 1):
            room = end - done
            for n in sizes.get(text[max(end - 3, 0):end]) or sizes.get(text[max(end - 2, 0):end]) or sizes.get(sign, ()):
                if n <= room and (piece := pieces.get(text[end - n:end])) is not None:
                    pair = last[-n], piece
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.follows(*pair)
                    if fits:
                        last.append(piece)
                        size.append(n)
                        break
            else:  # a character without a piece: its bytes stand alone, and nothing merges across it
                ids += self._path(last, size, len(last) - 1)
                ids += [self.byte[b] for b in sign.encode("utf-8", "replace")]
                done, last, size = end, [-1], [0]
            if len(last) > 4 * self.window:
                settled = self._meeting(size)
                ids += self._path(last, size, settled)
                done, last, size = done + settled, last[settled:], size[settled:]
        return ids + self._path(last, size, len(last) - 1)

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        last, size = self._search(texts, np.where(length > SHORT, 0, length))
        at = np.where(length > SHORT, 0, length)
        alone = np.flatnonzero((length > SHORT) | (last[at, np.arange(len(texts))] == _UNSET))
        at[alone] = 0
        found = [(i, k, piece) for i in alone.tolist() for k, piece in enumerate(self.encode(texts[i]))]
        rows, places, pieces = ([c] for c in np.array(found, np.int64).reshape(-1, 3).T)
        row = np.flatnonzero(at)
        while len(row):
            end = at[row]
            rows.append(row)
            places.append(end)
            pieces.append(last[end, row])
            at[row] -= size[end, row]
            row = row[at[row] > 0]
        row = np.concatenate(rows)
        return np.concatenate(pieces)[np.lexsort((np.concatenate(places), row))], np.bincount(row, minlength=len(texts))

    def _search(self, texts: list[str], length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last piece of every beginning of the texts, and its size; unset from a character without a piece on."""
        signs = np.array(texts, f"U{SHORT}").view(np.uint32).reshape(-1, SHORT)
        start, row = np.nonzero(np.arange(SHORT)[:, None] < length)
        node, found = np.zeros(len(row), np.int64), []
        for n in range(min(self.window, SHORT)):
            step = node << _SIGN | signs[row, start + n]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            there = self.steps[k] == step
            row, start, node = row[there], start[there], self.node[k[there]]
            piece = self.piece[node]
            whole = piece >= 0
            found.append((row[whole], piece[whole], np.searchsorted(start[whole], np.arange(SHORT + 1))))
            more = start + n + 1 < length[row]
            row, start, node = row[more], start[more], node[more]
        last, size = np.full((SHORT + 1, len(texts)), _UNSET, np.int64), np.zeros((SHORT + 1, len(texts)), np.int64)
        last[0] = -1
        for end in range(1, length.max(initial=0) + 1):
            for n in range(min(end, len(found)), 0, -1):
                row, piece, at = found[n - 1]
                here = slice(at[end - n], at[end - n + 1])
                row, piece = row[here], piece[here]
                left = last[end - n, row]
                todo = (last[end, row] == _UNSET) & (left != _UNSET)
                row, piece, left = row[todo], piece[todo], left[todo]
                if len(row):
                    fits = self._follow(left, piece)
                    last[end, row[fits]], size[end, row[fits]] = piece[fits], n
        return last, size

    def _follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``follows`` for many pairs. Answers are kept in a table of fixed size, where a later pair may take a place over."""
        pair = left + 1 << _SIGN | right
        place = mix(pair.view(U64)) % U64(len(self.known))
        held = self.known[place]
        fits, new = held & 1 == 1, np.flatnonzero(held >> 1 != pair)
        if len(new):
            once, back = np.unique(pair[new], return_inverse=True)
            fits[new] = np.array([self.follows((p >> _SIGN) - 1, p & (1 << _SIGN) - 1) for p in once.tolist()], bool)[back]
            self.known[place[new]] = pair[new] << 1 | fits[new]
        return fits

    def _meeting(self, size: list[int]) -> int:
        """The last boundary on the paths of all positions that can still be built on."""
        live = set(range(len(size) - self.window, len(size)))
        while len(live) > 1:
            top = max(live)
            live.remove(top)
            live.add(top - size[top])
        return live.pop()

    @staticmethod
    def _path(last: list[int], size: list[int], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= size[end]
        return out[::-1]


def _apart(pieces: Iterable[str]) -> np.ndarray:
    """For every two bytes, whether a text may be cut between them: a character begins there, and no piece holds both."""
    apart = np.ones((256, 256), bool)
    for piece in pieces:
        body = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
        apart[body[:-1], body[1:]] = False
    apart[:, 0x80:0xC0] = False
    return apart


_WORKER: dict[str, tuple[np.ndarray, PieceIds]] = {}


def _model(path: str) -> tuple[np.ndarray, PieceIds]:
    if path not in _WORKER:
        model = PieceModel(path)
        _WORKER[path] = _apart(model.ids), PieceIds(lambda texts: model.encode_all([t.replace(" ", SPACE) for t in texts]))
    return _WORKER[path]


def _units(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that no piece crosses."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = apart[data[:-1], data[1:]]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


def _encode(path: str, first: int = 1):
    def run(batches):
        apart, known = _model(path)
        for b in small(batches):
            null = b.column(0).is_null()
            plain = pc.replace_substring(b.column(0).fill_null(""), SPACE, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(plain), 0), "", pc.binary_join_element_wise(" ", plain, ""))
            data, offsets = text_buffer(texts)
            parts, size = [np.zeros(0, np.uint32)], []
            for top, last in slices(offsets, SLICE):
                body, off = data[offsets[top]:offsets[last]], offsets[top:last + 1] - offsets[top]
                if not len(body):
                    size.append(np.zeros(last - top, np.int64))
                    continue
                start, end = _units(body, off, apart)
                where, count = known.look_up(body, start, end, span_hashes(body, start, end))
                parts.append(known.gather(where, count))
                row = np.searchsorted(off, start, "right") - 1
                size.append(np.bincount(row, count, last - top).astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(size))]).astype(np.int32) if size else np.zeros(1, np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)), mask=null)
            yield pa.RecordBatch.from_arrays([*b.columns[first:], ids], [*b.schema.names[first:], "ids"])
        pa.default_memory_pool().release_unused()
    return run


def _piece_bytes(path: str) -> list[bytes]:
    """What every id stands for in a text."""
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_file=path)
    return [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) or sp.is_unknown(i)
            else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(sp))]


def _decode(path: str, first: int = 1):
    def run(batches):
        pieces = pa.array(_piece_bytes(path), pa.large_binary())
        for b in small(batches):
            lists = b.column(0)
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            # bytes of all pieces one after the other, cut at the documents, each without the space put before its text
            joined = pieces.take(lists.flatten())
            _, offsets, body = joined.buffers()
            to = np.frombuffer(offsets, np.int64)[ends].tolist() if len(joined) else [0] * len(ends)
            texts = [body[a + 1:c].to_pybytes().decode("utf-8", "replace") if a < c else "" for a, c in zip(to, to[1:])]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[first:], pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))],
                [*b.schema.names[first:], "decoded"])
        pa.default_memory_pool().release_unused()
    return run


def _apply(df: DataFrame, source: str, keep: list[str], fn, path: str, out: str) -> DataFrame:
    """Columns ``keep`` and what ``fn`` makes of ``source``. A source that is kept is sent to Python only once."""
    sent = [source, *[c for c in keep if c != source]]
    first = 0 if source in keep else 1
    fields = "".join(f"_{i} {df.schema[c].dataType.simpleString()}, " for i, c in enumerate(sent) if i >= first)
    done = df.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(sent)]).mapInArrow(fn(path, first), fields + out)
    return done.select(*[F.col(f"_{sent.index(c)}").alias(c) for c in keep], out.split()[0])


def encode_texts(docs: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ids, the pieces of the whole text.

    ``model`` is the path of a SentencePiece byte-pair model that every worker can read. A null text
    has null ids, an empty text none.
    """
    return _apply(docs, "text", keep, _encode, model, "ids array<int>")


def decode_ids(encoded: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``encoded`` and decoded, the text of its ids; null ids give null."""
    return _apply(encoded, "ids", keep, _decode, model, "decoded string")
