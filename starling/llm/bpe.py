"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbouring tokens are: no merge across their border would have come first.
That makes encoding a finite-state problem. After each byte the automaton
holds every way in which the bytes so far can still go on: the tokens fixed up
to some border and the part of a token begun there. What all of them agree on
is emitted, so output lags the input by a bounded look-ahead (the longest
token). A transition is built when texts need it a second time and then kept,
with a limit after which the table starts afresh; the first time, the
rest of the piece is followed without building states.

Decoding joins the tokens' bytes; a small state machine keeps the bytes of a
character that a block of tokens leaves unfinished until the next block.

Null text is encoded as empty text, which has no tokens. Every text takes
memory in proportion to its own length only. Input columns called like an
output column are replaced; other columns are kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starling.llm.tables import replacing

#: How text is cut into pieces before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NEVER = 1 << 62
#: Chunks of at most so many characters are encoded side by side, so many at a time.
LONGEST_WORD, WORDS_PER_BLOCK = 48, 50_000
#: Texts whose new words are looked up together.
TEXTS_PER_BLOCK = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes -> rank, which is also the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Merges:
    """What the ranks say about pairs of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.spines: tuple[dict, dict] = ({}, {})

    def merge(self, data: bytes, below: int = NEVER) -> list[bytes]:
        """Merge the lowest-ranked neighbours, leftmost first, as long as a rank is under ``below``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a byte or a token that no merges reach."""
        if token not in self.halves:
            parts = self.merge(token, self.ranks[token])
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def reachable(self, token: bytes) -> bool:
        return len(token) == 1 or self.last_merge(token) is not None

    def spine(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...]:
        """The tokens that stood at one end (0 left, 1 right) of ``token`` while it grew,
        each with the rank of the merge that used it up."""
        known = self.spines[side]
        if token not in known:
            out, part, until = [], token, NEVER
            while part is not None:
                out.append((part, until))
                until, halves = self.ranks[part], self.last_merge(part)
                part = halves and halves[side]
            known[token] = tuple(out)
        return known[token]

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` then ``right`` stays as it is: no merge over their border comes before
        both sides' own. At equal rank the leftmost pair merges first."""
        rank = self.ranks.get
        for a, a_until in self.spine(left, 1):
            for b, b_until in self.spine(right, 0):
                r = rank(a + b)
                if r is not None and r < a_until and r <= b_until:
                    return False
        return True


class Transducer:
    """Encodes pieces byte by byte. A state is a tuple of (tokens, begun): tokens fixed but not yet emitted,
    after the last emitted one, and the bytes of the token begun after them."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 250_000):
        self.merges, self.most_states = Merges(ranks), most_states
        self.begins = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts = dict.fromkeys(self.begins, False) | {token: True for token in ranks if self.merges.reachable(token)}
        self.vocabulary = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        start = (((None,), b""),)
        self.ids, self.states, self.moves, self.once = {start: 0}, [start], {}, set()
        self.pairs.clear()

    def fits(self, left: bytes | None, right: bytes) -> bool:
        if left is None:
            return True
        fits = self.pairs.get((left, right))
        if fits is None:
            fits = self.pairs[left, right] = self.merges.neighbours(left, right)
        return fits

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the transition: the next state and the ids that are now certain."""
        ranks, step, going = self.merges.ranks, bytes((byte,)), []
        for tokens, begun in self.states[state]:
            part = begun + step
            if self.parts.get(part) and self.fits(tokens[-1], part):
                going.append(((*tokens, part), b""))
            if part in self.begins:
                going.append((tokens, part))
        agreed = min(len(tokens) for tokens, _ in going)
        first = going[0][0]
        while any(tokens[:agreed] != first[:agreed] for tokens, _ in going):
            agreed -= 1
        target = tuple(sorted(((tokens[agreed - 1:], part) for tokens, part in going), key=lambda x: len(x[1])))
        if target not in self.ids:
            self.ids[target] = len(self.states)
            self.states.append(target)
        out = self.moves[state << 8 | byte] = self.ids[target], tuple(ranks[t] for t in first[1:agreed])
        return out

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        whole = self.merges.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) + len(self.once) // 4 + len(self.pairs) // 4 > self.most_states:
            self.forget()
        moves, vocabulary, state, out = self.moves, self.vocabulary, 0, []
        for byte in piece:
            known = moves.get(state << 8 | byte)
            if known is None:
                if (state << 8 | byte) not in self.once:
                    self.once.add(state << 8 | byte)
                    fixed = sum(len(vocabulary[i]) for i in out)
                    return out + self.follow(self.states[state][0][0][0], piece, fixed)
                known = self.move(state, byte)
            state, certain = known
            if certain:
                out += certain
        tokens = next(tokens for tokens, begun in self.states[state] if not begun)
        return out + [self.merges.ranks[t] for t in tokens[1:]]

    def follow(self, last: bytes | None, piece: bytes, at: int) -> list[int]:
        """The ids of ``piece`` from the border ``at`` on, without building states. Long tokens are tried first;
        only one sequence fits up to any border, so a border from which nothing leads on is never tried again."""
        ranks, parts, pairs, size = self.merges.ranks, self.parts, self.pairs, len(piece)
        out: list[int] = []
        back: list[tuple[int, bytes | None, list[int]]] = []
        closed: set[int] = set()
        ends = None
        while at < size:
            if ends is None:
                ends = []
                for end in range(at + 1, size + 1):
                    kind = parts.get(piece[at:end])
                    if kind is None:
                        break
                    if kind:
                        ends.append(end)
            while ends:
                end = ends.pop()
                if end in closed:
                    continue
                part = piece[at:end]
                fits = pairs.get((last, part))
                if fits is None:
                    fits = self.fits(last, part)
                if fits:
                    back.append((at, last, ends))
                    out.append(ranks[part])
                    at, last, ends = end, part, None
                    break
            else:
                closed.add(at)
                at, last, ends = back.pop()
                out.pop()
        return out


class WordBlock:
    """Encodes many short pieces side by side. Every open part of a token is a row: the state it belongs to, the
    token before it, its node in the tree of token prefixes, and the state in which it began."""

    def __init__(self, merges: Merges, parts: dict[bytes, bool]):
        ranks = merges.ranks
        nodes = {part: n for n, part in enumerate(parts, 1)} | {b"": 0}
        edges = np.array([(nodes[part[:-1]] << 8 | part[-1], n) for part, n in nodes.items() if part])
        self.edges, self.targets = edges[np.argsort(edges[:, 0])].T.copy()
        self.tokens = np.array([-1] + [ranks[part] if whole else -1 for part, whole in parts.items()])
        joined = np.array([(ranks[t[:n]] << 32 | ranks[t[n:]], rank) for t, rank in ranks.items() for n in range(1, len(t))
                           if t[:n] in ranks and t[n:] in ranks] or [(-1, NEVER)])
        self.joined, self.joined_ranks = joined[np.argsort(joined[:, 0])].T.copy()
        self.halves = np.full((2, max(ranks.values(), default=0) + 1), -1)
        for token, rank in ranks.items():
            if halves := merges.last_merge(token):
                self.halves[:, rank] = ranks[halves[0]], ranks[halves[1]]

    @staticmethod
    def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], default)

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``Merges.neighbours`` for many pairs; -1 on the left is the start of a piece."""
        pairs, where = np.unique(left << 32 | right, return_inverse=True)
        stays = np.ones(len(pairs), bool)
        rows = np.flatnonzero(pairs >= 0)
        a, a_until = pairs[rows] >> 32, np.full(len(rows), NEVER)
        while len(rows):
            inner, x, x_until, b, b_until = rows, a, a_until, pairs[rows] & 0xFFFFFFFF, np.full(len(rows), NEVER)
            while len(inner):
                rank = self.find(self.joined, self.joined_ranks, x << 32 | b, NEVER)
                merges = (rank < x_until) & (rank <= b_until)
                stays[inner[merges]] = False
                begins = self.halves[0, b]
                on = ~merges & (begins >= 0)
                inner, x, x_until, b, b_until = inner[on], x[on], x_until[on], begins[on], b[on]
            ends = self.halves[1, a]
            on = stays[rows] & (ends >= 0)
            rows, a, a_until = rows[on], ends[on], a[on]
        return stays[where]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, packed as 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), "i8", len(pieces))
        order = np.argsort(-sizes, kind="stable")
        width = int(sizes.max(initial=1))
        data = np.array(pieces, f"S{width}").view("u1").reshape(-1, width)[order]
        running = np.searchsorted(-sizes[order], -np.arange(width))  # pieces longer than each position
        at = np.zeros(len(pieces), "i8")
        last_token, began = [np.array([-1])], [np.array([0])]
        first, base = 0, 1  # numbers of the newest states begin at ``first``, those of the next byte at ``base``
        state, before, node, start = (np.array([x]) for x in (0, -1, 0, 0))
        for position in range(width):
            n = running[position]
            moves, where = np.unique((at[:n] - first) << 8 | data[:n, position], return_inverse=True)
            at[:n] = base + where
            source, byte = moves >> 8, moves & 255
            low = np.searchsorted(state, source)
            many = np.searchsorted(state, source, "right") - low
            target = np.repeat(np.arange(len(moves)), many)
            row = np.arange(len(target)) + np.repeat(low - (np.cumsum(many) - many), many)
            reached = self.find(self.edges, self.targets, node[row] << 8 | byte[target], -1)
            on = reached >= 0
            target, row, reached = target[on], row[on], reached[on]
            token = self.tokens[reached]
            whole = np.flatnonzero(token >= 0)
            whole = whole[self.neighbours(before[row[whole]], token[whole])]
            ended = target[whole]  # each state once: only one sequence of tokens fits
            tokens, begins = np.full(len(moves), -1), np.zeros(len(moves), "i8")
            tokens[ended], begins[ended] = token[whole], start[row[whole]]
            last_token.append(tokens)
            began.append(begins)
            state = np.concatenate([target, ended])
            by_state = np.argsort(state, kind="stable")
            state = state[by_state]
            before = np.concatenate([before[row], token[whole]])[by_state]
            node = np.concatenate([reached, np.zeros(len(ended), "i8")])[by_state]
            start = np.concatenate([start[row], base + ended])[by_state]
            first, base = base, base + len(moves)
        return self.read_back(at, order, np.concatenate(last_token), np.concatenate(began))

    @staticmethod
    def read_back(at: np.ndarray, order: np.ndarray, last_token: np.ndarray, began: np.ndarray) -> list[bytes]:
        """From the final state of each piece, the tokens that led there."""
        rows, found = order, []
        counts = np.zeros(len(order), "i8")
        while len(rows):
            on = at > 0
            rows, at = rows[on], at[on]
            found.append((rows, last_token[at], counts[rows]))
            counts[rows] += 1
            at = began[at]
        ends = np.cumsum(counts)
        ids = np.zeros(int(counts.sum()), "<u4")
        for rows, tokens, back in found:
            ids[ends[rows] - 1 - back] = tokens
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        return [packed[low:high] for low, high in zip([0, *ends], ends)]


class Utf8Stream:
    """Turns blocks of bytes into text; the state is the bytes of a character that is not yet complete."""

    def __init__(self) -> None:
        self.open = b""

    def feed(self, block: bytes, last: bool = False) -> str:
        data = self.open + block
        keep = 0 if last else self.unfinished(data)
        self.open = data[len(data) - keep:]
        return data[:len(data) - keep].decode("utf-8", "replace")

    @staticmethod
    def unfinished(data: bytes) -> int:
        """How many bytes at the end begin a character that needs more."""
        for back, byte in enumerate(reversed(data[-3:]), 1):
            if byte >= 0xC0:
                needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if needs > back else 0
            if byte < 0x80:
                return 0
        return 0


class Codec:
    """Whole texts to ids and back. Chunks between single spaces are remembered, up to ``most_chunks``, and so are pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, most_chunks: int = 900_000):
        self.transducer, self.split = Transducer(ranks), regex.compile(pattern)
        self.most_chunks, self.chunks, self.others = most_chunks, {}, {}
        self.own_pattern = pattern == SPLIT_PATTERN
        self.words = WordBlock(self.transducer.merges, self.transducer.parts)
        self.vocabulary = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.vocabulary[rank] = token
        self.decimals = [str(i) for i in range(len(self.vocabulary))]

    def pieces(self, text: str) -> bytes:
        """Ids of all pieces of ``text``, packed as 32-bit integers."""
        pieces = self.split.findall(text)
        if len(pieces) == 1:
            return array("I", self.transducer.encode(text.encode("utf-8", "replace"))).tobytes()
        out = []
        for piece in pieces:
            ids = self.others.get(piece) or (self.chunks.get(piece[1:]) if self.own_pattern and piece[0] == " " else None)
            if ids is None:
                ids = array("I", self.transducer.encode(piece.encode("utf-8", "replace"))).tobytes()
                known = self.chunks if self.own_pattern and piece[0] == " " and not piece[1:].isspace() and len(piece) > 1 else self.others
                known[piece[1:] if known is self.chunks else piece] = ids
            out.append(ids)
        return b"".join(out)

    def chunk(self, chunk: str) -> bytes | None:
        """Ids of what stands after a space up to the next one. None if white space at its edge joins that
        space, for then the pieces depend on the neighbours."""
        if len(self.chunks) >= self.most_chunks:
            self.chunks.clear()
        if len(self.others) >= self.most_chunks // 10:
            self.others.clear()
        edge = not chunk or chunk[0].isspace() or chunk[-1].isspace()
        found = self.chunks[chunk] = None if edge else self.pieces(" " + chunk)
        return found

    def prepare(self, texts: list[str]) -> None:
        """Encode the chunks of ``texts`` that are not yet known, side by side, so that ``encode`` finds them."""
        if not self.own_pattern:
            return
        if len(self.chunks) >= self.most_chunks:
            self.chunks.clear()
        new = list({chunk for text in texts for chunk in text.split(" ")}.difference(self.chunks))
        new = [c for c in new if 0 < len(c) <= LONGEST_WORD and not c[0].isspace() and not c[-1].isspace()]
        for at in range(0, len(new), WORDS_PER_BLOCK):
            block = new[at:at + WORDS_PER_BLOCK]
            pieces = self.split.findall(" " + " ".join(block))
            different = list(dict.fromkeys(pieces))
            ids = dict(zip(different, self.words.encode([p.encode("utf-8", "replace") for p in different])))
            begins = [i for i, piece in enumerate(pieces) if piece[0] == " "]  # a space begins each chunk and stands nowhere else
            for chunk, low, high in zip(block, begins, [*begins[1:], len(pieces)], strict=True):
                self.chunks[chunk] = ids[pieces[low]] if high == low + 1 else b"".join([ids[p] for p in pieces[low:high]])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        head, *rest = text.split(" ") if self.own_pattern else [text]
        if rest and not head[-1:].isspace():
            known, out = self.chunks.get, [self.pieces(head)]
            for chunk in rest:
                ids = known(chunk) or self.chunk(chunk)
                if ids is None:
                    break
                out.append(ids)
            else:
                return np.frombuffer(b"".join(out), "<u4")
        return np.frombuffer(self.pieces(text), "<u4")

    def blocks(self, ids: list[int], size: int = 1 << 16) -> Iterator[bytes]:
        """The bytes of the tokens, a block of tokens at a time."""
        for at in range(0, len(ids), size):
            yield b"".join(map(self.vocabulary.__getitem__, ids[at:at + size]))

    def decode(self, ids: list[int]) -> str:
        stream = Utf8Stream()
        return "".join([stream.feed(block) for block in self.blocks(ids)]) + stream.feed(b"", last=True)


@lru_cache(maxsize=1)
def codec(lines: bytes, pattern: str) -> Codec:
    """One codec for all tasks of a worker."""
    return Codec({base64.b64decode(t): int(r) for t, r in (x.split() for x in lines.split(b"\n") if x.strip())}, pattern)


def _shared_codec(df: DataFrame, ranks_path: str | None, pattern: str):
    """A function that gives each worker its codec. The rank file is read once here and sent to the workers:
    its size is that of the vocabulary, whatever the data."""
    with open(ranks_path or default_ranks_path(), "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    return lambda: codec(shared.value, pattern)


def _with(batch: pa.RecordBatch, schema: T.StructType, added: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([added[f.name] if f.name in added else batch.column(f.name) for f in schema.fields],
                                      names=schema.names)


def encode_texts(df: DataFrame, text: str = "text", ids: str = "token_ids", ranks_path: str | None = None,
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the token ids of ``text`` as an array column."""
    schema, shared = replacing(df.schema, [T.StructField(ids, T.ArrayType(T.IntegerType(), False))]), _shared_codec(df, ranks_path, pattern)

    def run(batches):
        own = shared()
        for batch in batches:
            for part in (batch.slice(at, TEXTS_PER_BLOCK) for at in range(0, batch.num_rows, TEXTS_PER_BLOCK)):
                texts = [t or "" for t in part.column(text).to_pylist()]
                own.prepare(texts)
                found = [own.encode(t) for t in texts]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype("i4")
                values = pa.array(np.concatenate(found).astype("i4"), pa.int32())
                yield _with(part, schema, {ids: pa.ListArray.from_arrays(pa.array(ends), values)})

    return df.mapInArrow(run, schema)


def decode_texts(df: DataFrame, ids: str = "token_ids", text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``df`` with the text that the array column ``ids`` stands for. A null array gives the empty text."""
    schema, shared = replacing(df.schema, [T.StructField(text, T.StringType())]), _shared_codec(df, ranks_path, SPLIT_PATTERN)

    def run(batches):
        own = shared()
        for batch in batches:
            yield _with(batch, schema, {text: pa.array([own.decode(x.as_py() or []) for x in batch.column(ids)], pa.string())})

    return df.mapInArrow(run, schema)


def round_trip(df: DataFrame, key: str = "doc_id", text: str = "text", ranks_path: str | None = None,
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both sides: ``n_tokens``, ``ids_sha256``
    (decimal ids joined by commas), ``decoded_sha256`` and ``exact``, whether the decoded text is the text."""
    rows, shared = df.select(key, text), _shared_codec(df, ranks_path, pattern)
    schema = T.StructType([df.schema[key], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType()), T.StructField("exact", T.BooleanType())])

    def run(batches):
        own = shared()
        for batch in (whole.slice(at, TEXTS_PER_BLOCK) for whole in batches for at in range(0, whole.num_rows, TEXTS_PER_BLOCK)):
            counts, ids_hex, decoded_hex, exact = [], [], [], []
            texts = [t or "" for t in batch.column(text).to_pylist()]
            own.prepare(texts)
            for source in texts:
                ids = own.encode(source).tolist()
                decoded = own.decode(ids)
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(",".join(map(own.decimals.__getitem__, ids)).encode()).hexdigest())
                decoded_hex.append(hashlib.sha256(decoded.encode("utf-8", "replace")).hexdigest())
                exact.append(decoded == source)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()),
                                              pa.array(decoded_hex, pa.string()), pa.array(exact, pa.bool_())], names=schema.names)

    return rows.mapInArrow(run, schema)


def documents_round_trip(spark, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
