"""Encode and decode texts with a BPE vocabulary in sentencepiece's format.

Every prefix of a word has one last token.  It is found from left to right:
of the vocabulary's pieces that end there (an automaton lists them), it is the
one that can follow the last token before it, which holds if merging the two
pieces' joined text gives just these two again.  Walking the table backwards
gives the word's ids.

No piece holds a space after another character, so the text is cut before each
run of spaces, and each distinct part is encoded once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns

SPACE = "▁"
_PARTS = re.compile(r" +[^ \n]*|\n|[^ \n]+")
_MOST_CACHED = 400_000
_NONE = float("-inf")


@dataclass
class PieceCoder:
    """Encodes like the library: a space before the text, no other normalisation, bytes for unknown characters."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]  # by byte value
    end_id: int
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"pieces": self.pieces, "scores": self.scores, "byte_ids": self.byte_ids, "end_id": self.end_id, "automaton": None}

    def _start(self) -> None:
        self.rank = {p: s for p, s in zip(self.pieces, self.scores) if p}
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.bytes = {i: b for b, i in enumerate(self.byte_ids)}
        self.history: dict[str, tuple[list[float], list[str], list[str]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, str] = {}  # a part's ids
        self.changed: dict[str, str] = {}  # what they decode to, if that is another text
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or self.merge(piece) == [piece]:  # others never come out of a merge
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose joined piece scores best, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            joined = [(-self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """The scores of a piece's merges in order, and its outer parts before each and at the end."""
        if piece not in self.history:
            parts, scores, left, right = list(piece), [], [], []
            while len(parts) > 1:
                best, i = min((-self.rank.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                scores.append(-best), left.append(parts[0]), right.append(parts[-1])
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.history[piece] = [*scores, _NONE], [*left, piece], [*right, piece]
        return self.history[piece]

    def can_follow(self, before: int, after: int) -> bool:
        """Whether merging the two pieces' joined text never joins a part of one to a part of the other."""
        pair = (before, after)
        if pair not in self.follows:
            if len(self.follows) >= 4 * _MOST_CACHED:
                self.follows.clear()
            scores, _, right = self._merges(self.pieces[before])
            next_scores, left, _ = self._merges(self.pieces[after])
            i = j = 0
            while True:
                across, own, other = self.rank.get(right[i] + left[j], _NONE), scores[i], next_scores[j]
                if across > own and across >= other and across > _NONE:
                    self.follows[pair] = False
                    break
                if own == other == _NONE:
                    self.follows[pair] = True
                    break
                if own >= other:
                    i += 1
                else:
                    j += 1
        return self.follows[pair]

    def encode_part(self, part: str) -> list[int]:
        """Ids of a text without a space after another character."""
        if self.automaton is None:
            self._start()
        part = part.replace(" ", SPACE)
        last: list[int | None] = [None] * (len(part) + 1)  # -1: a character without a piece
        last[0] = -1
        if not self.ids.keys() >= set(part):
            for i, char in enumerate(part, 1):
                if char not in self.ids:
                    last[i] = -1
        follows = self.follows
        for at, (token, length) in self.automaton.iter(part):
            if last[at + 1] is None:
                before = last[at + 1 - length]
                if before is not None:
                    fits = before == -1 or follows.get((before, token))
                    if fits or (fits is None and self.can_follow(before, token)):
                        last[at + 1] = token
        end = len(part)
        ids: list[int] = []
        while end:
            token = last[end]
            if token == -1:
                ids += [self.byte_ids[b] for b in reversed(part[end - 1].encode("utf-8", "surrogatepass"))]
                end -= 1
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        return ids[::-1]

    def decode_part(self, ids: list[int]) -> str:
        """The text of ids, with the space that encoding puts in front of a text."""
        if self.automaton is None:
            self._start()
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        out = bytearray()
        for i in ids:
            if i in self.bytes:
                out.append(self.bytes[i])
            else:
                out += self.pieces[i].replace(SPACE, " ").encode()
        return out.decode("utf-8", "replace")

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without an end id."""
        return [i for part in self._parts(text) for i in self.encode_part(part)]

    def decode(self, ids: list[int]) -> str:
        return self.decode_part([i for i in ids if i != self.end_id]).removeprefix(" ")

    def _parts(self, text: str) -> list[str]:
        return _PARTS.findall(" " + text.replace(SPACE, " ")) if text else []

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """How many ids the text has, the ids joined by spaces, and the text decoded from them."""
        if self.automaton is None:
            self._start()
        known, changed, found, texts = self.known, self.changed, [], []
        for part in self._parts(text):
            ids = known.get(part)
            if ids is None:
                coded = self.encode_part(part)
                ids, decoded = " ".join(map(str, coded)), self.decode_part(coded)
                if len(part) <= 64:
                    if len(known) >= _MOST_CACHED:
                        known.clear(), changed.clear()
                    known[part] = ids
                    if decoded != part:
                        changed[part] = decoded
            else:
                decoded = changed.get(part, part)
            found.append(ids)
            texts.append(decoded)
        if not found:
            return 0, "", ""
        joined = " ".join(found)
        return joined.count(" ") + 1, joined, "".join(texts).removeprefix(" ")


def load_coder(model_file: str) -> PieceCoder:
    """Read the vocabulary of a BPE model with byte fallback that only marks spaces and adds one in front."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = "A  ﬁ "
    if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{model_file} changes texts before it encodes them; only plain BPE models are supported")
    ids = range(library.get_piece_size())
    special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in ids]
    pieces = ["" if special[i] else library.id_to_piece(i) for i in ids]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{model_file} has pieces that reach over a space")
    byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceCoder(pieces, [library.get_score(i) for i in ids], byte_ids, library.eos_id())


def _coded(spark: SparkSession, model_file: str):
    return spark.sparkContext.broadcast(load_coder(model_file))  # as large as the vocabulary


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", keep=None) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (decimal, joined by spaces, an end id last) and ``decoded``.

    NULL counts as an empty text, which has the end id alone.
    """
    shared = _coded(docs.sparkSession, model_file)

    def compute(texts: list[str]):
        coder = shared.value
        counts, ids, decoded = zip(*map(coder.round_trip, texts))
        end = str(coder.end_id)
        return [n + 1 for n in counts], [f"{i} {end}" if i else end for i in ids], decoded

    return add_text_columns(docs, text, "n_tokens bigint, token_ids string, decoded string", compute, keep)


def tokens_by_document(docs: DataFrame, model_file: str) -> DataFrame:
    """Each document's number of ids, and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(docs, model_file, keep=["doc_id"])
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
