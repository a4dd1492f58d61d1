"""Packing of tokenised documents into fixed training windows.

Documents are tokenised in Arrow batches and cut into full windows from their
start; the rest of each is placed by best-fit decreasing.  A segment tree over
remaining capacities finds the tightest window that still has room.  Each task
packs its own documents in groups of about ``GROUP_TOKENS`` tokens: nothing is
shuffled, memory is bounded, and a group leaves about half a window unused.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 8_000_000
CACHED_PIECES = 100_000

PLACED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
          "sequence_id long, offset long, padded_length long")


# How the tokenizer cuts normalised text into parts that it encodes one by one.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for lower-case text of ASCII and accented Latin letters, which needs no other normalisation.
# Words come first since they are the most frequent; only an apostrophe can begin two kinds of part.
LATIN_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^ \na-zß-öø-ÿ0-9]+")
LATIN_TEXT = re.compile("[ \n!-~À-ÿ]*")
# A chunk between blanks that has any other character.
OTHER_CHUNK = re.compile("(?<![^ \n])[!-~À-ÿ]*+[^ \n!-~À-ÿ][^ \n]*")


class WordIds:
    """Token ids (little-endian 32-bit) of texts, put together from those of their pieces.

    The tokenizer drops white space and never joins text across it, so a text's ids are
    those of its blank-separated chunks in turn.  If the tokenizer cuts words as ``PARTS``
    does, Latin text is taken in these parts, which recur more often and need no more
    normalising.  Ids of pieces met lately are reused: when ``known`` is full it becomes
    ``earlier``, from which pieces still in use are taken back.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        setup = self.tokenizer.to_str()
        self.cuts = json.dumps(PARTS) in setup and '"use_regex":false' in setup
        self.of_parts = Tokenizer(self.tokenizer.model)
        self.of_parts.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # Tokens that are found in the text as it is, even within a word.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def pieces(self, text: str) -> tuple[list[str], list[str]]:
        """The text's pieces in turn, and those of them that are no Latin parts."""
        if not self.cuts:
            chunks = text.replace("\n", " ").split(" ")
            return chunks, chunks
        if LATIN_TEXT.fullmatch(text):
            return LATIN_PARTS.findall(text.lower()), []
        found, others, end = [], [], 0
        for other in OTHER_CHUNK.finditer(text):
            found += LATIN_PARTS.findall(text[end:other.start()].lower())
            found.append(other.group())
            others.append(other.group())
            end = other.end()
        return found + LATIN_PARTS.findall(text[end:].lower()), others

    def learn(self, missing: set[str], others: set[str]) -> None:
        """Make ``missing`` pieces known; ``others`` are no Latin parts."""
        again = missing & self.earlier.keys()
        self.known.update((piece, self.earlier[piece]) for piece in again)
        new = missing - again
        for tokenizer, pieces in ((self.of_parts, list(new - others)), (self.tokenizer, list(new & others))):
            if pieces:
                for piece, found in zip(pieces, tokenizer.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
                    self.known[piece] = array("I", found.ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces, others = self.pieces(text)
        if len(self.known) >= CACHED_PIECES:
            self.known, self.earlier = {}, self.known
        missing = set(pieces).difference(self.known)
        if missing:
            self.learn(missing, set(others))
        return b"".join(map(self.known.__getitem__, pieces))


@cache
def word_ids(path: str) -> WordIds:
    """One tokenizer and its known words for all tasks of a worker process."""
    return WordIds(path)


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece.

    Leaves of the tree are remaining capacities 0 to ``window``; a node counts
    the open windows below it, so the tightest fit is the first occupied leaf
    at or after the piece's length.  Equal lengths keep their input order.
    """
    size = 1 << int(window).bit_length()
    tree = [0] * (2 * size)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]

    def change(capacity: int, by: int) -> None:
        node = capacity + size
        while node:
            tree[node] += by
            node >>= 1

    def tightest(least: int) -> int:
        node = least + size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return -1
            node += 1
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - size

    bins, offsets, used = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room = tightest(need) if need < window else -1
        if room < 0:
            bins[i], room, used = used, window, used + 1
        else:
            bins[i], offsets[i] = open_at[room].pop(), window - room
            change(room, -1)
        if room > need:
            open_at[room - need].append(int(bins[i]))
            change(room - need, 1)
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
         group_tokens: int = GROUP_TOKENS, with_ids: bool = True) -> DataFrame:
    """Place every piece of every document in a training sequence.

    One row per piece: the document's tokens from ``start``, ``length`` of
    them, at ``offset`` of sequence ``sequence_id``.  ``padded_length`` is the
    sequence's stored length: its used length where that is a power of two,
    else the whole window.  ``ids`` holds the tokens unless ``with_ids`` is off.

    A null or empty text is the end id alone.  Rows with a null or repeated
    ``doc_id`` are packed like any other.  An empty table gives no rows.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def place(rows: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
        bins, offsets = best_fit_decreasing(out["length"].to_numpy(), window)
        used = np.bincount(bins, weights=out["length"]).astype("i8")
        out["sequence_id"], out["offset"] = first + bins, offsets
        out["padded_length"] = np.where(used & (used - 1) == 0, used, window)[bins]
        return out.astype({"doc_id": "Int64"}), first + len(used)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_ids(tokenizer_path)
        rows, tokens, sequence = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text or "") + end
                for start in range(0, len(ids), 4 * window):
                    part = ids[start:start + 4 * window]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), start // 4, len(part) // 4,
                                 zlib.crc32(part), len(ids) // 4, part if with_ids else None))
                tokens += len(ids) // 4
                if tokens >= group_tokens:
                    out, sequence = place(rows, sequence)
                    yield out
                    rows, tokens = [], 0
        if rows:
            yield place(rows, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack_partition, PLACED)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their place in 2048-token sequences.

    The tokenizer file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"), path, with_ids=False).drop("ids")
