"""Packing tokenized documents into training sequences with little padding.

Best-fit packing normally looks at one document after another. Here it is planned over the
histogram of lengths, which has at most as many rows as a sequence has tokens: all pieces of
a length are placed in one step. The plan says which ranks of each length go where, and the
pieces take their places by joining on their rank within their length.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrow import map_batches, pieces, utf8
from tideline.llm.merges import BLOCK, Merges, in_blocks
from tideline.llm.numbering import deal, place, slice_starts
from tideline.llm.rolling import SPACE, Words, ranges
from tideline.workspace import workspace_root

SEQUENCE = 4096
END_OF_TEXT = 1
#: How the tokenizer parts texts.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Bytes from here on are in no UTF-8 text. Each stands for a token such as `<|endoftext|>` in the text.
MARKS = 0xF8
#: Kinds of bytes, and those between which the pattern always parts a text. A sign may join what is not
#: ASCII, and an apostrophe what follows it.
OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, MARK, GAP = range(7)
KINDS = np.array([MARK if b >= MARKS else GAP if SPACE[b] else OTHER if not 33 <= b <= 126 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit()
                  else APOSTROPHE if b == 39 else SIGN for b in range(256)], np.uint8)
PARTED = np.zeros((7, 7), bool)
PARTED[MARK, :GAP] = PARTED[:GAP, MARK] = True
PARTED[[LETTER, SIGN, LETTER, DIGIT, SIGN, DIGIT, DIGIT, DIGIT, APOSTROPHE, LETTER],
       [SIGN, LETTER, DIGIT, LETTER, DIGIT, SIGN, DIGIT, APOSTROPHE, DIGIT, APOSTROPHE]] = True
#: Upper case becomes lower case.
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
PLAN = "length int, first_rank long, last_rank long, each int, first_sequence long, offset int"


class WordIds:
    """Token ids of a byte-level BPE tokenizer that parts letters, digits and signs.

    As it does, texts are cut into words, single digits and runs of signs. Each different one of a
    block is worked out once. Those of small Latin letters, digits and ASCII signs are merged
    here, all at once; the tokenizers library gets the others.
    """

    known: dict[str, WordIds] = {}

    @classmethod
    def of(cls, path: str) -> WordIds:
        """The worker's own copy, kept from task to task."""
        if path not in cls.known:
            cls.known[path] = cls(path)
        return cls.known[path]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        if split["pattern"] != {"Regex": PATTERN} or parts["normalizer"]["normalizers"][-1] != {"type": "Lowercase"}:
            raise ValueError(f"{path} cuts texts in another way")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges({(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)})
        # Byte-level vocabularies write bytes that don't print as characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        names = {b: chr(b) for b in shown} | {
            b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.inner = np.array([ids[names[b]] for b in range(256)], np.int32)
        self.last = np.array([ids[names[b] + end] for b in range(256)], np.int32)
        self.marks = {token["content"].encode(): bytes([MARKS + i]) for i, token in enumerate(parts["added_tokens"])}
        self.last[MARKS:MARKS + len(self.marks)] = [token["id"] for token in parts["added_tokens"]]

    def encode(self, data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts that lie one after another from `heads` on, and how many each has."""
        words = Words(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(heads) - 1, [None, pa.py_buffer(heads.astype(np.int64)), pa.py_buffer(data)]), SMALL)
        if not len(words):
            return np.empty(0, np.int32), np.zeros(len(heads) - 1, np.int64)
        data, kind = words.data, KINDS[words.data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # À to ÿ
        data[latin[data[latin + 1] < 0x9F] + 1] += 32
        kind[latin] = kind[latin + 1] = LETTER
        cuts = np.flatnonzero(PARTED[kind[:-1], kind[1:]]) + 1
        words.cut(cuts)

        different, index = words.different()
        edges = np.frombuffer(different.buffers()[1], np.int64)[:len(different) + 1]
        letters = np.frombuffer(different.buffers()[2], np.uint8)[:edges[-1]]
        plain = np.ones(len(letters), bool)
        plain[KINDS[letters] == OTHER] = False
        lead = np.flatnonzero((letters[:-1] == 0xC3) & (letters[1:] != 0x97) & (letters[1:] != 0xB7))
        plain[lead] = plain[lead + 1] = True
        plain = np.logical_and.reduceat(plain & (letters != ord("'")), edges[:-1])
        sizes = np.diff(edges)
        letters = letters[np.repeat(plain, sizes)]
        word = np.repeat(np.flatnonzero(plain), sizes[plain])
        symbols = self.inner[letters]
        ends = np.cumsum(sizes[plain]) - 1
        symbols[ends] = self.last[letters[ends]]
        kept = self.merges.merged(symbols, word)
        ids, word = [symbols[kept]], [word[kept]]
        if not plain.all():
            rest = np.flatnonzero(~plain)
            found = self.tokenizer.encode([w.decode() for w in different.take(pa.array(rest)).to_pylist()],
                                          is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            word.append(rest[np.array(found.word_ids, int)])
        ids, word = np.concatenate(ids), np.concatenate(word)
        order = np.argsort(word, kind="stable")
        sizes = np.bincount(word, minlength=len(different))
        total = np.r_[0, np.cumsum(sizes[index])]
        return ids[order][ranges((np.cumsum(sizes) - sizes)[index], sizes[index])], np.diff(total[words.first])

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has."""
        for token, mark in self.marks.items():
            texts = [t.replace(token, mark) for t in texts]
        return in_blocks(texts, spaced_blocks, self.encode)


def spaced_blocks(text: bytes) -> Iterator[bytes]:
    """A text in blocks that end before a blank or line end."""
    start = 0
    while len(text) - start > BLOCK and (cut := re.compile(rb"[ \n]").search(text, start + BLOCK)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_pieces(df: DataFrame, key: str, text: str, tokenizer: str, sequence: int = SEQUENCE,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most `sequence` tokens: key, piece, start, length, ids_crc32 (and ids).

    `tokenizer` is the path of a tokenizer file that every executor can open. A document is
    its text's ids (none for null) and an end-of-text id; only longer ones are cut.
    """
    kind = df.schema[key].dataType
    schema = T.StructType([
        T.StructField("key", kind), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds.of(tokenizer), END_OF_TEXT.to_bytes(4, "little")
        for batch in pieces(batches, "text"):
            row, number, start, blocks = [], [], [], []
            ids, sizes = words.encode_texts(utf8(batch.column("text")))
            whole, at = ids.astype("<u4").tobytes(), np.r_[0, 4 * np.cumsum(sizes)].tolist()
            for i in range(len(sizes)):
                text_ids = whole[at[i]:at[i + 1]] + end
                for place in range(0, len(text_ids), 4 * sequence):
                    row.append(i)
                    number.append(place // (4 * sequence))
                    start.append(place // 4)
                    blocks.append(text_ids[place:place + 4 * sequence])
            columns = [batch.column("key").take(pa.array(row)), pa.array(number, pa.int32()),
                       pa.array(start, pa.int64()), pa.array([len(b) // 4 for b in blocks], pa.int64()),
                       pa.array([zlib.crc32(b) for b in blocks], pa.int64())]
            if with_ids:
                ends = np.cumsum([0, *(len(b) // 4 for b in blocks)]).astype("int32")
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(blocks), "<i4")))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return map_batches(rows, cut, schema)


def best_fit(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts` pieces of each length, longest first, each where least room is left.

    Sequences with equal room are kept together as runs of consecutive numbers. A row
    (length, first_rank, last_rank, each, first_sequence, offset) places those ranks of a
    length, `each` to a sequence, from `first_sequence` on, the first at `offset`. There are
    a few rows for each length, however many pieces there are.
    """
    plan = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, sequences)
    rooms: list[int] = []  # the keys of runs in order
    sequences = 0

    def add(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in runs:
                runs[room] = []
                bisect.insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = sequence, sequences
                n = -(-left // (sequence // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, each, first, sequence - room))
                add(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < n:  # fewer than `each` are left: one more sequence takes them
                plan.append((length, rank, rank + left - 1, left, first + full, sequence - room))
                add(room - left * length, first + full, 1)
                full, rank, left = full + 1, rank + left, 0
            add(room, first + full, n - full)
    return plan


def pack(parts: DataFrame, sequence: int = SEQUENCE,
         plan: Callable[[dict[int, int], int], list] = best_fit) -> DataFrame:
    """Pieces from `token_pieces` with their sequence_id and offset, gapless inside each.

    The pieces are written to the shared checkpoint folder once, as their lengths are needed
    before any can be placed. Every piece has a token at least, so none is without a place.
    """
    spark = parts.sparkSession
    workspace_root(spark)  # names a checkpoint folder where the session has none
    parts = parts.checkpoint()
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, sequence), PLAN).alias("p")
    # A length that cannot be null lets the ranking and its join share one shuffle of the pieces.
    length = F.coalesce("length", F.lit(0).cast("long"))
    dealt = deal(parts, [F.col("key"), F.col("piece"), F.col("ids_crc32")], F.lit(1), length)
    ranked = place(dealt, slice_starts(dealt)).alias("r")
    within = F.col("before") - F.col("first_rank")
    there = (F.col("part") == F.col("p.length")) & F.col("before").between(F.col("first_rank"), F.col("last_rank"))
    # The plan has a few rows for each possible length, so its size does not follow the data.
    return ranked.join(F.broadcast(places), there).select(
        "row.*", (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + within % F.col("each") * F.col("part")).alias("offset"))
