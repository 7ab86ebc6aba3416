"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut into full pieces; every other piece stays
whole. Pieces are packed best-fit decreasing: each one, longest first, goes to the
open sequence with the tightest sufficient room, which a segment tree over the
remaining capacities finds in logarithmic time. Pieces are dealt at random into
groups of about ``GROUP_SEQUENCES`` sequences, which tasks pack on their own; so many
pieces of all lengths fill a group's sequences almost entirely.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import reliable_checkpoint

CAPACITY = 4096
END_ID = 1
GROUP_SEQUENCES = 20_000
GROUP_PIECES = 1_000_000     # short pieces would otherwise crowd a group
CACHED_WORDS = 1_500_000


class WordIds:
    """Token ids of whole texts, remembering each word's ids.

    For a tokenizer that drops white space and lower-cases, a text's ids are those of
    its words in a row, where words are runs without ASCII white space. Only texts with a
    special token are encoded whole, since those are matched before lower-casing.
    """

    _loaded: dict[str, WordIds] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode() if special else rb"(?!)")
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordIds:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        for word, found in zip(words, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        lowered = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        whole = {i: self.tokenizer.encode(texts[i], add_special_tokens=False).ids
                 for i, data in enumerate(lowered) if self.special.search(data)}
        split = [[] if i in whole else data.split() for i, data in enumerate(lowered)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in set().union(*split) if w not in self.known])
        for i, words in enumerate(split):
            yield np.array(whole[i], dtype="<u4").tobytes() if i in whole else b"".join(map(self.known.__getitem__, words))


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut it into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``
    (little-endian 32-bit). A null text is empty and gives one piece with ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds.of(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                row, rest = [], []
                for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        row.append(i)
                        rest.append((k, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                columns = list(zip(*rest)) or [()] * 5
                arrays = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(columns[0], pa.int32()),
                          *[pa.array(c, pa.int64()) for c in columns[1:4]]]
                if with_ids:
                    arrays.append(pa.array(columns[4], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths, given in descending order: the bin and the offset in it of each one.

    Leaf ``r`` of the tree counts the open bins with room ``r``; inner nodes hold sums.
    """
    size = 1 << capacity.bit_length()
    tree, open_bins = [0] * (2 * size), [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def add(room: int, change: int) -> None:
        node = room + size
        while node:
            tree[node] += change
            node >>= 1

    for i, length in enumerate(lengths.tolist()):
        node = length + size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - size
            chosen = open_bins[room].pop()
            add(room, -1)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            open_bins[room - length].append(chosen)
            add(room - length, 1)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document: adds ``sequence_id`` and ``offset`` to the pieces.

    Pieces of a sequence lie side by side from offset 0. Repeated rows are packed as
    often as they come; an empty table gives no rows; other columns are ignored.
    """
    pieces = reliable_checkpoint(document_pieces(docs, tokenizer, capacity, end_id))
    total, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(total // (capacity * GROUP_SEQUENCES), count // GROUP_PIECES) + 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["group"].to_numpy().astype(np.int64) << 32) + bins,
                            offset=offsets).drop(columns="group")

    # By a seeded draw, not a hash: copies of a row spread over all groups.
    dealt = pieces.withColumn("group", F.floor(F.rand(7) * groups).cast("int"))
    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("group").applyInPandas(place, f"{fields}, sequence_id long, offset long")
