"""Group documents whose SimHash fingerprints differ in few bits.

Finding all fingerprints within a radius works by meeting in the middle: each distinct
fingerprint is sent to every value within half the radius of it, and two fingerprints
within the radius meet at some value between them. Of an odd radius one bit is left
over; there the 64 bits are cut into three blocks, one block is blanked at a time, and
the bit is in one of them. Pairs that meet are verified on all bits.

Copies share one fingerprint and travel once. Where many fingerprints meet at one
value, only links that connect groups not yet linked there are kept, so near copies
by the thousand give about as many links as there are members, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import connected_components
from tidewater.llm.store import in_parts, saved

_BLOCKS = 3
_ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over all shingles of ``shingle`` words, A-Z in lower case; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").translate(_ASCII_LOWER).split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _masks(radius: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) for every value that a fingerprint is sent to."""
    everything = range(64)
    blanked = [range(64 * i // _BLOCKS, 64 * (i + 1) // _BLOCKS) for i in range(_BLOCKS)] if radius % 2 else [range(0)]
    signed = lambda bits: int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))
    return [
        (signed(kept), signed(flips))
        for block in blanked
        for kept in [[b for b in everything if b not in block]]
        for n in range(radius // 2 + 1)
        for flips in combinations(kept, n)
    ]


def _verified(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one key (sorted), enough to connect all that lie within the radius."""
    group = np.arange(len(keys))
    left, right = [], []
    at, step = np.flatnonzero(keys[1:] == keys[:-1]), 1
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        near = near[group[near] != group[near + step]]
        left.append(prints[near])
        right.append(prints[near + step])
        low = np.minimum(group[near], group[near + step])
        np.minimum.at(group, near, low)
        np.minimum.at(group, near + step, low)
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Verify what meets at each key; rows come sorted by key, and a batch's last key may go on in the next."""
    def rows(keys, prints):
        pairs = np.unique(np.stack(_verified(keys, prints, radius)), axis=1)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    keys = prints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
        prints = np.r_[prints, batch.column(1).to_numpy(zero_copy_only=False)]
        if len(keys):
            done = np.searchsorted(keys, keys[-1])
            yield rows(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    yield rows(keys, prints)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each document's fingerprint and the group of documents it is linked to.

    Fingerprints link at ``radius`` or fewer differing bits, and groups are all that
    links reach. Returns ``doc_id``, ``fingerprint`` (a signed long) and
    ``component_id``, the group's smallest id, for every input row. Null, empty and
    blank texts have fingerprint 0 and form one group. A null id never names a group
    that has another.
    """
    def prints(batches):
        for batch in in_parts(batches):
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    marked = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(prints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    masks = F.array(*(F.struct(F.lit(keep).cast("long").alias("keep"), F.lit(flip).cast("long").alias("flip")) for keep, flip in _masks(radius)))
    sent = distinct.select(F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseAND(m.keep).bitwiseXOR(m.flip))).alias("key"), "fingerprint")
    links = sent.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    roots = connected_components(links)
    member = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    member = saved(member, "members")
    groups = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = saved(member.join(groups, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
