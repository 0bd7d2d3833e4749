"""Near-duplicate documents by HyperMinHash sketches.

A document's set of word shingles is hashed once. The hash's first bits choose one of 256
buckets, and each bucket keeps its smallest hash as a 16-bit register: the number of
leading zeros and ten bits of mantissa. Groups of registers form bands; documents that
agree in a band meet. Their registers then give an estimate of the Jaccard similarity,
corrected for registers that collide by chance, and what is left is verified on the full
sets of shingles.

A band never lists all pairs of its documents: each is first compared with the band's
smallest and largest id. Documents with equal sets count as one from the start. Links that
connect documents not yet connected are all verified. Where a band still holds documents that
are not connected, such as pages on one template, its other pairs are found by the rare
shingles they share, which leaves out only pairs that cannot be similar. Short texts fill too
few buckets for bands to be relied on, so theirs are always found that way as well.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.key_bitmap import parted
from workforce.llm.scratch import stored
from workforce.llm.text_block import LOWER, SpanHasher, TextBlock, mix, text_blocks
from workforce.operators.groups import connected_components

BUCKETS = 256
MANTISSA_BITS = 10
#: A pair with a similarity of 0.8 misses all bands once in 17,000 times, one with 0.85 once in 4 million.
#: That holds for sets that fill many buckets.
BAND_ROWS, BANDS = 6, 32
#: Sets up to this size meet all that may be similar, whatever their bands.
SMALL_SET = 64
#: Sub-groups that a document's or a band's partners are spread over.
SALTS = 16
#: Size of the bitmap of ids whose texts are asked for.
ID_BITS = 1 << 26
#: Ranges of hashes that shingles are counted in, to tell common ones from rare ones.
RANGE_BITS = 20


def _lenders() -> np.ndarray:
    """For each bucket that bands use, all buckets in the order in which it borrows from them; its own comes first."""
    ranks = mix(np.arange(1, BAND_ROWS * BANDS * BUCKETS + 1, dtype=np.uint64)) >> np.uint64(48)
    ranks = ranks.astype(np.uint16).reshape(BAND_ROWS * BANDS, BUCKETS)
    np.fill_diagonal(ranks, 0)
    return ranks.argsort(axis=1, kind="stable").astype(np.uint8)


LENDERS = _lenders()
EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)


def shingle_sets(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles in lower case.

    A text with fewer words has its whole sequence as one shingle, one without words none.
    """
    block = TextBlock(block.first, LOWER[block.data], block.offsets)
    starts, ends, first = block.words()
    words = SpanHasher(SpanHasher(block.data)(starts, ends)) if len(starts) else None
    shingles = words.every(width) if len(starts) >= width else np.zeros(0, np.uint64)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        else:
            yield words(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """For each set of sorted distinct hashes, a row of HyperMinHash registers; 0 marks an empty bucket."""
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for i, shingles in enumerate(sets):
        if len(shingles):
            at = np.searchsorted(shingles, EDGES)
            filled[i] = at < np.append(at[1:], len(shingles))
            least[i] = shingles.take(at, mode="clip")
    fraction, exponent = np.frexp(((least & np.uint64((1 << 56) - 1)) + np.uint64(1)).astype(float))
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    return np.where(filled, (58 - exponent << MANTISSA_BITS) + mantissa, 0).astype(np.uint16)


def bands(sketches: np.ndarray) -> np.ndarray:
    """For each row of registers, a hash for each band.

    An empty bucket borrows from a filled one, each in an order of its own. Rows without any filled
    bucket all get the same hashes.
    """
    filled = sketches > 0
    lent = sketches[:, :BAND_ROWS * BANDS].astype(np.uint64)
    row, bucket = np.nonzero((lent == 0) & filled.any(axis=1)[:, None])
    for turn in range(1, BUCKETS):
        lender = LENDERS[bucket, turn]
        found = filled[row, lender]
        lent[row[found], bucket[found]] = sketches[row[found], lender[found]]
        row, bucket = row[~found], bucket[~found]
        if not len(row):
            break
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + lent[:, i * BANDS:(i + 1) * BANDS])
    return key.view(np.int64)


def may_reach(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sketches leave a similarity of ``percent`` possible, within four standard errors."""
    used = (a > 0) | (b > 0)
    sizes = np.count_nonzero(a), np.count_nonzero(b)
    balance = 4 * sizes[0] * sizes[1] / max(1, sum(sizes)) ** 2
    chance = 0.17 * balance / (1 << MANTISSA_BITS)  # of different hashes giving one register
    found = (np.count_nonzero(a[used] == b[used]) / max(1, int(used.sum())) - chance) / (1 - chance)
    goal = percent / 100
    return found >= goal - 4 * np.sqrt(goal * (1 - goal) / max(1, int(used.sum())))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles have at least ``percent`` of their union in common."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common * 100 >= percent * (len(a) + len(b) - common)


def _texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, value`` with the compressed text of each of ``ids``, a stored table of distinct ids.

    A bitmap of fixed size tells tasks most of the texts that nobody asked for, so these
    are not shuffled at all.
    """
    slot = F.pmod("id", F.lit(ID_BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    asked = {r.bucket - 1: bytes(r.bits) for r in maps}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((ID_BITS >> 15, 1 << 12), np.uint8)
        for bucket, own in asked.items():
            bits[bucket] = np.frombuffer(own, np.uint8)
        bits = bits.ravel()
        for batch in batches:
            slots = batch.column(0).to_numpy() % ID_BITS
            batch = batch.filter(pa.array(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0))
            for block in text_blocks(batch.column(1)):
                packed = [zlib.compress(block.text(i), 1) for i in range(len(block))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)),
                                                  pa.array(packed, pa.binary())], ["id", "value"])

    packed = rows.filter("id is not null").mapInArrow(pack, "id bigint, value binary")
    return packed.join(ids, "id", "left_semi").dropDuplicates(["id"])


def _unpacked_texts(column: pa.Array) -> Iterator[TextBlock]:
    """The texts of a column of compressed ones, a block at a time."""
    for packed in column:
        text = zlib.decompress(packed.as_py())
        yield TextBlock(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))


def _confirmed(pairs: DataFrame, values: DataFrame, read: Callable, agree: Callable) -> DataFrame:
    """The ``pairs(id, leader)`` whose values agree.

    A leader's value comes first, then those of its partners one after the other, so a
    task holds one leader at a time; the partners of a leader are spread over ``SALTS`` tasks.
    """
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    leads = pairs.select("leader", "salt").distinct().select(F.col("leader").alias("id"), "leader", "salt")
    wanted = pairs.select("id", "leader", "salt").unionByName(leads)  # values are shuffled once for both
    rows = (wanted.join(values, "id").withColumn("partner", F.col("id") != F.col("leader"))
            .select("leader", "salt", "partner", "id", "value")
            .repartition("leader", "salt").sortWithinPartitions("leader", "salt", "partner", "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            ids, leaders = batch.column(3).to_pylist(), batch.column(0).to_pylist()
            kept = []
            for i, value in enumerate(read(batch.column(4))):
                if ids[i] == leaders[i]:
                    current = value
                elif agree(current, value):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in kept], pa.int64()),
                                              pa.array([leaders[i] for i in kept], pa.int64())], ["id", "leader"])

    return rows.mapInArrow(compare, "id bigint, leader bigint")


def _rarity(sets: DataFrame) -> np.ndarray:
    """For each range of hashes, about the logarithm of how many shingles of all sets lie in it."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANGE_BITS, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            counts += np.bincount((hashes >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    found = sets.select("value").mapInArrow(tally, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros(1 << RANGE_BITS, np.uint8)
    weights[found["at"].to_numpy()] = 4 * np.log2(found["n"].to_numpy())
    return weights


def meeting_places(shingles: np.ndarray, weights: np.ndarray, percent: int) -> np.ndarray:
    """The shingles under which a set meets all that may be similar.

    All sets order their shingles alike, rare ones first. What two sets share lies behind the
    first shingle they share, so that one must leave ``percent`` of either set at least.
    """
    ordered = shingles[np.lexsort((shingles, weights[(shingles >> np.uint64(64 - RANGE_BITS)).astype(np.int64)]))]
    return ordered[:len(shingles) - -(-percent * len(shingles) // 100) + 1]


def _open_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """``id, leader``: all pairs of ``sets(id, component, value)`` that may be similar and are not connected."""
    weights = _rarity(sets)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.slice(start, 200)
                values = [np.frombuffer(x, np.uint64) for x in some.column(2).to_pylist()]
                found = [meeting_places(x, weights, percent) for x in values]
                row = np.repeat(np.arange(len(some)), [len(keys) for keys in found])
                sizes = np.array([len(x) for x in values], np.int32)[row]
                left = sizes - np.concatenate([np.arange(len(keys), dtype=np.int32) for keys in found])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), some.column(1).take(pa.array(row)), pa.array(sizes),
                     pa.array(np.concatenate(found).view(np.int64)), pa.array(left)], ["id", "component", "size", "key", "left"])

    met = stored(sets.select("id", "component", "value").mapInArrow(
        places, "id bigint, component bigint, size int, key bigint, left int"), "meeting-places")
    # Most sets of a large group are connected: the others meet them, but they do not meet each other.
    main = (met.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
            .filter("parts > 1").drop("parts"))
    met = stored(met.join(main, "key"), "meeting-places")
    a, b = met.filter("component <> main").alias("a"), met.alias("b")
    return (a.join(b, F.expr(f"""a.key = b.key AND a.component <> b.component AND (a.id < b.id OR b.component = b.main)
                AND least(a.left, b.left) * {100 + percent}L >= {percent}L * (a.size + b.size)"""))
            .select(F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("leader")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document with its component of similar documents.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of its set of
    ``shingle_words``-word shingles, the smallest id that links lead to, and whether that is
    its own. Two documents are linked if their sets have at least ``percent`` of their union in
    common. Texts are compared in lower case (A-Z); a null text, or one without words, has an
    empty set and no links. Ids are integers; rows that repeat an id count as one document, and
    a row without id stands alone and is kept. Other columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), max_texts=2000):
                sets = list(shingle_sets(block, shingle_words))
                own = registers(sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                     pa.array([x.tobytes() for x in own], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands(own).ravel()),
                     pa.array([x.tobytes() if len(x) * percent <= 100 * SMALL_SET else None for x in sets], pa.binary())],
                    ["id", "size", "digest", "sketch", "bands", "small_set"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(rows.mapInArrow(
        sketch, "id bigint, size bigint, digest binary, sketch binary, bands array<bigint>, small_set binary"),
        "sketches")
    linkable = sketches.filter("size > 0 and id is not null")
    classes = stored(linkable.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "equal-sets")
    # Of an id with several texts, one set stands for all.
    unique = linkable.join(classes.groupBy("id").agg(F.min("digest").alias("digest")), ["id", "digest"], "left_semi")

    # Only bands that several documents share lead on; the join gives each member its band's ends, one row a band.
    members = unique.select("id", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    members = stored(members.join(ends, "band"), "shared-bands")
    pairs = (members
             .select("id", F.explode(F.array("least", "most")).alias("leader")).filter("id <> leader")
             .select(F.greatest("id", "leader").alias("id"), F.least("id", "leader").alias("leader")).distinct())
    pairs = stored(_confirmed(
        pairs, unique.select("id", F.col("sketch").alias("value")),
        lambda column: (np.frombuffer(x, np.uint16) for x in column.to_pylist()),
        lambda a, b: may_reach(a, b, percent)), "similar-sketches")

    similar_ids = stored(pairs.select("id").union(pairs.select("leader")).distinct(), "similar-ids")
    texts = stored(_texts_of(rows, similar_ids), "similar-texts")

    def verified(some: DataFrame) -> DataFrame:
        return _confirmed(some, texts,
                          lambda column: (s for b in _unpacked_texts(column) for s in shingle_sets(b, shingle_words)),
                          lambda a, b: similar(a, b, percent))

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links.select(F.col("id").alias("a"), F.col("leader").alias("b")))

    # One link for each document mostly connects a group; other pairs count only where it did not.
    first = pairs.groupBy("id").agg(F.min("leader").alias("leader"))
    links = stored(verified(first), "links")
    found = components(links)
    rest = pairs.join(first, ["id", "leader"], "left_anti")
    for side in ("id", "leader"):
        own = found.select(F.col("id").alias(side), F.col("component").alias(f"{side}_in"))
        rest = rest.join(own, side, "left").withColumn(f"{side}_in", F.coalesce(f"{side}_in", side))
    rest = stored(rest.filter("id_in <> leader_in").select("id", "leader"), "open-pairs")
    if not rest.isEmpty():
        links = links.unionByName(stored(verified(rest), "links"))
        found = components(links)

    # Up to three documents of a band have all met; of more, those between the smallest and largest id have not.
    members = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    crowded = (members.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
               .filter("n > 3 and a < b").select("band"))
    crowd = stored(members.join(crowded, "band", "left_semi").select("id").distinct(), "crowd")
    whole = unique.filter("small_set is not null").select("id", F.col("small_set").alias("value"))
    if not crowd.isEmpty():
        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [x.tobytes() for b in _unpacked_texts(batch.column(1)) for x in shingle_sets(b, shingle_words)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["id", "value"])

        whole = whole.unionByName(_texts_of(rows, crowd).mapInArrow(sets, "id bigint, value binary")
                                  .filter(F.length("value") * percent > 800 * SMALL_SET))
    whole = stored(whole.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "value"), "sets")
    if not whole.isEmpty():
        more = _confirmed(_open_pairs(whole, percent), whole.select("id", "value"),
                          lambda column: (np.frombuffer(x, np.uint64) for x in column.to_pylist()),
                          lambda a, b: similar(a, b, percent))
        found = components(links.unionByName(stored(more, "links")))

    groups = (classes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .filter("copies > 1 or component <> id").select("digest", "component")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    component = F.coalesce("component", "id")
    return (sketches.select("id", "size", F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("digest")).alias("digest"),
                            F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
            .join(groups, ["digest", "salt"], "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The input rows, all columns unchanged, of documents that :func:`near_duplicates` keeps."""
    found = near_duplicates(docs, shingle_words, percent, id_col, text_col)
    gone = stored(found.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct(), "near-copies")
    doc_id = F.col(id_col).cast("bigint")
    some, rest = parted(docs, doc_id, gone)
    return some.join(gone, doc_id == gone["dropped"], "left_anti").unionByName(rest)
