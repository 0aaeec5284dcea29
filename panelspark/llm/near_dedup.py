"""Near-duplicate documents by weighted minwise hashing of their word shingles.

A text is the multiset of its five-word shingles.  Two texts are near
duplicates if the overlap of the multisets (sum of the lesser counts over sum
of the greater ones) is at least 0.8.

1. **Signatures.**  Every shingle drives Poisson processes, one for each
   doubling of the weight scale (levels 0-1, 1-2, 2-4, 4-8, ...).  A point has
   a time, one of the signature's components and a level; it counts if the
   level lies below the shingle's count.  A component keeps its earliest point.
   Two texts agree in a component with a probability equal to their overlap.
   Points are made in order of time and only as far as components still need
   them, so a long text costs little more than one pass over its shingles.
2. **Bands.**  Texts that agree in all components of a band meet in a bucket.
   A bucket's texts are first compared with its centres, the texts that meet most
   others over all their bands (one from each of four parts of the bucket), which
   ties most of them into classes.  Where a bucket still holds several classes, its
   texts meet again by their rarest shingles, of which near duplicates share one.
   So no link is missed, and the number of pairs doesn't grow with a bucket's square.
3. **Verification.**  Pairs are checked on the exact multisets.
4. **Classes.**  Connected components of the verified pairs, found by
   distributed star contraction.

Equal texts are one node throughout, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import Words, mix, text_slices
from panelspark.sources.store import written
from panelspark.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
ROWS = 8
CENTRES = 4  # of a bucket; each text first meets up to 4 * BANDS different ones
MOST_COMMON = 1000  # texts that may count as frequent
SLOTS = 1 << 18  # of the table that tells rare shingles from frequent ones


def shingle_counts(data: np.ndarray, bounds: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle, sorted by text and hash.

    A text of fewer than ``k`` words has one shingle made of all of them.
    """
    words = Words(data, bounds)
    hashes, at = words.runs(k)
    owner = words.text[at]
    short = np.flatnonzero((words.count > 0) & (words.count < k))
    if len(short):
        joined = np.zeros(len(short), np.uint64)
        for i in range(k - 1):
            has = words.count[short] > i
            joined[has] = mix(joined[has] + words.hash[words.first[short[has]] + i])
        hashes, owner = np.concatenate([hashes, joined]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(hashes)))


def signatures(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The weighted minwise signature of each text: for each component, its earliest point's time.

    Times are functions of a shingle alone, so equal components are equal numbers.
    Texts without shingles keep infinite times.
    """
    out = np.full(n_texts * size, np.inf)
    weight = np.bincount(owner, weights=counts, minlength=n_texts)
    # By this time each component has a point with a chance of 1 - e**-3 / size; texts that lack one go on longer.
    horizon = size * (np.log(size) + 3) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        mine = np.flatnonzero(todo[owner])
        level = 0
        while len(mine):
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            _scatter_points(out, owner[mine], shingles[mine], counts[mine], horizon, low, width, level, size)
            level += 1
            mine = mine[counts[mine] > low + width]
        todo &= np.isinf(out.reshape(n_texts, size)).any(axis=1)
        horizon[todo] *= 2
    return out.reshape(n_texts, size)


def _scatter_points(out, owner, shingles, counts, horizon, low, width, level, size) -> None:
    """Make the points of one weight band of each shingle up to its text's horizon and lower the components they hit."""
    seed = mix(shingles + np.uint64(level))
    time = np.zeros(len(seed))
    limit = horizon[owner]
    made, step = 0, 1
    while len(seed):
        draw = mix(seed[:, None] + np.arange(made, made + step, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        gaps = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        gaps[:, 0] += time
        times = np.add.accumulate(gaps, axis=1)
        row, col = np.nonzero(times <= limit[:, None])
        place = mix(draw[row, col])
        if width > 1:
            counted = low + ((place & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) < counts[row]
            row, col, place = row[counted], col[counted], place[counted]
        slot = ((place >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out, owner[row] * size + slot, times[row, col])
        go = times[:, -1] <= limit
        seed, time, limit, owner, counts = seed[go], times[go, -1], limit[go], owner[go], counts[go]
        made, step = made + step, min(2 * step, 256)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = signature.view(np.uint64).reshape(len(signature), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bits.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys ^ bits[:, :, i])
    return keys.view(np.int64)


def _band_batches(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for at, end, data, bounds in text_slices(batch.column(1)):
            owner, shingles, counts = shingle_counts(data, bounds)
            signature = signatures(owner, shingles, counts, end - at, bands * rows)
            has = np.isfinite(signature[:, 0])
            keys = band_keys(signature[has], bands, rows)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([ids.slice(at, end - at).filter(pa.array(has)), lists], ["_node", "_keys"])


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted overlap of each pair of texts."""
    out = np.zeros(len(left))
    both = pa.concat_arrays([left.cast(pa.large_string()), right.cast(pa.large_string())])
    step = 64
    for at in range(0, len(left), step):
        n = min(step, len(left) - at)
        parts = []
        for side in (0, len(left)):
            base = 0
            for first, end, data, bounds in text_slices(both.slice(side + at, n)):
                owner, shingles, counts = shingle_counts(data, bounds)
                parts.append((owner + first, shingles, counts))
        owner, shingles, counts = (np.concatenate([p[i] for p in parts]) for i in range(3))
        order = np.lexsort((shingles, owner))
        owner, shingles, counts = owner[order], shingles[order], counts[order]
        same = (owner[1:] == owner[:-1]) & (shingles[1:] == shingles[:-1])
        shared = np.bincount(owner[1:][same], weights=np.minimum(counts[1:], counts[:-1])[same], minlength=n)
        total = np.bincount(owner, weights=counts, minlength=n)
        out[at : at + n] = shared / np.maximum(total - shared, 1)
    return out


def _verified_batches(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = pa.array(overlaps(batch.column(2), batch.column(3)) >= similarity)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["_a", "_b"])


def components(edges: DataFrame) -> DataFrame:
    """The connected components of the edges (_a, _b): each node with the least node of its component (_node, _root).

    Large-star and small-star steps alternate until the edges no longer change;
    every step is a minimum per node and a join, and the number of steps grows
    with the logarithm of the longest chain.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first())

    edges = written(edges.select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).where("_a <> _b").distinct())
    before = state(edges)
    while True:
        both = edges.union(edges.select("_b", "_a"))
        least = both.groupBy("_a").agg(F.min("_b").alias("_m")).select(F.col("_a").alias("_n"), F.least("_a", "_m").alias("_m"))
        stars = both.join(least, F.col("_a") == F.col("_n")).where("_b > _a").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        stars = stars.distinct()
        low = stars.groupBy("_a").agg(F.min("_b").alias("_m")).withColumnRenamed("_a", "_n")
        joined = stars.join(low, F.col("_a") == F.col("_n"))
        small = joined.select(F.col("_b").alias("_a"), F.col("_m").alias("_b")).union(low.select("_n", "_m")).where("_a <> _b")
        edges = written(small.distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("_a").alias("_node"), F.col("_b").alias("_root"))
    return roots.union(edges.select("_b", "_b").distinct())


def _matched_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    left = texts.select(F.col("_node").alias("_a"), F.col("_text").alias("_left"))
    right = texts.select(F.col("_node").alias("_b"), F.col("_text").alias("_right"))
    full = pairs.join(left, "_a").join(right, "_b").select("_a", "_b", "_left", "_right")
    return full.mapInArrow(lambda batches: _verified_batches(batches, similarity), "_a binary, _b binary")


def _text_classes(texts: DataFrame, bands: int, rows: int, similarity: float) -> DataFrame | None:
    """Classes among the distinct texts (_node, _text): _node, _root for each text that has a near duplicate."""
    keyed = texts.mapInArrow(lambda batches: _band_batches(batches, bands, rows), "_node binary, _keys array<bigint>")
    # Copies have equal keys; one row for each text goes on.
    keyed = keyed.groupBy("_node").agg(F.first("_keys").alias("_keys"))
    members = keyed.select("_node", F.explode("_keys").alias("_key"))
    sizes = members.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    members = written(members.join(sizes, "_key"))
    if members.isEmpty():
        return None
    meets = members.groupBy("_node").agg(F.sum("_n").alias("_meets"))
    members = written(members.join(meets, "_node").select("_key", "_node", "_meets"))
    wanted = members.select("_node").distinct()
    texts = written(texts.join(wanted, "_node", "left_semi").groupBy("_node").agg(F.first("_text").alias("_text")))
    part = F.pmod(F.xxhash64("_node"), F.lit(CENTRES))
    centres = members.groupBy("_key", part.alias("_part")).agg(F.max(F.struct("_meets", "_node")).alias("_c"))
    centres = centres.select("_key", F.col("_c._node").alias("_centre"), F.col("_c._meets").alias("_weight"))
    pairs = written(members.join(centres, "_key").where("_node <> _centre").groupBy("_node", "_centre").agg(F.max("_weight").alias("_weight")))
    # First each text with its busiest centre only; most other pairs then join texts of one class.
    best = pairs.groupBy("_node").agg(F.max(F.struct("_weight", "_centre")).alias("_c"))
    first = best.select(F.col("_node").alias("_a"), F.col("_c._centre").alias("_b"))
    roots = components(_matched_pairs(first, texts, similarity))
    rest = pairs.select(F.col("_node").alias("_a"), F.col("_centre").alias("_b"))
    rest = _apart(rest.join(first, ["_a", "_b"], "left_anti"), roots, "_a", "_b")
    found = _matched_pairs(rest, texts, similarity)
    roots = written(components(found.union(roots.toDF("_a", "_b"))))
    loose = _loose_pairs(members, texts, roots, similarity)
    met = pairs.select(F.least("_node", "_centre").alias("_a"), F.greatest("_node", "_centre").alias("_b"))
    found = written(_matched_pairs(loose.join(met, ["_a", "_b"], "left_anti"), texts, similarity))
    return roots if found.isEmpty() else components(found.union(roots.toDF("_a", "_b")))


def _loose_pairs(members: DataFrame, texts: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs (_a < _b) that hold every two near duplicates which share a bucket but no class so far.

    Only texts of buckets with several classes take part.  Two near duplicates
    share one of their rarest shingles, so texts meet by those and not by a passage
    that many repeat.
    """
    placed = members.join(roots, "_node", "left").select("_key", "_node", F.coalesce("_root", "_node").alias("_root"))
    mixed = placed.groupBy("_key").agg(F.min("_root").alias("_least"), F.max("_root").alias("_greatest")).where("_least < _greatest")
    placed = placed.join(mixed, "_key", "left_semi").select("_node", "_root").distinct()
    texts = written(texts.join(placed, "_node").select("_node", "_text", "_root"))
    slots = texts.select("_text").mapInArrow(_slot_batches, "_slot int, _n bigint").groupBy("_slot").agg(F.sum("_n").alias("_n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[slots["_slot"].to_numpy()] = slots["_n"].to_numpy()
    rare = texts.mapInArrow(lambda batches: _rare_batches(batches, often, similarity), "_node binary, _root binary, _key bigint, _rest int, _size int")
    rare = written(rare)
    # Texts outside a shingle's largest class meet all its texts; one class alone gives no pair, however large.
    held = rare.groupBy("_key", "_root").agg(F.count("*").alias("_n"))
    largest = held.groupBy("_key").agg(F.max(F.struct("_n", "_root")).alias("_top"), F.count("*").alias("_classes"))
    rare = written(rare.join(largest.where("_classes > 1").select("_key", F.col("_top._root").alias("_main")), "_key"))
    others = rare.where("_root <> _main").select("_key", *[F.col(c).alias("_other" + c) for c in ("_node", "_root", "_rest", "_size")])
    # At most the shingles from here on are shared, which must be enough for the two sizes.
    enough = F.least("_rest", "_other_rest") >= (F.col("_size") + F.col("_other_size")) * (similarity / (1 + similarity)) - 1e-6
    met = rare.join(others, "_key").where((F.col("_root") != F.col("_other_root")) & enough)
    return met.select(F.least("_node", "_other_node").alias("_a"), F.greatest("_node", "_other_node").alias("_b")).distinct()


def _slot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the shingles of each slot occur."""
    often = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column(0)):
            _, shingles, _ = shingle_counts(data, bounds)
            often += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(often)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(often[slots])], ["_slot", "_n"])


def rare_shingles(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, often: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each text, just enough for near duplicates to share one.

    Returned are each one's text, its key, how many of the text's shingles are left from it on, and how many the text has.

    A shingle that occurs n times counts as n different ones.  Of a text's ``n``,
    a near duplicate shares at least ``similarity * n``; so it has one of any
    ``n - similarity * n + 1``, and if both texts order theirs alike, their
    first ones meet.  ``often`` sets that order; it decides how many strangers meet, not what is found.
    """
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, shingles = np.repeat(owner, counts), np.repeat(shingles, counts)
    keys = mix(shingles + copy.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.lexsort((keys, often[(shingles % np.uint64(SLOTS)).astype(np.int64)], owner))
    owner, keys = owner[order], keys[order]
    total = np.bincount(owner)
    place = np.arange(len(owner)) - (np.cumsum(total) - total)[owner]
    first = place <= total[owner] - np.ceil(similarity * total - 1e-9)[owner]
    owner, place = owner[first], place[first]
    return owner, keys[first].view(np.int64), total[owner] - place, total[owner]


def _rare_batches(batches: Iterator[pa.RecordBatch], often: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, data, bounds in text_slices(batch.column(1)):
            owner, keys, rest, size = rare_shingles(*shingle_counts(data, bounds), often, similarity)
            rows = pa.array(owner + at)
            numbers = [pa.array(keys), pa.array(rest.astype(np.int32)), pa.array(size.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), *numbers], ["_node", "_root", "_key", "_rest", "_size"])


def _apart(pairs: DataFrame, roots: DataFrame, a: str, b: str) -> DataFrame:
    """The pairs whose two texts are in different classes so far."""
    left = roots.select(F.col("_node").alias(a), F.col("_root").alias("_root_a"))
    right = roots.select(F.col("_node").alias(b), F.col("_root").alias("_root_b"))
    joined = pairs.join(left, a, "left").join(right, b, "left")
    return joined.where(~F.coalesce(F.col("_root_a") == F.col("_root_b"), F.lit(False))).select(*pairs.columns)


def _digest(docs: DataFrame, text_column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(docs[text_column], F.lit(""))))


def _text_roots(docs: DataFrame, nodes: DataFrame, text_column: str, bands: int, rows: int, similarity: float) -> DataFrame:
    """Per different text ``_node``: its number of rows, the least id among them, and ``_root``, which its class shares."""
    texts = docs.select(_digest(docs, text_column).alias("_node"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    firsts = nodes.groupBy("_node").agg(F.min("_id").alias("_first"), F.count("*").alias("_copies"))
    roots = _text_classes(texts, bands, rows, similarity)
    if roots is None:
        return written(firsts.withColumn("_root", F.col("_node")))
    return written(firsts.join(roots, "_node", "left").withColumn("_root", F.coalesce("_root", "_node")))


def duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: int = BANDS, rows: int = ROWS, similarity: float = SIMILARITY
) -> DataFrame:
    """Each row's id with ``class_id``, the least id among all near duplicates of its text.

    Null and empty texts are one text.  Rows without id get a class like any
    other (null if no row of the class has an id).  Repeated ids are kept, one
    result row for each input row; other columns are not read.
    """
    nodes = written(docs.select(F.col(id_column).alias("_id"), _digest(docs, text_column).alias("_node")))
    rooted = _text_roots(docs, nodes, text_column, bands, rows, similarity)
    classes = rooted.groupBy("_root").agg(F.min("_first").alias("class_id"))
    found = written(rooted.join(classes, "_root").select("_node", "_copies", "class_id"))
    # Texts with a thousandth of all rows or more are a thousand at most, so they can be broadcast; their copies stay where they are.
    total = found.agg(F.sum("_copies")).first()[0] or 0
    often = F.broadcast(found.where(F.col("_copies") * MOST_COMMON >= total).select("_node", "class_id"))
    rare = nodes.join(often, "_node", "left_anti").join(found.select("_node", "class_id"), "_node")
    return nodes.join(often, "_node").unionByName(rare).select(F.col("_id").alias(id_column), "class_id")


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: one row of each class stays, with all its columns.

    It is the row with the least id.  Ids may repeat: different texts under one id are no
    duplicates, and of a class in which several texts have the least id, the one with the
    least MD5 stays.  Null and empty texts are one text.  A class without any id keeps a row, too.
    """
    nodes = written(docs.select(F.col(id_column).alias("_id"), _digest(docs, text_column).alias("_node")))
    rooted = _text_roots(docs, nodes, text_column, BANDS, ROWS, SIMILARITY)
    least = F.min(F.struct(F.col("_first").isNull().alias("unknown"), "_first", "_node")).alias("_kept")
    kept = rooted.groupBy("_root").agg(least).select("_kept._first", "_kept._node")
    # The id is part of the key, so the copies of a frequent text spread over all tasks.
    same = (_digest(docs, text_column) == kept["_node"]) & docs[id_column].eqNullSafe(kept["_first"])
    return docs.join(kept, same).dropDuplicates(["_node"]).select(*[docs[c] for c in docs.columns])


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, class_id."""
    return duplicate_classes(read_table(spark, source_dir, "documents"))
