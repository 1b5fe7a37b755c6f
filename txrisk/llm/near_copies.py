"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A shingle that occurs c times in a document weighs c. Weights are cut at powers of two, and every shingle has a
Poisson process of hash-drawn points in each stretch up to its weight; in the last one, points above the
weight are thinned out. Each point falls into one register, which keeps the earliest. Two documents then agree in a
register with the probability of their weighted Jaccard similarity. Documents that agree in a whole band are held
against the band's first document, and linked if their shingles overlap enough. Those of a band that this leaves in
different classes are held against each other wherever their signatures agree well enough for a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import blocks, mix, split_words, word_hashes
from txrisk.llm.frames import map_batches, read_documents, row_count_partitions, stored

BANDS, ROWS = 21, 6
REGISTERS = BANDS * ROWS
#: Of the documents with the least similarity that links them, 0.1% agree in fewer registers than this many deviations
#: below the mean.
DEVIATIONS = 3.0
_STEP, _LEVEL, _ROW = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7))


def shingles(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of all runs of ``size`` words; a shorter text with words is one shingle."""
    data, starts, _, first = split_words(texts)
    words, text = word_hashes(data, starts), np.repeat(np.arange(len(texts)), np.diff(first))
    counts = np.diff(first)
    keys = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for step in range(size):
        keys = mix(keys + words[step:len(words) - size + 1 + step]) if len(keys) else keys
    whole = text[size - 1:] == text[:len(keys)] if len(keys) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.array([np.bitwise_xor.reduce(mix(words[first[t]:first[t + 1]] + np.arange(counts[t], dtype=np.uint64)))
                      for t in short], dtype=np.uint64)
    return np.concatenate((text[:len(keys)][whole], short)), np.concatenate((keys[whole], alone))


def weigh(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs and how often each occurs."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    heads = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])))[:len(keys)])
    return text[heads], keys[heads], np.diff(np.append(heads, len(keys)))


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def bag_signatures(count: int, text: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signatures (a row of register values each) of ``count`` weighted sets; sets without elements hold infinity."""
    registers = np.full((count, REGISTERS), np.inf)
    total = np.bincount(text, weights, count)
    horizon = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():  # up to the horizon all points are known; it is moved on where a register is still empty
        mine = todo[text]
        of, seed, weight = text[mine], keys[mine], weights[mine]
        level, low = 0, 0
        while len(of):
            width = max(low, 1)
            share = np.minimum((weight - low) / width, 1.0)
            live, at, time = np.arange(len(of)), seed + np.uint64(level * int(_LEVEL) % 2**64), np.zeros(len(of))
            while len(live):
                at = mix(at + _STEP)
                time = time - np.log(_uniform(at)) / width
                within = time <= horizon[of[live]]
                live, at, time = live[within], at[within], time[within]
                kept = _uniform(at ^ _ROW) <= share[live]
                register = mix(at + _ROW)[kept] % np.uint64(REGISTERS)
                np.minimum.at(registers, (of[live[kept]], register.astype(np.int64)), time[kept])
            level, low = level + 1, low + width
            more = weight > low
            of, seed, weight = of[more], seed[more], weight[more]
        todo &= np.isinf(registers).any(axis=1)
        horizon[todo] *= 2
    return registers


def sign_documents(docs: DataFrame) -> DataFrame:
    """One row per document with words: id, the hashes of its bands, and one byte per register as its marks."""

    def work(batch: pa.RecordBatch):
        texts, ids = batch.column("text").to_pylist(), batch.column("id").to_numpy()
        for row, held in blocks(texts, 1 << 21):
            signatures = bag_signatures(len(held), *weigh(*shingles(held))).view(np.uint64)
            bands = np.zeros((len(held), BANDS), dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands + signatures[:, k * BANDS:(k + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
            marks = mix(signatures).astype(np.uint8)
            yield {"id": ids[row:row + len(held)], "bands": list(bands.view(np.int64)), "marks": [m.tobytes() for m in marks]}

    return map_batches(docs.select("id", "text"), work, "id bigint, bands array<bigint>, marks binary")


def shared_bands(signed: DataFrame) -> DataFrame:
    """(band, id, leader): all documents of every band that several share, but for its leader, the smallest id."""
    bands = signed.select("id", F.explode("bands").alias("band"))
    # leaders are written before they are joined, so that Spark can split a band that many share
    leaders = stored(bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("other"))
                     .where("leader < other").drop("other"), "leaders")
    return bands.join(leaders, "band").where("id > leader")


def links_between_classes(signed: DataFrame, shared: DataFrame, roots: DataFrame, bags: DataFrame, similarity: float,
                          per_cell: int = 2_000) -> DataFrame:
    """(id, leader): links that connect all near copies that share a band but lie in different classes so far.

    ``roots`` names these classes. A band's documents meet in cells of at most about ``per_cell`` by ``per_cell``, first as
    signatures alone. Only documents with a partner whose signature leaves a link open meet again with their shingles.
    """
    named = (shared.join(roots, "id", "left").join(roots.toDF("leader", "lead_root"), "leader", "left")
             .select("band", "id", F.coalesce("root", "id").alias("root"), F.coalesce("lead_root", "leader").alias("lead_root"))
             .withColumn("apart", F.col("root") != F.col("lead_root")))
    named = stored(named, "classes_of_bands")
    cells = lambda count: F.ceil(count / per_cell).cast("int")
    split = stored(named.groupBy("band").agg(cells(F.count("*")).alias("columns"), cells(F.count_if("apart")).alias("rows"),
                                             F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("rows > 0 AND low < high").drop("low", "high"), "open_bands")
    held = named.join(split, "band").join(signed.select("id", "marks"), "id")
    upto = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = held.where("apart").select("*", F.pmod(F.xxhash64("id", F.lit(1)), "rows").alias("r"), upto("columns").alias("c"))
    others = held.select("*", upto("rows").alias("r"), F.pmod(F.xxhash64("id"), "columns").alias("c"))
    columns = ["band", "id", "root", "marks", F.col("r").cast("int"), F.col("c").cast("int")]
    table = asked.select(*columns, F.lit(True).alias("asks")).unionByName(others.select(*columns, F.lit(False).alias("asks")))
    total = split.agg(F.sum(F.col("rows") * F.col("columns"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("band", "r", "c"), F.lit(row_count_partitions(total, 20))).alias("bucket")
    least = int(REGISTERS * similarity - DEVIATIONS * np.sqrt(REGISTERS * similarity * (1 - similarity)))
    cell = "band bigint, id bigint, root bigint, marks binary, r int, c int, asks boolean"
    left_open = stored(table.select("*", bucket).groupBy("bucket").applyInPandas(lambda pdf: _still_open(pdf, least), cell), "open_documents")
    return (left_open.join(bags, "id").select("*", bucket).groupBy("bucket")
            .applyInPandas(lambda pdf: _join_classes(pdf, least, similarity), "id bigint, leader bigint"))


def _marks(cell: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(cell["marks"]), dtype=np.uint8).reshape(len(cell), REGISTERS)


def _still_open(pdf: pd.DataFrame, least: int) -> pd.DataFrame:
    """The documents of each cell that have a partner in another class with ``least`` equal marks."""
    found = [pdf.iloc[:0]]
    for _, cell in pdf.groupby(["band", "r", "c"], sort=False):
        asks, marks, root = cell["asks"].to_numpy(), _marks(cell), cell["root"].to_numpy()
        near, alive = np.flatnonzero(~asks), np.zeros(len(cell), dtype=bool)
        for one in np.flatnonzero(asks):
            partners = near[(root[near] != root[one]) & (np.count_nonzero(marks[near] == marks[one], axis=1) >= least)]
            alive[partners] = True
            alive[one] = len(partners) > 0
        found.append(cell[alive])
    return pd.concat(found).drop(columns="bucket")


def _join_classes(pdf: pd.DataFrame, least: int, similarity: float) -> pd.DataFrame:
    """Verified links of each cell, each between two classes that no earlier link of the cell has joined."""
    found = []
    for _, cell in pdf.groupby(["band", "r", "c"], sort=False):
        asks, marks, root, ids = cell["asks"].to_numpy(), _marks(cell), cell["root"].to_numpy().copy(), cell["id"].to_numpy()
        items = [np.sort(np.frombuffer(i, dtype="<u4")) for i in cell["items"]]
        sizes, near = np.array([len(i) for i in items]), np.flatnonzero(~asks)
        for one in np.flatnonzero(asks):
            partners = near[(root[near] != root[one]) & (np.count_nonzero(marks[near] == marks[one], axis=1) >= least)]
            for other in partners:
                smaller, larger = sorted((sizes[one], sizes[other]))
                if root[other] == root[one] or smaller < similarity * larger:
                    continue
                place = np.searchsorted(items[one], items[other])
                both = np.count_nonzero(items[one][np.minimum(place, sizes[one] - 1)] == items[other])
                if both >= similarity * (sizes[one] + sizes[other] - both):
                    found.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
                    root[root == root[other]] = root[one]
    return pd.DataFrame(sorted(set(found)), columns=["id", "leader"], dtype=np.int64)


def shingle_bags(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(id, items) of all documents that share a band: their shingles with repeats, four bytes each.

    Only these documents can be linked, so no later step has to read or move texts.
    """

    def pack(batch: pa.RecordBatch):
        texts = batch.column("text").to_pylist()
        for row, held in blocks(texts):
            text, keys, weights = weigh(*shingles(held))
            # the k-th repeat of a shingle is an element of its own, so that sets overlap as the bags do
            repeat = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
            items = (mix(np.repeat(keys, weights) + repeat.astype(np.uint64) * _STEP) >> np.uint64(32)).astype("<u4")
            bounds = np.searchsorted(np.repeat(text, weights), np.arange(len(held) + 1))
            yield {"id": batch.column("id").slice(row, len(held)), "items": [
                items[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]}

    ids = shared.select("id").unionByName(shared.select(F.col("leader").alias("id"))).distinct()
    wanted = docs.select("id", "text").join(ids.hint("shuffle_hash"), "id", "left_semi")
    return map_batches(wanted, pack, "id bigint, items binary")


def verified_links(bags: DataFrame, links: DataFrame, similarity: float, per_bucket: int = 4_000) -> DataFrame:
    """The ``links`` whose documents' shingles overlap by ``similarity`` or more, counted with their repeats.

    A leader of many documents is copied to as many buckets as they fill.
    """
    links = stored(links, "candidate_links")
    buckets = 1 + 2 * row_count_partitions(links.count(), per_bucket)
    parts = stored(links.groupBy("leader").agg(F.ceil(F.count("*") / per_bucket).cast("int").alias("parts")), "parts")
    members = links.join(parts, "leader").select(
        "id", "leader", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(False).alias("leads"))
    heads = parts.select(F.col("leader").alias("id"), "leader",
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1)).alias("part"),
                         F.lit(True).alias("leads"))
    roles = members.unionByName(heads).select(
        "id", F.struct("leader", "leads", F.pmod(F.xxhash64("leader", "part"), F.lit(buckets)).alias("bucket")).alias("r"))
    roles = roles.groupBy("id").agg(F.collect_set("r").alias("roles"))
    packed = bags.join(roles, "id").select("id", "items", F.inline("roles"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["id", "leader"])
        sizes = pdf["items"].str.len().to_numpy() // 4
        group, _ = pd.factorize(pdf["leader"])
        keys = (np.repeat(group, sizes).astype(np.uint64) << np.uint64(32)) + np.frombuffer(
            b"".join(pdf["items"]), dtype="<u4")
        leads = pdf["leads"].to_numpy()
        row = np.repeat(np.arange(len(pdf)), sizes)
        shared = np.bincount(row, np.isin(keys, keys[leads[row]]), len(pdf))
        size_of = np.zeros(group.max() + 1)
        size_of[group[leads]] = sizes[leads]
        close = shared >= similarity * (sizes + size_of[group] - shared)
        return pdf.loc[close & ~leads, ["id", "leader"]]

    return packed.groupBy("bucket").applyInPandas(compare, "id bigint, leader bigint")


def connected(links: DataFrame) -> DataFrame:
    """(id, root) of every linked document: the smallest id it is linked to over any number of links.

    Each turn points neighbours to the smallest one around, first the larger ones, then the rest; the links
    become stars in a number of turns that grows with the logarithm of the longest chain.
    """
    edges, before = links.select(F.col("id").alias("a"), F.col("leader").alias("b")), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = large.where("a <> b")
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(small, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def linked_classes(docs: DataFrame, similarity: float) -> DataFrame:
    """(id, root) of every document with a near copy.

    Bands' leaders join most copies. Then those of a band that are left apart are tried with one another, so that no
    pair of a band that could join two classes is left out.
    """
    signed = stored(sign_documents(docs), "signatures")
    shared = stored(shared_bands(signed), "shared_bands")
    bags = stored(shingle_bags(docs, shared), "shingle_bags")
    roots = connected(stored(verified_links(bags, shared.select("id", "leader").distinct(), similarity), "verified_links"))
    links = stored(links_between_classes(signed, shared, roots, bags, similarity), "links_between_classes")
    return connected(roots.withColumnRenamed("root", "leader").unionByName(links))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each row's doc_id with its class_id, the smallest doc_id of all near copies, and whether it stays.

    Documents are near copies if their five-word shingles, with repeats, overlap by ``similarity``, directly or over
    others. Equal texts are one class. Texts without words and rows without doc_id stay as classes of their own.
    Of rows with one doc_id and text, all have the same result. Further columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("h1"), F.md5("text").alias("h2"))
    counted = F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    texts = stored(rows.where(counted).groupBy("h1", "h2").agg(F.min("doc_id").alias("id")), "texts")
    one_each = rows.where(counted).join(texts.hint("shuffle_hash"), ["h1", "h2"]).where("doc_id = id").select("id", "text")
    roots = linked_classes(one_each, similarity)
    classes = stored(texts.join(roots, "id", "left").select("h1", "h2", F.coalesce("root", "id").alias("class_id")), "classes")
    return (rows.select("doc_id", "h1", "h2", counted.alias("counted")).join(classes, ["h1", "h2"], "left")
            .select("doc_id", F.when(F.col("counted"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))
            .withColumn("stays", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_documents(spark, data_dir))
