"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are compared through their segment popcounts.  Counting the bits of every
two-bit segment maps a fingerprint to a point whose Manhattan distance to another point is
never more than the number of differing bits.  The segments are dealt into three parts.
With at most four differing bits, the part that differs most can be left out so that the
other two are at most two apart, and both points have a grid cell of those two within one
step in common.  Fingerprints that meet in a cell are then compared bit by bit.

A dense group of near copies would fill cells with pairs that are already known to belong
together.  Sure links are therefore found first, without pairs: fingerprints that agree
outside one group of four bits.  In each cell only members outside its largest component
are then compared with the rest, which loses no link between components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts
from jamcast.operators.components import connected_components
from jamcast.session import settled

SHINGLE_WORDS = 4
MAX_DISTANCE = 4  # the grid and the sure links are built for this distance
HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if more than half of the shingles' hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK], strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        # Sums of up to 255 rows fit a byte, which keeps the additions narrow.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, digest of the text and fingerprint (as a signed long) of every whole text; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("digest"), pa.array(prints.view(np.int64))],
                                          ["doc_id", "digest", "print"])

    return map_texts(documents.select("doc_id", F.xxhash64("text").alias("digest"), "text"), run, "doc_id long, digest long, print long")


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value)


def _sure_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that differ only inside one aligned group of four bits.

    At most 16 fingerprints share the other 60 bits, so these groups are small.
    """
    masked = F.array(*[F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(_signed(~(0xF << 4 * i) & (1 << 64) - 1)).alias("rest")) for i in range(16)])
    groups = prints.select("print", F.explode(masked).alias("key")).groupBy("key").agg(F.collect_set("print").alias("members")).filter(F.size("members") > 1)
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))


def _members(nodes: DataFrame) -> DataFrame:
    """The rows of nodes with every grid cell within one step of their print's points.

    There is a point for each of the three parts that can be left out, bits 44 to 63, 0 to
    21 and 22 to 43.  It holds a count of 0 to 2 in every two bits, above the part's number.
    """
    value, even = F.col("print"), F.lit(int("01" * 22, 2))
    outer = value.bitwiseAND(F.lit((1 << 22) - 1)) + F.shiftleft(F.shiftrightunsigned(value, 44), 22)
    kept = [value.bitwiseAND(F.lit((1 << 44) - 1)), F.shiftrightunsigned(value, 22), outer]
    points = [(bits.bitwiseAND(even) + F.shiftright(bits, 1).bitwiseAND(even)) * 4 + part for part, bits in enumerate(kept)]
    steps = [0] + [sign * 4 ** i for i in range(1, 23) for sign in (1, -1)]
    point, step = F.col("point"), F.col("step")
    inside = (step == 0) | ((step > 0) & (point.bitwiseAND(step * 2) == 0)) | ((step < 0) & (point.bitwiseAND(step * -3) != 0))
    walked = nodes.withColumn("point", F.explode(F.array(*points))).withColumn("step", F.explode(F.array(*map(F.lit, steps))))
    return walked.filter(inside).select(*nodes.columns, (point + step).alias("cell"))


def near_links(prints: DataFrame, components: DataFrame) -> DataFrame:
    """Links of at most MAX_DISTANCE bits between different components: columns a, b.

    prints: distinct print; components: node, component of those already linked.
    """
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    known = components.join(sizes, "component").withColumnRenamed("node", "print")
    # A fingerprint becomes some hundred rows, so even a small table is spread over all tasks first.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Those without a link keep nulls up to the join, which take next to no room in a shuffle.
    nodes = settled(prints.join(known, "print", "left").select("print", "component", "size").repartition(partitions, "print"))
    members = _members(nodes)
    several = members.groupBy("cell").agg(
        F.count("*").alias("all"), F.count("component").alias("linked"), F.min("component").alias("low"), F.max("component").alias("high"))
    several = several.filter((F.col("all") > 1) & ((F.col("linked") < F.col("all")) | (F.col("low") != F.col("high"))))
    shared = settled(members.join(several.select("cell"), "cell").select(
        "cell", "print", F.coalesce("component", "print").alias("component"), F.coalesce("size", F.lit(1)).alias("size")))
    largest = shared.groupBy("cell").agg(F.max(F.struct("size", "component")).alias("top"))
    outside = shared.join(largest, "cell").filter("component != top.component").select("cell", F.col("print").alias("a"), F.col("component").alias("component_a"))
    others = shared.select("cell", F.col("print").alias("b"), F.col("component").alias("component_b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    return outside.join(others, "cell").filter((F.col("component_a") != F.col("component_b")) & close).select("a", "b").distinct()


def _grouped(hashed: DataFrame) -> DataFrame:
    """print, the component of linked fingerprints and the component's smallest doc_id."""
    distinct = settled(hashed.groupBy("print").agg(F.min("doc_id").alias("first")))
    sure = connected_components(_sure_links(distinct.select("print")))
    close = near_links(distinct.select("print"), sure)
    links = sure.select(F.col("node").alias("a"), F.col("component").alias("b")).union(close)
    groups = connected_components(links).withColumnRenamed("node", "print")
    grouped = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return grouped.join(least, "component").select("print", "component", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and the smallest doc_id of the documents reachable over links.

    Documents with equal fingerprints are linked, those without words among them.  Rows
    are returned as often as they occur; a null doc_id never names a component unless the
    component has no other.
    """
    hashed = settled(fingerprints(documents, shingle_words))
    return hashed.join(_grouped(hashed), "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group, with all its columns: that with the smallest doc_id.

    A null doc_id comes last.  Of rows that share the doc_id, one stays; each row is grouped
    by its own text, whatever other rows have its doc_id.
    """
    hashed = settled(fingerprints(documents, shingle_words))
    order = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)).alias("id"), "digest")
    first = hashed.join(_grouped(hashed), "print").groupBy("component").agg(F.min(order).alias("first")).select("first.id", "first.digest")
    # Equal texts are in one group, so a null that meets a true 0 here leaves one row as well.
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("digest"))
    number = F.row_number().over(Window.partitionBy("id", "digest").orderBy(F.col("document.doc_id").asc_nulls_last()))
    return rows.join(first, ["id", "digest"], "left_semi").withColumn("number", number).filter("number = 1").select("document.*")
