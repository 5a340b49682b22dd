"""Near-duplicate texts: a Jaccard self-join of word n-gram sets.

Every text becomes the set of its distinct runs of a few words. Two texts link
when 100 * intersection >= percent * union, and linked texts form groups.

1. Equal sets collapse to their smallest id, so exact copies cost nothing more.
2. Sets meet in families: each set picks tokens, several to a key, and sets with
   a common key belong together. Each pick is the least token under a hash
   function of its own, so picks of two sets agree independently of each other,
   however small the sets are. The number of keys follows from the similarity,
   so that two sets right at the limit miss each other with a chance of
   ``MISS``; more similar ones, less.
3. Each family's texts go to one task, where a signature tree finds all links
   that connect them, comparing whole sets. A family of over ``part_size`` texts
   is cut into parts that share a few of its texts. Whatever stays outside the
   family's largest connected group is then compared with every part.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.components import connected_components
from sitepulse.llm.signature_tree import SignatureTree
from sitepulse.llm.tables import read_table, written
from sitepulse.llm.words import mix, shingle_sets

TOKENS_PER_KEY = 7
MISS = 1e-8
ANCHORS = 20
LINKS = "a long, b long"
_BLOCK = 512


def least_hashes(tokens: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least hash of a non-empty set's tokens under each of many 32-bit hash functions."""
    tokens = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(flips), 2**32 - 1, np.uint32)
    for at in range(0, len(tokens), _BLOCK):
        hashes = tokens[at:at + _BLOCK, None] ^ flips
        hashes *= factors
        np.minimum(least, hashes.min(0), out=least)
    return least


def set_sketch(text: Column, words: int, percent: int) -> Column:
    """Size, digest and family keys of a text's n-gram set; digest and keys are null for an empty set."""
    count = 1 if percent >= 100 else math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** TOKENS_PER_KEY)))
    rng = np.random.default_rng(count)
    picks = count * TOKENS_PER_KEY
    flips = rng.integers(0, 2**32, picks, dtype=np.uint32)
    factors = rng.integers(0, 2**32, picks, dtype=np.uint32) | np.uint32(1)
    salts = mix(np.arange(1, count + 1, dtype=np.uint64))

    @F.arrow_udf("n_shingles long, digest binary, keys array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for tokens in shingle_sets(texts, words):
            sizes.append(len(tokens))
            if not len(tokens):
                digests.append(None)
                keys.append(None)
                continue
            digests.append(hashlib.blake2b(tokens, digest_size=16).digest())
            picked = least_hashes(tokens, flips, factors).reshape(TOKENS_PER_KEY, count)
            key = salts.copy()
            for row in picked:
                key = mix(key ^ row)
            keys.append(key.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "keys"],
        )

    return sketch(text)


def _families(sets: DataFrame) -> DataFrame:
    """(id, family) of those sets that share a key with another one."""
    # Dealt out by key once, for the grouping as well as for the join.
    keyed = sets.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    edges = keyed.join(shared, "key").select(F.col("id").alias("a"), "b")
    found = connected_components(edges)
    return found.select(F.col("node").alias("id"), F.col("component").alias("family")).unionAll(
        found.select(F.col("component").alias("id"), F.col("component").alias("family")).distinct())


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Connecting links (a, b) within each (family, part) of ``members`` (id, family, part, known)."""

    def link(table: pa.Table) -> pa.Table:
        found: dict[tuple, int] = {}
        ids, sets, known = [], [], []
        column = table["text"].combine_chunks()
        for id_, group, tokens in zip(table["id"].to_pylist(), table["known"].to_pylist(), shingle_sets(column, words)):
            if len(tokens) and (id_, len(tokens)) not in found:
                found[id_, len(tokens)] = len(ids)
                ids.append(id_)
                sets.append(tokens)
                known.append(group)
        links = SignatureTree(sets, percent, known).connecting_links()
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return texts.join(members, "id").groupBy("family", "part").applyInArrow(link, LINKS)


def _parts(families: DataFrame, part_size: int) -> DataFrame:
    """Cut families into parts: (id, family, parts, part, in_parts).

    About ``ANCHORS`` sets of a large family belong to all of its parts, so that
    what is connected with them becomes connected across parts.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("size")).select(
        "family", "size", F.ceil(F.col("size") / part_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    anchor = (F.col("parts") > 1) & (F.pmod(F.xxhash64("id", F.lit("anchor")), F.col("size")) < ANCHORS)
    return written(families.join(sizes, "family").select(
        "id", "family", "parts", part.alias("part"),
        F.when(anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part)).alias("in_parts"),
    ), "family_members")


def _unmet(large: DataFrame, groups: DataFrame, part_size: int) -> DataFrame:
    """Tasks (id, family, part, known) that compare every pair of sets not yet known to be connected.

    The sets outside a family's largest connected group go, in chunks, to each
    of the family's parts. A family that is one group already has no tasks.
    """
    known = written(large.join(groups, large.id == groups.node, "left").select(
        "id", "family", "parts", "part", F.coalesce("component", "id").alias("known")), "large_families")
    main = known.groupBy("family", "known").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("known", F.struct("n", "known")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    chunks = F.ceil((F.col("all") - F.col("most")) / part_size).cast("int")
    open_ = known.join(main.where("most < all").select("family", "main", chunks.alias("chunks")), "family")
    chunk = F.pmod(F.xxhash64("id", F.lit("chunk")), F.col("chunks")).cast("int")
    at_home = open_.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    visiting = open_.where("known != main").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("chunk", chunk)
    return at_home.unionByName(visiting).select(
        "id", "family", (F.col("part") * F.col("chunks") + F.col("chunk")).alias("part"), "known").distinct()


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, part_size: int = 2000) -> DataFrame:
    """Each document's group of near duplicates.

    Returns (id_column, n_shingles, component_id), one row for each row of
    ``docs``: the size of the text's n-gram set and the smallest id that links
    lead to. A text of fewer than ``words`` words has its whole word sequence as
    its only n-gram. A text that is null or has no words has an empty set and
    links with nothing. Rows that repeat an id keep a row each. Words are split
    at ASCII white space; A-Z is read as a-z. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(
        texts.select("id", set_sketch(F.col("text"), words, percent).alias("s")).select("id", "s.*"), "set_sketches")
    sets = written(sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")), "distinct_sets")
    keyed = sketches.join(sets, ["digest", "id"], "left_semi")

    members = _parts(written(_families(keyed), "families"), part_size)
    links = written(_links(texts, members.select(
        "id", "family", F.explode("in_parts").alias("part"), F.col("id").alias("known")), words, percent), "links")
    large = members.where("parts > 1")
    if not large.isEmpty():
        again = _unmet(large.drop("in_parts"), connected_components(links), part_size)
        links = links.unionAll(written(_links(texts, again, words, percent), "links_between_parts"))

    groups = connected_components(links)
    named = sets.join(groups, sets.id == groups.node, "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(named, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return near_duplicates(read_table(spark, root, "documents"), words=4, percent=85)
