"""Generate candidate pairs of similar sets across components by prefix filtering, with no false negatives.

Two similar sets share one of their rarest shingles (Xiao, Wang, Lin and Yu, 2008), so each set is added to one
bucket per rare shingle. In templated text even the rarest shingles are common, which creates hot buckets. The same
argument applies to the second rarest shared shingle, and so on, so a hot bucket is split into buckets with
composite keys if that eliminates more pairs than it adds entries. Splitting repeats until the number of remaining
pairs is below the total number of shingles.

Shingles that occur in exactly the same sets are merged into one *phrase*, weighted by its shingle count.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.llm.scratch import ScratchStore
from colophon.operators.joins import find_hot_keys, join_many, lookup

# Bitmaps give a lower bound on how much two sets differ. The short one is shuffled with every entry;
# the long one is joined in later.
BITMAP_WORDS = {"parity": 8, "long_parity": 32}
# Buckets with fewer pairs per entry than this are not worth splitting.
_PAIRS_PER_ENTRY = 4
_SET = ("node", "component", "size")


class PrefixFilter:
    """Prefix filter over materialized ``sets`` with ``node``, ``component``, ``shingles``, ``size`` and both bitmaps.

    Each bucket entry tracks the weight of the phrases in its key (``matched``) and of more frequent ones (``ahead``).
    """

    def __init__(self, sets: DataFrame, percent: int, scratch: ScratchStore):
        self._sets = sets
        self._percent = percent
        self._scratch = scratch
        self._phrases, self._shingles = scratch.store_and_sum(
            self._shared_phrases(), F.col("size")
        )

    def pairs(self) -> DataFrame:
        """Return cross-component (``source``, ``target``) candidates, including every pair that meets the threshold."""
        root_entries = self._phrases.selectExpr(
            "*", "0L AS bucket", "0L AS matched", "size AS ahead", "1L AS least"
        )
        entries, buckets = self._contested(self._extended(root_entries))
        leaf_entries = []
        while (split := self._split(entries, buckets)) is not None:
            parents, child_entries, buckets = split
            leaf_entries.append(lookup(entries, parents, ["bucket"], "left_anti"))
            entries = child_entries
        entries = reduce(DataFrame.unionByName, leaf_entries, entries).join(
            self._sets.select("node", "parity"), "node"
        )
        max_match_size = F.expr(f"{self._reach('matched + ahead')} AS reach")
        entries = self._scratch.store(
            entries.select(
                "bucket",
                "largest",
                F.struct(*_SET, max_match_size, "parity").alias("a"),
            )
        )

        # Every pair has a node outside its bucket's largest component, so the probe side only needs those nodes.
        probes = entries.filter("a.component != largest").select("bucket", "a")
        pairs = join_many(probes, entries.withColumnRenamed("a", "b"), ["bucket"])
        pairs = pairs.filter(
            "(b.component = largest OR a.component < b.component) AND a.size <= b.reach AND b.size <= a.reach "
            f"AND {self._may_be_similar('parity')}"
        )
        return self._sifted(
            pairs.selectExpr(
                "least(a.node, b.node) AS source", "greatest(a.node, b.node) AS target"
            )
        )

    def _sifted(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate pairs and drop those ruled out by the long bitmaps."""
        pairs, pair_count = self._scratch.store_and_sum(pairs.distinct())
        bitmaps = self._sets.select("node", F.struct("size", "long_parity"))
        joined = pairs
        for join_key, side in (("source", "a"), ("target", "b")):
            joined = lookup(
                joined,
                bitmaps.toDF(join_key, side),
                [join_key],
                hot=find_hot_keys(pairs, [join_key], pair_count),
            )
        return joined.filter(self._may_be_similar("long_parity")).select(
            "source", "target"
        )

    def _shared_phrases(self) -> DataFrame:
        """Collect each set's shared ``phrases``. ``remaining`` is the cumulative weight, most frequent phrase first."""
        entries = self._sets.select("node", F.explode("shingles").alias("shingle"))
        aggregates = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias(
            "phrase"
        )
        shared_shingles = self._scratch.store(
            entries.groupBy("shingle").agg(*aggregates).filter("holders > 1")
        )
        by_phrase = lookup(entries, shared_shingles, ["shingle"]).groupBy(
            "node", "holders", "phrase"
        )
        remaining = F.sum("weight").over(
            Window.partitionBy("node").orderBy(F.desc("holders"), "phrase")
        )
        ranked = by_phrase.agg(F.count("*").alias("weight")).withColumn(
            "remaining", remaining
        )
        phrases = F.collect_list(F.struct("phrase", "weight", "remaining")).alias(
            "phrases"
        )
        return (
            ranked.groupBy("node").agg(phrases).join(self._sets.select(*_SET), "node")
        )

    def _split(
        self, entries: DataFrame, buckets: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        """Return the buckets worth splitting with their child entries and child buckets, or None if there are none."""
        hot_buckets = buckets.filter(f"pairs > {_PAIRS_PER_ENTRY} * entries").select(
            "bucket", "pairs"
        )
        if 2 * (hot_buckets.agg(F.sum("pairs")).first()[0] or 0) <= self._shingles:
            return None
        hot_entries = self._scratch.store(
            lookup(entries, hot_buckets, ["bucket"])
        ).join(self._phrases, list(_SET))
        costs = hot_entries.groupBy("bucket", "pairs").agg(
            F.expr(f"sum(size({self._next_phrases()})) AS new_entries")
        )
        split_candidates, count = self._scratch.store_and_sum(
            costs.filter("new_entries < pairs")
        )
        if not count:
            return None
        child_entries, child_buckets = self._contested(
            self._extended(
                lookup(hot_entries, split_candidates, ["bucket"], "left_semi")
            )
        )
        child_pair_counts = child_buckets.groupBy(F.col("parent").alias("bucket")).agg(
            F.sum("pairs").alias("new_pairs")
        )
        gains = split_candidates.join(child_pair_counts, "bucket", "left").fillna(0)
        gains = gains.filter("new_pairs + greatest(new_entries, new_pairs) <= pairs")
        parents, count = self._scratch.store_and_sum(gains.select("bucket"))
        if not count:
            return None
        return parents, *(
            lookup(df, parents.toDF("parent"), ["parent"], "semi")
            for df in (child_entries, child_buckets)
        )

    def _extended(self, entries: DataFrame) -> DataFrame:
        """Extend each entry's bucket key by one phrase, keeping the previous bucket as ``parent``."""
        exploded = entries.selectExpr(
            *_SET, "bucket AS parent", "matched", f"inline({self._next_phrases()})"
        )
        weights = "matched + weight AS matched", "remaining - weight AS ahead"
        return exploded.selectExpr(
            *_SET, "parent", "xxhash64(parent, phrase) AS bucket", *weights
        )

    def _contested(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the entries of buckets that span multiple components, and those buckets with their ``pairs`` count."""
        entries = self._scratch.store(entries)
        component_stats = entries.groupBy("parent", "bucket", "component").agg(
            F.expr("count(*) n"), F.expr("min(size) size")
        )
        buckets = component_stats.groupBy("parent", "bucket").agg(
            F.expr("sum(n) AS entries"),
            F.expr("(sum(double(n)) * sum(n) - sum(double(n) * n)) / 2 AS pairs"),
            F.expr("max(struct(n, component)).component AS largest"),
            F.expr("min(size) AS least"),
        )
        buckets = self._scratch.store(buckets.filter("pairs > 0"))
        joined = lookup(
            entries, buckets.select("bucket", "largest", "least"), ["bucket"]
        )
        return (
            self._scratch.store(
                joined.filter(f"{self._reach('matched + ahead')} >= least")
            ),
            buckets,
        )

    def _next_phrases(self) -> str:
        """Build SQL selecting the phrases that could be the next rarest one shared with a similar set."""
        overlap = "matched + p.remaining"
        meets_threshold = f"100 * ({overlap}) >= {self._percent} * size AND {self._reach(overlap)} >= least"
        return f"filter(phrases, p -> p.remaining <= ahead AND {meets_threshold})"

    def _may_be_similar(self, bitmap: str) -> str:
        hamming_distance = " + ".join(
            f"bit_count(a.{bitmap}[{i}] ^ b.{bitmap}[{i}])"
            for i in range(BITMAP_WORDS[bitmap])
        )
        return f"({hamming_distance}) * {100 + self._percent} <= (a.size + b.size) * {100 - self._percent}"

    def _reach(self, overlap: str) -> str:
        """Build SQL for the maximum size of a set that meets the similarity threshold with the given overlap."""
        return f"({100 + self._percent} * ({overlap}) DIV {self._percent} - size)"
