"""A lasting full-text index of posts that answers ranked searches alone.

Posts of a field are numbered by length and cut into blocks of neighbours.  The
postings of a term in a block form one row with the positions of every occurrence,
and, in columns of their own, the highest frequency and the shortest length among
them.  These bound the score of any post in the block, whatever the statistics of
the index have become since, so a search reads the bounds of its terms first and
opens the postings only of blocks that can still reach its last rank.

Posts are added batch by batch, each in folders of its own: a batch that was stopped
is written again, and searches can be answered as of any batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlake.functions.text import tokens
from boardlake.operators.search import BM25_B, BM25_K1, SEARCH_FIELDS, field_text
from boardlake.session import materialize, path_exists

# Posts of a block, as a power of two: their numbers differ in so many low bits.
BLOCK_BITS = 7
# Tokens that one task turns into postings, about.
TASK_TOKENS = 1 << 20
# Blocks that each search opens first, to learn what a post must score.
FIRST_BLOCKS = 4
# Scores are compared to so many digits; equal ones are ordered by URL.
DIGITS = 9

POSTINGS = (
    "field string, term string, block bigint, posts bigint, most bigint, shortest int, "
    "postings array<struct<doc: bigint, tf: bigint, dl: int, places: array<int>>>, batch bigint"
)
INDEXED = "field string, doc bigint, source_url string, dl int, batch bigint"
FOUND = "search_id bigint, rank int, source_url string, score double"


def term_score(tf: Column, dl: Column) -> Column:
    """BM25 of one term, from columns idf and avgdl; grows with tf and falls with dl."""
    norm = BM25_K1 * (1 - BM25_B + BM25_B * dl / F.col("avgdl"))
    return F.col("idf") * tf * (BM25_K1 + 1) / (tf + norm)


def is_phrase(query: Column, places: Column) -> Column:
    """Whether the query's tokens follow each other somewhere, given each term's positions (a map)."""

    def starts(i: Column) -> Column:
        return F.transform(F.element_at(places, F.get(query, i)), lambda p: p - i)

    later = F.slice(F.sequence(F.lit(0), F.size(query) - 1), 2, F.size(query))
    return F.size(F.aggregate(later, starts(F.lit(0)), lambda s, i: F.array_intersect(s, starts(i)))) > 0


@dataclass
class SearchIndex:
    spark: SparkSession
    path: str
    fields: Sequence[str] = SEARCH_FIELDS

    def add(self, posts: DataFrame, batch: int = 0) -> None:
        """Index posts that no other batch holds, in place of what an earlier try of this batch left."""
        texts = [posts.select(F.lit(f).alias("field"), "source_url", tokens(field_text(f)).alias("toks")) for f in self.fields]
        union = texts[0]
        for one in texts[1:]:
            union = union.unionByName(one)
        in_order = union.withColumn("dl", F.size("toks")).repartitionByRange("field", "dl", "source_url")
        in_order = in_order.sortWithinPartitions("field", "dl", "source_url")
        numbered = materialize(in_order.withColumn("doc", F.monotonically_increasing_id()), "search-fields")
        numbered.select("field", "doc", "source_url", "dl").write.mode("overwrite").parquet(f"{self.path}/posts/batch={batch}")

        # A block's texts are brought together once; their many postings then stay where they are.
        n_tokens = numbered.agg(F.coalesce(F.sum("dl"), F.lit(0))).first()[0]
        by_block = numbered.withColumn("block", F.shiftright("doc", BLOCK_BITS)).repartition(1 + n_tokens // TASK_TOKENS, "block")
        hits = by_block.select("field", "block", "doc", "dl", F.posexplode("toks").alias("place", "term"))
        held = hits.groupBy("field", "term", "block", "doc", "dl").agg(F.count("*").alias("tf"), F.sort_array(F.collect_list("place")).alias("places"))
        blocks = held.groupBy("field", "term", "block").agg(
            F.count("*").alias("posts"), F.max("tf").alias("most"), F.min("dl").alias("shortest"),
            F.collect_list(F.struct("doc", "tf", "dl", "places")).alias("postings"),
        )
        # Each file by term, so that a search for a term can skip most of it.
        blocks.sortWithinPartitions("field", "term", "block").write.mode("overwrite").parquet(f"{self.path}/postings/batch={batch}")

    def _read(self, table: str, schema: str, upto: int | None) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/{table}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        return rows if upto is None else rows.where(F.col("batch") <= upto)

    def posts(self, upto: int | None = None) -> DataFrame:
        """(field, doc, source_url, dl, batch) of every indexed post."""
        return self._read("posts", INDEXED, upto)

    def postings(self, upto: int | None = None) -> DataFrame:
        return self._read("postings", POSTINGS, upto)

    def bounds(self, searches: DataFrame, batch: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The terms of each search with their statistics, and the blocks that may hold matches.

        terms: search_id, field, term, mode, k, query, idf, avgdl.  blocks: search_id,
        batch, block and bound, which no post of the block can exceed.
        """
        asked = (
            searches.where(F.col("field").isin(*self.fields) & F.col("mode").isin("any", "all", "phrase") & (F.col("k") > 0))
            .select("search_id", "field", "mode", "k", tokens(F.col("query")).alias("query"))
            .withColumn("terms", F.array_distinct("query"))
            .select("*", F.explode("terms").alias("term"))
        )
        heads = self.postings(batch).select("field", "term", "batch", "block", "posts", "most", "shortest")
        heads = materialize(heads.join(asked.select("field", "term").distinct(), ["field", "term"], "left_semi"), "search-bounds")
        size = self.posts(batch).groupBy("field").agg(F.count("*").alias("n"), F.avg("dl").alias("avgdl"))
        df = heads.groupBy("field", "term").agg(F.sum("posts").alias("df"))
        idf = F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
        terms = materialize(asked.join(df, ["field", "term"]).join(size, "field").withColumn("idf", idf).drop("n", "df"), "search-terms")
        within = heads if batch is None else heads.where(F.col("batch") == batch)
        blocks = within.join(terms, ["field", "term"]).groupBy("search_id", "batch", "block").agg(
            F.sum(term_score(F.col("most"), F.col("shortest"))).alias("bound"),
            ((F.first("mode") == "any") | (F.count("*") == F.size(F.first("terms")))).alias("possible"),
        )
        return terms, blocks.where("possible").drop("possible")

    def matches(self, terms: DataFrame, blocks: DataFrame, batch: int | None = None) -> DataFrame:
        """(search_id, field, k, batch, doc, score) of the posts in these blocks that match their search."""
        # Postings of other terms and batches are left out first: these may be joined by a shuffle.
        within = self.postings() if batch is None else self.postings(batch).where(F.col("batch") == batch)
        asked = within.select("field", "term", "batch", "block", "postings").join(
            terms.select("field", "term"), ["field", "term"], "left_semi"
        )
        opened = blocks.select("search_id", "batch", "block").join(terms, "search_id").join(asked, ["field", "term", "batch", "block"])
        keys = ["search_id", "field", "k", "mode", "query", "terms", "batch"]
        hits = opened.select(*keys, "term", "idf", "avgdl", F.inline("postings"))
        needed = F.when(F.col("mode") == "phrase", F.struct("term", "places"))  # others need no positions
        posts = hits.groupBy(*keys, "doc").agg(
            F.sum(term_score(F.col("tf"), F.col("dl"))).alias("score"), F.count("*").alias("n"), F.collect_list(needed).alias("held")
        )
        whole = F.col("n") == F.size("terms")
        phrase = F.when(whole & (F.col("mode") == "phrase"), is_phrase(F.col("query"), F.map_from_entries("held")))
        matching = F.when(F.col("mode") == "any", True).when(F.col("mode") == "all", whole).otherwise(F.coalesce(phrase, F.lit(False)))
        return posts.where(matching).select("search_id", "field", "k", "batch", "doc", "score")

    def chosen(self, searches: DataFrame, batch: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The terms, the posts found in each search's most promising blocks, and the blocks left to open."""
        terms, blocks = self.bounds(searches, batch)
        blocks = materialize(blocks, "search-blocks")
        promising = Window.partitionBy("search_id").orderBy(F.desc("bound"), "batch", "block")
        first = blocks.withColumn("nth", F.row_number().over(promising)).where(F.col("nth") <= FIRST_BLOCKS).drop("nth")
        found = materialize(self.matches(terms, first, batch), "search-matches")
        best = Window.partitionBy("search_id").orderBy(F.desc("score"))
        least = found.withColumn("nth", F.row_number().over(best)).where("nth = k").select("search_id", F.col("score").alias("least"))
        left = blocks.join(first, ["search_id", "batch", "block"], "left_anti").join(least, "search_id", "left")
        return terms, found, left.where(F.col("least").isNull() | (F.col("bound") >= F.col("least") - 10.0 ** (1 - DIGITS))).drop("least")

    def search(self, searches: DataFrame, batch: int | None = None) -> DataFrame:
        """The k best posts of every search (search_id, field, query, mode, k) by BM25 over its field.

        With a batch, only posts of that batch are found, and the statistics are
        those of the index right after it.  Searches without tokens, with another
        field or mode, or with k below 1 find nothing.
        """
        terms, found, left = self.chosen(searches, batch)
        found = found.unionByName(self.matches(terms, left, batch))
        k_most = terms.agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]
        # Ties at the last rank are kept until the URLs are known.
        by_score = Window.partitionBy("search_id").orderBy(F.desc(F.round("score", DIGITS)))
        near = found.withColumn("nth", F.rank().over(by_score)).where((F.col("nth") <= F.lit(k_most)) & (F.col("nth") <= F.col("k")))
        named = near.join(self.posts(batch).select("field", "batch", "doc", "source_url"), ["field", "batch", "doc"])
        in_order = Window.partitionBy("search_id").orderBy(F.desc(F.round("score", DIGITS)), "source_url")
        ranked = named.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= F.col("k"))
        return ranked.select("search_id", F.col("rank").cast("int"), "source_url", "score")
