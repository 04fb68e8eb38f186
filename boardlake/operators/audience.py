"""Who is active on which board: a lasting rollup, account retention and shared audiences.

All of it reads a stored archive of posts; no page is walked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlake.operators.accounts import account_id
from boardlake.operators.analytics import comment_timestamps
from boardlake.schema import COMMENT
from boardlake.session import path_exists

FACTS = "board string, account string, posts bigint, comments bigint, day date"


def add_activity(posts: DataFrame, path: str) -> None:
    """Add posts to the rollup at path: per day, board and commenter, what there was.

    Only days after the last stored one are added, so the rollup is brought up to
    date by its newest days alone, and adding the same posts again changes nothing.
    A day comes complete: the archive is a day-partitioned table, and the filter on
    its days reads no older partition.
    """
    spark = posts.sparkSession
    if path_exists(spark, path) and (last := stored_activity(spark, path).agg(F.max("day")).first()[0]):
        posts = posts.where(F.col("day") > F.lit(last))
    one, none = F.lit(1), F.lit(0)
    wrote = F.array(F.struct(F.lit(None).cast("string").alias("account"), one.alias("posts"), none.alias("comments")))
    comments = F.coalesce("push", F.array().cast(T.ArrayType(COMMENT)))
    commented = F.transform(comments, lambda c: F.struct(c["push_userid"].alias("account"), none.alias("posts"), one.alias("comments")))
    acts = posts.select("day", "board", F.inline(F.concat(wrote, commented)))
    facts = acts.groupBy("day", "board", "account").agg(F.sum("posts").alias("posts"), F.sum("comments").alias("comments"))
    facts.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def stored_activity(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTS).parquet(path)


def activity_rollup(facts: DataFrame) -> DataFrame:
    """Posts, comments and distinct commenters by day, by month and in all, per board and over all boards.

    Posts without a board form a group of their own beside the row of all boards.
    """
    facts = facts.withColumn("month", F.trunc("day", "month").cast("date"))
    day, month, board = F.col("day"), F.col("month"), F.col("board")
    sets = [[day, board], [day], [month, board], [month], [board], []]
    counted = facts.groupingSets(sets, day, month, board).agg(
        F.grouping("day").alias("no_day"), F.grouping("month").alias("no_month"), F.grouping("board").alias("no_board"),
        F.sum("posts").alias("posts"), F.sum("comments").alias("comments"), F.countDistinct("account").alias("commenters"),
    )
    grain = F.when(F.col("no_day") == 0, "day").when(F.col("no_month") == 0, "month").otherwise("all")
    return counted.where(F.col("posts") > 0).select(
        grain.alias("grain"), F.coalesce("day", "month").alias("period_start"), (F.col("no_board") == 1).alias("all_boards"),
        "board", "posts", "comments", "commenters",
    )


def board_members(posts: DataFrame) -> DataFrame:
    """(board, account, ts) of every post, by its author, and of every comment; ts is null where a comment tells none."""
    known = posts.where(F.col("board").isNotNull())
    wrote = known.select("board", account_id(F.col("author")).alias("account"), "ts")
    # comment_timestamps passes its first column through, here the board.
    commented = comment_timestamps(known.select(F.col("board").alias("source_url"), "ts", "push")).select(
        F.col("source_url").alias("board"), F.col("push_userid").alias("account"), F.col("comment_ts").alias("ts")
    )
    return wrote.unionByName(commented).where(F.col("account") != "")


def account_retention(posts: DataFrame) -> DataFrame:
    """Per board and month, how many of the accounts that came in an earlier month are active.

    An account belongs to the cohort of its first active month on that board.
    """
    month = F.trunc(F.to_date("ts"), "month").cast("date").alias("month")
    active = board_members(posts).where(F.col("ts").isNotNull()).select("board", "account", month)
    months = active.groupBy("board", "account").agg(F.collect_set("month").alias("months"))
    seen = months.select("board", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = seen.groupBy("board", "cohort", "month").agg(F.count("*").alias("active"))
    size = counts.where(F.col("month") == F.col("cohort")).select("board", "cohort", F.col("active").alias("cohort_size"))
    return counts.join(size, ["board", "cohort"]).select("board", "cohort", "month", "active", "cohort_size")


def audience_overlap(posts: DataFrame) -> DataFrame:
    """For every two boards with common accounts, how many there are and their share of both audiences.

    Pairs come from each account's own list of boards, which is never longer than
    the number of boards.
    """
    boards = board_members(posts).groupBy("account").agg(F.sort_array(F.collect_set("board")).alias("boards"))
    later = F.transform("boards", lambda a, i: F.transform(
        F.slice("boards", i + 2, F.size("boards")), lambda b: F.struct(a.alias("board_a"), b.alias("board_b"))))
    shared = boards.select(F.inline(F.flatten(later))).groupBy("board_a", "board_b").agg(F.count("*").alias("shared"))
    sizes = boards.select(F.explode("boards").alias("board")).groupBy("board").agg(F.count("*").alias("n"))
    both = shared.join(sizes.select(F.col("board").alias("board_a"), F.col("n").alias("accounts_a")), "board_a").join(
        sizes.select(F.col("board").alias("board_b"), F.col("n").alias("accounts_b")), "board_b"
    )
    together = F.col("accounts_a") + F.col("accounts_b") - F.col("shared")
    return both.select("board_a", "board_b", "shared", "accounts_a", "accounts_b", (F.col("shared") / together).alias("jaccard"))
