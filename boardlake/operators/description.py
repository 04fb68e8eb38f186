"""Alternative post text and robustness checks of post extraction.

post_description keeps newlines and nested text: the main block's whole text
between the first two occurrences of the header time, cut where the footer line
holding the post's own URL begins.  judge_foreign_pages runs the post reject
rules over arbitrary web pages, which must reject (never fail) without forum
markup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.functions.html import post_fragments
from boardlake.operators.posts import post_fragment_table, reject_reason
from boardlake.sources.captures import SITE, dealt


def post_description(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, with_main_text=True, site=site)
    frag = F.col("frag")
    values = frag["values"]
    time_value = F.get(values, 3)
    cut_line = F.get(F.filter(frag["f2"], lambda s: s["text"].contains(F.col("url"))), 0)["text"]
    text = F.coalesce(frag["main_text"], F.lit(""))
    between = F.split_part(text, time_value, F.lit(2))
    description = F.split_part(between, cut_line, F.lit(1))
    told = cut_line.isNotNull() & (time_value != "") & F.contains(text, time_value)
    return t.where((F.size(values) >= 4) & told).select(
        "capture_id",
        F.get(values, 2).alias("title"),
        "url",
        F.get(values, 0).alias("author"),
        description.alias("description"),
    )


def judge_foreign_pages(pages: DataFrame) -> DataFrame:
    """Every page judged as if it were a post page: accepted, or the first failing rule."""
    frags = dealt(pages).select("page_id", "html", post_fragments(F.col("html")).alias("frag"))
    reason = F.when(F.col("html").isNull(), F.lit("not_fetched")).otherwise(
        reject_reason(F.col("frag"))
    )
    return frags.select("page_id", reason.alias("reason")).select(
        "page_id", F.col("reason").isNull().alias("accepted"), "reason"
    )
