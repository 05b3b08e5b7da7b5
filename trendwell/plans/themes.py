"""Learn recurring themes from post texts and follow each theme's share per hour."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.operators.tokens import keyword_tokens
from trendwell.session import fresh_folder
from trendwell.sources import messages as M
from trendwell.sources.stored import write_table
from trendwell.sources.tables import read_messages

THEMES = 10
#: Keywords are told apart by this many hash values, which bounds the model however many there are.
WORD_SLOTS = 1 << 17
MIN_POSTS = 5
SHOWN_WORDS = 8


def theme_shares(posts: DataFrame, folder: str, themes: int = THEMES, slots: int = WORD_SLOTS, min_posts: int = MIN_POSTS) -> DataFrame:
    """``hour_start, theme, words, share`` from ``seq, hour_start, text``.

    Themes are the topics of a latent Dirichlet allocation over the keywords that at least ``min_posts`` posts
    hold, hashed into ``slots``.  ``words`` are a theme's likeliest ones, the one that most posts hold where several share
    a slot.  Every post with a keyword counts: those without a recurring one make up the row whose theme and words are
    null, and an hour's shares sum to 1.
    """
    spark = posts.sparkSession
    words = keyword_tokens(posts, ["seq", "hour_start"]).groupBy("seq", "hour_start").agg(F.collect_list("keyword").alias("words"))
    write_table(words, f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    def slot(keyword: Column) -> Column:
        return F.pmod(F.xxhash64(keyword), F.lit(slots)).cast("string")

    held = words.select(F.explode(F.array_distinct("words")).alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("posts"))
    write_table(held.withColumn("slot", slot(F.col("keyword"))), f"{folder}/keywords")
    keywords = spark.read.parquet(f"{folder}/keywords")
    known = sorted(r["slot"] for r in keywords.where(F.col("posts") >= min_posts).select("slot").distinct().collect())
    if not known:
        return spark.createDataFrame([], "hour_start timestamp, theme int, words array<string>, share double")
    counts = CountVectorizerModel.from_vocabulary(known, inputCol="slots", outputCol="features").transform(words.select("hour_start", F.transform("words", slot).alias("slots")))
    # posts are short: each is about few themes, and early steps must count for the themes to part
    model = LDA(k=themes, maxIter=20, subsamplingRate=0.2, seed=7, learningOffset=10.0,
                docConcentration=[0.1] * themes, topicConcentration=0.01).fit(counts.select("features"))
    shown = {r["topic"]: [known[i] for i in r["termIndices"]] for r in model.describeTopics(SHOWN_WORDS).collect()}
    usual = F.max_by("keyword", F.struct("posts", "keyword")).alias("keyword")
    names = dict(keywords.where(F.col("slot").isin({s for own in shown.values() for s in own})).groupBy("slot").agg(usual).collect())
    named = spark.createDataFrame([(theme, [names[s] for s in own]) for theme, own in shown.items()], "theme int, words array<string>")
    mass = vector_to_array(Summarizer.sum(F.col("topicDistribution")))
    hours = model.transform(counts).groupBy("hour_start").agg(mass.alias("mass"), F.count(F.lit(1)).alias("posts"))
    rest = F.greatest(F.col("posts") - F.aggregate("mass", F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    parts = hours.select("hour_start", "posts", F.posexplode(F.array_append("mass", rest)).alias("theme", "part"))
    return parts.join(named, "theme", "left").select(
        "hour_start", F.when(F.col("theme") < themes, F.col("theme")).alias("theme"), "words", (F.col("part") / F.col("posts")).alias("share"))


def post_themes(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Themes of all posts of the log in ``root`` and their share in every hour."""
    posts = M.text_posts(read_messages(spark, root), None, keep=("seq", "hour_start"))
    return theme_shares(posts, work_dir or fresh_folder(spark, "themes"))
