"""Tasks stay small as tables grow, and costly rows are computed once."""

from pyspark.sql import functions as F

from genrelens.operators.joins import in_tasks, join_split
from genrelens.plans import incremental as I
from genrelens.streaming.maintain import upsert_reviews


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def counted(df, seen):
    """``df``, adding every row to ``seen`` whenever it is computed."""
    def run(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    return df.mapInPandas(run, df.schema)


def test_joined_rows_are_dealt_to_as_many_tasks_as_they_need(spark):
    large = spark.range(400).select((F.col("id") % 40).alias("k"), F.col("id").alias("a"))
    small = spark.range(40_000).select((F.col("id") % 40).alias("k"), F.col("id").alias("b"))
    joined = join_split(large, small, "k", ["a"], rows_per_part=2_000, rows_per_task=10_000)
    assert joined.count() == 400_000
    assert joined.distinct().count() == 400_000
    assert most_in_a_task(joined) < 40_000


def test_joined_rows_are_dealt_by_what_groups_them_next(spark):
    large = spark.range(400).select((F.col("id") % 4).alias("k"), F.col("id").alias("a"))
    small = spark.range(400).select((F.col("id") % 4).alias("k"), F.col("id").alias("b"))
    joined = join_split(large, small, "k", ["a"], rows_per_task=4_000, then_by=["b"])
    tasks = joined.groupBy("b", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 40_000
    assert len(tasks) == 400
    assert len({r.task for r in tasks}) > 5


def test_rows_are_dealt_by_their_number(spark):
    rows = spark.range(100_000, numPartitions=2)
    assert most_in_a_task(in_tasks(rows, 100_000, "id", rows_per_task=5_000)) < 7_000
    assert in_tasks(rows, 100_000, "id") is rows


def mentions(spark, first, last):
    return spark.range(first, last).select(
        F.lit("reviews").alias("collection"), F.lit("pos").alias("orientation"), F.col("id").alias("review_id"), F.lit(0).alias("entity_pos"),
        F.lit("plot").alias("name"), F.lit("plot").alias("entity"), F.lit(0.5).alias("sentiment"), F.col("id").alias("call_id"))


def test_an_upsert_computes_new_mentions_once(spark, scratch):
    store, seen = f"{scratch}/store", spark.sparkContext.accumulator(0)
    upsert_reviews(spark, store, mentions(spark, 0, 50), mentions(spark, 0, 50).select(*I.REVIEW), f"{scratch}/a")
    # reviews 40 to 44 lose their only mention
    upsert_reviews(spark, store, counted(mentions(spark, 45, 60), seen), mentions(spark, 40, 60).select(*I.REVIEW), f"{scratch}/b")
    assert seen.value == 15
    assert sorted(r.review_id for r in I.read_mentions_store(spark, store).collect()) == [*range(40), *range(45, 60)]


def test_profiles_count_the_mentions_once(spark):
    class Labels:
        # a made-up label line per review; its payload is unreadable, so the genre is NA
        label_rows = spark.range(30).select(
            F.lit("genres_train_urls_pos.csv").alias("label_file"), F.col("id").alias("line_no"), F.col("id").alias("review_index"),
            F.lit("0000001").alias("film_id"), F.lit("?").alias("genre"))

    seen = spark.sparkContext.accumulator(0)
    rows = I.profiles_from_mentions(Labels, counted(mentions(spark, 0, 30).drop("call_id"), seen)).collect()
    assert [(r.genre, r.entity, r.tf) for r in rows] == [("NA", "plot", 30)]
    assert seen.value == 30


def test_an_upsert_writes_few_files_to_a_bucket(spark, scratch):
    rows = mentions(spark, 0, 20_000).repartition(32)
    upsert_reviews(spark, f"{scratch}/store", rows, mentions(spark, 0, 20_000).select(*I.REVIEW), f"{scratch}/a")
    held = I.read_mentions_store(spark, f"{scratch}/store")
    assert held.count() == 20_000
    assert len(held.inputFiles()) < 2 * I.MENTION_BUCKETS
