"""Exact deduplication with streaming state.

Every document leaves a small key: the SHA-256 digest of its text without
white space, its id, its length and the file that holds it. A stateful stream
takes the keys in. Its state, one entry per digest, lives in RocksDB on the
executors' disks and in the shared checkpoint, never expires, and remembers how
many documents had the digest and which of them stays. Where a digest was seen
more than once, the full normalised texts are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.scratch import new_folder, numbered, written

STATE = "spark.sql.streaming.stateStore."
#: State on disk, without space set aside for logs: there may be many small partitions.
DISK_STATE = {
    STATE + "providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE + "rocksdb.allowFAllocate": "false",
}
#: Members of a group that are compared with one copy of the text that stays.
MEMBERS_PER_COPY = 256
SIEVE = 1 << 20


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remember(keys: DataFrame, checkpoint: str) -> None:
    """Take all keys that the stream ``keys`` has now into the state at ``checkpoint``.

    ``keys`` has ``digest``, ``id``, ``points`` and ``file``. Called again with
    the same source and checkpoint, it takes in only what has arrived since.
    """
    spark = keys.sparkSession
    with disk_state(spark):
        query = (
            keys.groupBy("digest")
            .agg(F.min(F.struct((-F.col("points")).alias("minus_points"), "id", "file"))
                 .alias("stays"),
                 F.count("*").alias("members"))
            .writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
    query.awaitTermination()


def remembered(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state: per digest the id that stays, its file and the number of documents."""
    state = spark.read.format("statestore").load(checkpoint)
    best, members = (F.col("value").getField(f.name) for f in state.schema["value"].dataType.fields)
    return state.select(F.col("key.digest").alias("digest"),
                        best["id"].alias("keep_id"), best["file"].alias("keep_file"),
                        members.alias("group_size"))


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    digest=sha256) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are the same without white space; null counts as
    empty. Of equal texts the one with the most code points stays, of those the
    one with the smallest id. Rows that repeat an id and text are members one by
    one and share its answer. Other columns of ``docs`` are ignored. ``digest``
    maps a text column to a binary one; texts that share a digest without being
    equal are told apart by their full bytes.
    """
    spark = docs.sparkSession
    body = without_space(F.col(text_col))
    path = new_folder(spark, "keys")
    docs.select(F.col(id_col).alias("id"), digest(body).alias("digest"),
                F.coalesce(F.length(text_col), F.lit(0)).alias("points"),
                F.input_file_name().alias("file")).write.parquet(path)
    keys = spark.read.parquet(path)
    checkpoint = new_folder(spark, "seen")
    remember(spark.readStream.schema(keys.schema).parquet(path), checkpoint)
    groups = written(remembered(spark, checkpoint).filter("group_size > 1"), "groups")

    # At most SIEVE numbers tell most documents without a copy apart before their texts move.
    sieve = groups.select(F.pmod(F.xxhash64("digest"), F.lit(SIEVE)).alias("sieve")).distinct()
    members = written(
        docs.select(F.col(id_col).alias("id"), body.alias("body"))
        .withColumn("digest", digest(F.col("body")))
        .withColumn("sieve", F.pmod(F.xxhash64("digest"), F.lit(SIEVE)))
        .join(F.broadcast(sieve), "sieve", "left_semi").drop("sieve").join(groups, "digest"),
        "members")
    collided = written(differing_digests(members), "collided")
    found = keys.join(groups, "digest", "left").select(
        "id", "digest", F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    if not collided.isEmpty():
        # Equal digests of different texts: the texts themselves are the keys of these.
        apart = docs.select(F.col(id_col).alias("id"), body.alias("body"),
                            F.coalesce(F.length(text_col), F.lit(0)).alias("points")) \
            .withColumn("digest", digest(F.col("body"))).join(collided, "digest")
        best = apart.groupBy("digest", "body").agg(
            F.min(F.struct((-F.col("points")).alias("minus_points"), "id")).alias("best"),
            F.count("*").alias("group_size"))
        found = found.join(collided, "digest", "left_anti").unionByName(
            apart.join(best, ["digest", "body"]).select(
                "id", "digest", F.col("best.id").alias("keep_id"), "group_size"))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"), "digest")


def differing_digests(members: DataFrame) -> DataFrame:
    """Digests whose members (``id``, ``digest``, ``body``, ``keep_id``, ``group_size``) differ.

    The text that stays is copied once per ``MEMBERS_PER_COPY`` members, so a
    group of any size is compared in many small parts.
    """
    parts = F.ceil(F.col("group_size") / MEMBERS_PER_COPY).cast("int")
    kept = (members.filter("id = keep_id").dropDuplicates(["digest"])
            .select("digest", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                    F.col("body").alias("kept_body")))
    rest = members.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    return (rest.join(kept, ["digest", "part"]).filter("body <> kept_body")
            .select("digest").distinct())


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns as they were."""
    kept = (find_duplicates(docs, id_col, text_col).filter("kept")
            .select(F.col(id_col).alias("id"), "digest").distinct())
    plain, name = numbered(docs)
    keyed = plain.withColumn("digest", sha256(without_space(F.col(name[text_col])))) \
        .withColumn("id", F.col(name[id_col]))
    # A row may repeat with its id; after the join by the same keys this moves no data.
    return (keyed.join(kept, ["id", "digest"]).dropDuplicates(["id", "digest"])
            .select(*name.values()).toDF(*docs.columns))
