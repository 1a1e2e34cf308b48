"""The corpus jobs over a folder of tables, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    exact_dedup,
    fluency,
    infill,
    language,
    mixing,
    neighbours,
    pieces,
    sharding,
    simhash,
    toxicity,
    warc,
    wavelet,
    whitening,
)
from parcelscope.llm.scratch import new_folder, written

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
MIX_SEED = 20
SHINGLE, RADIUS = 3, 2
PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
LABELLED, LABEL_SEED = 20_000, 13
ORDER = 3
WHITE_COMPONENTS = 16
#: Pages carry no time of capture.
ARCHIVE_DATE = "1970-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 contiguous shards of nearly equal bytes."""
    shards = sharding.balanced_shards(table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs its sources 5, 2, 1 in turn."""
    sizes = written(
        table(spark, folder, "documents").select(
            "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    rates = mixing.mixture(sizes, SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    return mixing.with_copies(sizes, rates, MIX_SEED).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, white space aside, and which of them stays."""
    found = exact_dedup.find_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE, RADIUS)
    return found.select("doc_id",
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def fifth() -> Column:
    """Which fifth of the documents, 0 to 4, a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def held_out() -> Column:
    """Whether a document belongs to the fifth that no labels are learned from."""
    return fifth() == 0


def learn_languages(docs: DataFrame) -> language.Languages:
    return language.learn(docs.filter(~held_out()))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, learn_languages(docs), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    vocabulary = pieces.load_pieces(tokenizer_path(PIECES))
    tokens = pieces.encode(table(spark, folder, "documents"), vocabulary)
    return pieces.decode(tokens, vocabulary).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in the order of ids; report each document from them."""
    target = new_folder(spark, "tokens")
    docs = (table(spark, folder, "documents").select("doc_id", "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = wavelet.write_files(docs, target, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    files = written(wavelet.in_order(written(files, "files")), "files")
    return wavelet.read_files(spark, target, files.repartition(max(1, min(10_000, files.count()))))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic").dropna()
    # About LABELLED rows at most, so the texts can come to them.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(LABEL_SEED), "doc_id"), 11) / float(1 << 53)
    labels = labels.filter(draw < min(1.0, LABELLED / max(1, labels.count())))
    labelled = written(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), "labelled")
    scored = toxicity.rate(docs, toxicity.learn(labelled, sample=2 * LABELLED))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine to every fiftieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, repeated payloads as revisits; report the archives."""
    warc.register(spark)
    target = new_folder(spark, "archive")
    pages = table(spark, folder, "pages").withColumn(
        "payload", F.coalesce("html", F.lit("")).cast("binary"))
    digests = written(pages.select("page_id", F.unhex(F.sha1("payload")).alias("sha1")), "digests")
    repeated = written(digests.groupBy("sha1").agg(F.min("page_id").alias("first"),
                                                   F.count("*").alias("pages"))
                       .filter("pages > 1").drop("pages"), "repeated")
    revisits = written(digests.join(repeated, "sha1").filter("page_id <> first")
                       .select("page_id", "first"), "revisits")
    page_urn = F.lit("urn:page:")
    (pages.join(revisits, "page_id", "left")
     .select(F.concat(page_urn, "page_id").alias("record_id"),
             F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
             F.col("url").alias("target_uri"), F.lit(ARCHIVE_DATE).alias("date"),
             F.concat(page_urn, "first").alias("refers_to"),
             F.lit(None).cast("string").alias("payload_digest"),
             F.length("payload").cast("long").alias("payload_bytes"), "payload")
     .write.format("warc").mode("append").save(target))
    number = F.element_at(F.split("record_id", ":"), -1).cast("long")
    return spark.read.format("warc").load(target).select(
        number.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.element_at(F.split("refers_to", ":"), -1).cast("long").alias("refers_to"), "target_uri")


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of all but the held-out fifth."""
    docs = table(spark, folder, "documents")
    scores = fluency.score(docs, fifth() != 1, ORDER)
    return scores.select("doc_id", (fifth() == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every vector."""
    return whitening.whitened(table(spark, folder, "embeddings"), WHITE_COMPONENTS)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document cut at lines with its middle moved to the end, and of it restored."""
    moved = infill.infill(table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256)
                        .alias("restored_sha256"))
