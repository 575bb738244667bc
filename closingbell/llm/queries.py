"""Each operator over a whole table of a data folder, with its results as one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm import (centroids, language_id, license_scan, merkle, personal_data, quality_votes, secret_scan,
                             sentencepiece_codec, sharding, simhash, source_mix, vector_index, warc)
from closingbell.llm.spans import base_digest, count_kind, written
from closingbell.session import checkpoint_root, scratch_path
from closingbell.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and whole texts of the documents, empty for null."""
    return read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    both = sentencepiece_codec.tokenized(_texts(spark, data_dir), sentencepiece_codec.read_model())
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where each stands."""
    found = _texts(spark, data_dir).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
                        base_digest(F.col("found")).alias("base_sha256"), written(F.col("found")).alias("spans"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence from end to end, by the digest of their normalised text."""
    return license_scan.identified(_texts(spark, data_dir))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where each stands."""
    found = _texts(spark, data_dir).select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
                        base_digest(F.col("found")).alias("base_sha256"), written(F.col("found")).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether its quality suffices."""
    checkpoint_root(spark)
    measured = quality_votes.measured(_texts(spark, data_dir)).select("doc_id", "measures").checkpoint()
    kinds = quality_votes.estimate(measured.select(quality_votes.votes(F.col("measures")).alias("votes")))
    return quality_votes.judged(measured, kinds).select("doc_id", "measures.*", "base_failed", "good_probability", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors to every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_index.nearest(vectors, vectors.filter(F.col("id") % 50 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the least id of its group of near duplicates."""
    checkpoint_root(spark)
    marked = _texts(spark, data_dir).select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")).checkpoint()
    groups = simhash.near_duplicate_groups(marked).select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    checkpoint_root(spark)
    sized = (read_table(spark, data_dir, "documents")
             .select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")).checkpoint())
    mixed = source_mix.mixed(sized, source_mix.plan_mix(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then list the records that the archives hold."""
    archives = warc.write_pages(read_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "verified")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from those outside a held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.learn(documents.filter(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, for 40 shards of nearly equal bytes."""
    checkpoint_root(spark)
    data = sharding.text_bytes(F.col("text"))
    rows = read_table(spark, data_dir, "documents").select(
        F.struct("doc_id", (F.length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")).alias("row"),
        F.xxhash64(data).alias("text_hash")).select("row", "row.size", "text_hash").checkpoint()
    return sharding.sharded(rows, 40).select("row.*", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                                             F.lit(None).cast("int").alias("grown_shard"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which a seventh of them is altered."""
    count = F.col("n_chars")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = lambda n_chars: merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    rows = read_table(spark, data_dir, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf(count).alias("leaf"),
        F.when(altered & count.isNotNull(), leaf(count + 1)).alias("altered"))
    proofs = merkle.manifest(rows.select("tree", "id", "leaf", F.coalesce("altered", "leaf").alias("presented")))
    return proofs.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, with the inertia of each cluster and of all."""
    checkpoint_root(spark)
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found, centres = centroids.clustered(vectors)
    found = found.checkpoint()
    digests = spark.createDataFrame([(i, ",".join(map(str, centre))) for i, centre in enumerate(centres)],
                                    "cluster int, components string")
    # One row a cluster.
    sums = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
            .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(digests, "cluster"))
    return (found.join(F.broadcast(sums), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("components", 256).alias("centroid_sha256")))
