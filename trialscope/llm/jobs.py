"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import (
    byte_model,
    decontaminate,
    lexical,
    line_dedup,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    token_files,
    url_filter,
    warc,
    whitening,
)
from trialscope.llm.storage import written
from trialscope.llm.tokens import default_tokenizer
from trialscope.sources.tables import new_run_dir, read_table

#: Quality from which a document is good enough to train on.
GOOD = 0.7
#: Hosts and paths to keep pages from, or not to.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Vector entries are compared in steps of 1/64, as whole numbers above zero.
STEPS, OFFSET = 64, 1_000_000


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later occurrences of passages that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, named by its smallest doc_id."""
    classes = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark items, and which items were found."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer(), length=1024, end=0)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit(quality.labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), model.scorer(F.col("text")).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the regular forms."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model and under word counts, learnt from six sevenths of the ids."""
    learns = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, F.lit(True))
    scored = byte_model.scores(read_table(spark, tables_dir, "documents").select("doc_id", "text", learns.alias("learns")))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a web archive of all pages holds for each page, read back from the archive's files."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_warc(spark, path, payloads=False).where("problem is null")

    def page(name: str):
        return F.regexp_extract(name, r"page:(-?\d+)", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of each document's ids in the corpus' token files, read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, default_tokenizer(), end=2)
    return token_files.with_checksums(token_files.read_tokens(spark, path)).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    judge = url_filter.load(spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).judge
    url = F.col("url")
    pages = read_table(spark, tables_dir, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"))
    return pages.withColumn("judged", judge(F.col("host"), F.col("path"))).select("page_id", "host", "path", "judged.*")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark").select("item_id", "text"), k=50)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, a row for each, with figures to check them by.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    vectors = read_table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    vectors = written(vectors.select("vec_id", steps.alias("vector")), "vectors")
    size = whitening.commonest_length(vectors)
    vectors = vectors.where(F.size("vector") == size)
    model = whitening.fit(vectors, components=32)
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    n = F.lit(sums[0].n if sums else 0).cast("long")
    totals = F.array(*[F.lit(r.total).cast("long") for r in sums])
    apart = F.zip_with("vector", totals, lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    rows = vectors.select("vec_id", n.alias("n"), deviation.alias("deviation"), F.posexplode(model.apply(F.col("vector"))).alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )
