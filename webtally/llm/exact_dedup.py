"""Exact deduplication through an extendible-hash index kept as shared files.

A text's 64-bit hash is its key. The leading bits of the keys form a directory of slots; the
directory doubles, and overfull buckets split, until every bucket holds a bounded number of keys.
Different texts with equal keys form a chain inside their bucket and are told apart by their bytes.
The index has one entry per distinct text and is written by bucket, each bucket by the task that owns
it. Everything is DataFrame operations; copies are combined before each shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.text_batches import id_and_text
from webtally.sources.workspace import run_folder, write_parquet

#: Keys that a bucket holds before it splits.
BUCKET_KEYS = 50_000
#: Bits of a key that the directory may use at most, so that it always fits in memory.
MAX_DEPTH = 20


def directory_depth(rows: int, bucket_keys: int = BUCKET_KEYS) -> int:
    """Leading key bits that tell buckets apart for up to `rows` keys, with four to spare for uneven ones."""
    return min(MAX_DEPTH, (rows // bucket_keys).bit_length() + 4)


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def bucket_directory(keys: DataFrame, depth: int, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Directory of an extendible hash: slot (leading `depth` bits of a key) and its bucket.

    `keys` has one row per distinct `key`. A slot belongs to the bucket of the fewest leading bits
    whose keys fit in `bucket_keys`. Slots without keys have no row.
    """
    slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).count()
    # A bucket of depth d is all slots that share their first d bits.
    depths = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    prefix = F.expr(f"shiftright(slot, {depth} - depth)")
    levels = slots.select("slot", "count", depths).withColumn("bucket", prefix)
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("count").alias("n"), F.collect_list("slot").alias("slots"))
    return (
        fitting.where((F.col("n") <= bucket_keys) | (F.col("depth") == depth))
        .select(F.explode("slots").alias("slot"), "depth", "bucket")
        .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b"))
        .select("slot", F.format_string("%d-%d", "b.depth", "b.bucket").alias("bucket"))
    )


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the
    largest id is kept. Rows repeated with the same id share one decision; null ids are kept only
    where a text has no other id. Other columns of `docs` are ignored.

    The directory and the buckets are written to a new folder. A bucket has one entry per distinct text,
    and every row looks its text up in its own bucket.
    """
    folder = run_folder(docs.sparkSession, "exact_dedup")
    depth = directory_depth(docs.count(), bucket_keys)
    text = F.coalesce("text", F.lit("")).alias("text")
    keyed = id_and_text(docs, id_col, text_col).select("doc_id", text, F.xxhash64(text).alias("key")).withColumn("slot", _slot(F.col("key"), depth))
    # The directory has at most 2 ** MAX_DEPTH rows.
    directory = F.broadcast(write_parquet(bucket_directory(keyed.select("key").distinct(), depth, bucket_keys), f"{folder}/directory"))
    placed = keyed.join(directory, "slot")
    entries = (
        # Grouping by the text itself compares bytes within a chain of equal keys.
        placed.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries.repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(f"{folder}/buckets")
    index = docs.sparkSession.read.schema(entries.schema).parquet(f"{folder}/buckets")
    rows = placed.select("doc_id", "bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
