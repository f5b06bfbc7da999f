"""Near-duplicate documents: DartMinHash signatures, a banded join and an exact check of each link.

Documents are weighted sets of five-word shingles (the weight is the number of occurrences), compared
by weighted Jaccard similarity. Documents with equal sets are one content from the start, so a large
group of copies costs one entry. Contents that agree in a whole band of their signatures share a
bucket. Any two contents that share a bucket are compared, unless links found before already put them
in one class: such a pair could not change the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.bit_filter import filter_of
from webtally.llm.components import connected_components
from webtally.llm.dart_minhash import bands, signatures
from webtally.llm.shingles import mix, shingle_sets
from webtally.llm.text_batches import id_and_text, text_blocks
from webtally.sources.workspace import run_folder, write_parquet

#: Coordinates per signature and bands they form: two documents of similarity 0.8 share no band once in 14,000 times.
COORDINATES, BANDS = 120, 24
SIMILARITY = 0.8
#: Shingles that one task compares at a time; larger groups are dealt to several tasks. A text counts as `TEXT_LOAD` more.
PART_LOAD, TEXT_LOAD = 1 << 20, 256
#: Texts of a large group that each of its parts holds, on average, so that links join the parts.
COMMON_TEXTS = 64
#: Text bytes whose shingles a task builds at a time; its work arrays take many times as much.
SET_BYTES = 256 << 10
#: Cells in which shingles are counted to tell common from rare ones.
CELLS = 1 << 20


def _copies(element: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One distinct value per occurrence of an element, so that plain set sizes count weights; and its element."""
    member = np.repeat(np.arange(len(element)), count)
    number = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
    return mix(element[member] ^ (number.astype(np.uint64) << np.uint64(44))), member


def _weighted_sets(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, element and count of each text's shingles, then row and value of each occurrence, and the texts' contents."""
    row, element, count = shingle_sets(texts)
    values, member = _copies(element, count)
    content = np.zeros(len(texts), np.uint64)
    np.add.at(content, row[member], mix(values))
    return row, element, count, row[member], values, mix(content).view(np.int64)


def document_signatures(texts: DataFrame) -> DataFrame:
    """doc_id, content (hash of the weighted set; null without words), the set's size and the signature's bands."""

    def sign(batches):
        for batch in text_blocks(batches, "text", SET_BYTES):
            row, element, count, owner, _, content = _weighted_sets(batch.column("text"))
            size = np.bincount(owner, minlength=batch.num_rows)
            hashed = bands(signatures(row, element, count.astype(np.float64), batch.num_rows, COORDINATES), BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, mask=size == 0), pa.array(size.astype(np.int64)),
                 pa.FixedSizeListArray.from_arrays(hashed.ravel(), BANDS).cast(pa.list_(pa.int64()))],
                names=["doc_id", "content", "size", "bands"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {id_type}, content bigint, size bigint, bands array<bigint>")


def possibly_named(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Every text whose doc_id is among `ids`, and few others, found without a shuffle of the texts."""
    named = filter_of(ids.select(F.xxhash64("doc_id").alias("hash")))

    @F.arrow_udf("boolean")
    def may_be(hashes: pa.Array) -> pa.Array:
        return pa.array(named.has(hashes.to_numpy()))

    return texts.where(may_be(F.xxhash64("doc_id")))


def _sets(texts: DataFrame) -> DataFrame:
    """The shingles of each `content` as an array of 32-bit values, one for each occurrence.

    A text that is not of the content it came with (its id has several texts) is left out.
    """

    def gather(batches):
        for batch in text_blocks(batches, "text", SET_BYTES):
            *_, owner, values, content = _weighted_sets(batch.column("text"))
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.ListArray.from_arrays(ends, values.astype(np.uint32).view(np.int32))], names=["content", "shingles"]
            )
            yield found.filter(pa.array(content == batch.column("content").to_numpy()))

    return texts.mapInArrow(gather, "content bigint, shingles array<int>")


def similar_pairs(sets: list[np.ndarray], classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all `classes` (one per set) which any similar pair joins.

    Sets are compared with all others, some at a time, until those left are all in one class.
    """
    count, size = len(sets), np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    member, holders = np.repeat(np.arange(count), size), np.bincount(element)
    # Common elements are counted by a matrix product, rare ones through lists of the sets that hold them.
    common, rare = holders > max(1, count // 8), (holders > 1) & (holders <= count // 8)
    table = np.zeros((count, np.count_nonzero(common)), np.float32)
    chosen = common[element]
    table[member[chosen], (np.cumsum(common) - 1)[element[chosen]]] = 1
    chosen = rare[element]
    element, member = element[chosen], member[chosen]
    own = np.searchsorted(member, np.arange(count + 1))
    holder, holders = member[np.argsort(element, kind="stable")], np.where(rare, holders, 0)
    first = np.cumsum(holders) - holders
    label, waiting, links = np.unique(classes, return_inverse=True)[1], np.ones(count, bool), []
    while len(rows := np.flatnonzero(waiting & (label != np.bincount(label).argmax()))[:64]):
        waiting[rows] = False
        both = (table[rows] @ table.T).astype(np.float64)
        for k, i in enumerate(rows):
            held = element[own[i] : own[i + 1]]
            n = holders[held]
            at = np.arange(n.sum()) + np.repeat(first[held] - np.cumsum(n) + n, n)
            both[k] += np.bincount(holder[at], minlength=count)
        alike = both >= similarity * (size[rows][:, None] + size - both)
        for k in np.flatnonzero((alike & (label[rows][:, None] != label)).any(axis=1)):
            others = np.flatnonzero(alike[k] & (label != label[rows[k]]))
            joined, at = np.unique(label[others], return_index=True)
            links += [(int(rows[k]), int(j)) for j in others[at]]
            label[np.isin(label, joined)] = label[rows[k]]
    return links


def _links(dealt: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (`a`, `b`) between classes (`root`) of the contents dealt to the same `leader` and `part`."""

    def compare(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        found = similar_pairs([values[i:j] for i, j in zip(ends, ends[1:])], group.column("root").to_numpy(), similarity)
        content = group.column("content").to_numpy()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": content[a], "b": content[b]})

    together = dealt.select("leader", "part", "content", "root").join(sets, "content")
    return together.groupBy("leader", "part").applyInArrow(compare, "a bigint, b bigint")


def _holders(sets: DataFrame) -> np.ndarray:
    """Roughly how many of `sets` hold a shingle, by the shingle's last bits."""

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("shingles").flatten().to_numpy() & (CELLS - 1), minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    counted = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(CELLS, np.int64)  # at most CELLS rows were counted
    holders[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    return holders


def rare_shingle_groups(rooted: DataFrame, sets: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Smaller groups in which all similar members of a group (`leader`) that are of different classes (`root`) still meet.

    With the shingles of every set in one order, rare ones first, two similar sets share one among their first:
    the smaller set among its first ninth, the larger among its first fifth (for a similarity of 0.8). So only
    members that share such a shingle are kept together. What a template gives to all its texts comes last.
    """
    apart = rooted.groupBy("leader").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b").select("leader")
    members = write_parquet(rooted.join(apart, "leader", "left_semi").select("leader", "content", "root", "load"), f"{folder}/apart")
    needed = sets.join(members.select("content", "root").distinct(), "content")
    holders = _holders(needed)

    def first_shingles(batches):
        for batch in batches:
            shingles = batch.column("shingles")
            size, values = shingles.value_lengths().to_numpy(), shingles.flatten().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            values = values[np.lexsort((values, holders[values & (CELLS - 1)], owner))]
            place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            larger, smaller = (size + 1 - np.ceil(share * size - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
            kept = place < larger[owner]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(pa.array(owner[kept])) for name in ("content", "root")),
                 pa.array(values[kept]), pa.array((place < smaller[owner])[kept])],
                names=["content", "root", "shingle", "early"],
            )

    schema = "content bigint, root bigint, shingle int, early boolean"
    first = write_parquet(needed.mapInArrow(first_shingles, schema), f"{folder}/rare-shingles")
    crossing = [F.min("root").alias("a"), F.max("root").alias("b"), F.bool_or("early").alias("early")]
    # Most shingles are of one class only and go before anything is joined.
    useful = write_parquet(first.groupBy("shingle").agg(*crossing).where("early AND a <> b").select("shingle"), f"{folder}/useful-shingles")
    keyed = members.join(first.join(useful, "shingle", "left_semi").drop("root"), "content")
    heads = keyed.groupBy("leader", "shingle").agg(F.min("content").alias("head"), *crossing).where("early AND a <> b").select("leader", "shingle", "head")
    # As with buckets, those with the same smallest content form one group.
    together = keyed.join(heads, ["leader", "shingle"]).select(F.xxhash64("leader", "head").alias("leader"), "content", "root", "load")
    return write_parquet(together.distinct(), f"{folder}/rare-groups")


def content_classes(signed: DataFrame, texts: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame:
    """The class (`root`) of every `content` that is similar enough to another one.

    Buckets with the same smallest content, their leader, form one group, so that contents which share
    many buckets meet once. A group that one task can hold is compared there. A larger one is dealt to
    parts that have some texts in common, which joins most of a large class. Members still in different
    classes then meet in smaller groups around their rare shingles. Should one of these exceed a task too, every
    part of its largest class meets every part of the others, and these meet each other.
    """
    contents = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    members = contents.select("content", "doc_id", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("band", "bucket").agg(F.min("content").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    load = (F.col("size") + TEXT_LOAD).alias("load")
    groups = write_parquet(
        members.join(shared, ["band", "bucket"]).select("leader", "content", "doc_id", load).distinct(), f"{folder}/groups"
    )
    involved = write_parquet(groups.select("content", "doc_id").distinct(), f"{folder}/involved")
    # Written first, as a task that filters texts and builds their sets at once would keep two Python workers.
    named = write_parquet(possibly_named(texts, involved), f"{folder}/named")
    sets = write_parquet(_sets(named.join(involved, "doc_id").select("content", "text")), f"{folder}/sets")
    large = write_parquet(
        groups.groupBy("leader").agg(F.ceil(F.sum("load") / PART_LOAD).alias("parts"), F.count(F.lit(1)).alias("n")).where("parts > 1"),
        f"{folder}/large",
    )
    place = F.xxhash64("content", "leader")
    in_all = F.pmod(F.xxhash64(place), F.col("n")) < COMMON_TEXTS
    parts = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).when(in_all, F.expr("sequence(0L, parts - 1)"))
    dealt = groups.join(large, "leader", "left").withColumn("part", F.explode(parts.otherwise(F.array(F.pmod(place, "parts")))))
    links = write_parquet(_links(dealt.withColumn("root", F.col("content")), sets, similarity), f"{folder}/links")
    classes = connected_components(links, f"{folder}/classes").toDF("content", "root")
    if large.isEmpty():
        return classes
    rooted = groups.join(large, "leader").join(classes, "content", "left").withColumn("root", F.coalesce("root", "content"))
    rooted = rare_shingle_groups(rooted, sets, folder, similarity)
    largest = (
        rooted.groupBy("leader", "root").agg(F.sum("load").alias("load"))
        .groupBy("leader").agg(F.max(F.struct("load", "root")).alias("top"), F.sum("load").alias("load")).where("load > top.load")
        .select("leader", F.col("top.root").alias("top"), F.ceil(F.col("top.load") / PART_LOAD).alias("tops"),
                F.ceil((F.col("load") - F.col("top.load")) / PART_LOAD).alias("others"))
    )
    own = rooted.join(write_parquet(largest, f"{folder}/largest"), "leader").withColumn("own", F.pmod(place, F.when(F.col("root") == F.col("top"), F.col("tops")).otherwise(F.col("others"))))
    crossing = F.expr("""CASE WHEN root = top THEN transform(sequence(0L, others - 1), o -> struct(own AS x, o AS y))
        ELSE concat(transform(sequence(0L, tops - 1), t -> struct(t AS x, own AS y)),
                    transform(filter(sequence(0L, others - 1), o -> o <> own), o -> struct(-1 - least(o, own) AS x, greatest(o, own) AS y))) END""")
    further = write_parquet(_links(own.withColumn("part", F.explode(crossing)), sets, similarity), f"{folder}/further-links")
    return connected_components(links.union(further), f"{folder}/all-classes").toDF("content", "root")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, class_id, class_size and kept.

    Documents are in one class if a chain of links of at least `similarity` joins them. `class_id` is
    the smallest doc_id of the class, and that document is kept. A text without words (null or empty,
    for example) is like no other and forms its own class. Rows repeated with the same id share one
    decision; other columns of `docs` are ignored.
    """
    folder = run_folder(docs.sparkSession, "near_dedup")
    texts = id_and_text(docs, id_col, text_col)
    signed = write_parquet(document_signatures(texts), f"{folder}/signatures")
    classes = content_classes(signed, texts, folder, similarity)
    contents = signed.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    rooted = contents.join(classes, "content", "left").withColumn("root", F.coalesce("root", "content"))
    totals = rooted.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    class_of = rooted.join(totals, "root").select("content", "class_id", "class_size")
    out = signed.select("doc_id", "content").join(class_of, "content", "left")
    class_id = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return out.select(
        "doc_id", class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )
