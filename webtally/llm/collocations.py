"""Collocations: phrases whose words stand together more often than chance.

A phrase is frequent only if all phrases within it are. Single words are counted first, then short phrases of
frequent words by hash alone. That gives a bit filter of bounded size: false hits cost counting, never a wrong
result. The last pass over the texts counts only phrases that can be frequent. Its tasks count in a HAT-trie and
give away its subtrees as sorted runs, which are merged in partitions by the phrases' first two words.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.bit_filter import MOST_BITS, BitFilter, filter_of
from webtally.llm.phrase_trie import LIMIT, PhraseTrie
from webtally.llm.text_batches import text_blocks
from webtally.operators.ranking import top_k_per_group
from webtally.sources.workspace import run_folder, write_parquet

#: Words of a phrase at most, occurrences of one at least, and phrases returned per language.
LONGEST, FREQUENT, TOP = 5, 100, 2000
#: Phrases of up to so many words are first counted by hash, with about so many in one place.
HASHED, CELL_LOAD = 3, 8
#: Places that are summed together, and places that a task holds before it gives them away.
BLOCK, HELD_PLACES = 1 << 16, 1 << 22
#: Language of texts without one.
UNKNOWN = "und"

_BREAK = b"."
#: Characters that end a piece of text, all turned into line feeds.
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_RUNS = "lang string, phrase string, n bigint"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a `.` wherever a piece of text ends."""
    return (text or "").encode().lower().translate(_PIECES).replace(b"\n", b" . ").split() + [_BREAK]


def _words_by_language(batches):
    """Runs of texts as (language, words)."""
    for block in text_blocks(batches, "text", 4 << 20):
        held: dict[str, list[bytes]] = {}
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist(), strict=True):
            held.setdefault(lang, []).extend(split_words(text))
        yield from held.items()


def _run(lang: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    texts = pa.array(phrases, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), texts, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _count_words(batches):
    """Runs of single words; the empty phrase stands for all words of a language."""
    held: dict[str, Counter] = {}

    def runs():
        for lang, own in held.items():
            del own[_BREAK]
            own[b""] = own.total()
            yield _run(lang, list(own), list(own.values()))

    for lang, words in _words_by_language(batches):
        held.setdefault(lang, Counter()).update(words)
        if sum(map(len, held.values())) > LIMIT:
            yield from runs()
            held.clear()
    yield from runs()


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def extend_hash(phrase, word):
    """Hash of a phrase with one more word, from the hashes of both; also for arrays."""
    return phrase * np.uint64(0x9E3779B97F4A7C15) + word


def _frequent_words(words: DataFrame) -> BitFilter:
    @F.arrow_udf("bigint")
    def hashed(langs: pa.Array, texts: pa.Array) -> pa.Array:
        own = {lang: np.uint64(word_hash(lang.encode())) for lang in langs.unique().to_pylist()}
        first = np.fromiter(map(own.__getitem__, langs.to_pylist()), np.uint64, len(langs))
        return pa.array(extend_hash(first, np.fromiter((word_hash(text.encode()) for text in texts.to_pylist()), np.uint64, len(texts))).view(np.int64))

    return filter_of(words.select(hashed("lang", "phrase").alias("hash")), MOST_BITS)


class Words(dict):
    """Numbers of a language's frequent words, from 1; 0 for others, of which the latest are held."""

    def __init__(self, lang: str, frequent: BitFilter):
        super().__init__({_BREAK: 0})
        self.lang, self.frequent = np.array([word_hash(lang.encode())], np.uint64), frequent
        self.texts, self.hashes = [b""], [0]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self) > len(self.texts) + LIMIT:
            self.clear()
            self.update({text: number for number, text in enumerate(self.texts) if number})
            self[_BREAK] = 0
        new = list(set(words).difference(self))
        hashes = np.fromiter(map(word_hash, new), np.uint64, len(new))
        frequent = self.frequent.has(extend_hash(self.lang, hashes))
        self.update(dict.fromkeys(new, 0))
        for at in np.flatnonzero(frequent):
            self[new[at]] = len(self.texts)
            self.texts.append(new[at])
            self.hashes.append(int(hashes[at]))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _phrases(vocabulary: Words, numbers: np.ndarray, longest: int):
    """For 2 to `longest` words: the length, the hash of the phrase from each place, and whether its words are all frequent."""
    hashes = np.array(vocabulary.hashes, np.uint64)[numbers]
    phrase, able = extend_hash(vocabulary.lang, hashes), numbers > 0
    for length in range(2, longest + 1):
        phrase, able = extend_hash(phrase[:-1], hashes[length - 1 :]), able[:-1] & able[1:]
        yield length, phrase, able


def _frequent_phrases(texts: DataFrame, words: BitFilter, total: int, frequent: int, longest: int) -> BitFilter:
    """A filter of the phrases of 2 to `longest` words that can be frequent, for texts of `total` words.

    Phrases are counted by the last bits of their hash alone, which takes two bytes for each instead of its text.
    """
    bits = min(MOST_BITS, 1 << max(10, (total * (longest - 1) // CELL_LOAD).bit_length()))
    blocks = np.arange(max(1, bits // BLOCK) + 1) * BLOCK

    def places(batches):
        known: dict[str, Words] = {}
        held, size = [], 0
        for lang, text in _words_by_language(batches):
            vocabulary = known.setdefault(lang, Words(lang, words))
            for _, phrase, able in _phrases(vocabulary, vocabulary.numbers(text), longest):
                held.append((phrase[able] & np.uint64(bits - 1)).astype(np.uint32))
                size += len(held[-1])
            if size > HELD_PLACES:
                yield by_block(held)
                held, size = [], 0
        if size:
            yield by_block(held)

    def by_block(held):
        place, n = np.unique(np.concatenate(held), return_counts=True)
        place = np.repeat(place, np.minimum(n, frequent))  # more would not change which ones are frequent
        ends = (2 * np.searchsorted(place, blocks)).astype(np.int32)
        data = (place % BLOCK).astype(np.uint16)
        found = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), found], names=["block", "places"])

    def add(group: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(group.column("places").to_pylist()), np.uint16)
        full = np.packbits(np.bincount(data, minlength=BLOCK) >= frequent, bitorder="little")
        return pa.table({"block": group.column("block")[:1], "bits": pa.array([full.tobytes()], pa.binary())})

    found = texts.mapInArrow(places, "block bigint, places binary").groupBy("block").applyInArrow(add, "block bigint, bits binary").toArrow()
    cells = np.zeros((len(blocks) - 1, BLOCK // 32), np.uint32)
    for block, full in zip(found.column("block").to_pylist(), found.column("bits").to_pylist(), strict=True):
        cells[block] = np.frombuffer(full, "<u4")
    return BitFilter(cells.ravel(), bits)


def _phrase_counter(words: BitFilter, phrases: BitFilter, hashed: int, longest: int):
    """A function for tasks that gives runs of the phrases of 2 to `longest` words which can be frequent.

    `phrases` knows those of up to `hashed` words.
    """

    def count(batches):
        known: dict[str, Words] = {}
        tries: dict[str, PhraseTrie] = {}
        for lang, texts in _words_by_language(batches):
            if lang not in known:
                known[lang], tries[lang] = Words(lang, words), PhraseTrie()
            vocabulary = known[lang]
            numbers, shorter = vocabulary.numbers(texts), None
            for length, phrase, able in _phrases(vocabulary, numbers, longest):
                if shorter is not None:
                    able = shorter[:-1] & shorter[1:]
                if length <= hashed:
                    able[able] = phrases.has(phrase[able])
                starts, shorter = np.flatnonzero(able), able
                found = Counter(zip(*[numbers[starts + n].tolist() for n in range(length)], strict=True))
                yield from spelled(lang, vocabulary, tries[lang].add(found.items()))
            while sum(trie.size for trie in tries.values()) > LIMIT:  # many languages in one task
                largest = max(tries, key=lambda name: tries[name].size)
                yield from spelled(largest, known[largest], tries[largest].spill())
        for lang, trie in tries.items():
            yield from spelled(lang, known[lang], trie.spill())

    def spelled(lang, vocabulary, runs):
        """Sorted runs with their words instead of numbers, many runs in one batch."""
        texts, phrases, counts = vocabulary.texts, [], []
        for run in runs:
            phrases += [b" ".join([texts[n] for n in phrase]) for phrase, _ in run]
            counts += [n for _, n in run]
            if len(counts) > 50_000:
                yield _run(lang, phrases, counts)
                phrases, counts = [], []
        if counts:
            yield _run(lang, phrases, counts)

    return count


def _merge(runs: DataFrame) -> DataFrame:
    """Phrases with the sum of their counts over all runs; those with the same first two words meet in one partition."""
    keyed = runs.withColumn("beginning", F.hash(F.substring_index("phrase", " ", 2))).repartition("lang", "beginning")
    return keyed.groupBy("lang", "beginning", "phrase").agg(F.sum("n").alias("n")).drop("beginning")


def count_phrases(docs: DataFrame, folder: str, frequent: int = FREQUENT, longest: int = LONGEST,
                  lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Frequent phrases of 1 to `longest` words per language: lang, phrase, n and the number of words.

    The empty phrase, of no words, has the number of all words as its n. Tables are written under `folder`.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    single = write_parquet(_merge(texts.mapInArrow(_count_words, _RUNS)).where((F.col("n") >= frequent) | (F.col("phrase") == "")), f"{folder}/words")
    words = _frequent_words(single.where("phrase <> ''"))
    total = single.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
    hashed = min(HASHED, longest)
    runs = texts.mapInArrow(_phrase_counter(words, _frequent_phrases(texts, words, total, frequent, hashed), hashed, longest), _RUNS)
    longer = write_parquet(_merge(runs).where(F.col("n") >= frequent), f"{folder}/phrases")
    return single.withColumn("words", F.expr("IF(phrase = '', 0, 1)")).union(longer.withColumn("words", F.size(F.split("phrase", " "))))


def _first_words(count: str) -> Column:
    """So many first words of the phrase, or last ones for a negative number."""
    return F.expr(f"substring_index(phrase, ' ', {count})")


def _whole_quotient(numerator: Column, denominator: Column) -> Column:
    return ((numerator - numerator % denominator) / denominator).cast("bigint")


def collocations(docs: DataFrame, top: int = TOP, frequent: int = FREQUENT, longest: int = LONGEST,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to `longest` words within one piece of text and a >= `frequent` occurrences. Cut after one of
    its words, it has parts that occur l and r times among n words; the score 1000*a*n/(l*r), rounded down, is that of the
    lowest cut, the first one at a tie. Phrases that occur only within a longer one are left out. A missing language is `und`; null texts
    are empty. Each row of `docs` counts for itself; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    counted = count_phrases(docs, folder, frequent, longest, lang_col, text_col)
    totals = write_parquet(counted.where("words = 0").select("lang", F.col("n").alias("total")), f"{folder}/totals")
    phrases = counted.where("words > 0")
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")

    # A longer phrase that occurs as often leaves one with just one more word that does.
    inner = F.explode(F.array(_first_words("words - 1"), _first_words("1 - words")))
    within = candidates.where("words > 2").select("lang", inner.alias("phrase"), F.col("a").alias("outer")).groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    standing = candidates.join(within, ["lang", "phrase"], "left").where("outer IS NULL OR outer < a").drop("outer")

    cuts = standing.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _first_words("cut").alias("left"), _first_words("cut - words").alias("right")
    )
    parts = phrases.select("lang", "phrase", "n")
    joined = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "total", "l", "r")}
    score = _whole_quotient(exact["a"] * 1000 * exact["total"], exact["l"] * exact["r"])
    lowest = joined.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    scored = lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    best = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
