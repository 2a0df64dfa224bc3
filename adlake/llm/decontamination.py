"""Finding benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders, one for each run of a
type, so that a name of two words can replace one of one word; other words lose case and outer punctuation.
A document leaks an item when windows of template words agree, in one place of the document, for enough of
the item, and when the values behind the placeholders map consistently: the same value of the item always
became the same value of the document. Words added or left out move the rest of the item along by a few
places, which still counts as one place. Short items have shorter windows, so that one other word doesn't
touch most of them. An item of fewer than eight words is one window, and found only if its values are the same
too, since its template may be common speech. In scripts without spaces, each character counts as a word.

Only documents that can match are reduced to templates: the longest plain word of every window of an item
is its anchor, and a document that matches a window holds its anchor.

Defined cases: null and empty texts match nothing; items made of placeholders mostly cannot be recognised, and those
of a word or two are found wherever these stand together; repeated rows of an id are reported once; documents without an id are not
reported; an empty table on either side gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.storage import new_folder, small_side
from adlake.llm.words import SPACE_CHARS

WINDOW, SHORT_WINDOW = 8, 4
#: From this many words on, half of an item's long windows are left when one word in its middle is replaced.
LONG_ITEM = 3 * WINDOW - 1
#: Blocks of scripts that don't put spaces between words: Thai and Lao, Burmese, Khmer, Japanese syllables, Han characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: All of them lie here; one range is quick to rule out for most texts.
BEYOND = r"[\u0E00-\x{10FFFF}]"
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg ton tons lb lbs pound pounds oz ounce ounces "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years mph kmh percent dollar dollars cent cents euro euros usd eur degree degrees celsius fahrenheit"
).split()


def spaced(text: Column) -> Column:
    """``text`` with the characters of unspaced scripts set apart."""
    return F.when(text.rlike(BEYOND), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)


def template(text: Column) -> Column:
    """Array of (word, value) of a text: a plain word with a null value, or a placeholder and its value.

    Each step maps the array of the step before, so no step looks up other elements of the whole text.
    """
    tokens = F.filter(F.split(spaced(text), f"[{SPACE_CHARS}]+"), lambda t: t.rlike(r"[\p{L}\p{N}]"))
    before = F.concat(F.array(F.lit(".")), tokens)
    pairs = F.filter(F.arrays_zip(tokens.alias("token"), before.alias("before")), lambda p: p["token"].isNotNull())
    # A capital opens a sentence after an end mark, and is part of a name elsewhere.
    cores = F.transform(
        pairs,
        lambda p: F.struct(
            F.regexp_replace(p["token"], r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("core"),
            p["before"].rlike(r"[.!?:]\W*$").alias("opens"),
        ),
    )
    kinds = F.transform(
        cores,
        lambda c: F.struct(
            F.lower(c["core"]).alias("word"),
            F.when(c["core"].rlike(r"^\p{N}[\p{N}.,]*$"), "<number>")
            .when(F.lower(c["core"]).isin(UNITS), "<unit>")
            .when(~c["opens"] & c["core"].rlike(r"^\p{Lu}.*\p{Ll}"), "<name>")
            .alias("kind"),
        ),
    )
    # Runs are joined in one string, where tab, line feed and form feed are free: words hold no white space.
    lines = F.transform(
        kinds,
        lambda k: F.concat(
            F.coalesce(k["kind"], k["word"]), F.lit("\t"), F.when(k["kind"].isNotNull(), k["word"]).otherwise("")
        ),
    )
    continued = F.regexp_replace(F.array_join(lines, "\n"), r"(<[a-z]+>)\t([^\n]*)(?=\n\1\t)", "$1\t$2\f")
    joined = F.split(F.regexp_replace(continued, r"\f\n<[a-z]+>\t", " "), "\n")
    return F.transform(
        F.filter(joined, lambda line: line != ""),
        lambda line: F.struct(
            F.substring_index(line, "\t", 1).alias("word"),
            F.nullif(F.substring_index(line, "\t", -1), F.lit("")).alias("value"),
        ),
    )


def template_windows(texts: DataFrame, key: str, lengths: Column) -> DataFrame:
    """Windows of the templates of ``texts`` (key, text): key, n_words of the text, place, length, hash, values and plain words.

    ``lengths`` is the array of window lengths for a text of ``n_words`` template words, ``unspaced`` or not. A window needs plain
    words for at least half of its length.
    """
    reduced = texts.select(key, template(F.col("text")).alias("words"), F.col("text").rlike(UNSPACED).alias("unspaced"))
    # Windows are built side by side, so that a row holds one window and not all words of its text.
    shifted = [F.slice("words", F.lit(k + 1), F.size("words")).alias(f"w{k}") for k in range(WINDOW)]
    windows = reduced.select(
        key, "unspaced", F.size("words").alias("n_words"), F.posexplode(F.arrays_zip(*shifted)).alias("place", "at")
    )
    windows = windows.select(
        key, "n_words", "place", F.array(*(f"at.w{k}" for k in range(WINDOW))).alias("w"), F.explode(lengths).alias("length")
    )
    # The last places of a text have room for short windows only.
    windows = windows.where(F.get("w", F.col("length") - 1).isNotNull())
    windows = windows.select(key, "n_words", "place", "length", F.slice("w", F.lit(1), F.col("length")).alias("w"))
    plain = F.transform(F.filter("w", lambda x: x["value"].isNull()), lambda x: x["word"])
    return windows.select(
        key,
        "n_words",
        "place",
        "length",
        F.xxhash64(F.col("w.word")).alias("hash"),
        F.filter(F.col("w.value"), lambda v: v.isNotNull()).alias("values"),
        plain.alias("plain"),
    ).where(F.size("plain") * 2 >= F.col("length"))


def anchored(docs: DataFrame, windows: DataFrame, sizes: DataFrame, share: float) -> DataFrame:
    """Rows of ``docs`` that hold the longest plain words of at least ``share`` of the ``windows`` of some item."""
    runs = F.flatten(F.transform("plain", lambda w: F.split(w, NOT_IN_WORDS)))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("word"))))["word"]
    anchors = windows.groupBy("item_id", longest.alias("word")).agg(F.count_distinct("place").alias("windows"))
    words = docs.select("doc_id", F.explode(F.array_distinct(F.split(F.lower(spaced(F.col("text"))), NOT_IN_WORDS))).alias("word"))
    found = (
        words.join(anchors, "word")
        .groupBy("doc_id", "item_id")
        .agg(F.sum("windows").alias("windows"))
        .join(sizes, "item_id")
        .where(F.col("windows") >= share * F.col("n_windows"))
        .select("doc_id")
        .distinct()
    )
    candidates = small_side(found, f"{new_folder(docs.sparkSession, 'decontamination')}/candidates")
    return docs.join(candidates, "doc_id", "left_semi")


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, consistent: float = 0.5) -> DataFrame:
    """Leaked items: doc_id, item_id, matched (share of the item's windows found) and changed (whether some
    placeholder has another value than in the item), both at the place where most windows are found.

    ``share`` of an item's windows must agree at places shifted by less than a window against each other, and ``consistent`` is the least share of its
    values that each map to a single value of the document.
    """
    long, short, n_words = F.lit(WINDOW), F.lit(SHORT_WINDOW), F.col("n_words")
    # Four characters say less than four words.
    of_item = F.when(n_words < WINDOW, F.array(n_words)).when((n_words >= LONG_ITEM) | F.col("unspaced"), F.array(long))
    of_item = of_item.otherwise(F.array(short))
    items = template_windows(benchmark.select("item_id", "text").dropDuplicates(), "item_id", of_item)
    sizes = items.groupBy("item_id").agg(F.count_distinct("place").alias("n_windows"))
    # At most eight lengths are in use.
    lengths = [F.lit(row["length"]) for row in items.select("length").distinct().collect()]
    if not lengths:
        lengths = [long]
    candidates = anchored(docs.select("doc_id", "text"), items, sizes, share)
    found = template_windows(candidates, "doc_id", F.array(*lengths)).select("doc_id", "place", "hash", "values")
    theirs = items.select("item_id", "n_words", F.col("place").alias("item_place"), "hash", F.col("values").alias("item_values"))
    certain = (n_words >= WINDOW) | (F.col("values") == F.col("item_values"))
    pairs = F.arrays_zip(F.col("item_values").alias("ours"), F.col("values").alias("theirs"))
    union = lambda sets: F.array_distinct(F.flatten(sets))
    shifts = (
        found.join(theirs, "hash")
        .where(certain)
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), union(F.collect_set(pairs)).alias("pairs"))
    )
    near = F.explode(F.sequence(F.col("shift"), F.col("shift") + (WINDOW - 1)))
    aligned = (
        shifts.select("doc_id", "item_id", near.alias("shift"), "places", "pairs")
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.size(union(F.collect_set("places"))).alias("n_found"), union(F.collect_set("pairs")).alias("pairs"))
    )
    n_values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["ours"])))
    changed = F.exists("pairs", lambda p: p["ours"] != p["theirs"])
    return (
        aligned.join(sizes, "item_id")
        .where((F.col("n_found") >= share * F.col("n_windows")) & (n_values >= consistent * F.size("pairs")))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(F.col("n_found") / F.col("n_windows")).alias("matched"),
            F.max_by(changed, F.struct("n_found", ~changed)).alias("changed"),
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak an item."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    dropped = small_side(leaks, f"{new_folder(docs.sparkSession, 'decontamination')}/dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
