"""Document fingerprints from the words that tell documents apart (I-Match).

A lexicon keeps the terms within a band of inverse document frequency: neither common words
nor rare slips. It is dealt into random subsets, and a text's distinct terms of each subset
are sorted and hashed. An edit changes only the hashes of the subsets that its terms fall
into, so the share of equal hashes says how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

# Share of all documents that hold a term of the lexicon. As the shares of all terms add up
# to the mean number of terms in a document, a few hundred, a lexicon has at most about a
# million terms for any number of documents.
LEAST_SHARE = 0.0005
MOST_SHARE = 0.1
BROADCAST_TERMS = 2_000_000  # 16 MB of hashes; a larger lexicon is joined by shuffle
SUBSETS = 32
SCALES = 3


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms: lower-case runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(F.array_distinct(words), ""), lambda word: F.xxhash64(word))


def build_lexicon(
    documents: DataFrame, text_column: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE
) -> DataFrame:
    """Hashes (``term``) of all terms that between ``least`` and ``most`` of the documents hold.

    Every document counts, whatever its text. Without documents the lexicon is empty.
    """
    held = documents.select(F.explode(_terms(F.col(text_column))).alias("term")).groupBy("term").count()
    total = documents.count()
    return stored(held.where(F.col("count").between(least * total, most * total)).select("term"), "lexicon")


def _hashes(dealt: str) -> list[Column]:
    """For each subset of the lexicon, the hash of the chosen terms in it, or '' if there are none.

    The column ``dealt`` says into how many subsets the lexicon is dealt.
    """

    def of(subset: int) -> Column:
        own = F.filter("_chosen", lambda term: F.pmod(term, F.col(dealt)) == subset)
        return F.when(F.size(own) > 0, F.right(F.lower(F.hex(F.xxhash64(own))), F.lit(4))).otherwise("")

    return [of(subset) for subset in range(SUBSETS)]


def add_fingerprints(texts: DataFrame, lexicon: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``fingerprint``; every row and all other columns stay.

    A fingerprint is a scale and the hashes of three times 32 lexicon subsets, separated by
    hyphens; a subset without a term of the text leaves its place empty. At scale s the lexicon
    is dealt into ``2 ** s`` random subsets, of which the first 32 count. The scale follows the
    number of distinct terms, so that a subset holds about one of them in texts of any length,
    and the next two scales are hashed as well, to compare with texts of more terms.

    Equal texts have equal fingerprints. A text without any term of the lexicon has the hash of
    all its terms as its fingerprint; null counts as an empty text.
    """
    others = [c for c in texts.columns if c not in (text_column, "fingerprint")]
    keys = {name: f"_c{k}" for k, name in enumerate(others)}
    terms = texts.select(
        *(F.col(f"`{name}`").alias(key) for name, key in keys.items()), _terms(F.col(f"`{text_column}`")).alias("_terms")
    ).withColumns(
        {
            "_scale": F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1)))).cast("int"),
            "_all": F.xxhash64(F.array_sort("_terms")),
        }
    ).withColumn("_dealt", F.pow(F.lit(2), "_scale").cast("long"))
    drawn = F.filter("_terms", lambda term: F.pmod(term, F.col("_dealt")) < SUBSETS)
    rows = terms.select(*keys.values(), "_scale", "_all", F.posexplode_outer(drawn).alias("_place", "term"))
    known = lexicon.select("term", F.lit(True).alias("_known"))
    rows = rows.join(F.broadcast(known) if lexicon.count() <= BROADCAST_TERMS else known, "term", "left")
    chosen = rows.groupBy(*keys.values(), "_scale", "_all").agg(
        F.array_sort(F.collect_set(F.when(F.col("_known"), F.col("term")))).alias("_chosen"),
        F.count(F.when(F.coalesce("_place", F.lit(0)) == 0, 1)).cast("int").alias("_copies"),
    )
    dealt = {f"_dealt{k}": F.pow(F.lit(2), F.col("_scale") + k).cast("long") for k in range(SCALES)}
    chosen = chosen.withColumns(dealt)
    parts = [F.col("_scale").cast("string"), *(part for name in dealt for part in _hashes(name))]
    fingerprint = F.when(F.size("_chosen") > 0, F.concat_ws("-", *parts)).otherwise(F.lower(F.hex("_all")))
    return chosen.select(
        *(F.col(key).alias(name) for name, key in keys.items()),
        fingerprint.alias("fingerprint"),
        F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"),
    ).drop("_copy")


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: the share of equal hashes, 1 for equal texts.

    Only subsets count in which one of the texts has a term, at scales that both fingerprints
    have. Without a common scale one text has over four times the terms of the other, and the
    likeness is 0.
    """
    a, b = F.split(left, "-"), F.split(right, "-")
    step = F.when((F.size(a) > 1) & (F.size(b) > 1), F.get(b, F.lit(0)).cast("int") - F.get(a, F.lit(0)).cast("int"))
    count = (SCALES - F.abs(step)) * SUBSETS
    from_scale = lambda parts, shift: F.slice(parts, 2 + SUBSETS * F.greatest(shift, F.lit(0)), count)
    pairs = F.arrays_zip(from_scale(a, step).alias("l"), from_scale(b, -step).alias("r"))
    filled = F.filter(pairs, lambda p: (p["l"] != "") | (p["r"] != ""))
    equal = F.size(F.filter(filled, lambda p: p["l"] == p["r"]))
    share = F.when((F.abs(step) < SCALES) & (F.size(filled) > 0), equal / F.size(filled))
    return F.when(left == right, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))
