"""Finding a person's records across tables, in messages and over dated exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.components import connected_components
from rollcall.operators.matching import find_hot_keys, lookup_join
from rollcall.session import stored


def link_records(records: DataFrame) -> DataFrame:
    """Add ``person``: the smallest ``node`` among the records of the same person.

    ``records`` has ``node`` (any ordered type), and the arrays ``names`` and ``contacts``
    of comparison keys, in which NULL equals nothing. Two records that share a name and a
    contact are one person, directly or through others. Every record that holds a pair of
    name and contact is linked to the pair's smallest record, so a pair that many records
    share gives one link each.
    """
    pairs = (
        records.select("node", F.explode("names").alias("name"), "contacts")
        .select("node", "name", F.explode("contacts").alias("contact"))
        .where("name IS NOT NULL AND contact IS NOT NULL")
    )
    first = pairs.groupBy("name", "contact").agg(F.min("node").alias("first"))
    people = connected_components(pairs.join(first, ["name", "contact"]), "node", "first")
    return records.join(people, "node", "left").withColumn("person", F.coalesce("component", "node")).drop("component")


def phrase(text: str | Column) -> Column:
    """The words of a text in lower case, joined by single spaces; NULL without words.

    Words are split at white space of any Unicode kind.
    """
    return F.nullif(F.array_join(_words(text), " "), F.lit(""))


def _words(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda word: word != "")


def count_mentions(rows: DataFrame, phrases: tuple[str, str], messages: DataFrame, skew_share: float = 0.01) -> DataFrame:
    """Rows that messages mention, with ``messages``, ``first_logged_at`` and ``last_logged_at``.

    A message mentions a row if it contains one of the row's two ``phrases`` (columns made
    by ``phrase``) as whole consecutive words; one that contains both counts once.
    ``messages`` has ``message_id``, ``message`` and ``logged_at``; rows that are equal in all
    of these count once.

    Messages are cut into word sequences of the lengths that phrases have, which an
    equi-join looks up. Rows are never joined with messages, only with the counts of their
    phrases, so phrases that many rows and many messages share do not multiply.
    """
    one, two = phrases
    known = rows.select(F.explode(F.array(one, two)).alias("phrase")).where("phrase IS NOT NULL").distinct()
    sizes = known.select(F.size(F.split("phrase", " ")).alias("n")).distinct()
    lengths = sorted(r["n"] for r in sizes.collect())  # a few numbers: how many words phrases have

    def sequences(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("_words") - (length - 1))
        found = F.transform(starts, lambda at: F.array_join(F.slice("_words", at, length), " "))
        return F.when(F.size("_words") >= length, found).otherwise(F.array().cast("array<string>"))

    parts = F.flatten(F.array(*(sequences(n) for n in lengths))) if lengths else F.array().cast("array<string>")
    cut = messages.withColumn("_words", _words("message")).select("message_id", "logged_at", F.explode(parts).alias("phrase"))
    found = stored(cut.join(known, "phrase", "left_semi").distinct(), "mentions")

    def counts(name: str) -> DataFrame:
        return found.groupBy(F.col("phrase").alias(f"_{name}")).agg(
            F.count("*").alias(f"_{name}_count"), F.min("logged_at").alias(f"_{name}_from"), F.max("logged_at").alias(f"_{name}_to")
        )

    # Messages that contain both phrases of a row; the pairs formed are those within a message.
    couples = rows.select(F.col(one).alias("_a"), F.col(two).alias("_b")).where("_a != _b").distinct()
    of_kind = lambda c: found.join(couples.select(F.col(c).alias("phrase")).distinct(), "phrase", "left_semi").select(
        "message_id", F.col("phrase").alias(c)
    )
    both = of_kind("_a").join(of_kind("_b"), "message_id").join(couples, ["_a", "_b"], "left_semi")
    both = both.groupBy("_a", "_b").agg(F.count("*").alias("_both"))

    hot = find_hot_keys(rows, F.col(one), skew_share)
    counted = lookup_join(rows, [F.col(one)], counts("one"), ["_one"], hot=hot)
    counted = lookup_join(counted, [F.col(two)], counts("two"), ["_two"], hot=find_hot_keys(rows, F.col(two), skew_share))
    counted = lookup_join(counted, [F.col(one), F.col(two)], both, ["_a", "_b"], hot=hot)
    number = lambda c: F.coalesce(c, F.lit(0))
    second = F.when(F.col(one).eqNullSafe(F.col(two)), 0).otherwise(number("_two_count"))
    return (
        counted.withColumn("messages", number("_one_count") + second - number("_both"))
        .where("messages > 0")
        .select(
            *rows.columns,
            "messages",
            F.least("_one_from", "_two_from").alias("first_logged_at"),
            F.greatest("_one_to", "_two_to").alias("last_logged_at"),
        )
    )


def detail_history(observed: DataFrame, details: list[str]) -> DataFrame:
    """One row per unbroken series of dates on which a contact showed the same ``details``.

    ``observed`` has contact_id, exported, doc_id, position and the details; of several rows
    of a contact on one date the first by doc_id and position counts. NULL equals NULL, and
    a date on which a contact is missing changes nothing. ``valid_from`` is the first date of
    the series, ``valid_to`` the contact's next date with other details, NULL if there is none.
    A contact's rows are reduced to one a date before they are compared.
    """
    daily = observed.groupBy("contact_id", "exported").agg(
        F.min_by(F.struct(*details), F.struct("doc_id", "position")).alias("shown")
    )
    by_date = Window.partitionBy("contact_id").orderBy("exported")
    before = F.lag(F.struct("shown")).over(by_date)
    turns = daily.withColumn("_before", before).where(~F.struct("shown").eqNullSafe(F.col("_before")))
    return turns.select(
        "contact_id",
        *(F.col(f"shown.{c}").alias(c) for c in details),
        F.col("exported").alias("valid_from"),
        F.lead("exported").over(by_date).alias("valid_to"),
    )
