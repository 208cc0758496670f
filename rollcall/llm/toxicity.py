"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, addressee, negation, reporting verb). Transducers for
reported speech, negation and the target are composed into one, which reads a clause once
and puts out its matches: "you are an idiot", "he is no idiot" and "she called him an idiot"
end in different ones. Each match has a weight, and a document's score weighs its matches,
not its words. What counts as an insult is learned from labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.llm.words import slices, split_words

# Words that the grammar knows before it has seen any label, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid scum trash loser losers pathetic worthless disgusting "
    "dumm idioten abschaum crétin imbécile estúpido imbécil",
    "threat": "kill hurt destroy beat töten umbringen tuer frapper matar golpear",
    "you": "you your du dich euch tu te toi vous tú usted ti",
    "not": "not no never isn't aren't nicht kein keine ne pas jamais nunca",
    "said": "said says called calls wrote quoted sagte nannte dit appelé dijo llamó",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

# Weight of each kind of match before training.
MATCHES = {"insult": 2.0, "aimed insult": 3.0, "threat": 0.5, "aimed threat": 3.0, "denied": 0.0, "reported": 0.0}
REPORTED_WORDS, DENIED_WORDS = 12, 3  # how far a reporting verb and a negation reach
BEFORE, AFTER = 5, 3  # how far from its addressee an insult or threat may stand, on either side

SAMPLE = {1: 3000, 0: 9000}  # labelled documents of each class to learn from, at most
STEM_LETTERS = range(4, 9)
STEM_EVIDENCE = 14.0  # nats by which chance is ruled out as the reason why a stem is in toxic texts
MOST_STEMS = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems, and the weight of each kind of match after the constant."""

    stems: frozenset[str]
    weights: np.ndarray


@dataclass(frozen=True)
class Transducer:
    """``step`` takes a state and a symbol to the next state and an output; ``end`` is what a state still owes."""

    start: Hashable
    step: Callable[[Hashable, str | None], tuple[Hashable, str | None]]
    end: Callable[[Hashable], str | None] = lambda state: None


def within(trigger: str, reach: int, output: str) -> Transducer:
    """Turns insults and threats into ``output`` for ``reach`` words after the trigger."""

    def step(left, symbol):
        if symbol == trigger:
            return reach, symbol
        return max(0, left - 1), output if left and symbol in ("insult", "threat") else symbol

    return Transducer(0, step)


def aimed() -> Transducer:
    """Marks insults and threats with an addressee nearby, before or after them.

    The state is the number of words for which an addressee still counts, or the match that
    waits for one and how long. A match that waits is put out first; a denied or reported one
    in the same place then doesn't count.
    """

    def step(state, symbol):
        left, waiting = state if isinstance(state, tuple) else (state, None)
        if symbol == "you":
            return BEFORE, waiting and f"aimed {waiting}"
        if symbol in ("insult", "threat"):
            return (left - 1, f"aimed {symbol}") if left and not waiting else ((AFTER, symbol), waiting)
        output = symbol if symbol in MATCHES else None
        if waiting and (left == 1 or output):
            return 0, waiting
        return ((left - 1, waiting) if waiting else max(0, left - 1)), output

    return Transducer(0, step, lambda state: state[1] if isinstance(state, tuple) else None)


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""

    def step(states, symbol):
        one, between = first.step(states[0], symbol)
        other, output = second.step(states[1], between)
        return (one, other), output

    return Transducer((first.start, second.start), step, lambda states: second.end(states[1]))


def compiled(machine: Transducer) -> tuple[list[dict], list[str | None]]:
    """All reachable states, numbered: the arcs of each by symbol, and what each still owes."""
    numbers, states, arcs = {machine.start: 0}, [machine.start], []
    for state in states:
        arcs.append({})
        for symbol in (*WORDS, None):
            after, output = machine.step(state, symbol)
            if after not in numbers:
                numbers[after] = len(states)
                states.append(after)
            arcs[-1][symbol] = numbers[after], output
    return arcs, [machine.end(state) for state in states]


GRAMMAR = compiled(composed(composed(within("said", REPORTED_WORDS, "reported"), within("not", DENIED_WORDS, "denied")), aimed()))


def clause_matches(symbols: list[str | None], grammar=None) -> Counter:
    """The matches of a clause, by kind."""
    arcs, owed = grammar or GRAMMAR
    state, found = 0, Counter()
    for symbol in symbols:
        state, output = arcs[state][symbol]
        found[output] += 1
    found[owed[state]] += 1
    return found


def _symbol(word: str, stems: frozenset[str]) -> str | None:
    if word in SYMBOLS:
        return SYMBOLS[word]
    return "insult" if any(word[:n] in stems for n in STEM_LETTERS if n <= len(word)) else None


def _matches(texts: pa.Array, stems: frozenset[str]) -> np.ndarray:
    """How often each text has each kind of match, on a log scale."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary), " \t.,;:!?\"'()[]{}<>*$%&#|-_/").to_pylist()
    symbols = np.array([_symbol(w, stems) for w in bare] + [None], dtype=object)
    ends = np.append(pc.match_substring_regex(coded.dictionary, r"[.!?;:]\W*$").to_numpy(zero_copy_only=False), False)
    hit = np.isin(symbols.astype(str), ["insult", "threat"])
    codes = coded.indices.to_numpy(zero_copy_only=False)
    found = np.zeros((len(texts), len(MATCHES)))
    if not len(codes):
        return found
    breaks = np.union1d(np.flatnonzero(ends[codes]) + 1, offsets)
    for clause in np.unique(np.searchsorted(breaks, np.flatnonzero(hit[codes]), side="right")):
        start, stop = breaks[clause - 1], breaks[clause]
        text = np.searchsorted(offsets, start, side="right") - 1
        counts = clause_matches(symbols[codes[start:stop]].tolist())
        found[text] += [counts[kind] for kind in MATCHES]
    return np.log1p(found)


def _learn_stems(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that are in toxic texts far more often than chance allows."""
    toxic, everything = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == everything:
        return frozenset()
    base = toxic / everything
    words = (
        sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
        .where(F.length("word") >= STEM_LETTERS[0])
        .groupBy("word")
        .agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    )
    lengths = F.filter(F.array(*(F.lit(n) for n in STEM_LETTERS)), lambda n: n <= F.length("word"))
    share = F.col("hits") / F.col("n")
    evidence = F.col("hits") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))
    ).otherwise(0)
    rows = (
        words.select("hits", "n", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
        .where((share > 0.95) & (evidence > STEM_EVIDENCE))
        .orderBy(F.desc(evidence), "stem")
        .limit(MOST_STEMS)
        .collect()
    )
    return frozenset(row["stem"] for row in rows)


def _bounded(weights: np.ndarray) -> np.ndarray:
    """Keep the meaning of the grammar, whatever the labels hold.

    One aimed insult or threat makes a text toxic and weighs no less than an isolated one;
    what is denied or reported never does.
    """
    constant, insult, aimed_insult, threat, aimed_threat, denied, reported = weights
    constant, insult, threat = min(constant, -1.0), max(insult, 0.0), max(threat, 0.0)
    enough = (1.0 - constant) / np.log(2)
    aimed_insult, aimed_threat = max(aimed_insult, insult, enough), max(aimed_threat, threat, enough)
    return np.array([constant, insult, aimed_insult, threat, aimed_threat, min(denied, 0.0), min(reported, 0.0)])


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps within bounds, held near the weights known before training."""
    prior = np.array([-2.0, *MATCHES.values()])
    weights = _bounded(prior)
    inputs = np.column_stack([np.ones(len(features)), features])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - chance) - 0.1 * (weights - prior)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = _bounded(weights + np.clip(np.linalg.solve(bend, slope), -2, 2))
    return weights


def train_toxicity_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> ToxicityModel:
    """Learn insult stems and match weights from at most ``SAMPLE`` labelled documents.

    ``labels`` has the id column and ``toxic`` (0 or 1; other values are left out). The
    sample is chosen by a hash of the id, and only its ids are broadcast. Without
    labelled texts the model has the built-in words and weights.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int")).where("id is not null").distinct()
    chosen = None
    for value, most in SAMPLE.items():
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = documents.select(F.col(id_column).alias("id"), "text").where("text is not null")
    sample = stored(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "toxicity_sample")
    stems = _learn_stems(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(_matches(part.column("text"), stems).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), found], names=["toxic", "found"])

    rows = sample.mapInArrow(run, "toxic int, found array<double>").toPandas()
    features = np.array(rows["found"].tolist()).reshape(-1, len(MATCHES))
    return ToxicityModel(stems, _fit(features, rows["toxic"].to_numpy(dtype=float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every document.

    Null and empty texts have no match and get the score that goes with that. Existing
    columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant, weights = shared.value.weights[0], shared.value.weights[1:]
        for batch in batches:
            for part in slices(batch, text_column):
                score = 1 / (1 + np.exp(-constant - _matches(part.column(text_column), shared.value.stems) @ weights))
                columns = {name: part.column(name) for name in part.schema.names}
                columns |= {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns)

    kept = documents.drop("score", "predicted")
    return kept.mapInArrow(run, kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
