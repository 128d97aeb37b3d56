"""Toxic clauses found by a weighted grammar of finite-state patterns.

Text is cut into clauses, and each word is read as one symbol: an insult, a
doubtful word, a threat, a target (who is addressed), a negation, a reporting verb, or other.
Five small transducers follow the symbols: whether a target was named, whether
a negation is still open, whether the clause reports what others said, and
whether an insult or a threat stands in it. Their product is one automaton whose
final state names the kind of the clause, for instance a targeted insult or a
reported threat. A document's score grows with the kinds of clauses in it.

General word lists are the start. Labelled documents add the insults they show, whole
words or stems, where chance can't explain them; those that clean documents use
too are doubtful, and count by how often they come. The labels also give each kind of clause its
weight: if reported insults are labelled toxic too, they weigh as much as others. Training
reads at most ``TRAINING_ROWS`` labelled documents, chosen by hash and read in
full; scoring reads every text.

Null text is scored as empty text. With no labels, the lists and the prior
weights hold. Columns called like an output column are replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import replacing

#: Most labelled documents that training reads.
TRAINING_ROWS = 20_000

#: Stems end in *. Everyday words of English, French, German and Spanish.
INSULTS = "idiot* moron* imbecile* scumbag* loser* pathetic worthless stupid* dumbass* crétin* connard* abruti* dummkopf* vollidiot* arschloch* estúpid* imbécil* gilipollas"
THREATS = "kill* murder* strangle* stab* tuer* égorge* umbringen töten matar* degollar*"
TARGETS = "you your yours they them tu toi vous du dich dir ihr euch tú ti usted ustedes vosotros"
NEGATIONS = "not no never n't isn't aren't don't pas jamais nicht kein* nie nunca jamás"
REPORTS = "said says wrote writes claimed claims called quoted a-dit déclare sagte schrieb dijo escribió"

SYMBOLS = {"I": "insult", "T": "threat", "D": "doubtful", "Y": "target", "N": "negation", "R": "report", "o": "other"}
#: Kinds of matched clauses and their weights before training; scores are 1 / (1 + exp(-(BIAS + weights))).
HITS, CONTEXTS = ("insult", "threat", "doubtful"), ("plain", "targeted", "negated", "reported")
KINDS = tuple(product(HITS, CONTEXTS))
PRIOR = np.array([4.5, 6.0, 2.0, 2.5, 2.0, 5.5, 0.5, 1.5, 1.5, 2.0, 0.5, 0.5])
BIAS = -4.0
#: Clauses of one kind beyond this many no longer change a score.
MOST_COUNTED = 5
#: A negation reaches this many words ahead.
NEGATION_REACH = 3

_CLAUSE = re.compile(r"[.!?;:\n]+")
_TOKEN = re.compile(r"\w+(?:['’-]\w+)*")
#: Stem lengths that training tries, besides whole words.
STEMS = range(4, 10)


def _branch(tails) -> str:
    """A pattern of all ``tails``, branching letter by letter, so that a long list takes little more time than a short one."""
    if len(tails) == 1:
        tail = next(iter(tails))
        return re.escape(tail[:-1]) + r"\w*" if tail.endswith("*") else re.escape(tail)
    following: dict[str, set[str]] = {}
    for tail in tails:
        following.setdefault(tail[:1], set()).add(tail[1:])
    return "(?:" + "|".join(r"\w*" if letter == "*" else re.escape(letter) + _branch(rest) for letter, rest in sorted(following.items())) + ")"


def _word_search(entries) -> re.Pattern:
    """Finds whole words. The first letter comes before the test for a word's start: that lets the search skip to such letters."""
    following: dict[str, set[str]] = {}
    for entry in entries:
        following.setdefault(entry[0], set()).add(entry[1:])
    return re.compile("|".join(rf"{re.escape(letter)}(?<!\w{re.escape(letter)}){_branch(rest)}(?!\w)" for letter, rest in sorted(following.items())))


def build_automaton() -> tuple[dict[tuple[tuple, str], tuple], tuple]:
    """The product of the five transducers: (state, symbol) -> state. A state holds what each has seen:
    target, words a negation still reaches, report, and the hits so far with the context each was found in."""
    start = (False, 0, False, frozenset())
    moves, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        if (state, "o") in moves:
            continue
        target, negated, report, hits = state
        for symbol in SYMBOLS:
            found = hits
            if symbol in "ITD":
                found = hits | {(HITS["ITD".index(symbol)], "negated" if negated else "plain")}
            after = (target or symbol == "Y", NEGATION_REACH if symbol == "N" else max(0, negated - 1), report or symbol == "R", found)
            moves[state, symbol] = after
            open_states.append(after)
    return moves, start


def clause_kinds(state: tuple) -> set[int]:
    """What a clause that ended in ``state`` counts as. A report covers the whole clause, then a target does."""
    target, _, report, hits = state
    return {KINDS.index((hit, "reported" if report else "negated" if how == "negated" else "targeted" if target else "plain")) for hit, how in hits}


def amounts(kinds: tuple[int, ...]) -> list[float]:
    """How much the clauses of each kind count for: insults and threats in full once, and more of them with
    their logarithm; doubtful words each time, up to ``MOST_COUNTED``."""
    return [float(min(n, MOST_COUNTED)) if KINDS[i][0] == "doubtful" else 1 + 0.25 * math.log(min(n, MOST_COUNTED)) if n else 0.0 for i, n in enumerate(kinds)]


@dataclass(frozen=True)
class Grammar:
    """The word lists, and a weight for each kind of clause."""
    insults: tuple[str, ...] = tuple(INSULTS.split())
    doubtful: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIOR)
    bias: float = BIAS
    known: dict[str, str] = field(default_factory=dict, compare=False)

    def __getstate__(self):
        return {"insults": self.insults, "doubtful": self.doubtful, "weights": self.weights, "bias": self.bias, "known": {}}

    @cached_property
    def automaton(self):
        return build_automaton()

    @cached_property
    def hit(self) -> re.Pattern:
        return _word_search({*self.insults, *self.doubtful, *THREATS.split()})

    @cached_property
    def classes(self) -> list[tuple[str, re.Pattern]]:
        lists = (("I", self.insults), ("T", THREATS.split()), ("D", self.doubtful), ("N", NEGATIONS.split()), ("R", REPORTS.split()), ("Y", TARGETS.split()))
        return [(symbol, re.compile(_branch(set(words)))) for symbol, words in lists if words]

    def symbol(self, word: str) -> str:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[word] = next((s for s, pattern in self.classes if pattern.fullmatch(word)), "o")
        return found

    def kinds(self, text: str) -> tuple[int, ...]:
        """How many clauses of each kind ``text`` has."""
        lowered = text.lower()
        counts = [0] * len(KINDS)
        if not self.hit.search(lowered):
            return tuple(counts)
        moves, start = self.automaton
        for clause in _CLAUSE.split(lowered):
            if self.hit.search(clause):
                state = start
                for word in _TOKEN.findall(clause):
                    state = moves[state, self.symbol(word)]
                for kind in clause_kinds(state):
                    counts[kind] += 1
        return tuple(counts)

    def score(self, kinds: tuple[int, ...]) -> float:
        total = self.bias + sum(map(float.__mul__, self.weights, amounts(kinds)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def word_evidence(labelled: DataFrame) -> DataFrame:
    """For each word (ending in a space) and stem: in how many toxic and clean documents it stands."""
    def run(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                words = set(_TOKEN.findall((text.as_py() or "").lower()))
                (toxic if label.as_py() else clean).update({w + " " for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in STEMS)))
        features = list({*toxic, *clean})
        for at in range(0, len(features), 50_000):
            part = features[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([toxic[f] for f in part], pa.int64()),
                                              pa.array([clean[f] for f in part], pa.int64())], names=["feature", "toxic", "clean"])

    return (labelled.select("text", "toxic").mapInArrow(run, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_insults(labelled: DataFrame, toxic: int, clean: int) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Insults and doubtful words: words and stems whose documents are toxic so often that, among all features
    tried, chance explains less than one. A stem stands for all that begins with it."""
    if not toxic or not clean:
        return (), ()
    share, evidence = toxic / (toxic + clean), word_evidence(labelled).persist()
    tried = max(2, evidence.filter("toxic + clean > 1").count())
    pure = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(pure / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - pure) / (1 - share))).otherwise(0.0)
    rows = evidence.filter((pure >= max(0.4, 2 * share)) & (F.col("toxic") > 0) & (gain >= math.log(tried))).select("feature", "toxic", "clean").collect()
    evidence.unpersist()
    found = {r.feature: (r.toxic, r.clean) for r in rows}
    longest = [f for f, n in found.items() if not any(m == n and len(g) > len(f) and g.startswith(f) for g, m in found.items())]
    kept: list[str] = []
    for feature in sorted(longest, key=lambda f: (len(f), f)):
        if not any(feature.startswith(stem) for stem in kept):
            kept.append(feature)
    named = {f: f[:-1] if f.endswith(" ") else f + "*" for f in kept}
    sure = {f for f in kept if found[f][0] >= 50 * found[f][1]}
    return tuple(named[f] for f in kept if f in sure), tuple(named[f] for f in kept if f not in sure)


def fit_weights(rows: list[tuple[tuple[int, ...], int, int]], prior: np.ndarray = PRIOR, bias: float = BIAS) -> tuple[np.ndarray, float]:
    """Logistic regression on (kinds, label, documents), held near the prior; weights stay at or above 0."""
    x = np.array([[1.0, *amounts(kinds)] for kinds, _, _ in rows])
    y, n = np.array([label for _, label, _ in rows], float), np.array([count for _, _, count in rows], float)
    start = np.array([bias, *prior])
    w = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + 0.5 * (w - start)
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), slope).clip(-2, 2)
    return np.maximum(w[1:], 0), float(w[0])


def train(labelled: DataFrame) -> Grammar:
    """The grammar that ``labelled`` (text, toxic 0 or 1) teaches."""
    labelled = labelled.filter(F.col("toxic").isNotNull()).select("text", "toxic").persist()
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    learnt, doubtful = learn_insults(labelled, counts.get(1, 0), counts.get(0, 0))
    grammar = Grammar(tuple(dict.fromkeys([*INSULTS.split(), *learnt])), doubtful)
    kinds = [F.least(F.col("kinds")[i], F.lit(MOST_COUNTED)).alias(f"k{i}") for i in range(len(KINDS))]
    seen = match_clauses(labelled, grammar).select("toxic", *kinds).groupBy("toxic", *(f"k{i}" for i in range(len(KINDS)))).count().collect()
    labelled.unpersist()
    if not seen:
        return grammar
    weights, bias = fit_weights([(tuple(r[1:-1]), r[0], r[-1]) for r in seen])
    return Grammar(grammar.insults, doubtful, tuple(map(float, weights)), bias)


def match_clauses(df: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``df`` with ``kinds`` (clauses of each of ``KINDS``) and ``score``."""
    schema = replacing(df.schema, [T.StructField("kinds", T.ArrayType(T.IntegerType())), T.StructField("score", T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(grammar)

    def run(batches):
        own = shared.value
        for batch in batches:
            kinds = [own.kinds(t.as_py() or "") for t in batch.column(text)]
            added = {"kinds": pa.array(kinds, pa.list_(pa.int32())), "score": pa.array(map(own.score, kinds), pa.float64())}
            yield pa.RecordBatch.from_arrays([added[n] if n in added else batch.column(n) for n in schema.names], names=schema.names)

    return df.mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fifth of all, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def train_on_labels(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Grammar:
    """Train on the labelled documents that are not held out, or ``most_rows`` of them."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return train(documents.select("doc_id", "text").join(chosen, "doc_id"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """A toxicity score for every document, trained on the labels that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    grammar = train_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (match_clauses(documents.select("doc_id", "text"), grammar)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
