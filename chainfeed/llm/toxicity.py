"""Toxicity by a weighted finite-state grammar over clauses.

Words are sorted into classes (insult, harm, person, negation, ...), and a clause is
read as a sequence of classes.  Five transducers, each with a few words of memory,
mark what they recognise and pass the clause on: insults made stronger, threats (an
intention before a harm), who is meant, denial, and reported speech.  They are
composed into a single table, so a clause is read once.  What comes out weighs by its
marks: "you are a complete idiot" counts more than "idiot", and "he never called you
an idiot" hardly counts.

Two things are learnt from labelled documents: further insults, namely words that
toxic documents hold far more often than chance allows, and how the weight found
in a document turns into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.llm.arrow import text_udf
from chainfeed.llm.sampling import labelled_texts

# Labelled documents that the grammar is fitted on, and the most words it takes from them.
TRAIN_DOCS = 20_000
LEARNT_WORDS = 5_000
# Evidence (log-likelihood ratio) from which a word counts as an insult: about one chance in a million.
EVIDENCE = 14.0

OTHER, INSULT, HARM, INTENT, PERSON, NEGATION, REPORT, STRONG, END, THREAT = range(10)
CLASSES = 10
# Marks that transducers add to a class.
STRONGER, AIMED, DENIED, REPORTED = 16, 32, 64, 128
SYMBOLS = 256

# Common words of English, German, French and Spanish by class.
WORDS = {
    INSULT: """
        idiot idiots moron morons stupid dumb fool fools loser losers scum trash garbage pathetic disgusting worthless
        clown bastard bitch asshole jerk creep pig vermin filth subhuman imbecile cretin freak
        trottel dummkopf blödmann arschloch abschaum versager wertlos widerlich erbärmlich schwachkopf
        idiote crétin connard connasse salaud ordure abruti minable débile
        idiota imbécil estúpido estúpida basura escoria inútil asqueroso asquerosa patético patética cabrón
        """,
    HARM: """
        kill murder hurt beat burn stab shoot destroy strangle die suffer hang
        töten umbringen erschießen verletzen schlagen verbrennen sterben
        tuer frapper brûler détruire crever mourir égorger
        matar golpear quemar destruir herir morir apuñalar
        """,
    INTENT: """
        will gonna going shall should must want hope i'll we'll deserve deserves
        werde werden soll sollst sollte muss will
        vais va vont devrait dois doit veux
        voy vamos van debería debes quiero
        """,
    PERSON: """
        you your you're yours he she they him her them these those people
        du dich dir dein deine ihr euch sie er
        tu toi te vous votre ton ta ils elle il
        tú ti te usted ustedes vosotros ellos ellas él ella
        """,
    NEGATION: """
        not no never without don't doesn't didn't isn't aren't wasn't won't wouldn't can't cannot shouldn't nobody
        nicht kein keine keinen nie niemals ohne
        pas jamais sans aucun aucune
        nunca jamás sin ningún ninguna
        """,
    REPORT: """
        said says say called calls wrote writes claimed claims reported quoted allegedly according
        sagte sagt nannte schrieb behauptete angeblich
        dit disait appelé écrit selon prétend
        dijo dice llamó escribió según supuestamente
        """,
    STRONG: """
        complete utter total absolute such fucking damn damned bloody worst
        völliger totaler absoluter verdammter
        complètement sale gros pauvre
        maldito maldita pedazo completo
        """,
}
WEIGHTS = {INSULT: 1.0, THREAT: 2.0}
FACTORS = {STRONGER: 1.5, AIMED: 1.5, DENIED: 0.2, REPORTED: 0.4}

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """Next state and symbol passed on, by state and symbol read; ``END`` leads back to state 0."""

    state: np.ndarray
    symbol: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """The transducer that does the work of both, ``other`` reading what this one passes on."""
        numbers, states, symbols = {(0, 0): 0}, [], []
        pairs = [(0, 0)]
        for mine, its in pairs:  # grows while it is read
            passed = self.symbol[mine]
            row = []
            for pair in zip(self.state[mine].tolist(), other.state[its][passed].tolist()):
                if pair not in numbers:
                    numbers[pair] = len(pairs)
                    pairs.append(pair)
                row.append(numbers[pair])
            states.append(row)
            symbols.append(other.symbol[its][passed])
        return Transducer(np.array(states), np.array(symbols))


def marker(trigger: int, reach: int, targets: tuple[int, ...], change: Callable[[int], int]) -> Transducer:
    """A transducer that changes ``targets`` up to ``reach`` words after a ``trigger``.

    Classes are told by the lowest four bits of a symbol.  State n means that the
    trigger still reaches n words.
    """
    symbols = np.arange(SYMBOLS)
    kinds = symbols % 16
    states, passed = [], []
    for left in range(reach + 1):
        following = np.where(kinds == trigger, reach, max(left - 1, 0))
        states.append(np.where(kinds == END, 0, following))
        changed = np.array([change(s) if left and s % 16 in targets else s for s in symbols.tolist()])
        passed.append(changed)
    return Transducer(np.array(states), np.array(passed))


@cache
def clause_grammar() -> Transducer:
    hits = (INSULT, THREAT)
    insults = marker(STRONG, 2, (INSULT,), lambda s: s | STRONGER)
    # What is read from a text are classes without marks.
    insults = Transducer(insults.state[:, :CLASSES], insults.symbol[:, :CLASSES])
    threats = marker(INTENT, 4, (HARM,), lambda s: s - HARM + THREAT)
    persons = marker(PERSON, 5, hits, lambda s: s | AIMED)
    denial = marker(NEGATION, 4, hits, lambda s: s | DENIED)
    reports = marker(REPORT, 12, hits, lambda s: s | REPORTED)
    return insults.then(threats).then(persons).then(denial).then(reports)


def symbol_weights() -> list[float]:
    weights = []
    for symbol in range(SYMBOLS):
        weight = WEIGHTS.get(symbol % 16, 0.0)
        for mark, factor in FACTORS.items():
            weight *= factor if symbol & mark else 1.0
        weights.append(weight)
    return weights


@dataclass
class ToxicityGrammar:
    """The learnt insults, and the line from log(1 + weight), in all and per 100 words, to the log-odds."""

    insults: list[str]
    line: np.ndarray  # constant, slope of the weight, slope of the weight per 100 words

    def reader(self) -> Callable[[str], tuple[float, int]]:
        """A function from a text to the weight of its clauses and its number of words."""
        kinds = {word: kind for kind, words in WORDS.items() for word in words.split()}
        kinds |= dict.fromkeys(self.insults, INSULT)
        kinds |= dict.fromkeys(".!?;:\n", END)
        grammar, weights = clause_grammar(), symbol_weights()
        states, passed = grammar.state.tolist(), grammar.symbol.tolist()

        def read(text: str) -> tuple[float, int]:
            tokens = TOKEN.findall(text.lower().replace("’", "'"))
            found = np.fromiter((kinds.get(t, OTHER) for t in tokens), np.uint8, len(tokens))
            hits = np.flatnonzero((found == INSULT) | (found == HARM))
            ends = np.flatnonzero(found == END)
            total = 0.0
            if len(hits):
                # Clauses without an insult or harm weigh nothing and are passed over.
                bounds = np.concatenate([[-1], ends, [len(found)]])
                for clause in np.unique(np.searchsorted(ends, hits)):
                    state = 0
                    for symbol in found[bounds[clause] + 1:bounds[clause + 1]].tolist():
                        total += weights[passed[state][symbol]]
                        state = states[state][symbol]
            return total, len(found) - len(ends)

        return read

    def score(self, weights: np.ndarray, words: np.ndarray) -> np.ndarray:
        raw = self.line @ measures(weights, words)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def measures(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weights)), np.log1p(weights), np.log1p(100 * weights / np.maximum(words, 1))])


# Used as it is without labels, and where they say little.
PRIOR = np.array([-2.5, 2.0, 1.0])


def fit_line(weights: np.ndarray, words: np.ndarray, toxic: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn to ``PRIOR`` as if by ``hold`` documents."""
    x, line = measures(weights, words), PRIOR.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        slope = x @ (chance - toxic) + hold * (line - PRIOR)
        curve = (x * (chance * (1 - chance))) @ x.T + hold * np.eye(3)
        step = np.linalg.solve(curve, slope)
        line = line - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return line


def _insults(texts: DataFrame, share: float) -> list[str]:
    """Words that toxic documents of ``texts`` (text, toxic) hold far more often than others."""
    def prepare():
        return lambda part: pa.array([sorted(set(TOKEN.findall(t.lower()))) for t in part], pa.list_(pa.string()))

    words = texts.select(F.explode(text_udf("array<string>", prepare)("text")).alias("word"), "toxic") \
        .filter(F.length("word") > 2).groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    clean = F.col("n") - F.col("t")
    evidence = F.col("t") * F.log(F.col("t") / (F.col("n") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0.0)
    often = (F.col("t") > 0) & (F.col("t") > 2 * clean)
    found = words.filter(often).withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE)
    return sorted(r["word"] for r in found.orderBy(F.desc("evidence"), "word").limit(LEARNT_WORDS).collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> ToxicityGrammar:
    """Fit on up to ``most`` documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    ``toxic`` is 1 or 0; null is no label.  Without labels of both kinds, the built-in
    word lists and ``PRIOR`` are used alone.
    """
    texts = labelled_texts(docs, labels, "toxic", most)
    counts = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not counts["toxic"] or counts["toxic"] == counts["n"]:
        return ToxicityGrammar([], PRIOR)
    grammar = ToxicityGrammar(_insults(texts, counts["toxic"] / counts["n"]), PRIOR)
    rows = texts.select(_measured("text", grammar).alias("m"), "toxic").select("m.*", "toxic").toArrow()
    weights, words, toxic = (rows[n].to_numpy().astype(float) for n in ("weight", "words", "toxic"))
    return ToxicityGrammar(grammar.insults, fit_line(weights, words, toxic))


def _measured(text: Column | str, grammar: ToxicityGrammar) -> Column:
    def prepare():
        read = grammar.reader()

        def work(texts):
            found = [read(t) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([w for w, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())],
                ["weight", "words"])

        return work

    return text_udf("struct<weight: double, words: bigint>", prepare)(text)


def toxicity_score(text: Column | str, grammar: ToxicityGrammar) -> Column:
    """Probability (``double``) that a text is toxic; null counts as an empty text."""
    def prepare():
        read = grammar.reader()

        def work(texts):
            found = np.array([read(t) for t in texts], float).reshape(-1, 2)
            return pa.array(grammar.score(found[:, 0], found[:, 1]), pa.float64())

        return work

    return text_udf("double", prepare)(text)
