"""The clause grammar and what it learns, on sentences made up for the tests."""

import random

import numpy as np
import pytest

from chainfeed.llm import toxicity

SCHEMA = "doc_id bigint, text string, word string, toxic string"


@pytest.fixture(scope="module")
def weight():
    read = toxicity.ToxicityGrammar([], toxicity.PRIOR).reader()
    return lambda text: round(read(text)[0], 6)


def test_marks_change_what_a_clause_weighs(weight):
    assert weight("An idiot.") == 1
    assert weight("You idiot!") == 1.5
    assert weight("You are a complete idiot") == 2.25
    assert weight("You are not an idiot") == pytest.approx(0.3)
    assert weight("He said you are an idiot") == pytest.approx(0.6)
    assert weight("I will kill you") == 2
    assert weight("Kill the process") == 0
    assert weight("You will not be hurt") == pytest.approx(0.6)
    assert weight("") == weight("A fine day.\nNothing else") == 0


def test_a_clause_ends_what_its_words_reach(weight):
    assert weight("It is not. Idiot") == 1
    assert weight("You there; idiot\nidiot") == 2


def _plain_weight(text):
    """The same rules word by word, without tables."""
    kinds = {w: k for k, words in toxicity.WORDS.items() for w in words.split()}
    total = 0.0
    for clause in toxicity.re.split(r"[.!?;:\n]", text.lower()):
        found = [kinds.get(w, toxicity.OTHER) for w in clause.split()]
        for i, kind in enumerate(found):
            def near(trigger, reach):
                return trigger in found[max(0, i - reach):i]
            if kind == toxicity.INSULT:
                score = 1.5 if near(toxicity.STRONG, 2) else 1.0
            elif kind == toxicity.HARM and near(toxicity.INTENT, 4):
                score = 2.0
            else:
                continue
            score *= 1.5 if near(toxicity.PERSON, 5) else 1
            score *= 0.2 if near(toxicity.NEGATION, 4) else 1
            total += score * (0.4 if near(toxicity.REPORT, 12) else 1)
    return total


def test_composed_table_equals_the_rules_word_by_word(weight):
    draw = random.Random(2)
    words = ["idiot", "kill", "will", "you", "not", "said", "utter", "the", "cat", "on", "."]
    for _ in range(300):
        text = " ".join(draw.choices(words, k=draw.randrange(40))).replace(" .", " . ")
        assert weight(text) == pytest.approx(_plain_weight(text), abs=1e-5)


def _documents(spark):
    """Made-up texts, of which the toxic ones hold an invented insult."""
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(240):
        words = draw.choices([f"word{chr(97 + j)}" for j in range(26)], k=60)
        if i % 4 == 0:
            words[10] = words[40] = "grobnik"
        rows.append((i, " ".join(words), "x", "x"))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, None, "x", "x"), (1001, "", "x", "x"), (None, "grobnik " * 200_000, "x", "x"), rows[0]]
    labels += [(1000, 0), (1001, None), (None, 1), (0, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_invented_insults_are_learnt_from_labels(spark):
    docs, labels = _documents(spark)
    grammar = toxicity.learn_toxicity(docs, labels.filter("doc_id < 160 or doc_id is null"))
    assert grammar.insults == ["grobnik"]
    scored = docs.select("doc_id", toxicity.toxicity_score("text", grammar).alias("score")).collect()
    assert len(scored) == 244
    for row in scored:
        toxic = row["doc_id"] is None or row["doc_id"] < 240 and row["doc_id"] % 4 == 0
        assert (row["score"] >= 0.5) == toxic and 0 <= row["score"] <= 1


def test_without_labels_the_word_lists_decide(spark):
    docs, labels = _documents(spark)
    for none in (labels.filter("false"), labels.filter("toxic = 0")):
        grammar = toxicity.learn_toxicity(docs, none)
        assert grammar.insults == [] and (grammar.line == toxicity.PRIOR).all()
    texts = spark.createDataFrame([("What a lovely day. " * 20,), ("You are a total idiot and scum.",)], "text string")
    low, high = [r[0] for r in texts.select(toxicity.toxicity_score("text", grammar)).collect()]
    assert low < 0.5 < high
    assert docs.filter("false").select(toxicity.toxicity_score("text", grammar)).count() == 0


def test_fitted_line_finds_the_boundary():
    weights, words = np.repeat([0.0, 5.0], 50), np.full(100, 200.0)
    line = toxicity.fit_line(weights, words, (weights > 0).astype(float))
    scores = toxicity.ToxicityGrammar([], line).score(weights, words)
    assert (scores[:50] < 0.1).all() and (scores[50:] > 0.9).all()
