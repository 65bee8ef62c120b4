"""Test deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import queries
from reelyard.llm.character_model import WORD_END, advance_histories
from reelyard.llm.deobfuscation import (
    EPSILON,
    Deobfuscator,
    get_arc_costs,
    deobfuscate_spellings,
    deobfuscate_text,
)
from reelyard.llm.toxicity import fit_noisy_or, fit_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_text
from tests.llm.held_out import compute_held_out_recalls, with_held_out_labels_flipped

INSULTS = ["idiot", "stupid", "loser", "buffoon"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r!": "loser",
    "1oser": "loser",
    "i d i o t.": "idiot",
    "s.t.u.p.i.d": "stupid",
    "5-7-u-p-1-d": "stupid",
    "loooooserrr": "loser",
    "bufffffooooon": "buffoon",
    "id*ot": "idiot",
    "l\N{CYRILLIC SMALL LETTER O}ser": "loser",
    "stupid/idiot": "stupid idiot",
    "l 0 0 0 s e r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_flags = [i % 4 == 0 for i in range(400)]
    texts = [
        f"{generate_text(rng, 20)} {rng.choice(INSULTS) if is_toxic else 'idiom'} good."
        for is_toxic in toxic_flags
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts + EDGE_CASE_TEXTS)),
        labels(spark, enumerate(map(int, toxic_flags))),
    )


def test_deobfuscates_insults(model):
    assert Deobfuscator(model.characters)(
        pa.array(OBFUSCATED_INSULTS)
    ).to_pylist() == list(OBFUSCATED_INSULTS.values())


def test_deobfuscation_preserves_plain_words_and_numbers(spark, model):
    cases = {
        '"Good", (idiom): 1984 buffoon.\n': "good idiom 1984 buffoon",
        None: "",
        " ... ": "",
        "a b": "a b",
    }
    result_df = documents(spark, enumerate(cases)).select(
        "text", deobfuscate_text("text", model.characters)
    )
    assert_same_rows(result_df, cases.items())


def test_viterbi_finds_minimum_cost_path(model):
    def compute_language_model_cost(candidate: str) -> float:
        history, total = np.zeros(1, np.uint64), 0.0
        for letter in np.array([*map(ord, candidate), WORD_END])[:, None]:
            total = total + model.characters.costs(history, letter)[0]
            history = advance_histories(history, letter)
        return total

    rng = random.Random(1)
    spellings = [
        "t" + "".join(rng.choices("ooil1035.-", k=rng.randint(1, 5))) for _ in range(40)
    ]
    for spelling, decoded in zip(
        spellings,
        deobfuscate_spellings(pa.array(spellings), model.characters).to_pylist(),
    ):
        runs = [(character, len(list(run))) for character, run in groupby(spelling)]
        arcs = [
            get_arc_costs(character, min(n, 3) * (i > 0), False)
            for character, n in runs
            for i in range(n)
        ]
        channel_costs = {}
        for path in product(*(arc_costs.items() for arc_costs in arcs)):
            candidate = " ".join(
                "".join(chr(letter) for letter, _ in path if letter != EPSILON).split()
            )
            channel_costs[candidate] = min(
                channel_costs.get(candidate, np.inf), sum(cost for _, cost in path)
            )
        total_costs = {
            candidate: cost + compute_language_model_cost(candidate)
            for candidate, cost in channel_costs.items()
        }
        assert total_costs[decoded] == pytest.approx(min(total_costs.values()))


def test_detects_single_obfuscated_insult_at_any_position(spark, model):
    rng = random.Random(2)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 400_000),
        "z" * 200_000,
        "a1 " * 5,
        "q " * 5_000,
        "a good idiom",
    ]
    toxic_texts = [
        *(
            f"{generate_text(rng, 30)} {insult} {generate_text(rng, 5)}"
            for insult in OBFUSCATED_INSULTS
        ),
        f"{clean_texts[10]} 1d10t",
    ]
    rows = [
        *((0, text) for text in clean_texts),
        *((1, text) for text in toxic_texts),
        (None, "idiot"),
    ]
    scores = documents(spark, rows).select("doc_id", model.score()).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= score < 0.1 if doc_id == 0 else 0.5 <= score <= 1
        for doc_id, score in scores
    )


def test_word_that_only_cooccurs_with_insult_gets_negligible_weight():
    cooccurring_weight, insult_weight, background_weight = fit_noisy_or(
        pa.array([[0, 1]] * 20 + [[1]] * 20), np.array([0, 0, 500])
    )
    assert cooccurring_weight < 0.1 and insult_weight > 3 and background_weight < 0.01


@pytest.mark.parametrize("answers", [[], [0, 0], [1, 1], [1, 0], [None, 7]])
def test_score_is_defined_with_insufficient_training_data(spark, answers):
    docs = documents(spark, zip(range(len(answers)), ["word", None]))
    scores = docs.select(
        fit_toxicity(docs, labels(spark, enumerate(answers))).score()
    ).collect()
    assert len(scores) == len(answers) and len(set(scores)) <= 1
    assert all(0 < score < 1 if 1 in answers else score == 0 for (score,) in scores)


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    clean_recall, toxic_recall = compute_held_out_recalls(
        scores, data_dir, "toxic", folds=5, held_out=0
    )
    assert clean_recall >= 0.95 and toxic_recall >= 0.6
    assert_same_rows(
        queries.toxicity_scores(
            spark, with_held_out_labels_flipped(scores, data_dir, tmp_path)
        ),
        scores,
    )
