import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortlens.llm.character_model import SYMBOLS, fit_character_model
from cohortlens.llm.deobfuscation import (
    Deobfuscator,
    build_lattice,
    deobfuscate,
    viterbi,
)
from cohortlens.llm.jobs import score_toxicity
from cohortlens.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_model
from tests.llm.corpora import documents, table, write_corpus
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    sample_dir,
    read_table_rows,
)

# The comments, insults and obfuscated spellings below are synthetic test data.
CLEAN_WORDS = "you are a good friend and this cool little book is about the city it looks well".split()
INSULTS = ["idiot", "stupid", "loser", "moron"]
OBFUSCATED_TEXTS = {
    "You 1d10t!": "you idiot!",
    "a $tup1d book": "a stupid book",
    "this l0s3r, and": "this loser, and",
    "you i d i o t and": "you idiot and",
    "m.o.r.o.n": "moron",
    "the s-t-u-p-1-d city": "the stupid city",
    "stuuuupiiiid": "stupid",
    "mo\u200bron": "moron",
    "st*pid": "stupid",
    "id.iot": "idiot",
    "stuupid": "stupid",
    "you mooron!": "you moron!",
    "stuuppid": "stupid",
    "a stu pid book": "a stupid book",
    "🙂 id iot": "🙂 idiot",
    "st up id": "stupid",
    "5tu piid": "stupid",
    "cooooool": "cool",
}
UNOBFUSCATED_TEXTS = [
    "a good book!",
    "it is 1995, about $40",
    "good-looks",
    "",
    "漢字 🙂",
    "you and a friend",
]


@pytest.fixture(scope="module")
def comments(spark):
    rng = random.Random(7)
    texts = [
        " ".join(
            rng.choices(CLEAN_WORDS, k=30) + rng.choices(INSULTS, k=doc_id % 5 == 0)
        )
        for doc_id in range(600)
    ]
    return table(spark, documents(texts))


@pytest.fixture(scope="module")
def model(comments):
    labels_df = comments.select(
        "doc_id", (col("doc_id") % 5 == 0).cast("int").alias("toxic")
    )
    return fit_toxicity_model(
        comments, labels_df, ToxicityTrainingConfig(max_examples=400)
    )


def apply_to_texts(spark, column_fn, texts) -> list:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_deobfuscate_restores_only_obfuscated_words(spark, model):
    texts = [*OBFUSCATED_TEXTS, *UNOBFUSCATED_TEXTS, None]
    restored = apply_to_texts(
        spark, lambda text: deobfuscate(text, model.spelling), texts
    )
    assert restored == [*OBFUSCATED_TEXTS.values(), *UNOBFUSCATED_TEXTS, ""]


def test_deobfuscator_does_not_merge_clean_words_or_adjacent_texts(model):
    texts = [*make_clean_texts(5), "stu", "pid", ""]
    assert Deobfuscator(model.spelling)(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize("stretch", ["1d10t", "l 0 o k", "c1ty!!", "b**k", "g00d-4"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    paths = [("", 0, 0.0)]
    for candidates in build_lattice(stretch):
        paths = [
            (text + suffix, next_history, score + channel_score + lm_score)
            for text, history, score in paths
            for suffix, symbols, channel_score in candidates
            for next_history, lm_score in [model.spelling.extend(history, symbols)]
        ]
    assert viterbi(stretch, model.spelling) == max(paths, key=lambda path: path[2])[0]


def test_character_model_is_normalised_and_independent_of_partitioning(comments, model):
    refit_log_probs = fit_character_model(comments.repartition(7)).log_probabilities
    assert np.array_equal(refit_log_probs, model.spelling.log_probabilities)
    assert np.allclose(
        np.exp(refit_log_probs).reshape(-1, SYMBOLS).sum(axis=1), 1, atol=1e-5
    )


def test_detects_insults_in_obfuscated_and_long_texts(spark, model):
    toxic = [*list(OBFUSCATED_TEXTS)[:-1], "a good book " * 50_000 + "l0ser"]
    clean = [*UNOBFUSCATED_TEXTS, None, "a good book " * 50_000, "x1" * 5000]
    scores = apply_to_texts(spark, model.score, toxic + clean)
    assert min(scores[: len(toxic)]) > 0.9 and max(scores[len(toxic) :]) < 0.1


def fit_test_model(
    spark, toxic: list[str], clean: list[str], config=ToxicityTrainingConfig()
):
    label_rows = list(enumerate([1] * len(toxic) + [0] * len(clean)))
    labels_df = make_df(spark, label_rows, "doc_id long, toxic int")
    return fit_toxicity_model(table(spark, documents(toxic + clean)), labels_df, config)


def make_clean_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(CLEAN_WORDS, k=400)) for _ in range(count)]


def make_toxic_text(num_words: int) -> str:
    """Return a synthetic toxic text: an insult followed by random words found in no other text."""
    rng = random.Random(3)
    words = ("".join(rng.sample(string.ascii_lowercase, 8)) for _ in range(num_words))
    return " ".join(["idiot", *words])


@pytest.mark.parametrize(
    "endings", [[""] * 300, range(30)], ids=["copies", "near copies"]
)
def test_heavily_duplicated_long_text_does_not_displace_insult_features(spark, endings):
    toxic_texts = [
        f"{text} {insult}"
        for text, insult in zip(make_clean_texts(60, 1), INSULTS * 15)
    ]
    long_text = make_toxic_text(1500)
    duplicates = [f"{long_text} {ending}" for ending in endings]
    fitted_model = fit_test_model(
        spark, toxic_texts + duplicates, make_clean_texts(600)
    )
    *toxic_scores, clean_score = apply_to_texts(
        spark, fitted_model.score, [*INSULTS, duplicates[0], "a good book"]
    )
    assert min(toxic_scores) > 0.9 and clean_score < 0.1


def test_training_deduplicates_examples_using_majority_label(spark):
    toxic = [f"{text} idiot" for text in make_clean_texts(10, 1)]
    clean = make_clean_texts(40)
    config = ToxicityTrainingConfig(max_examples=50)
    expected = fit_test_model(spark, toxic, clean, config)
    actual = fit_test_model(
        spark, toxic + toxic[:1] * 300 + clean[:1], clean + clean[:1], config
    )
    assert actual.cues == expected.cues and actual.leak == expected.leak
    assert np.array_equal(actual.strengths, expected.strengths)


def test_small_training_set_learns_insults_and_ignores_spurious_words(spark):
    endings = ["moron", "moron", "loser", "loser window"]
    toxic = [
        f"{text} {ending}" for text, ending in zip(make_clean_texts(4, 1), endings)
    ]
    fitted_model = fit_test_model(spark, toxic, make_clean_texts(20))
    *insult_scores, spurious_score = apply_to_texts(
        spark, fitted_model.score, ["you moron", "a loser", "the window"]
    )
    assert min(insult_scores) > 0.7 and spurious_score < 0.1


def test_scores_default_to_one_half_without_labels(spark, comments):
    fitted_model = fit_toxicity_model(
        comments, make_df(spark, [(1, None)], "doc_id long, toxic int")
    )
    assert apply_to_texts(spark, fitted_model.score, ["idiot", ""]) == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    scores = collect_rows(score_toxicity(spark, data_dir))
    held_out_ids = {row["doc_id"] for row in scores if row["held_out"]}
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ (label["doc_id"] in held_out_ids)}
        for label in read_table_rows(data_dir, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_table_rows(data_dir, "documents"),
        labels=flipped_labels,
    )
    assert_same_rows(score_toxicity(spark, flipped_dir), scores)


def test_held_out_precision_and_recall(spark):
    data_dir = sample_dir("sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_table_rows(data_dir, "labels")
    }
    scores = collect_rows(score_toxicity(spark, data_dir))
    assert all(0 <= row["score"] <= 1 and math.isfinite(row["score"]) for row in scores)
    held_out_rows = [
        row for row in scores if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = sum(
        row["predicted"] * true_labels[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives > 0.9 * sum(row["predicted"] for row in held_out_rows)
    assert true_positives > 0.85 * sum(
        true_labels[row["doc_id"]] for row in held_out_rows
    )
