"""Test the hidden Markov tagger against a count-based reference model and exhaustive search."""

from collections import Counter
from itertools import product
from math import log

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.learning import markov
from cardmill.learning.markov import MarkovTagger, viterbi
from cardmill.plans.models import tag_title_sequences
from tests.brute_force import WORD
from tests.support import table_rows, write_tables


class ReferenceModel:
    def __init__(self, data_dir: str) -> None:
        self.labelled = [
            row
            for row in table_rows(data_dir, "tagged_titles")
            if None not in (row["tokens"], row["tags"])
            and len(row["tokens"]) == len(row["tags"])
            and None not in row["tokens"] + row["tags"]
        ]
        train_steps = [
            step
            for row in self.labelled
            if not row["held_out"]
            for step in get_transitions(row["tokens"], row["tags"])
        ]
        self.follows = Counter(step[:2] for step in train_steps)
        self.n_followers = Counter(step[0] for step in train_steps)
        self.emits = Counter(step[1:] for step in train_steps)
        self.tags = Counter(step[1] for step in train_steps)
        self.n_words = len({step[2] for step in train_steps}) + 1

    def gain(self, prev_tag: str | None, tag: str, word: str) -> float:
        transition_prob = (self.follows[prev_tag, tag] + 1) / (
            self.n_followers[prev_tag] + len(self.tags)
        )
        return log(transition_prob) + log(
            (self.emits[tag, word] + 1) / (self.tags[tag] + self.n_words)
        )

    def score(self, tokens: list[str], tags) -> float:
        return sum(self.gain(*step) for step in get_transitions(tokens, tags))

    def best_score(self, tokens: list[str]) -> float:
        scores = {None: 0.0}
        for word in map(str.lower, tokens):
            scores = {
                tag: max(
                    scores[prev_tag] + self.gain(prev_tag, tag, word)
                    for prev_tag in scores
                )
                for tag in self.tags
            }
        return max(scores.values())


def get_transitions(tokens: list[str], tags) -> list[tuple]:
    return list(zip([None, *tags], tags, map(str.lower, tokens), strict=False))


def labelled(title: str, tags: str, held_out: bool = False) -> dict:
    return {
        "title": title,
        "tokens": title.split(),
        "tags": tags.split(),
        "held_out": held_out,
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=5),
    st.integers(1, 3),
    st.integers(0, 1000),
)
def test_viterbi_matches_exhaustive_search(lengths, n_tags, seed):
    rng = np.random.default_rng(seed)
    transitions = -rng.random((n_tags + 1, n_tags))
    emissions = -rng.random((sum(lengths), n_tags))
    tags, scores = viterbi(transitions, emissions, np.array(lengths))
    for indices, score in zip(
        np.split(np.arange(sum(lengths)), np.cumsum(lengths)), scores, strict=False
    ):
        best_score, best_tags = max(
            (
                sum(
                    transitions[[-1, *path][i], tag] + emissions[indices[i], tag]
                    for i, tag in enumerate(path)
                ),
                path,
            )
            for path in product(range(n_tags), repeat=len(indices))
        )
        assert tuple(tags[indices]) == best_tags and score == pytest.approx(best_score)


def test_assigns_optimal_tags_to_all_titles_and_reports_accuracy(
    spark, sample_dir, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(markov, "_CELLS_PER_STEP", 5000)
    tagged_rows = [
        row
        for input_dir in {sample_dir, data_dir}
        for row in table_rows(input_dir, "tagged_titles")
    ]
    data_dir = write_tables(
        tmp_path / "in",
        tagged_titles=tagged_rows,
        listing_texts=table_rows(data_dir, "listing_texts"),
    )
    model = ReferenceModel(data_dir)
    rows = tag_title_sequences(spark, data_dir, str(tmp_path)).collect()
    titles = {row["name"] for row in table_rows(data_dir, "listing_texts")}
    titles |= {row["title"] for row in table_rows(data_dir, "tagged_titles")}
    assert sorted(row.title for row in rows) == sorted(titles - {None})
    for i, (title, tags, score) in enumerate(rows):
        tokens = regex.findall(rf"{WORD}|[^\s\p{{Z}}\p{{L}}\p{{N}}]", title)
        assert len(tags) == len(tokens) and score == pytest.approx(
            model.score(tokens, tags)
        )
        assert i > 300 or score == pytest.approx(model.best_score(tokens))

    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.n_examples == sum(
        len(row["tags"]) for row in model.labelled if row["held_out"]
    )
    assert report.accuracy > 0.9


def test_uses_right_context_and_excludes_held_out_titles_from_training(spark, tmp_path):
    train_rows = [
        labelled("light laptop", "ADJ NOUN"),
        labelled("Light works", "NOUN VERB"),
    ] * 9
    extra_rows = [labelled("light works", "X X", held_out=True), labelled("", "")]
    data_dir = write_tables(tmp_path / "in", tagged_titles=train_rows + extra_rows)
    predictions = {
        row.title: row[1:]
        for row in tag_title_sequences(spark, data_dir, f"{tmp_path}/out").collect()
    }
    assert (predictions["light laptop"][0], predictions["light works"][0]) == (
        ["ADJ", "NOUN"],
        ["NOUN", "VERB"],
    )
    assert predictions[""] == ([], 0.0)
    with pytest.raises(ValueError, match="over 2 tags"):
        MarkovTagger(spark, f"{tmp_path}/out/model", max_tags=2)


def test_predictions_are_null_without_valid_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tagged_titles=[labelled("a b", "X")], listing_texts=[{"name": ""}]
    )
    assert sorted(tag_title_sequences(spark, data_dir).collect()) == [
        ("", None, None),
        ("a b", None, None),
    ]
