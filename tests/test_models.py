"""Tests for trained models, evaluated on held-out data."""

from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, expr, lit, when

from cardmill.learning import rules
from cardmill.plans import models
from cardmill.plans.loading import NEW_SELECTORS
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_card_row,
    group_rows,
    table_rows,
    write_tables,
)


def load_held_out_titles(data_dir):
    titles = table_rows(data_dir, "tagged_titles")
    return [
        row
        for row in titles
        if row["held_out"] and row["tags"] and len(row["tags"]) == len(row["tokens"])
    ]


def load_all_titles(data_dir):
    listing_titles = {row["name"] for row in table_rows(data_dir, "listing_texts")} - {
        None
    }
    return sorted(
        listing_titles | {row["title"] for row in table_rows(data_dir, "tagged_titles")}
    )


def read_report(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/report").collect()


def test_token_tags(spark, sample_dir, tmp_path):
    rows = models.learn_token_tags(spark, sample_dir, str(tmp_path)).collect()
    titles = table_rows(sample_dir, "tagged_titles")
    tokens = [
        (row["title_id"], *entry, row["held_out"])
        for row in titles
        for entry in enumerate(row["tokens"])
    ]
    assert_same_rows([row[:4] for row in rows], tokens)
    predicted_tags = {row[:2]: row.tag for row in rows}
    accuracy = fmean(
        predicted_tags[row["title_id"], n] == tag
        for row in load_held_out_titles(sample_dir)
        for n, tag in enumerate(row["tags"])
    )
    assert accuracy >= 0.98
    assert read_report(spark, tmp_path)[0].accuracy == pytest.approx(accuracy)


def test_tagger_excludes_held_out_and_malformed_titles_from_training(spark, tmp_path):
    examples = [
        (["fast", "laptop"], ["ADJ", "NOUN"], False),
        *[
            (["fast"], ["LEAK"], True),
            (["fast"], ["LEAK", "LEAK"], False),
            (["fast", None], ["LEAK", "LEAK"], False),
        ]
        * 3,
        (["fast", "?"], ["LEAK", None], False),
        ([], None, False),
    ]
    titles = [
        {"title_id": n, "tokens": row[0], "tags": row[1], "held_out": row[2]}
        for n, row in enumerate(examples)
    ]
    rows = models.learn_token_tags(
        spark, write_tables(tmp_path / "in", tagged_titles=titles), f"{tmp_path}/out"
    ).collect()
    assert len(rows) == 16 and {row.tag for row in rows} == {"ADJ", "NOUN"}
    assert {row.tag for row in rows if row.token == "fast"} == {"ADJ"}
    assert spark.read.parquet(f"{tmp_path}/out/set_aside").count() == 8


def test_large_model_applies_lowest_support_rule(spark, tmp_path, like_a_cluster):
    label_col = when(col("id") == 1_200_000, "rare").otherwise("usual")
    columns = {"context": expr("id div 2"), "answer": label_col, "trust": lit(1.0)}
    training_df = spark.range(1_200_001).withColumns(columns)
    rules.learn_rules(training_df, f"{tmp_path}/model")
    input_df = spark.createDataFrame(
        [([[-1, 600_000], [600_000, 7], [-1]],), ([],)], "contexts array<array<bigint>>"
    )
    predictions_df = rules.apply_rules(input_df, lambda x: x, f"{tmp_path}/model")
    assert_same_rows(
        predictions_df.select("answers"), [(["rare", "usual", None],), ([],)]
    )


def test_apply_rules_deduplicates_contexts_before_lookup_join(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    original_join_lookup = rules.join_lookup
    join_input_counts = []

    def join_lookup_spy(df, lookup_df, join_keys, *args):
        if join_keys == ["context"]:
            join_input_counts.append(df.count())
        return original_join_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(rules, "join_lookup", join_lookup_spy)
    training_df = spark.range(3).selectExpr(
        "id AS context", "string(id) AS answer", "1D AS trust"
    )
    rules.learn_rules(training_df, f"{tmp_path}/model")
    rows = [([[0, 1], [2, 9], [], None, [0, 1]],)] * 200 + [(None,)]
    input_df = spark.createDataFrame(rows, "contexts array<array<bigint>>")
    predictions_df = rules.apply_rules(input_df, lambda x: x, f"{tmp_path}/model")
    assert_same_rows(
        predictions_df.select("answers"),
        [(["1", "2", None, None, "1"],)] * 200 + [([],)],
    )
    assert join_input_counts == [4]


def test_clean_names(spark, sample_dir):
    rows = models.learn_clean_names(spark, sample_dir).collect()
    assert sorted(row.title for row in rows) == load_all_titles(sample_dir)
    names = dict(rows)
    assert (
        fmean(
            names[row["title"]] == plain.name_from_tags(row["tokens"], row["tags"])
            for row in load_held_out_titles(sample_dir)
        )
        >= 0.88
    )


def test_clean_names_default_to_na_when_no_tokens_remain(spark, tmp_path):
    tagged_titles = [
        {
            "title_id": 1,
            "title": "Bag for",
            "tokens": ["Bag", "for"],
            "tags": ["NOUN", "ADP"],
            "held_out": False,
        }
    ]
    texts = [
        make_card_row(pos, name=name)
        for pos, name in enumerate([None, "", " ", "FOR", "for BAG", "for BAG"])
    ]
    names = dict(
        models.learn_clean_names(
            spark,
            write_tables(tmp_path, tagged_titles=tagged_titles, listing_texts=texts),
        ).collect()
    )
    assert names == {
        "": "N/A",
        " ": "N/A",
        "FOR": "N/A",
        "for BAG": "BAG",
        "Bag for": "Bag",
    }


def test_card_entities(spark, sample_dir, tmp_path):
    rows = models.learn_card_entities(spark, sample_dir, str(tmp_path)).collect()
    cards = {row["card_id"]: row for row in table_rows(sample_dir, "tagged_cards")}
    assert len({row[:2] for row in rows}) == len(rows) == 3 * len(cards)
    assert all(
        row.entity and row.entity in cards[row.card_id]["text"]
        for row in rows
        if row.entity is not None
    )

    def get_annotated_entity(row):
        text = cards[row.card_id]["text"]
        spans = cards[row.card_id]["entities"]
        return next(
            (
                text[span["first_char"] :][: span["n_chars"]]
                for span in spans
                if span["label"] == row.label
            ),
            None,
        )

    held_out_rows = [
        row
        for row in rows
        if row.held_out
        and None not in (cards[row.card_id]["text"], cards[row.card_id]["entities"])
    ]
    accuracy = {
        label: fmean(row.entity == get_annotated_entity(row) for row in group)
        for label, group in group_rows(held_out_rows, lambda row: row.label).items()
    }
    assert len(accuracy) == 3 and min(accuracy.values()) >= 0.92
    assert {
        row.label: row.accuracy for row in read_report(spark, tmp_path)
    } == pytest.approx(accuracy)


def test_card_entities_handle_malformed_annotations(spark, rough_dir):
    texts = {
        row["card_id"]: row["text"] for row in table_rows(rough_dir, "tagged_cards")
    }
    rows = models.learn_card_entities(spark, rough_dir).collect()
    assert len(rows) == 3 * len(texts)
    assert all(
        row.entity and row.entity in texts[row.card_id]
        for row in rows
        if row.entity is not None
    )


def test_entity_fallback_recovers_fields_with_renamed_css_classes(spark, sample_dir):
    rows_by_key = {
        row[:3]: row
        for row in models.learned_entity_fallback(spark, sample_dir).collect()
    }
    missing_fields = {
        (page.page_id, pos, field): card.shown(field, selector)
        for page, pos, card in plain.flatten_cards(plain.fetches(sample_dir))
        for field, selector in NEW_SELECTORS.items()
        if not card.select(plain.SELECTORS[field])
    }
    assert rows_by_key.keys() == missing_fields.keys()
    recoverable_fields = [
        (rows_by_key[key], value) for key, value in missing_fields.items() if value
    ]
    assert (
        fmean(
            row.entity == value and row.markup.lower().startswith("<span")
            for row, value in recoverable_fields
        )
        >= 0.8
    )


def test_saved_entity_model_ignores_old_and_hidden_prices_on_unseen_pages(
    spark, tmp_path
):
    def make_annotated_card(card_id, prefix, price, suffix):
        span = {"label": "price", "first_char": len(prefix), "n_chars": len(price)}
        return {
            "card_id": card_id,
            "text": prefix + price + suffix,
            "entities": [span],
            "held_out": False,
        }

    examples = [
        make_annotated_card(1, " 🔥 Slate Was $20 ", "$15", " by ann"),
        make_annotated_card(2, "Slate ", "9\xa0000 тенге", ""),
    ]
    models.learn_card_entities(
        spark,
        write_tables(tmp_path / "cards", tagged_cards=examples),
        f"{tmp_path}/out",
    )

    cards = [
        "Slate<s>Was $70</s><i hidden>$1</i><p><b>$65</b></p>by bob",
        "Slate<p>120&nbsp;000 тенге</p>",
        "Slate<p class=s-item__price>$5</p>",
        "",
    ]
    pages = [
        {
            "page_id": 1,
            "html": "".join(
                f"<li class=s-item>{inner_html}</li>" for inner_html in cards
            ),
        },
        {"page_id": 2},
    ]
    data_dir = write_tables(tmp_path / "pages", listing_pages=pages)
    prices_df = models.learned_entity_fallback(
        spark, data_dir, f"{tmp_path}/out/model"
    ).where("field = 'price'")
    assert_same_rows(
        prices_df.select("pos", "entity", "markup"),
        [
            (0, "$65", "<b>$65</b>"),
            (1, "120\xa0000 тенге", "<p>120&nbsp;000 тенге</p>"),
            (3, None, "N/A"),
        ],
    )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.75), ("sf0.1", 0.9)]
)
def test_laptop_or_accessory(spark, samples_dir, tmp_path, scale, least_accuracy):
    sample_dir = f"{samples_dir}/{scale}"
    rows = models.learn_laptop_or_accessory(spark, sample_dir, str(tmp_path)).collect()
    assert sorted(row.title for row in rows) == load_all_titles(sample_dir)
    assert all(
        0 <= row.score <= 1 and row.is_laptop == (row.score >= 0.5) for row in rows
    )
    predictions = {row.title: row.is_laptop for row in rows}
    held_out_rows = [
        row
        for row in table_rows(sample_dir, "tagged_titles")
        if row["held_out"] and row["is_laptop"] is not None
    ]
    accuracy_by_class = {
        label: fmean(predictions[row["title"]] == label for row in group)
        for label, group in group_rows(
            held_out_rows, lambda row: row["is_laptop"]
        ).items()
    }
    assert fmean(accuracy_by_class.values()) >= least_accuracy
    assert {
        row.is_laptop: row.accuracy for row in read_report(spark, tmp_path)
    } == pytest.approx(accuracy_by_class)


@pytest.mark.parametrize("is_laptop", [True, False])
def test_laptop_classifier_with_single_class_training_data(spark, tmp_path, is_laptop):
    titles = [
        {"title_id": 1, "title": "Dock", "is_laptop": is_laptop, "held_out": False}
    ]
    data_dir = write_tables(
        tmp_path, tagged_titles=titles, listing_texts=[make_card_row(name="")]
    )
    assert {
        row.title: row.is_laptop
        for row in models.learn_laptop_or_accessory(spark, data_dir).collect()
    } == {"Dock": is_laptop, "": is_laptop}


def test_fair_price(spark, sample_dir, tmp_path):
    rows = models.learn_fair_price(spark, sample_dir, str(tmp_path)).collect()
    offers = plain.load_latest_offers(sample_dir)
    max_seen_at = max(row["seen_at"] for row in table_rows(sample_dir, "listing_texts"))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (item, (max_seen_at - row["seen_at"]).days < 14, row["price"])
            for item, row in offers.items()
        ],
    )
    assert all(row.fair_price > 0 for row in rows)

    priced_by_held_out = group_rows(
        (row for row in rows if (row.price or 0) > 0), lambda row: row.held_out
    )
    median_train_price = float(median(row.price for row in priced_by_held_out[False]))
    model_error = median(
        abs(row.fair_price / float(row.price) - 1) for row in priced_by_held_out[True]
    )
    baseline_error = median(
        abs(median_train_price / float(row.price) - 1)
        for row in priced_by_held_out[True]
    )
    assert model_error <= 0.7 * baseline_error
    assert read_report(spark, tmp_path)[0][1:] == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )


def test_missing_cpu(spark, sample_dir, tmp_path):
    rows = models.learn_missing_cpu(spark, sample_dir, str(tmp_path)).collect()
    assert_same_rows(
        [(row.item_no, row.cpu) for row in rows],
        [
            (item, row["cpu"])
            for item, row in plain.load_latest_offers(sample_dir).items()
        ],
    )
    assert {row.predicted_cpu for row in rows} <= {
        row.cpu for row in rows if not row.held_out
    } - {None}
    accuracy = fmean(
        row.cpu == row.predicted_cpu
        for row in rows
        if row.held_out and row.cpu is not None
    )
    assert accuracy >= 0.7
    assert read_report(spark, tmp_path)[0].accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("has_training_item", [True, False])
def test_offer_models_with_single_item_or_empty_training_set(
    spark, tmp_path, has_training_item
):
    texts = [
        make_card_row(pos=0, item=1, day=0 if has_training_item else 1, price="$50"),
        make_card_row(pos=1, item=2, day=14, price="$900", name="x"),
    ]
    attributes = [{**texts[0], "cpu": "AMD Ryzen 5"}, {**texts[1], "cpu": "held out"}]
    data_dir = write_tables(tmp_path, listing_texts=texts, listing_attrs=attributes)
    prices = [
        row.fair_price for row in models.learn_fair_price(spark, data_dir).collect()
    ]
    cpus = [
        row.predicted_cpu for row in models.learn_missing_cpu(spark, data_dir).collect()
    ]
    assert (prices, cpus) == (
        (pytest.approx([50, 50]), ["AMD Ryzen 5"] * 2)
        if has_training_item
        else ([None] * 2, [None] * 2)
    )


def test_title_tagging_with_default_saved_model(spark, sample_dir):
    rows = models.learned_title_tagging(spark, sample_dir).collect()
    assert sorted(row.title for row in rows) == sorted(
        {row["name"] for row in table_rows(sample_dir, "listing_texts")} - {None}
    )
    for row in rows:
        tokens = [entry.token for entry in row.tagged]
        tags = [entry.tag for entry in row.tagged]
        assert "".join(tokens) == "".join(row.title.split())
        assert row.clean_name == plain.name_from_tags(tokens, tags)


def test_title_tagging_with_model_from_previous_job(spark, tmp_path):
    tagged_titles = [
        {
            "title_id": 1,
            "tokens": ["Bag", "for", "9"],
            "tags": ["NOUN", "ADP", "NUM"],
            "held_out": False,
        }
    ]
    models.learn_token_tags(
        spark,
        write_tables(tmp_path / "tagged", tagged_titles=tagged_titles),
        f"{tmp_path}/out",
    )
    texts = [
        make_card_row(pos, name=name)
        for pos, name in enumerate([None, "", "BAG\xa0for 15", "BAG\xa0for 15"])
    ]
    data_dir = write_tables(tmp_path / "texts", listing_texts=texts)
    result_df = models.learned_title_tagging(
        spark, data_dir, model_path=f"{tmp_path}/out/model"
    )
    assert_same_rows(
        result_df.select("tagged.tag", "clean_name"),
        [([], "N/A"), (["NOUN", "ADP", "NUM"], "BAG 15")],
    )
