from collections import Counter
from datetime import datetime
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, expr

from cardmill.operators import similarity
from cardmill.operators.products import with_models
from cardmill.operators.similarity import find_cheaper_alternatives
from cardmill.plans.inputs import read_offers
from cardmill.plans.loading import NEW_SELECTORS
from cardmill.plans.matching import (
    cheaper_similar_offer,
    group_product_models,
    relisting_groups,
    repair_selectors,
)
from cardmill.sources.tables import read_table
from tests import brute_force as plain
from tests.support import assert_same_rows, make_card_row, group_rows, write_tables


def test_relisting_groups(spark, data_dir):
    cards = [row for row in plain.load_distinct_cards(data_dir) if row["item_no"]]
    groups = {row["item_no"]: {row["item_no"]} for row in cards}
    for (seller, title), rows in group_rows(
        cards, lambda row: (row["seller_name"], plain.normalize_text(row["name"]))
    ).items():
        if seller is not None and title:
            merged = set().union(*(groups[row["item_no"]] for row in rows))
            groups |= dict.fromkeys(merged, merged)
    assert_same_rows(
        relisting_groups(spark, data_dir),
        [(item, min(group), len(group)) for item, group in groups.items()],
    )


def assert_alternatives_precision_and_recall(result_df, data_dir):
    offers = {
        item: offer
        for item, offer in plain.load_latest_offers(data_dir).items()
        if None not in (offer["price"], offer["condition"])
    }
    tokens = {
        item: set(plain.tokenize_words(offer["name"])) for item, offer in offers.items()
    }
    true_matches = {}
    for other, item in combinations(
        sorted(offers, key=lambda item: offers[item]["price"]), 2
    ):
        if (
            offers[other]["condition"] == offers[item]["condition"]
            and offers[other]["price"] < offers[item]["price"]
        ):
            jaccard = len(tokens[item] & tokens[other]) / (
                len(tokens[item] | tokens[other]) or 1
            )
            if jaccard >= 0.7:
                true_matches.setdefault(item, set()).add(
                    (other, offers[other]["price"], jaccard)
                )

    rows = result_df.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(item, offer["price"]) for item, offer in offers.items()],
    )
    matched_rows = [row for row in rows if row[2:] != (None, None, None)]
    assert all(row[2:] in true_matches[row.item_no] for row in matched_rows)
    assert len(matched_rows) >= 0.97 * len(true_matches) > 0


def test_cheaper_similar_offer(spark, data_dir):
    assert_alternatives_precision_and_recall(
        cheaper_similar_offer(spark, data_dir), data_dir
    )


def test_finds_alternatives_in_large_bucket_when_cheapest_offer_does_not_match(
    spark, tmp_path
):
    template = " ".join(f"common{n}" for n in range(10))
    texts = [
        make_card_row(
            pos=n,
            item=n,
            price=f"${n + 1}",
            condition="New",
            name=template
            + "".join(f" {prefix}{n // 2}" for prefix in "abc")
            + f" d{n}",
        )
        for n in range(600)
    ]
    data_dir = write_tables(tmp_path, listing_texts=texts)
    offers_df = read_offers(spark, data_dir, ["name", "price", "condition"])
    assert_alternatives_precision_and_recall(
        find_cheaper_alternatives(offers_df, crowd=20), data_dir
    )


def test_splitting_buckets_by_rare_tokens_preserves_recall(spark, sample_dir):
    offers_df = read_offers(spark, sample_dir, ["name", "price", "condition"]).dropna()
    split_df, unsplit_df = (
        find_cheaper_alternatives(offers_df, 0.6, bucket_limit)
        .dropna()
        .select("item_no")
        for bucket_limit in (1, 10**6)
    )
    assert_same_rows(split_df, unsplit_df)


@pytest.mark.parametrize("price", ["100", "100 + id"])
def test_near_duplicate_candidates_scale_linearly_when_cheapest_offer_does_not_match(
    spark, monkeypatch, price
):
    template = " ".join(f"word{i}" for i in range(12))
    original_verify = similarity._verify
    n_candidates = Counter()

    def verify_spy(candidates_df, *args):
        n_candidates[n_offers] += candidates_df.count()
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verify", verify_spy)
    for n_offers in (500, 1000):
        offers_df = spark.range(n_offers).selectExpr(
            "string(id) AS item_no",
            f"cast(if(id = 0, 1, {price}) AS decimal(18,2)) AS price",
            "'New' AS condition",
            f"concat('{template} ', if(id = 0, 'a b c d e', concat('stock', id))) AS name",
        )
        assert find_cheaper_alternatives(offers_df).dropna().count() == (
            0 if price == "100" else n_offers - 2
        )
    assert n_candidates[1000] < 2.3 * n_candidates[500]


def create_similar_offers(spark):
    """Create offers sharing most tokens, so buckets are large and many pairs are just below the similarity threshold."""
    rng = Random(0)
    common_prefix = "a b c d e f g h"
    extra_tokens = [f"word{i}" for i in range(30)]
    titles = (
        " ".join([common_prefix, *rng.sample(extra_tokens, rng.randint(3, 5))])
        for _ in range(600)
    )
    offers = [
        (str(i), rng.randint(1, 300), "New", title) for i, title in enumerate(titles)
    ]
    offers_df = spark.createDataFrame(
        offers, "item_no string, price int, condition string, name string"
    )
    return offers_df.withColumn("price", col("price").cast("decimal(18,2)"))


def test_single_task_and_distributed_bucket_matching_return_same_alternatives(spark):
    single_task_rows, mixed_rows, distributed_rows = (
        find_cheaper_alternatives(
            create_similar_offers(spark), crowd=60, task_kinds=limit
        ).collect()
        for limit in (600, 70, 0)
    )
    assert sum(row.other_item is not None for row in distributed_rows) > 300
    assert_same_rows(single_task_rows, distributed_rows)
    assert_same_rows(mixed_rows, distributed_rows)


def test_large_buckets_do_not_materialize_per_token_or_per_bucket_rows(
    spark, monkeypatch
):
    scratch_dfs = []
    original_scratch_table = similarity.scratch_table
    monkeypatch.setattr(
        similarity,
        "scratch_table",
        lambda df: scratch_dfs.append(original_scratch_table(df)) or scratch_dfs[-1],
    )
    assert (
        find_cheaper_alternatives(create_similar_offers(spark), crowd=20)
        .dropna()
        .count()
        > 300
    )
    assert max(df.count() for df in scratch_dfs) == 600


def test_extracts_product_models_regardless_of_surrounding_text(spark):
    expected_by_title = {
        "Varnix Delleaf R445 Laptop i5 with charger": ("varnix delleaf r445", False),
        "🔥 WOW! VARNIX\xa0DELLEAF  R445, 16GB + dock": ("varnix delleaf r445", False),
        "Padded bag fits Varnix Delleaf R445": ("varnix delleaf r445", True),
        "Varnix Delleaf R445 Spare battery": ("varnix delleaf r445", True),
        "Delleaf R445": ("varnix delleaf r445", False),
        "Lovely Delleaf R445": ("varnix delleaf r445", False),
        "Core i7 RTX3060 O'Kesh Brafox Z1": ("o'kesh brafox z1", False),
        "O'Kesh Delleaf R445": ("o'kesh delleaf r445", False),
        "Gaming Laptop Core i7 16GB v10.0.2": (None, False),
        "": (None, False),
        None: (None, False),
    }
    offers_df = spark.createDataFrame(
        [(title,) for title in expected_by_title], "name string"
    )
    assert {
        row.name: row[1:] for row in with_models(offers_df).collect()
    } == expected_by_title


def test_groups_realistic_titles_by_product_model(spark):
    titles_by_model = {
        "dell latitude 7490": [
            "Dell Latitude 7490",
            'DELL LATITUDE 7490 14" i5-8350U 8GB',
            "Latitude 7490 laptop",
        ],
        "dell latitude 7480": ["Dell Latitude 7480 Core i7 7th Gen 2017"],
        "dell xps 13 9310": [
            "Dell XPS 13 9310",
            "Dell XPS 13 9310 16GB RAM, similar to Latitude 7490",
        ],
        "hp elitebook 840 g5": [
            "HP EliteBook 840 G5",
            "HP EliteBook 840 G5 Notebook",
            "HP EliteBook 840-G5",
        ],
        "apple macbook pro 14 m1": ["Apple MacBook Pro 14 M1"],
        "acer aspire 5": ["Acer Aspire 5 Intel Celeron N4020", "Acer Aspire 5 N4020"],
        "hp stream 14": ["HP Stream 14 Intel Celeron N4020"],
        "lenovo thinkpad x1 carbon": [
            "Lenovo ThinkPad X1 Carbon",
            "ThinkPad X1 Carbon i7",
        ],
        "lenovo thinkpad x1 yoga": ["Lenovo ThinkPad X1 Yoga"],
        "lenovo thinkpad t480": [
            "ThinkPad T480 laptop good battery",
            "Lenovo ThinkPad T480",
        ],
    }
    rows = [
        (name, "Intel Celeron N4020" if "N4020" in name else None)
        for names in titles_by_model.values()
        for name in names
    ]
    result_df = with_models(
        spark.createDataFrame(rows, "name string, cpu string")
    ).drop("cpu")
    assert_same_rows(
        result_df,
        [
            (name, model, False)
            for model, names in titles_by_model.items()
            for name in names
        ],
    )


def test_distinguishes_bundles_from_parts_and_tolerates_missing_letter(spark):
    bundles = [
        "w/ charger",
        "with AC adapter",
        "includes charger",
        "with backlit keyboard",
        "i5 16GB Backlit Keyboard",
    ]
    parts = [
        "Motherboard",
        "LCD Screen Replacement",
        "Backlit Keyboard",
        "Bottom Case",
        "charger with cable",
    ]
    is_part_by_title = {
        f"Dell Latitude 7490 {suffix}": suffix in parts for suffix in bundles + parts
    }
    is_part_by_title |= dict.fromkeys(
        ["Dell atitude 7490", "Ltitude 7490", "Dell Latitud 7490"], False
    )
    result_df = with_models(
        spark.createDataFrame([(title,) for title in is_part_by_title], "name string")
    )
    assert_same_rows(
        result_df,
        [
            (title, "dell latitude 7490", is_part)
            for title, is_part in is_part_by_title.items()
        ],
    )


def test_product_model_groups_match_ground_truth(spark, samples_dir):
    items_df = spark.read.parquet(
        f"{samples_dir}/sf0.1/tagged_models.parquet"
    ).withColumnRenamed("title", "name")
    labelled_df = with_models(
        items_df.select(
            "name", "is_laptop", "held_out", expr("array(brand, series, code) AS label")
        )
    )
    rows = [
        row
        for row in labelled_df.where("held_out AND is_laptop").collect()
        if None not in row.label
    ]

    def normalize_name(name):
        return name.lower().replace(" ", "").replace("-", "")

    def count_pairs(keys):
        return sum(size * (size - 1) for size in Counter(keys).values())

    n_true_positives = count_pairs((row.model, *row.label) for row in rows if row.model)
    assert n_true_positives / count_pairs(row.model for row in rows if row.model) > 0.95
    assert n_true_positives / count_pairs(tuple(row.label) for row in rows) > 0.93
    name_matches = [
        normalize_name(row.model or "") == normalize_name("".join(row.label))
        for row in rows
    ]
    assert sum(name_matches) > 0.9 * len(rows)


def test_accessory_classification_matches_ground_truth(spark, sample_dir):
    labelled_df = (
        read_table(spark, sample_dir, "tagged_titles")
        .selectExpr("title AS name", "is_laptop")
        .dropna()
    )
    is_correct_counts = Counter(
        row.is_laptop != row.is_accessory for row in with_models(labelled_df).collect()
    )
    assert is_correct_counts[True] / is_correct_counts.total() > 0.97


def test_group_product_models_computes_price_stats_over_comparable_offers(
    spark, data_dir
):
    rows = group_product_models(spark, data_dir).collect()
    assert sorted(row.item_no for row in rows) == sorted(
        plain.load_latest_offers(data_dir)
    )
    for (model, is_accessory, *_), group in group_rows(
        rows, lambda row: row[2:7]
    ).items():
        prices = [
            row.price
            for row in group
            if model and not is_accessory and (row.price or 0) > 0
        ]
        expected = (
            (len(prices), min(prices), float(median(prices)))
            if prices
            else (0, None, None)
        )
        assert {row[-3:] for row in group} == {expected}


def test_repair_selectors_proposes_only_changed_selectors_for_each_layout(
    spark, tmp_path
):
    def make_page_row(day, price_class, condition_class):
        cards = (
            f"<li class=s-item><a class=s-item__link href=/itm/{item}><p class=s-item__title>Laptop {item}</p></a>"
            f"<div class={condition_class}><span class=SECONDARY_INFO>{['New', 'Used'][item % 2]}</span></div>"
            f"<div class=detail><span class={price_class} hidden>$0.01</span>"
            f"<span class='bold {price_class}'>${item + (day if item % 3 == 0 else 0)}</span></div>"
            f"<s class=was>${item + 500}</s>"
            for item in range(day, day + 20)
        )
        return {
            "page_id": day,
            "fetched_at": datetime(2024, 5, day),
            "html": "".join(cards),
        }

    layouts = [
        ("s-item__price", "s-item__subtitle"),
        ("amount", "grade"),
        ("cost", "s-item__subtitle"),
    ]
    pages = [
        make_page_row(day, *layout) for day, layout in enumerate(layouts * 2, start=1)
    ] + [{"page_id": 99}]
    proposals_df = repair_selectors(spark, write_tables(tmp_path, listing_pages=pages))
    assert_same_rows(
        proposals_df.selectExpr(
            "field", "new_selector", "n_recovered", "day(first_fetched)"
        ),
        [
            ("price", ".amount", 40, 2),
            ("price", ".cost", 40, 3),
            ("condition", ".grade .SECONDARY_INFO", 40, 2),
        ],
    )


def test_repair_selectors_detects_layout_change_in_sample_data(spark, sample_dir):
    assert set(NEW_SELECTORS.items()) <= {
        (row.field, row.new_selector)
        for row in repair_selectors(spark, sample_dir).collect()
    }


def test_rejects_out_of_range_similarity_threshold(spark, sample_dir):
    with pytest.raises(ValueError, match="threshold"):
        cheaper_similar_offer(spark, sample_dir, threshold=0)
