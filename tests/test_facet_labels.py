"""Test facet label standardisation against hand-computed mappings."""

from cardmill.plans.search import standardise_facet_labels
from tests.support import assert_same_rows, make_card_row, write_tables

# Condition labels displayed on each item's cards, keyed by item number.
DISPLAYED_LABELS = {
    1: ["Gebraucht", "Used", "Used", "Б/у"],
    2: ["Gebraucht", " used."],
    3: ["Gebraucht", "New", "New", "New", "Б/у"],
    4: ["Gebraucht", "alone"],
    5: ["Neu", "Used", "New"],
    6: ["Used..", None],
    None: ["stray", "New"],
}


def test_maps_labels_by_spelling_then_item_majority_vote(spark, tmp_path):
    item_labels = [
        (item, label) for item, labels in DISPLAYED_LABELS.items() for label in labels
    ]
    cards = [
        make_card_row(pos, item, condition=label)
        for pos, (item, label) in enumerate(item_labels)
    ]
    attributes = [
        make_card_row(0, ram="16gb", cpu="intel core\xa0i5 11th gen"),
        make_card_row(99, ram="without a card"),
    ]
    data_dir = write_tables(
        tmp_path / "in", listing_texts=cards * 2, listing_attrs=attributes * 2
    )
    expected = [
        ("condition", "Used", 3, "Used", "exact"),
        ("condition", "New", 5, "New", "exact"),
        ("condition", " used.", 1, "Used", "spelling"),
        ("condition", "Gebraucht", 4, "Used", "items"),
        ("condition", "Neu", 1, "New", "items"),
        ("condition", "Б/у", 2, None, "none"),
        *(
            ("condition", label, 1, None, "none")
            for label in ("alone", "Used..", "stray")
        ),
        ("ram", "16gb", 1, "16 GB", "spelling"),
        ("cpu", "intel core\xa0i5 11th gen", 1, "Intel Core i5 11th Gen.", "spelling"),
    ]
    assert_same_rows(
        standardise_facet_labels(spark, data_dir, f"{tmp_path}/out"), expected
    )

    label_mapping = {label: canonical for _, label, _, canonical, _ in expected}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/cards").select("pos", "condition", "ram"),
        [
            (pos, label_mapping.get(label) or label, None if pos else "16 GB")
            for pos, (_, label) in enumerate(item_labels)
        ],
    )
