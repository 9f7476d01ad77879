"""Short benchmark items, and items in any script, are found in documents. All texts are made up for the tests."""

from itertools import combinations

import pytest

from orderlens.llm.decontamination import SeedIndex, find_leaks


@pytest.mark.parametrize("length", range(6, 13))
def test_no_place_of_replaced_words_hides_a_short_item(length):
    item = [f"w{i}" for i in range(length)]
    index = SeedIndex([("q", " ".join(item))])
    for replaced in combinations(range(length), length // 5):
        copy = ["other" if i in replaced else w for i, w in enumerate(item)]
        [(key, *_, n_equal)] = index.find(" ".join(["before", *copy, "after"]))
        assert (key, n_equal) == ("q", length - len(replaced))
    assert index.find(" ".join(item[: length // 2])) == []


@pytest.mark.parametrize(
    ("item", "text"),
    [
        ("Where's the \"old\" café near our town hall?", "so: WHERE’S THE “OLD” CAFÉ NEAR OUR TOWN HALL…"),
        ("法国的首都是哪一座城市？", "问题：法国的首都是哪一座城市，请回答。"),
        ("ΠΟΙΑ είναι η πρωτεύουσα της χώρας αυτής", "ποια ΕΊΝΑΙ η πρωτεύουσα της χώρας αυτής;"),
    ],
)
def test_marks_case_and_script_do_not_hide_an_item(item, text):
    assert [key for key, *_ in SeedIndex([("q", item)]).find(text)] == ["q"]


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (1, None), (1, "")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "A b, c d e f g"), (2, None)], "item_id int, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(None, None, 0, 7, 7)]
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
