import json

import pytest

from feedloom.operators.nested import child_table, child_tables, flatten_structs


def test_struct_five_deep_keeps_three_levels(spark):
    df = spark.createDataFrame([(1, ((((7,),),),))], "id int, a struct<b: struct<c: struct<d: struct<e: int>>>>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "a__b__c__d"]
    assert flat.first()["a__b__c__d"] == '{"e":7}'


def test_child_table(spark):
    df = spark.createDataFrame([(1, ["yellow", " green", "yellow"]), (2, []), (3, None)], "request_id bigint, categories array<string>")
    parent, child = child_table(df, "request_id", "categories")
    assert parent.columns == ["request_id"]
    assert [tuple(r) for r in child.orderBy("request_id", "list_idx").collect()] == [(1, 0, "yellow"), (1, 1, " green"), (1, 2, "yellow")]


DOCUMENTS = [
    (1, [("a", [[("x", [1, None]), ("é", [])], []]), (None, None)], {"k": 1}),
    (2, [], None),
    (3, None, {}),
]


def test_child_tables_give_back_every_document(spark):
    """Documents made up for the test: lists four levels deep, empty and NULL ones among them."""
    schema = "id int, a array<struct<name: string, b: array<array<struct<c: string, d: array<int>>>>>>, m map<string,int>"
    tables = child_tables(spark.createDataFrame(DOCUMENTS, schema), "docs", ["id"])
    assert list(tables) == ["docs", "docs__a", "docs__a__b", "docs__a__b__value"]
    rows = {name: [r.asDict() for r in t.collect()] for name, t in tables.items()}

    def children(table, place, size, build, **link):
        found = sorted((r for r in rows[table] if all(r[k] == v for k, v in link.items())), key=lambda r: r[place])
        assert [r[place] for r in found] == list(range(size or 0))
        return None if size is None else [build(r) for r in found]

    def cells(r):
        link = {k: r[k] for k in ("id", "a__idx", "a__b__idx")}
        return children("docs__a__b__value", "a__b__value__idx", r["value__size"], lambda x: (x["c"], json.loads(x["d"])), **link)

    def items(r):
        return r["name"], children("docs__a__b", "a__b__idx", r["b__size"], cells, id=r["id"], a__idx=r["a__idx"])

    rebuilt = [(r["id"], children("docs__a", "a__idx", r["a__size"], items, id=r["id"]), json.loads(r["m"]) if r["m"] else None) for r in rows["docs"]]
    assert sorted(rebuilt, key=lambda r: r[0]) == DOCUMENTS


def test_fields_named_like_the_link_are_refused(spark):
    with pytest.raises(ValueError, match="link"):
        child_tables(spark.createDataFrame([(1, [(2,)])], "id int, a array<struct<id: int>>"), "docs", ["id"])
